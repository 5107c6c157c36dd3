"""Repairs the order of roles in conversations at the least cost.

A sound conversation may start with a system turn and then alternates between user and assistant,
ending with the assistant. Turns can be kept, given another role or deleted, and empty turns can
be inserted; ``audit`` lists the cheapest edits by their initials (``K``, ``R``, ``D``, ``I``).

Equal consecutive turns, as far as roles and faults go, form a run. What a turn does to the costs of
the four states of a conversation is a min-plus matrix, so a run of any length takes a few cached
binary powers of it. The same powers then give the edits of a run, half by half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import SPACES, mapped

#: Costs of the edits, and of leaving a truncated turn in.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that a new or renamed turn must have in each state.
WANTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
#: Cheapest way from each state to a sound end, by inserts alone.
AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}

#: What a row of the sorted stream is: the conversation itself, a turn's faults, a turn's text.
CONVERSATION, FAULTS, TEXTS = 0, 1, 2
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Costs = tuple[float, ...]


def after_turn(symbol: str, state: int) -> dict[str, tuple[float, int]]:
    """Cost and next state of each edit of a turn, by the edit's initial.

    ``symbol`` is the turn's fault (``b`` blank, ``d`` duplicate) or the initial of its role, in
    upper case if the text is truncated.
    """
    edits = {"D": (DELETE, state)}
    if symbol not in "bd":
        extra = TRUNCATED * symbol.isupper()
        if (state, symbol.lower()) in STEPS:
            edits["K"] = (extra, STEPS[state, symbol.lower()])
        edits["R"] = (RENAME + extra, STEPS[state, WANTED[state]])
    return edits


@cache
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Cheapest way between any two states over ``2 ** k`` turns of ``symbol``, inserts before them included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    rows = []
    for start in STATES:
        costs, state = [inf] * len(STATES), start
        for inserts in range(len(STATES)):  # more inserts only repeat states
            for cost, end in after_turn(symbol, state).values():
                costs[end] = min(costs[end], inserts * INSERT + cost)
            state = STEPS[state, WANTED[state]]
        rows.append(tuple(costs))
    return tuple(rows)


def before(symbol: str, k: int, after: Costs) -> Costs:
    """Costs to the end from before ``2 ** k`` turns, given those from after them."""
    return tuple(min(way + rest for way, rest in zip(row, after)) for row in power(symbol, k))


@lru_cache(1 << 16)
def edits_of(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of ``2 ** k`` turns, first in ASCII order among equals, and the state they lead to.

    ``after`` holds the costs from after the turns to the end, less their minimum.
    """
    if k:
        middle = before(symbol, k - 1, after)
        first, state = edits_of(symbol, k - 1, state, tuple(c - min(middle) for c in middle))
        second, state = edits_of(symbol, k - 1, state, after)
        return first + second, state
    costs, letters = before(symbol, 0, after), ""
    while True:
        edits = after_turn(symbol, state)
        edits["I"] = (INSERT, STEPS[state, WANTED[state]])
        for letter in sorted(edits):
            cost, end = edits[letter]
            if cost + (costs if letter == "I" else after)[end] == costs[state]:
                break
        letters, state = letters + letter, end
        if letter != "I":
            return letters, state


def cheapest_edits(runs: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of the conversation whose turns are the ``runs`` of symbol and length."""
    blocks = [(symbol, k) for symbol, n in runs for k in range(n.bit_length()) if n >> k & 1]
    costs, afters = AT_END, []
    for symbol, k in reversed(blocks):
        afters.append(tuple(c - min(costs) for c in costs))
        costs = before(symbol, k, costs)
    parts, state = [], 0
    for (symbol, k), after in zip(blocks, reversed(afters)):
        letters, state = edits_of(symbol, k, state, after)
        parts.append(letters)
    parts.append("I" * (AT_END[state] // INSERT))
    return int(costs[0]), "".join(parts)


def surveyed(turns: Iterable[tuple]) -> tuple:
    """``COUNTS`` and the audit of one conversation, from its turns in order."""
    found, runs, last_turn, first_turn, last_initial = Counter(), [], None, None, None
    for _, _, turn, role, _, symbol in turns:
        if turn is not None and turn != last_turn:
            first_turn, last_turn = turn if first_turn is None else first_turn, turn
            found["turns"] += 1
        initial = role[:1]
        found["illegal"] += last_initial is not None and last_initial + initial not in LEGAL
        last_initial = initial
        found["truncated" if symbol.isupper() else symbol] += 1
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    cost, audit = cheapest_edits(runs)
    gaps = 0 if first_turn is None else last_turn - first_turn + 1 - found["turns"]
    return gaps, found["b"], found["d"], found["truncated"], found["illegal"], cost, audit


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role and text) after the edits of ``audit``."""
    state, letters = 0, iter(audit)
    for role, text in turns:
        for letter in letters:
            if letter != "I":
                break
            yield ROLES[WANTED[state]], ""
            state = STEPS[state, WANTED[state]]
        if letter == "D":
            continue
        if letter == "R":
            role = ROLES[WANTED[state]]
        yield role, text
        state = STEPS[state, role[0]]
    for _ in letters:
        yield ROLES[WANTED[state]], ""
        state = STEPS[state, WANTED[state]]


def repaired_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Rows of ``repair_conversations`` from the sorted stream; holds one turn and the runs of one conversation."""
    for conv_id, parts in groupby(rows, itemgetter(0)):
        report = None
        for kind, turns in groupby(parts, itemgetter(1)):
            if kind == FAULTS:
                report = surveyed(turns)
                yield conv_id, 0, None, None, *report
            elif kind == TEXTS:
                texts = ((role, text) for _, _, _, role, text, _ in turns)
                for place, (role, text) in enumerate(edited(texts, report[-1]), 1):
                    yield conv_id, place, role, text, *[None] * len(report)
        if report is None:
            yield conv_id, 0, None, None, *[0] * len(COUNTS), ""


def repair_conversations(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repaired turns of ``conversations``, and a report on each conversation.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A null role or text counts as a space. Turns are ordered by ``turn`` (nulls first),
    ties by role and text. Rows with a null ``conv_id`` are one conversation. The first fault of a turn
    counts: blank, duplicate (role and text occurred earlier in the conversation) or truncated (the
    text does not end a sentence). Blank and duplicate turns are deleted.

    Each conversation gives a row with ``place`` 0 that holds the number of ``gaps`` in its turn
    numbers, its faults, its ``illegal`` neighbours, and the ``cost`` and ``audit`` of the repair, and
    then a row per repaired turn: ``place``, ``role`` and ``text``. The rows of a conversation are together
    and in order. Conversations in ``expected`` (column ``conv_id``) that have no turns give zeros and an
    empty audit. A table without rows gives none.

    A conversation is read as a sorted stream, its faults first and its texts second, so its length is
    not limited by memory.
    """
    clean = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    kind = F.explode(F.array(F.lit(FAULTS), F.lit(TEXTS)))
    said = clean.repartition("conv_id")
    if expected is not None:
        known = expected.select("conv_id").distinct()
        said = clean.unionByName(known, allowMissingColumns=True).repartition("conv_id")
        kind = F.explode(F.when(F.col("role").isNull(), F.array(F.lit(CONVERSATION))).otherwise(F.array(F.lit(FAULTS), F.lit(TEXTS))))
    trimmed = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (
        F.when(trimmed == "", "b")
        .when(F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1, "d")
        .when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), initial)
        .otherwise(F.upper(initial))
    )
    marked = said.withColumn("symbol", symbol).withColumn("kind", kind)
    stream = marked.sortWithinPartitions("conv_id", "kind", "turn", "role", "text").select(
        "conv_id", "kind", "turn", "role", F.when(F.col("kind") == TEXTS, F.col("text")).alias("text"), "symbol"
    )
    kept = conversations.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return mapped(stream, repaired_rows, f"conv_id {kept}, place long, role string, text string, {counts}, audit string")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The reports of ``repair_conversations``, each with a SHA-256 of the repaired conversation.

    ``repaired`` must be as that function returns it, for it relies on the order of the rows.
    """

    def digests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, itemgetter(0)):
            report, state = next(turns)[4:], sha256()
            for _, place, role, text, *_ in turns:
                state.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield conv_id, *report, state.hexdigest()

    kept = repaired.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return mapped(repaired, digests, f"conv_id {kept}, {counts}, audit string, repaired_sha256 string")
