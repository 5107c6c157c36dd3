"""Conversation repair against a plain search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from clickweave.llm.conversation_repair import cheapest_edits, repair_conversations, repair_digests

SOUND = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, score double"


def plain_edits(symbols: str) -> tuple[int, str]:
    """Cheapest audit by trying every edit at every turn, the state being what was said last."""

    def follows(last: str, role: str) -> bool:
        return last + role in {"^s", "^u", "su", "ua", "au"}

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[float, str]:
        options = []
        if i == len(symbols) and last in "^a":
            options.append((0, ""))
        if inserts < 3:
            options += [(2 + c, "I" + a) for r in "ua" if follows(last, r) for c, a in [best(i, r, inserts + 1)]]
        if i < len(symbols):
            c, a = best(i + 1, last, 0)
            options.append((3 + c, "D" + a))
            own, extra = symbols[i].lower(), symbols[i].isupper()
            if own not in "bd":
                for role in "sua":
                    if follows(last, role) and (role == own or role != "s"):
                        c, a = best(i + 1, role, 0)
                        options.append((c + extra + 2 * (role != own), ("K" if role == own else "R") + a))
        return min(options, default=(float("inf"), ""))

    return best(0, "^", 0)


def test_edits_equal_a_plain_search():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 5, 8, 13] * 60:
        symbols = "".join(rng.choice("suaoSUAObd") * rng.choice([1, 1, 2, 5]) for _ in range(size))[:18]
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", symbols)]
        assert cheapest_edits(runs) == plain_edits(symbols), symbols


def test_a_run_of_a_million_turns():
    cost, audit = cheapest_edits([("u", 1_000_001), ("A", 1)])
    assert len(audit.replace("I", "")) == 1_000_002 and cost == 2 * 500_000 + 1


def conversations() -> list[tuple]:
    rng = random.Random(5)
    # Made-up turns, many with faults.
    texts = ["Fine.", "Cut off", "", None, " \t\n", "Why?  \n", "Fine.", "x" * 5000 + "!", "äöü 漢字。", "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), 0.5) for c in range(40) for _ in range(c % 12)]
    return [*rows, *rows[50:60], (None, 1, "user", "No id.", 0.5), (None, 2, "user", "No id.", 0.5)]


def plain_report(turns: list[tuple]) -> tuple:
    """Report and repaired turns of one conversation."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    symbols, seen = "", set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "b" if not said else "d" if (role, text) in seen else initial if said[-1] in ".!?" else initial.upper()
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = plain_edits(symbols)
    repaired, at = [], 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else turns[at][1:]
        at += letter != "I"
        if letter in "IR":
            role = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        if letter != "D":
            repaired.append((role, text))
    assert SOUND.fullmatch("".join(role[0] for role, _ in repaired))
    faults = symbols.count("b"), symbols.count("d"), sum(s.isupper() for s in symbols)
    return (gaps, *faults, illegal, cost, audit), repaired


@pytest.fixture(scope="module")
def repaired(spark):
    told = spark.createDataFrame(conversations(), COLUMNS).repartition(5)
    return repair_conversations(told, expected=spark.createDataFrame([(c,) for c in range(40)], "conv_id long"))


def test_repair_equals_a_plain_version(repaired):
    turns = defaultdict(list, {c: [] for c in range(40)})
    for conv_id, turn, role, text, _ in conversations():
        turns[conv_id].append((turn, role, text))
    expected = {}
    for conv_id, said in turns.items():
        report, kept = plain_report(said)
        sha = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        expected[conv_id] = (*report, sha)
    assert {r[0]: tuple(r[1:]) for r in repair_digests(repaired).collect()} == expected


def test_repaired_turns_are_numbered_and_sound(repaired):
    roles = defaultdict(dict)
    for row in repaired.where("place > 0").collect():
        roles[row["conv_id"]][row["place"]] = row["role"][0]
    for found in roles.values():
        assert SOUND.fullmatch("".join(found[i + 1] for i in range(len(found))))


def test_an_empty_table_gives_no_rows(spark):
    assert repair_digests(repair_conversations(spark.createDataFrame([], COLUMNS))).count() == 0
