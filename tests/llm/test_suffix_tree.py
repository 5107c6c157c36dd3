"""Suffix tree scores against a plain version with dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickweave.llm import suffix_tree
from clickweave.llm.suffix_tree import DEPTH, LEAST_SHARE, score_documents

COLUMNS = "doc_id long, text string, held_out boolean, score long"


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    parts = ["the", "Of", "and ", "ran", "ti", "lo", "mér", "漢", "ka."]
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rows = [(i, made_up(i % 17, 5 + i * 3), i % 5 == 1, 7) for i in range(60)]
    odd = ["", None, " \t\n", "A", "z" * 3000, "  double  spaces\x0b\x0cand\rBREAKS ", "unseen Ω symbols ~~", "nul\x00inside the"]
    rows += [(100 + i, text, i % 2 == 0, 7) for i, text in enumerate(odd)]
    return [*rows, rows[3], rows[3], (None, "no id", False, 7), (200, made_up(99, 30000), True, 7)]


def tokens(text: str | None) -> list[str]:
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", plain), "\n"]


def symbols(text: str | None) -> bytes:
    words = tokens(text)[:-1]
    return f" {' '.join(words)}\n".encode()


def contexts_at(said: bytes, i: int) -> list[bytes]:
    """Contexts of symbol ``i``, shortest first; they reach back to the end of the text before, or a NUL."""
    past, found = b"\n" + said[:i], [b""]
    for size in range(1, min(DEPTH, len(past)) + 1):
        if past[-size] == 0:
            break
        found.append(past[-size:])
    return found


@pytest.fixture(scope="module")
def plain_chance(texts):
    follow = defaultdict(Counter)
    for _, text, held_out, _ in texts:
        said = symbols(text)
        for i in range(len(said) if not held_out else 0):
            for context in contexts_at(said, i):
                follow[context][said[i]] += 1
    least, chances = sum(follow[b""].values()) * LEAST_SHARE, {}
    for context in sorted(follow, key=len):
        n = follow[context]
        total, kinds = sum(n.values()), len(n)
        if total < least:
            continue
        usual = chances[context[1:]] if context else [1 / 256] * 256
        gain = sum(c * math.log(c / total / usual[s]) for s, c in n.items())
        own = [(n[s] + kinds * usual[s]) / (total + kinds) for s in range(256)]
        chances[context] = own if not context or 2 * gain > kinds * math.log(total) else usual
    return chances


def test_scores_equal_a_plain_version(spark, texts, plain_chance):
    got = score_documents(spark.createDataFrame(texts, COLUMNS).repartition(4)).collect()
    learnt = Counter(t for _, text, held_out, _ in texts if not held_out for t in tokens(text))
    n, kinds = sum(learnt.values()), len(learnt)
    expected = []
    for doc_id, text, held_out, _ in texts:
        said, words = symbols(text), tokens(text)
        base = sum(math.log10((learnt[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        score = 0.0
        for i in range(len(said)):
            longest = [c for c in contexts_at(said, i) if c in plain_chance][-1]
            score += math.log10(plain_chance[longest][said[i]])
        expected.append((str(doc_id), held_out, len(words), sum(w in learnt for w in words), n, base, score))
    got = sorted((str(r["doc_id"]), *r[1:]) for r in got)
    for found, wanted in zip(got, sorted(expected), strict=True):
        assert found[:5] == wanted[:5]
        assert found[5:] == pytest.approx(wanted[5:], rel=1e-5)


def test_chances_of_every_context_sum_to_one(spark, texts):
    grams = suffix_tree.count_grams(spark.createDataFrame(texts, COLUMNS))
    tree = suffix_tree.build_tree(suffix_tree.frequent_contexts(grams).toArrow())
    chance = 10.0 ** tree.log_probability.astype(float)
    seen = chance.shape[1] - 1
    assert np.allclose(chance[:, :-1].sum(1) + (256 - seen) * chance[:, -1], 1, atol=1e-4)


def test_slices_change_nothing(texts):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": pa.array([t[1] for t in texts], pa.string())})
    parts = list(suffix_tree.slices([batch], 500))
    assert len(parts) > 10 and pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()


@pytest.mark.parametrize("rows", [[], [(1, "only held out", True, 7)], [(1, None, False, 7)]])
def test_little_or_nothing_to_learn_from(spark, rows):
    got = score_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows) and all(math.isfinite(r["score"]) and math.isfinite(r["base_score"]) for r in got)
