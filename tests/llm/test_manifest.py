"""Merkle manifest against hashing the whole tree again, on made-up documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf_score double"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str], size: int = 2) -> tuple[str, list[str]]:
    """Root of ``nodes`` and, for each of them, the digests of all siblings on the way up."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at - at % size
            proofs[i] += "".join(n for j, n in enumerate(nodes[first : first + size], first) if j != at)
            places[i] = at // size
        nodes = [digest(nodes[i : i + size]) for i in range(0, len(nodes), size)]
    return nodes[0], proofs


def documents(n: int) -> list[tuple]:
    """Made-up rows: one large language, small ones, nulls, repeated rows."""
    langs = ["en"] * 30 + ["de", "de", "fr", None, "", "é"]
    rows = [(i * 7 % 1009, f"s{i % 3}" if i % 5 else None, langs[i % len(langs)], i if i % 4 else None, f"text {i} ü" * (i % 3), 0.1) for i in range(n)]
    return [*rows, rows[0], rows[0], (None, None, None, None, None, None), (5000, "s", "it", 1, "alone", 0.1)]


@pytest.mark.parametrize("levels, n", [(2, 300), (12, 70), (3, 0)])
def test_proofs_equal_a_whole_tree(spark, levels, n):
    rows = documents(n) if n else []
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    own = manifest.row_digest(*map(F.col, FIELDS))
    other = F.when(F.col("doc_id") % 3 == 0, F.lit("0" * 64)).otherwise(own)
    got = manifest.merkle_manifest(table.select("doc_id", "lang", own.alias("leaf"), other.alias("received")), levels).collect()

    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append((row[0], leaf(row[:5])))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[lang] = tree([d for _, d in by_lang[lang]])
    root, above = tree([trees[lang][0] for lang in langs]) if rows else ("", [])
    expected = []
    for lang, rest in zip(langs, above):
        for (doc_id, own_leaf), proof in zip(by_lang[lang], trees[lang][1]):
            expected.append((str(doc_id), own_leaf, trees[lang][0], root, proof + rest, doc_id is None or doc_id % 3 != 0))
    found = [(str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in got]
    assert sorted(found) == sorted(expected)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_a_changed_leaf_folds_to_the_root_of_the_changed_tree():
    nodes = [digest([str(i)]) for i in range(11)]
    root, levels = manifest.levels_of(nodes, 11)
    changed = nodes[:6] + ["f" * 64] + nodes[7:]
    slots = [(slots[6 // manifest.FAN_OUT**k][0], slots[6 // manifest.FAN_OUT**k][2]) for k, slots in enumerate(levels)]
    assert root == tree(nodes)[0]
    assert manifest.folded("f" * 64, slots) == tree(changed)[0]
