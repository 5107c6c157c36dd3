"""Near-duplicate documents by SimHash fingerprints and ring-filtered Hamming search.

A fingerprint has 64 bits. Two of them within ``d`` bits of each other are found by cutting the
bits into ``d + 1`` segments laid out as a ring: somewhere on the ring starts a chain of
segments of which every prefix of length ``l`` differs in at most ``l * d / (d + 1)`` bits.
The first two segments of that chain are the join key (the first equal, the second within
one bit), longer prefixes prune the joined pairs, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import stored, table, without
from clickweave.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Shingles whose bits are counted at once, to bound memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of ``text``: bit set if set in over half the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer than ``words``
    words is one shingle; no words give 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    ends = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, n, BLOCK):
        spans = zip(starts[k : min(n, k + BLOCK)].tolist(), ends[k : k + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row, whole texts; null texts are empty."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.fromiter((fingerprint(t, words) for t in frame["text"]), np.int64, len(frame))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": prints})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(batches, f"doc_id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of different values of ``prints`` (one distinct signed long column) that
    differ in at most ``distance`` bits, each at least once."""
    parts = distance + 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(parts)]
    prefix = [[sum(masks[(i + j) % parts] for j in range(length)) for i in range(parts)] for length in range(parts + 1)]
    key = min(2, parts)
    exact = [(i, prefix[key][i], 0) for i in range(parts)]
    near = exact + [
        (i, prefix[key][i], 1 << bit)
        for i in range(parts * (parts > 1))
        for bit in range(cuts[(i + 1) % parts], cuts[(i + 1) % parts + 1])
    ]

    def keyed(name: str, rows: list[tuple[int, int, int]]) -> DataFrame:
        turns = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(_signed(m)).alias("mask"), F.lit(_signed(x)).alias("flip")) for i, m, x in rows])
        wide = prints.toDF(name).select(name, F.explode(turns).alias("t"))
        return wide.select(name, "t.at", F.col(name).bitwiseAND(F.col("t.mask")).bitwiseXOR(F.col("t.flip")).alias("key"))

    differ = F.col("a").bitwiseXOR(F.col("b"))
    close = F.col("a") < F.col("b")
    for length in range(key + 1, parts):
        chain = F.element_at(F.array(*[F.lit(_signed(m)) for m in prefix[length]]), F.col("at") + 1)
        close &= F.bit_count(differ.bitwiseAND(chain)) <= length * distance // parts
    close &= F.bit_count(differ) <= distance
    return keyed("a", exact).join(keyed("b", near).hint("merge"), ["at", "key"]).filter(close).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` it is linked to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Fingerprints at most
    ``distance`` bits apart are linked, directly or through others. Equal fingerprints count once
    in the search, so copies add no pairs. All joins merge sorted rows: a table of fingerprints compresses so
    well that Spark would take it for small and gather it in its driver. Repeated rows are returned as often as they
    occur; documents without words share fingerprint 0; a group that holds only null ids has a
    null ``component_id``.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(first.select("fingerprint"), distance))
    groups = first.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Most fingerprints stand alone; only those of linked groups need their group's minimum.
    classes = stored(groups.join(least.hint("merge"), "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without those that are linked to a document with a smaller ``doc_id``."""
    found = near_duplicates(documents)
    gone = found.filter("doc_id <> component_id").select("doc_id").distinct()
    # Looked up by share, so that neither the ids are gathered in Spark's driver nor the texts sorted.
    return without(documents, gone.hint("shuffle_hash"), "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the ``documents`` table, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
