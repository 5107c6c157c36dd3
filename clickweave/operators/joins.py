"""Joins that stay balanced when one key holds a large share of the rows.

The right side of these joins has at most one row per key (session metrics, a user's
current segment), while the left side may hold a third of all its rows under one key. Keys
with more left rows than one task should get are "hot" and are split into as many parts as
their row count needs. That limit is a share of all left rows, so the list of hot keys is
broadcast with a proven size bound. Left rows of a hot key are spread over its parts and the
hot key's right row is repeated once per part; every other key joins as usual. Left rows with
a null key never match and get distinct keys, so they spread over all partitions too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of one key in a part, as a share of all rows, and the number below which no key is split.
PART_SHARE = 1 / 65536
LEAST_PART_ROWS = 100


def hot_keys_by_count(counts: DataFrame, key: str, count_col: str, share: float = PART_SHARE) -> DataFrame:
    """Hot keys and the number of ``parts`` to split each into.

    There are at most ``1 / share`` keys, with at most ``2 / share`` parts together.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    most = F.greatest(total * F.lit(share), F.lit(float(LEAST_PART_ROWS)))
    parts = F.ceil(F.col(count_col) / most).cast("int")
    return counts.where(F.col(count_col) > most).select(F.col(key), parts.alias("parts"))


def hot_keys_of(df: DataFrame, key: str, share: float = PART_SHARE) -> DataFrame:
    """Hot keys of ``df`` counted directly (a partial aggregate per key)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return hot_keys_by_count(counts, key, "__n", share)


def _sub_key(value: Column, part: Column) -> Column:
    return F.concat(value.cast("string"), F.lit("\u0001"), part.cast("string"))


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str, hot: DataFrame, hint: str | None = None) -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in (inner, left), with ``hot`` keys split.

    ``right`` must hold at most one row per key; ``hot`` has the columns ``key`` and ``parts``,
    as from ``hot_keys_by_count``. ``hint`` names the join method, which Spark chooses otherwise.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    jk = "__join_key"
    row_id = F.monotonically_increasing_id()
    parts = F.col("__parts")
    split = F.broadcast(hot.select(F.col(key), F.col("parts").alias("__parts")))
    null_key = F.concat(F.lit("\u0000"), row_id.cast("string"))
    left_key = (
        F.when(F.col(key).isNull(), null_key)
        .when(parts.isNotNull(), _sub_key(F.col(key), F.pmod(row_id, parts)))
        .otherwise(F.col(key).cast("string"))
    )
    left_side = left.join(split, key, "left").withColumn(jk, left_key).drop("__parts")
    right_cols = [c for c in right.columns if c != key]
    marked = right.join(split, key, "left")
    cold = marked.where(parts.isNull()).select(F.col(key).cast("string").alias(jk), *right_cols)
    replicated = marked.where(parts.isNotNull()).select(
        F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: _sub_key(F.col(key), i))).alias(jk),
        *right_cols,
    )
    right_side = cold.unionByName(replicated)
    return left_side.join(right_side.hint(hint) if hint else right_side, jk, how).drop(jk)
