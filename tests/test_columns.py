"""Column housekeeping operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickweave.operators.columns import coerce_numeric, conform_columns, surrogate_ids


def test_conform_columns_renames_known_aliases(spark):
    df = spark.createDataFrame([("a", 1)], "userId string, label int")
    out = conform_columns(df, ["user_id", "converted"])
    assert out.columns == ["user_id", "converted"]
    with pytest.raises(ValueError, match="session_id"):
        conform_columns(df, ["session_id"])


def test_coerce_numeric(spark):
    # Made-up feature values, some unparsable.
    df = spark.createDataFrame([("1.5", 2.0), ("12.50s", float("nan")), (None, None)], "a string, b double")
    got = [tuple(r) for r in coerce_numeric(df, ["a", "b"]).collect()]
    assert got == [(1.5, 2.0), (0.0, 0.0), (0.0, 0.0)]


def test_surrogate_ids_are_contiguous_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(6)
    out = surrogate_ids(df, "user_", ["k"], partitions=5)
    rows = out.collect()
    ids = sorted(int(r.id.split("_")[1]) for r in rows)
    assert ids == list(range(1000))
    by_key = {r.k: int(r.id.split("_")[1]) for r in rows}
    assert all(by_key[k] == k for k in range(1000))


def test_session_tuning_sizes_shuffle_partitions(spark):
    from clickweave.session import shuffle_partitions

    assert shuffle_partitions(100 * 1024**4, 8) == 409600
    assert shuffle_partitions(10, 8) == 16
