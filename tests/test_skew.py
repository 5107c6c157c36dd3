"""Hot keys: results stay exact and no join partition takes a hot key's rows alone.

The clickstream here is made up for the test: a third of the rows share one session, a
third have no session, and one user owns half of all rows.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickweave.operators import segments as seg
from clickweave.plans.preprocess import preprocess_events
from clickweave.schemas import CLICKSTREAM

N = 24_000


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(N):
        sid = "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"s{i % 400}")
        user = "heavy" if i % 2 == 0 else f"u{i % 97}"
        et = "purchase" if i % 11 == 0 else "page_view"
        rows.append((i, datetime(2026, 3, 2), user, sid, f"2026-03-02 10:{i % 60:02d}:00", "home", "/", et, "mobile", "direct", float(i % 7), "10.0.0.1", "Chrome"))
    return spark.createDataFrame(rows, CLICKSTREAM).repartition(8).cache()


def partition_sizes(df):
    return [r["count"] for r in df.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()]


def test_session_metrics_join_is_exact_and_balanced(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = preprocess_events(skewed)
        pdf = skewed.toPandas()
        expected = pdf.dropna(subset=["session_id"]).groupby("session_id").agg(
            n=("event_id", "size"), purchases=("event_type", lambda s: int((s == "purchase").sum()))
        )
        got = {r.session_id: (r.session_event_count, r.purchase_count) for r in out.dropDuplicates(["session_id"]).collect()}
        for sid, row in expected.iterrows():
            assert got[sid] == (row.n, row.purchases)
        assert got["unknown"] == (0, 0)
        assert out.count() == N
        assert max(partition_sizes(out)) < N / 3 * 0.6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_events_are_not_sorted_to_join_their_sessions(skewed):
    plan = preprocess_events(skewed)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_event_segments_with_a_heavy_user(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        current = spark.createDataFrame(
            [("heavy", 1, datetime(2026, 3, 1), "manual_override")] + [(f"u{i}", i % 4, datetime(2026, 3, 1), "manual_override") for i in range(0, 97, 2)],
            "user_id string, cluster int, assigned_at timestamp_ntz, source string",
        )
        tagged = seg.event_segments(skewed, current)
        pdf = skewed.toPandas()
        assigned = {"heavy"} | {f"u{i}" for i in range(0, 97, 2)}
        assert tagged.count() == int(pdf.user_id.isin(assigned).sum())
        assert tagged.where("user_id = 'heavy'").select("cluster").distinct().collect()[0].cluster == 1
        assert max(partition_sizes(tagged)) < N / 2 * 0.6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_first_events_are_found_without_sorting_all_events(spark):
    from clickweave.operators.sessions import session_first_event

    rows = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, "x"), ("b", None, "w"), (None, 0, "x")]
    first = session_first_event(spark.createDataFrame(rows, "session_id string, event_id long, page string"))
    assert sorted(map(tuple, first.collect())) == [("a", 1, "y"), ("b", None, "w")]
    before_join = first._jdf.queryExecution().sparkPlan().toString().partition("LeftSemi")[2]
    assert "HashAggregate" in before_join and "Sort" not in before_join
