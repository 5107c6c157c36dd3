"""The weekly refresh against results computed from all events at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickweave.plans import events, reporting, users, weekly
from clickweave.plans.common import clickstream
from clickweave.plans.preprocess import preprocess_events
from clickweave.sources import versions
from conftest import assert_same_rows


def test_tables_equal_those_of_all_events_after_the_last_week(spark, sf_small):
    report = weekly.incremental_report_refresh(spark, sf_small)
    assert_same_rows(report, sf_small, weekly.INCREMENTAL_REPORT_REFRESH_SQL)
    assert sum(r.updated_sessions for r in report.collect()) > 0
    root = weekly.refresh_root(spark, sf_small)
    assert_same_rows(weekly.processed_events(spark, root), sf_small, events.PREPROCESS_CLICKSTREAM_SQL)
    for name, sql in (
        ("profiles", users.USER_PROFILES_SQL),
        ("funnel", reporting.CONVERSION_FUNNEL_SQL),
        ("heatmap", reporting.CONVERSION_HEATMAP_SQL),
    ):
        assert_same_rows(versions.read_current_table(spark, root, name), sf_small, sql)
    before = versions.current_path(spark, root)
    raw = clickstream(spark, sf_small)
    assert not any(weekly.apply_week(spark, root, raw, week) for week in weekly.received_weeks(raw))
    assert versions.current_path(spark, root) == before


def test_late_events_change_stored_sessions_of_earlier_weeks(spark, sf_small, scratch_dir):
    raw = clickstream(spark, sf_small)
    first, second = weekly.received_weeks(raw)[:2]
    for weeks in ([first], [first, second]):
        weekly.apply_week(spark, scratch_dir, raw, weeks[-1])
        so_far = weekly.received_in(raw, weeks[0])
        for week in weeks[1:]:
            so_far = so_far.unionByName(weekly.received_in(raw, week))
        columns = ["event_id", "session_event_count", "session_end", "purchase_count", "is_bounce"]
        rows = lambda df: sorted(map(str, df.select(*columns).collect()))
        assert rows(weekly.processed_events(spark, scratch_dir)) == rows(preprocess_events(so_far))


def test_events_without_a_receipt_time_are_a_load_of_their_own(spark, sf_small, scratch_dir):
    raw = clickstream(spark, sf_small).limit(50)
    raw = raw.unionByName(raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    weeks = weekly.received_weeks(raw)
    assert weeks[0] is None and len(weeks) == 2 and weekly.received_weeks(raw.limit(0)) == []
    assert all([weekly.apply_week(spark, scratch_dir, raw, week) for week in weeks])
    assert weekly.processed_events(spark, scratch_dir).count() == 100


def test_a_load_writes_only_events_of_sessions_that_it_changes(spark, sf_small, scratch_dir):
    raw = clickstream(spark, sf_small)
    first, second = weekly.received_weeks(raw)[:2]
    paths = lambda: {r.load_week: r.path for r in versions.read_current_table(spark, scratch_dir, "loads").collect()}
    weekly.apply_week(spark, scratch_dir, raw, first)
    before = paths()
    weekly.apply_week(spark, scratch_dir, raw, second)
    after = paths()
    assert after[first] == before[first]
    own = weekly.received_in(raw, second)
    late = weekly.received_in(raw, first).join(own.select("session_id").distinct(), "session_id", "left_semi")
    assert spark.read.parquet(after[second]).count() == own.count() + late.count() > own.count()
