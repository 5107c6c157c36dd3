"""Streaming jobs over a landing folder that receives files in waves, with restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickweave.operators import reports
from clickweave.operators import sessions as sess
from clickweave.plans.preprocess import preprocess_events
from clickweave.sources import versions
from clickweave.sources.tables import read_table
from clickweave.streaming import jobs


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return read_table(spark, sf_small, "clickstream").cache()


def land(df, landing, parts):
    """Write ``df`` into ``landing`` as ``parts`` files in event_id order."""
    ordered = df.repartitionByRange(parts, "event_id").sortWithinPartitions("event_id")
    ordered.write.mode("append").parquet(landing)


def waves(raw):
    cut = raw.approxQuantile("event_id", [0.5], 0.0)[0]
    return raw.where(F.col("event_id") <= cut), raw.where(F.col("event_id") > cut)


def test_ingest_lands_every_row_once_across_restarts(spark, raw, scratch_dir):
    landing, sink, cp = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "cp"))
    first, second = waves(raw)
    land(first, landing, 3)
    jobs.ingest_events(spark, landing, sink, cp, max_files_per_trigger=1)
    land(second, landing, 3)
    jobs.ingest_events(spark, landing, sink, cp, max_files_per_trigger=1)
    jobs.ingest_events(spark, landing, sink, cp, max_files_per_trigger=1)
    out = jobs.read_ingested(spark, sink)
    expected = jobs.with_event_date(raw).select(*out.columns)
    assert out.count() == raw.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_session_metrics_stream_equals_batch(spark, raw, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "sessions")
    first, second = waves(raw)
    land(first, landing, 2)
    jobs.session_metrics_stream(spark, landing, root, max_files_per_trigger=1)
    assert jobs.compact_session_partials(spark, root) is not None
    land(second, landing, 2)
    jobs.session_metrics_stream(spark, landing, root, max_files_per_trigger=1)
    jobs.session_metrics_stream(spark, landing, root, max_files_per_trigger=1)
    got = {r.session_id: r for r in jobs.current_session_metrics(spark, root).collect()}
    want = {r.session_id: r for r in sess.session_metrics(raw).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.session_event_count == w.session_event_count and g.purchase_count == w.purchase_count
        assert g.session_start == w.session_start and g.session_end == w.session_end
        assert (g.avg_time_spent is None) == (w.avg_time_spent is None)
        if w.avg_time_spent is not None:
            assert g.avg_time_spent == pytest.approx(w.avg_time_spent, rel=1e-12)


def test_funnel_stream_equals_batch(spark, raw, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "funnel")
    first, second = waves(raw)
    land(first, landing, 2)
    jobs.funnel_stream(spark, landing, root, max_files_per_trigger=1)
    land(second, landing, 2)
    jobs.funnel_stream(spark, landing, root, max_files_per_trigger=1)
    got = sorted((r.stage_order, r["count"]) for r in jobs.current_funnel(spark, root).collect())
    want = sorted((r.stage_order, r["count"]) for r in reports.conversion_funnel(preprocess_events(raw)).collect())
    assert got == want


def test_hourly_counts_respect_lateness(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "hourly")
    from clickweave.schemas import CLICKSTREAM

    def rows(items):
        # Made-up events: (event_id, event time, type).
        return spark.createDataFrame(
            [(i, None, "u", "s", t, "home", "/", et, "mobile", "direct", 1.0, "10.0.0.1", "Chrome") for i, t, et in items],
            CLICKSTREAM,
        )

    rows([(1, "2026-03-02 10:10:00", "page_view"), (2, "2026-03-02 13:30:00", "purchase")]).coalesce(1).write.mode(
        "append"
    ).parquet(landing)
    jobs.hourly_conversions_stream(spark, landing, root, max_files_per_trigger=1)
    # Arrives after 13:30 was seen: 10:20 is more than two hours late, 12:00 is not.
    rows([(3, "2026-03-02 10:20:00", "page_view"), (4, "2026-03-02 12:00:00", "purchase")]).coalesce(1).write.mode(
        "append"
    ).parquet(landing)
    jobs.hourly_conversions_stream(spark, landing, root, max_files_per_trigger=1)
    got = {str(r.window_start): (r.events, r.purchases) for r in jobs.current_hourly_conversions(spark, root).collect()}
    assert got["2026-03-02 13:00:00"] == (1, 1)
    assert got["2026-03-02 12:00:00"] == (1, 1)
    # The 10:00 hour holds its sure row; the late row may or may not be counted, never twice.
    assert got["2026-03-02 10:00:00"][0] in (1, 2)


def test_csv_export_stream_applies_each_file_once(spark, scratch_dir):
    from clickweave.sources import exports

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "exports")
    os.makedirs(landing)
    header = "user_id,session_id,timestamp,page_category,page_url,event_type,device_type,referrer,time_spent,ip_address,browser"

    def write_file(name, lines):
        # Made-up export files: header, good lines, a short line, a bad dwell value, a blank line.
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")

    write_file("batch_00000001.csv", [
        "u1,s1,2026-03-02 10:00:00,home,/,page_view,mobile,google,1.5,10.0.0.1,Chrome",
        "u1,s1,2026-03-02 10:01:00,cart",
        "",
    ])
    jobs.csv_exports_stream(spark, landing, root, max_files_per_trigger=1)
    write_file("batch_00000002.csv", [
        "u2,s2,2026-03-03 11:00:00,product,/product/4,click,Desktop,NA,12.50s,10.0.0.2,Safari",
        "u2,s2,NA,product,/product/4,purchase,desktop,email,3,10.0.0.2,Safari",
    ])
    jobs.csv_exports_stream(spark, landing, root, max_files_per_trigger=1)
    jobs.csv_exports_stream(spark, landing, root, max_files_per_trigger=1)
    accepted, rejected = jobs.ingested_exports(spark, root)
    want_acc, want_rej = exports.ingest_lines(exports.read_export_files(spark, landing))
    assert sorted(accepted.collect()) == sorted(want_acc.collect())
    assert sorted(rejected.collect()) == sorted(want_rej.collect())
    assert accepted.count() == 2 and rejected.count() == 2


def test_redelivered_events_are_dropped_across_restarts(spark, raw, scratch_dir):
    landing, sink, cp = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "cp"))
    first, second = waves(raw)
    land(first, landing, 2)
    jobs.deduplicated_events_stream(spark, landing, sink, cp, max_files_per_trigger=1)
    land(second.unionByName(first.limit(100)), landing, 2)
    jobs.deduplicated_events_stream(spark, landing, sink, cp, max_files_per_trigger=1)
    found = spark.read.parquet(sink)
    assert found.count() == raw.select("event_id").distinct().count()
    assert found.exceptAll(raw.dropDuplicates(["event_id"])).count() == 0


def test_a_late_purchase_withdraws_an_abandoned_cart(spark, scratch_dir):
    from clickweave.schemas import CLICKSTREAM

    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "carts")

    def arrive(events):
        # Made-up events: id, user, session, minute after ten, type.
        rows = [(i, None, u, s, f"2026-03-02 {10 + m // 60}:{m % 60:02d}:00", "cart", "/cart", t, None, None, None, None, None) for i, u, s, m, t in events]
        spark.createDataFrame(rows, CLICKSTREAM).coalesce(1).write.mode("append").parquet(landing)
        jobs.abandoned_carts_stream(spark, landing, root, max_files_per_trigger=1)
        return {r.session_id: (r.user_id, r.cart_time.strftime("%H:%M")) for r in jobs.current_abandoned_carts(spark, root).collect()}

    filled = [(1, "u", "a", 0, "Add_To_Cart"), (2, None, "b", 5, "add_to_cart"), (3, "v", "c", 20, "add_to_cart")]
    assert arrive(filled) == {}
    assert arrive([(4, "w", "d", 35, "click")]) == {"a": ("u", "10:00"), "b": (None, "10:05")}
    assert arrive([(5, "u", "a", 30, "purchase"), (6, "v", "c", 51, "purchase")]) == {"b": (None, "10:05"), "c": ("v", "10:20")}


def test_streams_start_anew_when_their_table_is_replaced(spark, raw, scratch_dir):
    from clickweave.plans import streams

    table, half = os.path.join(scratch_dir, "clickstream.parquet"), waves(raw)[0].count()
    queries = [streams.stream_ingest_clickstream, streams.stream_deduplicated_events, streams.stream_conversion_funnel]
    waves(raw)[0].write.parquet(table)
    before = [query(spark, scratch_dir).count() for query in queries]
    raw.write.mode("overwrite").parquet(table)
    after = [query(spark, scratch_dir).count() for query in queries]
    assert before == [half, waves(raw)[0].select("event_id").distinct().count(), 4]
    assert after == [raw.count(), raw.select("event_id").distinct().count(), 4]


def test_ingest_by_date_writes_dates_side_by_side(spark, raw, scratch_dir, monkeypatch):
    landing, sink, cp = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "cp"))
    run, open_files = jobs.run_available, []

    def watched(writer, trigger=None):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return run(writer, trigger)

    monkeypatch.setattr(jobs, "run_available", watched)
    # Made-up times: neighbouring rows lie on different dates.
    day = (F.col("event_id") % 9 + 1).cast("string")
    mixed = raw.limit(400).withColumn("timestamp", F.concat(F.lit("2026-03-0"), day, F.lit(" 10:00:00")))
    mixed.coalesce(1).write.parquet(landing)
    jobs.ingest_events(spark, landing, sink, cp)
    # Without room for open files, a task sorts all its rows by date first.
    assert open_files[0] >= 9 and int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    assert jobs.read_ingested(spark, sink).count() == 400


def test_partitioned_tables_are_written_side_by_side(spark, raw, scratch_dir, monkeypatch):
    write, open_files = DataFrameWriter.parquet, []

    def watched(writer, path, *args, **options):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    written = versions.commit(raw, os.path.join(scratch_dir, "table"), partition_by=["event_type"])
    assert open_files[0] > 1 and spark.read.parquet(written).count() == raw.count()
