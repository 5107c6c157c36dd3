"""Stage resume, first-available reads, versioned upserts, CSV files and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickweave.operators import segments as seg
from clickweave.plans import profiling, reporting
from clickweave.plans.events import session_metrics
from clickweave.plans.stages import STAGES, StageFailed, StageRun
from clickweave.sources import exports, versions
from clickweave.sources.tables import read_table, scan_first_available


def copy_tables(spark, source, target, names):
    for n in names:
        read_table(spark, source, n).write.mode("overwrite").parquet(f"{target}/{n}.parquet")


def test_run_stops_at_failing_stage_and_resumes(spark, sf_small, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    copy_tables(spark, sf_small, data, ["clickstream", "user_segments", "segment_names"])
    root = os.path.join(scratch_dir, "stages")
    with pytest.raises(StageFailed, match="write_evaluation_reports"):
        StageRun(spark, data, root=root).run_all()
    run = StageRun(spark, data, root=root)
    assert all(run.complete(s) for s in STAGES[:-1]) and not run.complete(STAGES[-1])
    before = run.path("preprocess_clickstream", "processed_events")
    copy_tables(spark, sf_small, data, ["session_scores"])
    again = StageRun(spark, data, root=root)
    out = {r.stage: r.rows for r in again.run_all().collect()}
    assert again.path("preprocess_clickstream", "processed_events") == before
    assert list(out) == STAGES
    assert out["preprocess_clickstream"] == read_table(spark, sf_small, "clickstream").count()
    assert out["write_evaluation_reports"] == 5


def test_first_available(spark, sf_small, scratch_dir):
    path = f"{sf_small}/user_segments.parquet"
    df = scan_first_available(spark, [f"{scratch_dir}/missing", path])
    assert df.count() == spark.read.parquet(path).count()
    with pytest.raises(FileNotFoundError, match="missing"):
        scan_first_available(spark, [f"{scratch_dir}/missing", f"{scratch_dir}/missing2"])
    bad = os.path.join(scratch_dir, "bad.parquet")
    with open(bad, "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        scan_first_available(spark, [bad, path]).count()


def test_segment_upsert_is_order_independent(spark, sf_small, scratch_dir):
    assignments = read_table(spark, sf_small, "user_segments")
    early = assignments.where(F.col("assigned_at") < F.lit("2026-03-20").cast("timestamp_ntz"))
    late = assignments.exceptAll(early)
    root = os.path.join(scratch_dir, "current")
    versions.commit(seg.merge_segments(None, late), root)
    versions.commit(seg.merge_segments(versions.read_current(spark, root), early), root)
    versions.commit(seg.merge_segments(versions.read_current(spark, root), early), root)
    got = sorted(versions.read_current(spark, root).collect())
    assert got == sorted(seg.current_segments(assignments).collect())


def test_versions_pointer_moves_only_after_write(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    assert versions.current_path(spark, root) is None
    first = versions.commit(spark.range(3), root)
    second = versions.commit(spark.range(5), root)
    assert versions.current_path(spark, root) == second != first
    assert versions.read_current(spark, root).count() == 5


def test_export_files_round_trip(spark, scratch_dir):
    # Made-up export file with a header, a good line, a short line and a blank line.
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    header = "user_id,session_id,timestamp,page_category,page_url,event_type,device_type,referrer,time_spent,ip_address,browser"
    lines = [
        header,
        "u1,s1,2026-03-02 10:00:00,home,/,page_view,mobile,NA,1.5,10.0.0.1,Chrome",
        "u1,s1,2026-03-02 10:01:00,cart",
        "",
        "u2,s2,,product,/product/1,click,Desktop, google,12.50s,10.0.0.2,Safari",
        "u3,s3,null,product,/product/2,click,tablet,email,NaN,10.0.0.3,Edge",
    ]
    with open(os.path.join(folder, "batch_00000001.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    read = exports.read_export_files(spark, folder)
    assert [r.line_no for r in read.orderBy("line_no").collect()] == list(range(1, 7))
    accepted, rejected = exports.ingest_lines(read)
    acc = {r.line_no: r for r in accepted.collect()}
    assert set(acc) == {2, 6}
    assert acc[2].referrer is None and acc[2].time_spent == 1.5 and str(acc[2].timestamp) == "2026-03-02 10:00:00"
    assert acc[6].timestamp is None and acc[6].time_spent is None
    assert {r.line_no: r.reason for r in rejected.collect()} == {3: "field_count", 5: "bad_time_spent"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_and_push_down(spark, sf_mid):
    plan = _plan(profiling.event_type_counts(spark, sf_mid))
    assert "ReadSchema: struct<event_type:string>" in plan
    sessions = _plan(session_metrics(spark, sf_mid))
    assert "IsNotNull(session_id)" in sessions
    for df in (session_metrics(spark, sf_mid), reporting.conversion_funnel(spark, sf_mid)):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_missing_column_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "narrow")
    spark.range(2).withColumnRenamed("id", "event_id").write.parquet(f"{path}/clickstream.parquet")
    with pytest.raises(ValueError, match="lacks columns"):
        read_table(spark, path, "clickstream")
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{path}/nothing.parquet")
