"""Export files: line numbers across blocks, joint commits and the way into preprocessing."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickweave.operators.conversion import score
from clickweave.operators.features import feature_vectors
from clickweave.plans import modelling
from clickweave.plans.stages import ExportRun, StageRun
from clickweave.schemas import EXPORT_FIELDS
from clickweave.sources import exports, versions
from clickweave.streaming import jobs

HEADER = ",".join(EXPORT_FIELDS)
# Made-up events of an export file.
GOOD = "u1,s1,2026-03-02 10:00:00,home,/,page_view,mobile,google,1.5,10.0.0.1,Chrome"
SHORT = "u1,s1,2026-03-02 10:01:00,cart"


def write_file(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write(end.join(lines) + end)


def test_large_files_are_numbered_across_blocks(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "large")
    files = {"a.csv": [f"a{i}" * (i % 7) for i in range(5000)], "b.csv": [f"b{i}" for i in range(3000)], "c.csv": ["one"]}
    for name, lines in files.items():
        write_file(landing, name, lines, "\r\n" if name == "b.csv" else "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert spark.read.text(landing).select("_metadata.file_block_start").distinct().count() > 5
        found = exports.read_export_files(spark, landing).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)}
    assert len(found) == len(expected)
    assert {(os.path.basename(r.file_name), r.line_no, r.line) for r in found} == expected


def test_a_stop_before_the_commit_shows_neither_table(spark, scratch_dir, monkeypatch):
    landing, root = os.path.join(scratch_dir, "stopped"), os.path.join(scratch_dir, "stopped-out")
    write_file(landing, "a.csv", [HEADER, GOOD, SHORT])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "commit_batch", stop)
        with pytest.raises(StreamingQueryException):
            jobs.csv_exports_stream(spark, landing, root)
    assert [t.count() for t in jobs.ingested_exports(spark, root)] == [0, 0]
    jobs.csv_exports_stream(spark, landing, root)
    assert [t.count() for t in jobs.ingested_exports(spark, root)] == [1, 1]


def test_exported_sessions_are_scored_alone_as_together(spark, sf_small):
    scored = {r.session_id: r for r in modelling.score_exported_sessions(spark, sf_small).collect()}
    rows = ExportRun(spark, sf_small).conversion_rows()
    assert {r.session_id: (r.user_id, r.converted) for r in rows.collect()} == {s: (r.user_id, r.converted) for s, r in scored.items()}
    trained = StageRun(spark, sf_small)
    _, spec = trained.conversion_features()
    one = rows.limit(1).withColumn("referrer", F.lit("never seen"))
    vector = feature_vectors(one, spec, ["session_id"]).first()["features"]
    assert len(vector) == trained.model().numFeatures
    assert sum(x for name, x in zip(spec.names(), vector) if name.startswith("referrer=")) == 0
    some = rows.orderBy("session_id").limit(3)
    again = score(trained.model(), feature_vectors(some, spec, ["session_id"]), ["session_id"]).collect()
    assert all(r.probability == scored[r.session_id].probability and r.prediction == (r.probability > 0.5) for r in again)
