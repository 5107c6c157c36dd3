"""Structured Streaming versions of ingest, session metrics, funnel and hourly counts.

Every job reads a file stream (a folder that files land in, or one file), keeps its progress
in a checkpoint folder and writes results so that a restart from the checkpoint neither
loses nor repeats rows:

- raw event ingest uses the file sink, whose commit log makes each micro-batch visible once;
- session metrics and export ingest use ``foreachBatch``: each attempt at a micro-batch
  writes its own ``batch=<id>/attempt=<name>`` folder and then appends a commit entry, and
  readers take the newest committed attempt of each batch, so a micro-batch replayed after
  a failure replaces its earlier attempt instead of adding to it, and nothing is deleted;
- the funnel and the hourly counts keep running totals in Spark's state store and write
  the updated totals per micro-batch the same way.

Session metrics need no state store: each micro-batch appends mergeable partial aggregates
(counts, dwell sum and count, first and last time), and the current table merges them. Late
rows of any age are therefore included, which a watermark would not allow.

``run_available`` processes everything available and stops (``availableNow``); pass a
processing-time trigger instead to keep a job running.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweave.functions.events import instant_wall_time, lowercase, parse_event_time, wall_time_instant
from clickweave.operators import sessions as sess
from clickweave.operators.reports import conversion_funnel
from clickweave.operators.visits import abandoned_carts
from clickweave.schemas import CLICKSTREAM, SESSION_METRIC_COLUMNS
from clickweave.sources import exports, versions


def stream_path(path: str) -> str:
    """A file stream source lists a folder or a glob. A single file is turned into a glob that
    matches exactly that file."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    name_start = path.rfind("/") + 1
    if path.endswith(".parquet") or path.endswith(".csv") or "." in path[name_start:]:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw click events as a stream, with the declared schema (no inference)."""
    reader = spark.readStream.schema(CLICKSTREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source))


def run_available(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start the query; with the default trigger, process everything available and wait."""
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _attempt_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _batch_writer(root: str, build):
    """``foreachBatch`` function writing ``build(batch)`` as a committed attempt of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = _attempt_name()
        build(batch).write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={attempt}")
        versions.commit_batch(batch.sparkSession, root, batch_id, attempt)

    return write


def _read_batches(spark: SparkSession, root: str, schema: str, log: str | None = None) -> DataFrame:
    """Rows of the newest committed attempt of every micro-batch, with its ``batch`` id.

    Tables that are committed together share the commit entries below ``log``.
    """
    try:
        data = spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(root)
        newest = versions.committed_batches(spark, log or root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return data.join(newest, ["batch", "attempt"]).drop("attempt")


# ----------------------------------------------------------------- raw ingest


def with_event_date(events: DataFrame) -> DataFrame:
    """The raw columns unchanged plus the parsed event time and its date."""
    return events.withColumn("event_time", parse_event_time("timestamp")).withColumn(
        "event_date", F.to_date("event_time")
    )


def ingest_events(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Append every raw row exactly once to the Parquet table at ``sink``, partitioned by
    event date."""
    stream = with_event_date(event_stream(spark, source, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    with versions.open_partitions(spark):
        return run_available(writer.option("path", sink), trigger)


def deduplicated_events_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Append every event once to the Parquet table at ``sink``, however late its copies arrive.

    The ids seen so far are kept in the query's state, without a time limit. For long streams, keep that state on
    disk: set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """
    stream = event_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run_available(writer.option("path", sink), trigger)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The landed table; the file sink's log lists only committed files."""
    cols = [f.name for f in CLICKSTREAM.fields] + ["event_time", "event_date"]
    return spark.read.parquet(sink).select(*cols)


# ------------------------------------------------------------ session metrics


def session_metrics_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Append each micro-batch's per-session partial aggregates to ``root/partials``."""
    stream = event_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(f"{root}/partials", sess.session_partials)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return run_available(writer, trigger)


_PARTIAL_SCHEMA = (
    "session_id string, session_event_count bigint, pageview_count bigint, click_count bigint, "
    "add_to_cart_count bigint, purchase_count bigint, dwell_sum double, dwell_count bigint, "
    "session_start timestamp_ntz, session_end timestamp_ntz"
)


def _session_partials_since(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    """The compacted partials (if any) and the committed micro-batch partials after them, up to
    batch ``until`` if it is given."""
    compacted = versions.read_current(spark, f"{root}/compacted")
    partials = _read_batches(spark, f"{root}/partials", _PARTIAL_SCHEMA)
    if until is not None:
        partials = partials.where(F.col("batch") <= until)
    if compacted is None:
        return partials.drop("batch")
    through = compacted.agg(F.max("through")).first()[0]
    return compacted.drop("through").unionByName(partials.where(F.col("batch") > through).drop("batch"))


def current_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The session metrics table: compacted and later micro-batch partials merged per session."""
    merged = sess.finalize_session_metrics(sess.merge_partials(_session_partials_since(spark, root)))
    return merged.select("session_id", *SESSION_METRIC_COLUMNS)


def compact_session_partials(spark: SparkSession, root: str) -> int | None:
    """Merge everything committed so far into one compacted version of per-session partials,
    so later reads merge that version and only the batches after it. Returns the last batch
    id included, or None when nothing is committed yet. Nothing is deleted."""
    through = _read_batches(spark, f"{root}/partials", _PARTIAL_SCHEMA).agg(F.max("batch")).first()[0]
    if through is None:
        return None
    merged = sess.merge_partials(_session_partials_since(spark, root, through))
    versions.commit(merged.withColumn("through", F.lit(int(through)).cast("bigint")), f"{root}/compacted")
    return int(through)


# ------------------------------------------------------------------- funnel


def funnel_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Running funnel counts over the cleaned stream; each micro-batch writes the current
    four rows (the state store keeps the totals across restarts)."""
    cleaned = event_stream(spark, source, max_files_per_trigger).select(
        F.coalesce(lowercase("event_type"), F.lit("unknown")).alias("event_type")
    )
    funnel = conversion_funnel(cleaned)
    writer = (
        funnel.writeStream.outputMode("complete")
        .foreachBatch(_batch_writer(f"{root}/funnel", lambda b: b))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return run_available(writer, trigger)


def current_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The funnel as of the latest completed micro-batch."""
    out = _read_batches(spark, f"{root}/funnel", "stage_order int, stage string, count bigint, conversion_rate double")
    latest = out.agg(F.max("batch")).scalar()
    return out.where(F.col("batch") == latest).drop("batch")


# ------------------------------------------------------------ hourly counts


def hourly_conversions_stream(
    spark: SparkSession,
    source: str,
    root: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    trigger=None,
) -> StreamingQuery:
    """Events and purchases per clock hour of event time, with a lateness allowance.

    Rows later than the watermark (latest event time seen minus ``lateness``) are dropped and
    hours behind it are closed; each micro-batch writes the hours it changed.
    """
    # Watermarks need an instant: the wall time is read as UTC, so hour windows are wall-clock
    # hours whatever the session time zone.
    events = event_stream(spark, source, max_files_per_trigger).select(
        wall_time_instant(parse_event_time("timestamp")).alias("event_instant"),
        lowercase("event_type").alias("event_type"),
    )
    counts = (
        events.where(F.col("event_instant").isNotNull())
        .withWatermark("event_instant", lateness)
        .groupBy(F.window("event_instant", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .select(
            instant_wall_time(F.col("window.start")).alias("window_start"),
            F.col("events").cast("bigint").alias("events"),
            F.col("purchases").cast("bigint").alias("purchases"),
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(f"{root}/updates", lambda b: b))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return run_available(writer, trigger)


def current_hourly_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Latest counts of every hour written so far."""
    updates = _read_batches(spark, f"{root}/updates", "window_start timestamp_ntz, events bigint, purchases bigint")
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct("events", "purchases"), "batch").alias("v"))
    return latest.select("window_start", F.col("v.events").alias("events"), F.col("v.purchases").alias("purchases"))


# --------------------------------------------------------- abandoned carts


def _cart_events(batch: DataFrame) -> DataFrame:
    """Carts filled and purchases made in a micro-batch, and a row without a session for its latest event time."""
    timed = with_event_date(batch).select("session_id", "user_id", "event_id", "event_time", lowercase("event_type").alias("event_type"))
    latest = timed.agg(F.max("event_time").alias("event_time"))
    told = timed.where(F.col("session_id").isNotNull() & F.col("event_type").isin("add_to_cart", "purchase"))
    return told.unionByName(latest, allowMissingColumns=True)


def abandoned_carts_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Append the cart events of each micro-batch to ``root/events``; a late purchase still withdraws a cart."""
    stream = event_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(f"{root}/events", _cart_events))
    return run_available(writer.option("checkpointLocation", f"{root}/checkpoint"), trigger)


def current_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts abandoned as of the latest event time seen so far."""
    schema = "session_id string, user_id string, event_id bigint, event_time timestamp_ntz, event_type string"
    events = _read_batches(spark, f"{root}/events", schema).drop("batch")
    return abandoned_carts(events, events.agg(F.max("event_time")).scalar())


# -------------------------------------------------------------- CSV exports


def export_file_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, named_folders: bool = False
) -> DataFrame:
    """Lines of the export files landing under ``landing``, with their file and block.

    A file belongs to one micro-batch, so it is always applied as a whole. With
    ``named_folders`` the files lie in ``file_name=<export name>/`` folders, one in each, and keep
    that name; otherwise a file is named by its path.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if named_folders:
        return exports.with_blocks(reader.schema("value string, file_name string").load(landing), F.col("file_name"))
    return exports.with_blocks(reader.schema("value string").load(landing), F.col("_metadata.file_path"))


def csv_exports_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger=None,
    named_folders: bool = False,
) -> StreamingQuery:
    """Parse landing export files; each micro-batch writes its accepted events to
    ``root/raw_events`` and its rejected lines to ``root/quarantine``, and commits both at once."""
    files = export_file_stream(spark, landing, max_files_per_trigger, named_folders)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = exports.ingest_lines(exports.numbered_lines(batch))
        attempt = _attempt_name()
        accepted.write.mode("errorifexists").parquet(f"{root}/raw_events/batch={batch_id}/attempt={attempt}")
        rejected.write.mode("errorifexists").parquet(f"{root}/quarantine/batch={batch_id}/attempt={attempt}")
        versions.commit_batch(batch.sparkSession, root, batch_id, attempt)

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    return run_available(writer, trigger)


def ingested_exports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    events_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in exports.EXPORT_EVENTS.fields)
    lines_schema = "file_name string, line_no bigint, line string, reason string"
    accepted = _read_batches(spark, f"{root}/raw_events", events_schema, root)
    rejected = _read_batches(spark, f"{root}/quarantine", lines_schema, root)
    return accepted.drop("batch"), rejected.drop("batch")
