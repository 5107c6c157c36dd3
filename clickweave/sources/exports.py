"""CSV export ingest: parse export lines into raw click events and quarantine bad lines.

A data line is split on every comma (the exports use no quoting) into the header's eleven
fields. The exact tokens empty, ``NA``, ``null`` and ``NaN`` mean null. A line is accepted when
it has exactly eleven fields, its ``time_spent`` is null or a plain decimal number and its
``timestamp`` is null or a valid ``yyyy-MM-dd HH:mm:ss`` time. Everything is column
expressions, so parsing is one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.events import DECIMAL_PATTERN, null_token, parse_event_time
from clickweave.schemas import EXPORT_FIELDS
from clickweave.workspace import checkpointed

# Accepted export rows: file and line, then the raw event fields with typed time and dwell.
EXPORT_EVENTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("page_category", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("time_spent", T.DoubleType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_TIME_POS = EXPORT_FIELDS.index("timestamp")
_DWELL_POS = EXPORT_FIELDS.index("time_spent")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and blank lines."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(fields: Column, pos: int) -> Column:
    return null_token(F.get(fields, pos))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``__fields``, the typed fields and ``reason`` (null for accepted lines)."""
    fields = _fields(F.col("line"))
    with_fields = lines.withColumn("__fields", fields)
    f = F.col("__fields")
    raw_time = _field(f, _TIME_POS)
    raw_dwell = _field(f, _DWELL_POS)
    dwell = F.when(raw_dwell.rlike(DECIMAL_PATTERN), raw_dwell.try_cast("double"))
    time = parse_event_time(raw_time)
    reason = (
        F.when(F.size(f) != len(EXPORT_FIELDS), F.lit("field_count"))
        .when(raw_dwell.isNotNull() & dwell.isNull(), F.lit("bad_time_spent"))
        .when(raw_time.isNotNull() & time.isNull(), F.lit("bad_timestamp"))
    )
    typed = {}
    for i, name in enumerate(EXPORT_FIELDS):
        if name == "timestamp":
            typed[name] = time
        elif name == "time_spent":
            typed[name] = dwell
        else:
            typed[name] = _field(f, i)
    return with_fields.withColumns({**typed, "reason": reason})


def accepted_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    fields = [F.col(x.name).cast(x.dataType) for x in EXPORT_EVENTS.fields]
    return parsed.where(F.col("reason").isNull()).select(*keep, *fields)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_lines(lines: DataFrame, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted events, quarantined lines) of export lines; events begin with the columns ``keep`` of their line."""
    parsed = parse_lines(data_lines(lines))
    return accepted_events(parsed, list(keep)), quarantined_lines(parsed)


def coerce_dwell(lines: DataFrame) -> DataFrame:
    """``line_id`` and the 9th field read as a decimal number; 0 when absent, a missing
    token or not a plain decimal number."""
    f = _fields(F.col("line"))
    raw = _field(f, _DWELL_POS)
    value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
    return data_lines(lines).select("line_id", F.coalesce(value, F.lit(0.0)).alias("time_spent"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export lines of CSV files under ``path``: file name, 1-based line number, text."""
    return numbered_lines(with_blocks(spark.read.text(path, lineSep="\n"), F.col("_metadata.file_path")))


def with_blocks(lines: DataFrame, file_name: Column) -> DataFrame:
    """Lines read from text files, with the file and the block of it that they were read in."""
    return lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, 1-based ``line_no`` and ``line`` of the rows of ``with_blocks``.

    Spark reads a large file in blocks, by several tasks, and each block in order. A line's number
    is its place in the block plus the lines of the file's earlier blocks. The lines are
    checkpointed first, so that places and blocks are the same for all that reads them.
    """
    placed = checkpointed(lines.withColumn("at", F.monotonically_increasing_id()))
    blocks = placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = F.col("at") - F.col("first") + F.col("before") + 1
    return placed.join(blocks, ["path", "block"]).select("file_name", number.alias("line_no"), "line")


INGEST_CSV_EXPORTS_SQL = r"""
WITH d AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM export_lines
           WHERE line_no > 1 AND line <> ''),
t AS (SELECT file_name, line_no, f,
             [CASE WHEN x IN ('', 'NA', 'null', 'NaN') THEN NULL ELSE x END FOR x IN f] AS g FROM d)
SELECT file_name, line_no, g[1] AS user_id, g[2] AS session_id,
       try_strptime(g[3], '%Y-%m-%d %H:%M:%S') AS timestamp, g[4] AS page_category, g[5] AS page_url,
       g[6] AS event_type, g[7] AS device_type, g[8] AS referrer, CAST(g[9] AS DOUBLE) AS time_spent,
       g[10] AS ip_address, g[11] AS browser
FROM t
WHERE len(f) = 11
  AND (g[9] IS NULL OR regexp_full_match(g[9], '[+-]?(\d+(\.\d*)?|\.\d+)'))
  AND (g[3] IS NULL OR try_strptime(g[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

COERCE_NUMERIC_FEATURES_SQL = r"""
WITH d AS (SELECT line_id, string_split(line, ',') AS f FROM export_lines WHERE line_no > 1 AND line <> '')
SELECT line_id,
       CASE WHEN len(f) >= 9 AND regexp_full_match(f[9], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(f[9] AS DOUBLE)
            ELSE 0.0 END AS time_spent
FROM d
"""
