"""Profiling jobs over the raw clickstream of a data folder.

Each job takes ``(spark, folder)``, reads the folder's tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after the tables;
the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.events import clean_double, parse_event_time
from clickweave.operators import profile
from clickweave.plans.common import clickstream, output_dir
from clickweave.sources.sinks import publish_parquet
from clickweave.sources.tables import scan_parquet, table_path


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's position, name and type, as the table is stored."""
    return profile.table_profile(scan_parquet(spark, table_path(folder, "clickstream")))


def describe_time_spent(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell-time summary with exact interpolated quartiles."""
    return profile.describe_numeric(clickstream(spark, folder), "time_spent", exact=True)


def describe_time_spent_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Dwell-time summary with sketch-based quartiles (rank error well under 1%)."""
    return profile.describe_numeric(clickstream(spark, folder), "time_spent", exact=False, accuracy=10_000)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(clickstream(spark, folder))


def events_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return profile.events_by_hour(clickstream(spark, folder))


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.event_type_counts(clickstream(spark, folder))


def page_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.page_category_counts(clickstream(spark, folder))


def device_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.device_share(clickstream(spark, folder))


def preview_events(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(clickstream(spark, folder), 5, "event_id")


def _item(section: str, item: str, value):
    return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), value.cast("double").alias("value"))


def raw_profile(raw: DataFrame) -> DataFrame:
    """One long (section, item, value) table: shape, dwell statistics, missing values and row
    counts by hour, event type, page category and device.

    One global aggregation gives the shape, dwell moments and missing values, one grouping-sets
    aggregation the four value counts; the exact quartiles count the dwell values once more.
    """
    stat_names = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    missing = F.struct(*profile.missing_aggs(raw)).alias("missing")
    whole = raw.agg(F.count(F.lit(1)).alias("rows"), *profile.moment_aggs("time_spent"), missing)
    quartiles = profile.exact_quantiles(raw.select(clean_double("time_spent")))
    whole = whole.withColumn("quartiles", quartiles).withColumns(
        {name: F.col("quartiles")[i] for i, name in enumerate(("p25", "p50", "p75"))}
    )
    figures = whole.select(
        F.inline(
            F.array(
                _item("shape", "rows", F.col("rows")),
                _item("shape", "columns", F.lit(len(raw.columns))),
                *[_item("time_spent", c, F.col(c)) for c in stat_names],
                *[_item("nulls", c, F.nullif(F.col(f"missing.{c}"), F.lit(0))) for c in raw.columns],
            )
        )
    ).where((F.col("section") != "nulls") | F.col("value").isNotNull())
    keyed = raw.select(
        F.hour(parse_event_time("timestamp")).cast("string").alias("hour"), "event_type", "page_category", "device_type"
    )
    sections = ["hour", "event_type", "page_category", "device_type"]
    grouped = keyed.groupingSets([[c] for c in sections], *sections).agg(
        F.count(F.lit(1)).cast("double").alias("value"), *[F.grouping(c).alias(f"g_{c}") for c in sections]
    )
    # In each grouped row only the column it is grouped by can hold a value.
    section = F.coalesce(*[F.when(F.col(f"g_{c}") == 0, F.lit(c)) for c in sections])
    counts = grouped.select(section.alias("section"), F.coalesce(*sections).alias("item"), "value")
    return figures.unionByName(counts.where(F.col("item").isNotNull()))


def profile_raw_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Profiling stage: write the long profile table of the raw clickstream and return it."""
    raw = clickstream(spark, folder)
    return publish_parquet(raw_profile(raw), output_dir(spark, folder, "profile_raw_clickstream") + "/profile")


# DuckDB statements of the same results, over views named after the tables.
EVENT_TIME_SQL = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')"

TABLE_PROFILE_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM clickstream) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'clickstream') AS INTEGER) AS column_count
FROM information_schema.columns c WHERE c.table_name = 'clickstream'
"""

DESCRIBE_TIME_SPENT_SQL = """
WITH v AS (SELECT time_spent AS x FROM clickstream WHERE time_spent IS NOT NULL AND NOT isnan(time_spent))
SELECT count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v
"""

NULL_COUNTS_SQL = """
SELECT column_name, null_count FROM (
  SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_count FROM clickstream
  UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM clickstream
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM clickstream
  UNION ALL SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM clickstream
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM clickstream
  UNION ALL SELECT 'page_category', count(*) FILTER (WHERE page_category IS NULL) FROM clickstream
  UNION ALL SELECT 'page_url', count(*) FILTER (WHERE page_url IS NULL) FROM clickstream
  UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM clickstream
  UNION ALL SELECT 'device_type', count(*) FILTER (WHERE device_type IS NULL) FROM clickstream
  UNION ALL SELECT 'referrer', count(*) FILTER (WHERE referrer IS NULL) FROM clickstream
  UNION ALL SELECT 'time_spent', count(*) FILTER (WHERE time_spent IS NULL OR isnan(time_spent)) FROM clickstream
  UNION ALL SELECT 'ip_address', count(*) FILTER (WHERE ip_address IS NULL) FROM clickstream
  UNION ALL SELECT 'browser', count(*) FILTER (WHERE browser IS NULL) FROM clickstream
) WHERE null_count > 0
"""

EVENTS_BY_HOUR_SQL = f"""
SELECT CAST(hour({EVENT_TIME_SQL}) AS INTEGER) AS hour, count(*) AS events
FROM clickstream WHERE {EVENT_TIME_SQL} IS NOT NULL GROUP BY 1
"""

EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS events FROM clickstream WHERE event_type IS NOT NULL GROUP BY 1"

PAGE_CATEGORY_COUNTS_SQL = (
    "SELECT page_category, count(*) AS events FROM clickstream WHERE page_category IS NOT NULL GROUP BY 1"
)

DEVICE_SHARE_SQL = """
SELECT device_type, count(*) AS events,
       100.0 * count(*) / (SELECT count(*) FROM clickstream WHERE device_type IS NOT NULL) AS share_pct
FROM clickstream WHERE device_type IS NOT NULL GROUP BY 1
"""

PREVIEW_EVENTS_SQL = """
WITH firsts AS (SELECT DISTINCT * FROM clickstream WHERE event_id IN
                (SELECT DISTINCT event_id FROM clickstream ORDER BY event_id LIMIT 5))
SELECT CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS rank, * FROM firsts
"""

PROFILE_RAW_CLICKSTREAM_SQL = f"""
WITH v AS (SELECT time_spent AS x FROM clickstream WHERE time_spent IS NOT NULL AND NOT isnan(time_spent)),
d AS (SELECT CAST(count(x) AS DOUBLE) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
             min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
             quantile_cont(x, 0.75) AS p75, max(x) AS max FROM v)
SELECT 'shape' AS section, 'rows' AS item, CAST(count(*) AS DOUBLE) AS value FROM clickstream
UNION ALL SELECT 'shape', 'columns', 13.0
UNION ALL SELECT 'time_spent', 'count', count FROM d
UNION ALL SELECT 'time_spent', 'mean', mean FROM d
UNION ALL SELECT 'time_spent', 'std', std FROM d
UNION ALL SELECT 'time_spent', 'min', min FROM d
UNION ALL SELECT 'time_spent', 'p25', p25 FROM d
UNION ALL SELECT 'time_spent', 'p50', p50 FROM d
UNION ALL SELECT 'time_spent', 'p75', p75 FROM d
UNION ALL SELECT 'time_spent', 'max', max FROM d
UNION ALL SELECT 'nulls', column_name, CAST(null_count AS DOUBLE) FROM ({NULL_COUNTS_SQL})
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), CAST(events AS DOUBLE) FROM ({EVENTS_BY_HOUR_SQL})
UNION ALL SELECT 'event_type', event_type, CAST(count(*) AS DOUBLE) FROM clickstream WHERE event_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'page_category', page_category, CAST(count(*) AS DOUBLE) FROM clickstream WHERE page_category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'device_type', device_type, CAST(count(*) AS DOUBLE) FROM clickstream WHERE device_type IS NOT NULL GROUP BY 2
"""
