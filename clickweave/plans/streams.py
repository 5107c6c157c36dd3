"""Streaming jobs over a data folder's clickstream table.

Each job reads what the stream offers since its checkpoint and returns the resulting table. Run again, it goes on
where it stopped. Progress belongs to one state of the table: one that was replaced is streamed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.events import EVENT_TIME_SQL
from clickweave.sources.tables import table_path
from clickweave.streaming import jobs
from clickweave.workspace import input_version, job_dir


def stream_dir(spark: SparkSession, folder: str, job: str, table: str = "clickstream") -> str:
    """Folder of a stream's progress and results for the present state of ``table``."""
    return f"{job_dir(spark, folder, job)}/{input_version(spark, folder, f'{table}.parquet')}"


def stream_ingest_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Land every row of the clickstream once."""
    root = stream_dir(spark, folder, "stream_ingest_clickstream")
    jobs.ingest_events(spark, table_path(folder, "clickstream"), f"{root}/raw_events", f"{root}/checkpoint")
    return jobs.read_ingested(spark, f"{root}/raw_events")


def stream_deduplicated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land the clickstream without redelivered copies, so that later jobs count every event once."""
    root = stream_dir(spark, folder, "stream_deduplicated_events")
    jobs.deduplicated_events_stream(spark, table_path(folder, "clickstream"), f"{root}/events", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/events")


def stream_session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Keep session metrics current."""
    root = stream_dir(spark, folder, "stream_session_metrics")
    jobs.session_metrics_stream(spark, table_path(folder, "clickstream"), root)
    return jobs.current_session_metrics(spark, root)


def stream_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the conversion funnel current."""
    root = stream_dir(spark, folder, "stream_conversion_funnel")
    jobs.funnel_stream(spark, table_path(folder, "clickstream"), root)
    return jobs.current_funnel(spark, root)


def stream_hourly_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and purchases per hour."""
    root = stream_dir(spark, folder, "stream_hourly_conversions")
    jobs.hourly_conversions_stream(spark, table_path(folder, "clickstream"), root)
    return jobs.current_hourly_conversions(spark, root)


def stream_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that filled a cart and did not buy within 30 minutes, to remind their users."""
    root = stream_dir(spark, folder, "stream_abandoned_carts")
    jobs.abandoned_carts_stream(spark, table_path(folder, "clickstream"), root)
    return jobs.current_abandoned_carts(spark, root)


STREAM_HOURLY_CONVERSIONS_SQL = """
WITH e AS (SELECT try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS t, lower(event_type) AS et FROM clickstream)
SELECT date_trunc('hour', t) AS window_start, count(*) AS events, count(*) FILTER (WHERE et = 'purchase') AS purchases
FROM e WHERE t IS NOT NULL GROUP BY 1
"""

STREAM_INGEST_CLICKSTREAM_SQL = """
SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS event_date
FROM clickstream
"""

STREAM_DEDUPLICATED_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM clickstream"

STREAM_ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT event_id, session_id, user_id, {EVENT_TIME_SQL} AS t, lower(event_type) AS et FROM clickstream),
p AS (SELECT session_id, t FROM e WHERE et = 'purchase'),
a AS (SELECT * FROM e WHERE et = 'add_to_cart' AND session_id IS NOT NULL AND t IS NOT NULL
        AND t + INTERVAL 30 MINUTE <= (SELECT max(t) FROM e)
        AND NOT EXISTS (SELECT 1 FROM p WHERE p.session_id = e.session_id AND p.t BETWEEN e.t AND e.t + INTERVAL 30 MINUTE))
SELECT DISTINCT ON (session_id) session_id, user_id, t AS cart_time FROM a ORDER BY session_id, t DESC, event_id DESC
"""
