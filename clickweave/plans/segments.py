"""Segment jobs: current assignments, names, statistics, event tagging and journey report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import segments as seg
from clickweave.plans.common import clickstream, output_dir, processed_events_only, segment_names, user_segments
from clickweave.plans.events import EVENT_TIME_SQL, PROCESSED_CTE_SQL
from clickweave.plans.users import MODES_CTE_SQL, USER_METRICS_SELECT_SQL, profiles_of, user_metrics
from clickweave.schemas import USER_SEGMENTS
from clickweave.sources import versions
from clickweave.sources.sinks import publish_report
from clickweave.sources.tables import scan_first_available, table_path


def current_of(spark: SparkSession, folder: str) -> DataFrame:
    return seg.current_segments(user_segments(spark, folder))


def current_user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the folder's assignments into the current-segment table and return it.

    The table lives below the workspace; running the job again with the same or older
    assignments leaves it unchanged.
    """
    root = output_dir(spark, folder, "current_user_segments") + "/current_segments"
    merged = seg.merge_segments(versions.read_current(spark, root), user_segments(spark, folder))
    return spark.read.parquet(versions.commit(merged, root))


def name_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.name_segments(current_of(spark, folder), segment_names(spark, folder))


def join_cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    return seg.join_cluster_features(current_of(spark, folder), profiles_of(spark, folder))


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    return seg.cluster_stats(seg.join_cluster_features(current_of(spark, folder), user_metrics(spark, folder)))


def event_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.event_segments(processed_events_only(spark, folder), current_of(spark, folder))


def page_counts_of(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_page_counts(processed_events_only(spark, folder), current_of(spark, folder))


def segment_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with the segment its user had at the time, so that later reassignments do not rewrite history."""
    return seg.segment_at_event_time(clickstream(spark, folder), user_segments(spark, folder))


def segment_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    return page_counts_of(spark, folder)


def top_pages_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return seg.top_pages_per_segment(page_counts_of(spark, folder), 5)


def journey_of(spark: SparkSession, folder: str) -> DataFrame:
    current = current_of(spark, folder)
    counts = seg.segment_page_counts(processed_events_only(spark, folder), current)
    return seg.customer_journey(counts, seg.name_segments(current, segment_names(spark, folder)))


def customer_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Journey report, also written as CSV with a header, replacing earlier output."""
    return publish_report(journey_of(spark, folder), output_dir(spark, folder, "customer_journey") + "/journey")


def segment_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """How users moved between segments: previous versus current cluster of reassigned users."""
    return seg.segment_reassignments(user_segments(spark, folder))


def read_first_available(spark: SparkSession, folder: str) -> DataFrame:
    """Segment assignments from the first existing candidate location.

    The first candidate is a location an assignment export may be delivered to; when it is
    absent the folder's table is used.
    """
    candidates = [f"{folder.rstrip('/')}/segment_export/user_segments.parquet", table_path(folder, "user_segments")]
    return scan_first_available(spark, candidates, "parquet", schema=USER_SEGMENTS)


CURRENT_SEGMENTS_CTE_SQL = """
cur AS (SELECT DISTINCT ON (user_id) user_id, cluster, assigned_at, source
        FROM user_segments WHERE cluster IS NOT NULL ORDER BY user_id, assigned_at DESC, cluster, source)
"""

CURRENT_USER_SEGMENTS_SQL = f"WITH {CURRENT_SEGMENTS_CTE_SQL} SELECT * FROM cur"

NAME_SEGMENTS_SQL = f"""
WITH {CURRENT_SEGMENTS_CTE_SQL}
SELECT c.cluster, coalesce(n.cluster_name, 'Cluster ' || CAST(c.cluster AS VARCHAR)) AS cluster_name
FROM (SELECT DISTINCT cluster FROM cur) c LEFT JOIN segment_names n ON c.cluster = n.cluster_id
"""

PROFILES_CTE_SQL = f"""
{PROCESSED_CTE_SQL}, {MODES_CTE_SQL}, m AS ({USER_METRICS_SELECT_SQL}),
prof AS (SELECT m.*, modes.most_used_device, modes.most_common_referrer FROM m JOIN modes ON m.user_id = modes.user_id)
"""

JOIN_CLUSTER_FEATURES_SQL = f"""
WITH {PROFILES_CTE_SQL}, {CURRENT_SEGMENTS_CTE_SQL}
SELECT cur.user_id, cur.cluster, prof.* EXCLUDE (user_id) FROM cur JOIN prof ON cur.user_id = prof.user_id
"""

CLUSTER_STATS_SQL = f"""
WITH {PROFILES_CTE_SQL}, {CURRENT_SEGMENTS_CTE_SQL}
SELECT cur.cluster, avg(avg_events_per_session) AS avg_events_per_session,
       avg(avg_pageviews_per_session) AS avg_pageviews_per_session, avg(avg_clicks_per_session) AS avg_clicks_per_session,
       avg(avg_add_to_cart_per_session) AS avg_add_to_cart_per_session, avg(total_purchases) AS total_purchases,
       avg(avg_time_spent) AS avg_time_spent, avg(avg_session_duration) AS avg_session_duration,
       avg(bounce_rate) AS bounce_rate, avg(session_count) AS session_count, count(*) AS count
FROM cur JOIN prof ON cur.user_id = prof.user_id GROUP BY cur.cluster
"""

EVENT_SEGMENTS_SQL = f"""
WITH {PROCESSED_CTE_SQL}, {CURRENT_SEGMENTS_CTE_SQL}
SELECT p.event_id, p.user_id, cur.cluster, p.page_category FROM processed p JOIN cur ON p.user_id = cur.user_id
"""

SEGMENT_PAGE_COUNTS_SQL = f"""
WITH {PROCESSED_CTE_SQL}, {CURRENT_SEGMENTS_CTE_SQL}
SELECT cur.cluster, p.page_category, count(*) AS count
FROM processed p JOIN cur ON p.user_id = cur.user_id GROUP BY 1, 2
"""

TOP_PAGES_PER_SEGMENT_SQL = f"""
WITH k AS ({SEGMENT_PAGE_COUNTS_SQL})
SELECT cluster, rank, page_category, count FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY count DESC, page_category) AS INTEGER) AS rank,
         page_category, count FROM k)
WHERE rank <= 5
"""

CUSTOMER_JOURNEY_SQL = f"""
WITH k AS ({SEGMENT_PAGE_COUNTS_SQL}), nm AS ({NAME_SEGMENTS_SQL})
SELECT k.cluster, k.page_category, k.count, nm.cluster_name FROM k LEFT JOIN nm ON k.cluster = nm.cluster
"""

READ_FIRST_AVAILABLE_SQL = "SELECT * FROM user_segments"

SEGMENT_REASSIGNMENTS_SQL = """
WITH a AS (SELECT * FROM user_segments WHERE cluster IS NOT NULL),
cur AS (SELECT DISTINCT ON (user_id) user_id, cluster, assigned_at FROM a ORDER BY user_id, assigned_at DESC, cluster, source),
prev AS (SELECT DISTINCT ON (a.user_id) a.user_id, a.cluster FROM a JOIN cur ON a.user_id = cur.user_id
         WHERE a.assigned_at < cur.assigned_at ORDER BY a.user_id, a.assigned_at DESC, a.cluster, a.source)
SELECT prev.cluster AS previous_cluster, cur.cluster AS current_cluster, count(*) AS users
FROM prev JOIN cur ON prev.user_id = cur.user_id GROUP BY 1, 2
"""

SEGMENT_AT_EVENT_TIME_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) event_id, user_id, {EVENT_TIME_SQL} AS event_time FROM clickstream),
a AS (SELECT user_id, assigned_at, min(cluster) AS cluster FROM user_segments WHERE cluster IS NOT NULL GROUP BY 1, 2)
SELECT e.event_id, e.user_id, e.event_time, a.cluster, a.assigned_at
FROM e ASOF LEFT JOIN a ON e.user_id = a.user_id AND e.event_time >= a.assigned_at
"""
