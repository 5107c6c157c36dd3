"""Funnel, time-of-week and per-user report jobs over processed events, and model-quality
reports over the session scores table.

Each job takes ``(spark, folder)``; report jobs also write their CSV below the workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import reports
from clickweave.operators.sessions import session_flags, session_metrics
from clickweave.plans.common import clickstream, output_dir, processed, processed_events_only, session_scores
from clickweave.plans.events import PROCESSED_CTE_SQL, CLEAN_CTE_SQL
from clickweave.sources.sinks import publish_report

DEFAULT_MODEL_RUN = "forest_2026_03_31"


def _write_report(df: DataFrame, spark: SparkSession, folder: str, job: str, name: str) -> DataFrame:
    return publish_report(df, output_dir(spark, folder, job) + "/" + name)


def funnel_of(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_funnel(processed_events_only(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel report, also written as CSV with a header."""
    return _write_report(funnel_of(spark, folder), spark, folder, "conversion_funnel", "funnel")


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_dropoff(funnel_of(spark, folder))


def by_time_of(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_by_time(processed_events_only(spark, folder))


def conversion_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return by_time_of(spark, folder)


def conversion_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Heatmap report, also written as CSV with a header."""
    heat = reports.conversion_heatmap(by_time_of(spark, folder))
    return _write_report(heat, spark, folder, "conversion_heatmap", "heatmap")


def user_event_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_event_pivot(processed_events_only(spark, folder))


def referrer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Which entry referrers bring sessions that convert or bounce."""
    from clickweave.plans.events import conversion_rows_from_sessions

    rows = conversion_rows_from_sessions(clickstream(spark, folder).where(F.col("session_id").isNotNull()))
    rows = rows.withColumn("referrer", F.trim("referrer"))
    return reports.referrer_conversion(
        rows.select("referrer", "converted", (F.col("pageview_count") == 1).cast("int").alias("is_bounce"))
    )


def flags_of(spark: SparkSession, folder: str) -> DataFrame:
    return session_flags(session_metrics(clickstream(spark, folder)))


def confusion_counts_of(spark: SparkSession, folder: str, model_run: str = DEFAULT_MODEL_RUN) -> DataFrame:
    """Scored sessions of one model run per (actual, predicted) label; sessions without
    events are left out."""
    scores = session_scores(spark, folder).where(F.col("model_run") == model_run)
    joined = scores.select("session_id", "prediction").join(flags_of(spark, folder).select("session_id", "converted"), "session_id")
    return reports.confusion_counts(joined)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_counts_of(spark, folder)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix report with totals, also written as CSV with a header."""
    matrix = reports.confusion_matrix(confusion_counts_of(spark, folder))
    return _write_report(matrix, spark, folder, "confusion_matrix", "confusion_matrix")


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.prediction_accuracy(session_scores(spark, folder), flags_of(spark, folder))


CONVERSION_FUNNEL_SQL = f"""
WITH {PROCESSED_CTE_SQL},
n AS (SELECT count(*) FILTER (WHERE event_type = 'page_view') AS a, count(*) FILTER (WHERE event_type = 'click') AS b,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS c, count(*) FILTER (WHERE event_type = 'purchase') AS d
      FROM processed)
SELECT * FROM (
  SELECT 1 AS stage_order, 'Page Views' AS stage, a AS count, 100.0 * a / nullif(a, 0) AS conversion_rate FROM n
  UNION ALL SELECT 2, 'Clicks', b, 100.0 * b / nullif(a, 0) FROM n
  UNION ALL SELECT 3, 'Add to Cart', c, 100.0 * c / nullif(a, 0) FROM n
  UNION ALL SELECT 4, 'Purchase', d, 100.0 * d / nullif(a, 0) FROM n)
"""

FUNNEL_DROPOFF_SQL = f"""
WITH f AS ({CONVERSION_FUNNEL_SQL})
SELECT stage_order, stage, next_stage, dropoff FROM (
  SELECT stage_order, stage, lead(stage) OVER (ORDER BY stage_order) AS next_stage,
         count - lead(count) OVER (ORDER BY stage_order) AS dropoff FROM f)
WHERE next_stage IS NOT NULL
"""

CONVERSION_BY_TIME_SQL = f"""
WITH {PROCESSED_CTE_SQL}
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
       CASE isodow(timestamp) WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed' WHEN 4 THEN 'Thu'
            WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' ELSE 'Sun' END AS day_of_week,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_index,
       count(*) AS total_events, count(*) FILTER (WHERE event_type = 'purchase') AS conversions,
       100.0 * count(*) FILTER (WHERE event_type = 'purchase') / count(*) AS conversion_rate
FROM processed WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

CONVERSION_HEATMAP_SQL = f"""
WITH t AS ({CONVERSION_BY_TIME_SQL})
SELECT hour_of_day,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 0), 0.0) AS Mon,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 1), 0.0) AS Tue,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 2), 0.0) AS Wed,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 3), 0.0) AS Thu,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 4), 0.0) AS Fri,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 5), 0.0) AS Sat,
       coalesce(max(conversion_rate) FILTER (WHERE day_index = 6), 0.0) AS Sun
FROM t GROUP BY hour_of_day
"""

USER_EVENT_PIVOT_SQL = f"""
WITH {PROCESSED_CTE_SQL}
SELECT user_id, count(*) FILTER (WHERE event_type = 'page_view') AS page_view,
       count(*) FILTER (WHERE event_type = 'click') AS click,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase
FROM processed GROUP BY user_id
"""

SESSION_FLAGS_CTE_SQL = f"""
{CLEAN_CTE_SQL},
flags AS (SELECT session_id, CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS converted FROM s)
"""

CONFUSION_COUNTS_SQL = f"""
WITH {SESSION_FLAGS_CTE_SQL}
SELECT f.converted, sc.prediction, count(*) AS sessions
FROM session_scores sc JOIN flags f ON sc.session_id = f.session_id
WHERE sc.model_run = '{DEFAULT_MODEL_RUN}' GROUP BY 1, 2
"""

CONFUSION_MATRIX_SQL = f"""
WITH k AS ({CONFUSION_COUNTS_SQL}),
a AS (SELECT '0' AS Actual, 0 AS o UNION ALL SELECT '1', 1 UNION ALL SELECT 'All', 2),
m AS (SELECT a.Actual, a.o,
             coalesce(sum(k.sessions) FILTER (WHERE k.prediction = 0), 0) AS "0",
             coalesce(sum(k.sessions) FILTER (WHERE k.prediction = 1), 0) AS "1"
      FROM a LEFT JOIN k ON a.Actual = 'All' OR CAST(k.converted AS VARCHAR) = a.Actual
      GROUP BY a.Actual, a.o)
SELECT Actual, CAST("0" AS BIGINT) AS "0", CAST("1" AS BIGINT) AS "1", CAST("0" + "1" AS BIGINT) AS "All"
FROM m ORDER BY o
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {SESSION_FLAGS_CTE_SQL}
SELECT sc.model_run, count(f.converted) AS sessions,
       count(*) FILTER (WHERE sc.prediction = f.converted) AS correct,
       CAST(count(*) FILTER (WHERE sc.prediction = f.converted) AS DOUBLE) / nullif(count(f.converted), 0) AS accuracy
FROM session_scores sc LEFT JOIN flags f ON sc.session_id = f.session_id GROUP BY 1
"""

REFERRER_CONVERSION_SQL = f"""
WITH {PROCESSED_CTE_SQL},
f AS (SELECT DISTINCT ON (session_id) session_id, trim(referrer) AS referrer, purchase_count, pageview_count
      FROM processed WHERE event_id IN (SELECT event_id FROM clickstream WHERE session_id IS NOT NULL)
      ORDER BY session_id, event_id)
SELECT referrer, count(*) AS sessions, count(*) FILTER (WHERE purchase_count > 0) AS converted_sessions,
       100.0 * avg(CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END) AS conversion_rate,
       100.0 * avg(CASE WHEN pageview_count = 1 THEN 1 ELSE 0 END) AS bounce_rate
FROM f GROUP BY referrer
"""
