"""Event cleaning and session jobs over a data folder's clickstream.

Each job takes ``(spark, folder)`` and returns a DataFrame; stage jobs also write their
table below the session's workspace. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables, for the test suite to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.events import fill_missing, flag, lowercase_categoricals, page_domain, purchase_flag
from clickweave.operators import sessions as sess
from clickweave.plans.common import clickstream
from clickweave.plans.preprocess import clean_events, event_times, processed_event_columns
from clickweave.schemas import CATEGORICAL_COLUMNS, CLICKSTREAM, column_names

CONVERSION_ROW_COLUMNS = [
    "user_id",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "session_duration_minutes",
    "avg_time_spent",
    "is_weekend",
    "hour",
    "device_type",
    "referrer",
    "page_category",
    "is_returning_user",
]


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed event time with hour, day of month, weekday number and name, weekend flag."""
    timed = event_times(clickstream(spark, folder))
    return timed.select("event_id", "event_time", "hour", "day", "day_of_week", "weekday_name", "is_weekend")


def lowercase_categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased categorical columns per event, spaces kept."""
    raw = clickstream(spark, folder).select("event_id", *CATEGORICAL_COLUMNS)
    return lowercase_categoricals(raw)


def page_domains(spark: SparkSession, folder: str) -> DataFrame:
    raw = clickstream(spark, folder)
    return raw.select("event_id", "page_url", page_domain("page_url").alias("page_domain"))


def event_purchase_flags(spark: SparkSession, folder: str) -> DataFrame:
    raw = clickstream(spark, folder)
    return raw.select("event_id", purchase_flag("event_type").alias("converted"))


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with nulls filled by type: doubles (also NaN) with 0, text with ``unknown``;
    integer and timestamp columns are left as they are."""
    return fill_missing(clickstream(spark, folder), number=0, text="unknown")


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_metrics(clickstream(spark, folder))


def session_flags(spark: SparkSession, folder: str) -> DataFrame:
    return sess.session_flags(sess.session_metrics(clickstream(spark, folder)))


def session_first_event(spark: SparkSession, folder: str) -> DataFrame:
    raw = clickstream(spark, folder)
    cols = [c for c in column_names(CLICKSTREAM) if c not in ("session_id", "event_id")]
    first = sess.session_first_event(raw, "event_id", cols)
    return first.select("session_id", *[c for c in column_names(CLICKSTREAM) if c != "session_id"])


def preprocess_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocessing stage: write the processed events table, replacing earlier output."""
    from clickweave.plans.stages import StageRun

    return StageRun(spark, folder, rebuild=["preprocess_clickstream"]).processed()


def conversion_rows_of(processed_events: DataFrame, order_by: str = "event_id") -> DataFrame:
    """One labelled row per session, with the values of its first row by ``order_by``, the order of arrival."""
    first = sess.session_first_event(processed_events, order_by, [*CONVERSION_ROW_COLUMNS, "purchase_count"])
    return first.select(
        "session_id",
        *CONVERSION_ROW_COLUMNS,
        flag(F.col("purchase_count") > 0).alias("converted"),
    )


_FIRST_ROW_COLUMNS = ["user_id", "is_weekend", "hour", "device_type", "referrer", "page_category"]
_SESSION_VALUES = ["pageview_count", "click_count", "add_to_cart_count", "session_duration_minutes", "avg_time_spent"]


def conversion_rows_from_sessions(raw: DataFrame) -> DataFrame:
    """``conversion_rows_of(preprocess_events(raw))`` without joining metrics onto events.

    Each session's first row is taken from the cleaned events (a partial aggregate) and then
    joined to that session's metrics, one row per session on each side. Rows without a
    session form the session ``unknown`` with zero metrics, as in the processed events; a
    flag carried with the first row keeps them apart from a real session of that name.
    """
    flagged = raw.withColumn("__no_session", F.col("session_id").isNull())
    events = processed_event_columns(flagged, extra=["__no_session"])
    first = sess.session_first_event(events, "event_id", [*_FIRST_ROW_COLUMNS, "__no_session"])
    cleaned = clean_events(raw)
    metrics = sess.session_metrics(cleaned, time_col="timestamp").select(
        "session_id", "session_event_count", "purchase_count", *_SESSION_VALUES
    )
    joined = first.join(metrics, "session_id", "left")

    def value(c: str):
        return F.when(F.col("__no_session"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0)))

    return joined.select(
        "session_id",
        "user_id",
        *[value(c).cast("bigint").alias(c) for c in _SESSION_VALUES[:3]],
        *[value(c).cast("double").alias(c) for c in _SESSION_VALUES[3:]],
        "is_weekend",
        "hour",
        "device_type",
        "referrer",
        "page_category",
        flag(value("session_event_count") > 1).alias("is_returning_user"),
        flag(value("purchase_count") > 0).alias("converted"),
    )


def class_distribution_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("converted").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return class_distribution_of(conversion_rows_from_sessions(clickstream(spark, folder)))


# DuckDB statement of the processed events table; queries append a final SELECT.
EVENT_TIME_SQL = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')"

CLEAN_CTE_SQL = f"""
c AS (
  SELECT event_id, received_at, user_id, session_id, {EVENT_TIME_SQL} AS ts,
         lower(page_category) AS page_category, page_url, lower(event_type) AS event_type,
         lower(device_type) AS device_type, lower(referrer) AS referrer,
         time_spent, ip_address, lower(browser) AS browser,
         nullif(regexp_extract(page_url, '^/([^/]+)', 1), '') AS page_domain
  FROM clickstream),
s AS (
  SELECT session_id, count(*) AS session_event_count,
         count(*) FILTER (WHERE event_type = 'page_view') AS pageview_count,
         count(*) FILTER (WHERE event_type = 'click') AS click_count,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         avg(CASE WHEN isnan(time_spent) THEN NULL ELSE time_spent END) AS avg_time_spent,
         min(ts) AS session_start, max(ts) AS session_end,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS session_duration_minutes
  FROM c WHERE session_id IS NOT NULL GROUP BY session_id)
"""

SESSION_METRICS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM s"

PROCESSED_CTE_SQL = f"""
{CLEAN_CTE_SQL},
processed AS (
  SELECT c.event_id, c.received_at, coalesce(c.user_id, 'unknown') AS user_id,
         coalesce(c.session_id, 'unknown') AS session_id, c.ts AS timestamp,
         coalesce(c.page_category, 'unknown') AS page_category, coalesce(c.page_url, 'unknown') AS page_url,
         coalesce(c.event_type, 'unknown') AS event_type, coalesce(c.device_type, 'unknown') AS device_type,
         coalesce(c.referrer, 'unknown') AS referrer,
         CASE WHEN c.time_spent IS NULL OR isnan(c.time_spent) THEN 0.0 ELSE c.time_spent END AS time_spent,
         coalesce(c.ip_address, 'unknown') AS ip_address, coalesce(c.browser, 'unknown') AS browser,
         CAST(coalesce(hour(c.ts), 0) AS INTEGER) AS hour, CAST(coalesce(day(c.ts), 0) AS INTEGER) AS day,
         CAST(coalesce(isodow(c.ts) - 1, 0) AS INTEGER) AS day_of_week,
         CASE WHEN isodow(c.ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         coalesce(c.page_domain, 'unknown') AS page_domain,
         coalesce(s.session_event_count, 0) AS session_event_count, coalesce(s.pageview_count, 0) AS pageview_count,
         coalesce(s.click_count, 0) AS click_count, coalesce(s.add_to_cart_count, 0) AS add_to_cart_count,
         coalesce(s.purchase_count, 0) AS purchase_count, coalesce(s.avg_time_spent, 0.0) AS avg_time_spent,
         s.session_start, s.session_end, coalesce(s.session_duration_minutes, 0.0) AS session_duration_minutes,
         CASE WHEN s.session_event_count > 1 THEN 1 ELSE 0 END AS is_returning_user,
         CASE WHEN s.pageview_count = 1 THEN 1 ELSE 0 END AS is_bounce
  FROM c LEFT JOIN s ON c.session_id = s.session_id)
"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT event_id, ts AS event_time, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CASE isodow(ts) WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed' WHEN 4 THEN 'Thu'
            WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' WHEN 7 THEN 'Sun' END AS weekday_name,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT event_id, {EVENT_TIME_SQL} AS ts FROM clickstream)
"""

LOWERCASE_CATEGORICALS_SQL = """
SELECT event_id, lower(page_category) AS page_category, lower(event_type) AS event_type,
       lower(device_type) AS device_type, lower(referrer) AS referrer, lower(browser) AS browser
FROM clickstream
"""

PAGE_DOMAINS_SQL = """
SELECT event_id, page_url, nullif(regexp_extract(page_url, '^/([^/]+)', 1), '') AS page_domain FROM clickstream
"""

EVENT_PURCHASE_FLAGS_SQL = """
SELECT event_id, CASE WHEN lower(event_type) = 'purchase' THEN 1 ELSE 0 END AS converted FROM clickstream
"""

FILL_MISSING_VALUES_SQL = """
SELECT event_id, received_at, coalesce(user_id, 'unknown') AS user_id, coalesce(session_id, 'unknown') AS session_id,
       coalesce(timestamp, 'unknown') AS timestamp, coalesce(page_category, 'unknown') AS page_category,
       coalesce(page_url, 'unknown') AS page_url, coalesce(event_type, 'unknown') AS event_type,
       coalesce(device_type, 'unknown') AS device_type, coalesce(referrer, 'unknown') AS referrer,
       CASE WHEN time_spent IS NULL OR isnan(time_spent) THEN 0.0 ELSE time_spent END AS time_spent,
       coalesce(ip_address, 'unknown') AS ip_address, coalesce(browser, 'unknown') AS browser
FROM clickstream
"""

SESSION_FLAGS_SQL = f"""
WITH {CLEAN_CTE_SQL}
SELECT session_id, CASE WHEN session_event_count > 1 THEN 1 ELSE 0 END AS is_returning_user,
       CASE WHEN pageview_count = 1 THEN 1 ELSE 0 END AS is_bounce,
       CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS converted
FROM s
"""

SESSION_FIRST_EVENT_SQL = """
SELECT DISTINCT ON (session_id) session_id, event_id, received_at, user_id, timestamp, page_category, page_url,
       event_type, device_type, referrer, time_spent, ip_address, browser
FROM clickstream WHERE session_id IS NOT NULL ORDER BY session_id, event_id
"""

PREPROCESS_CLICKSTREAM_SQL = f"WITH {PROCESSED_CTE_SQL} SELECT * FROM processed"

CONVERSION_ROWS_SQL = f"""
WITH {PROCESSED_CTE_SQL}
SELECT DISTINCT ON (session_id) session_id, user_id, pageview_count, click_count, add_to_cart_count,
       session_duration_minutes, avg_time_spent, is_weekend, hour, device_type, referrer, page_category,
       is_returning_user, CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS converted
FROM processed ORDER BY session_id, event_id
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {PROCESSED_CTE_SQL},
r AS (SELECT DISTINCT ON (session_id) session_id, purchase_count FROM processed ORDER BY session_id, event_id)
SELECT CASE WHEN purchase_count > 0 THEN 1 ELSE 0 END AS converted, count(*) AS sessions FROM r GROUP BY 1
"""
