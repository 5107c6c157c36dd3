"""Jobs on the course of visits: page transitions, weekly retention, length of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import paths, profile, visits
from clickweave.operators.sessions import session_metrics
from clickweave.plans.common import clickstream
from clickweave.plans.events import CLEAN_CTE_SQL


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which page category follows which, to see how visitors move through the shop."""
    return visits.page_transitions(clickstream(spark, folder))


def weekly_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users come back in later weeks, by the week of their first visit."""
    return visits.weekly_user_retention(clickstream(spark, folder))


def session_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of session duration and events per session, with exact quartiles."""
    sessions = session_metrics(clickstream(spark, folder))
    summaries = [
        profile.describe_numeric(sessions.select(F.col(c).cast("double").alias(c)), c).select(F.lit(c).alias("measure"), "*")
        for c in ("session_duration_minutes", "session_event_count")
    ]
    return summaries[0].unionByName(summaries[1])


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions pass from page view through click and add to cart to purchase, in that order."""
    return visits.ordered_funnel(clickstream(spark, folder))


def inactivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user for events whose session id is missing or unreliable."""
    return visits.inactivity_sessions(clickstream(spark, folder))


def frequent_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The common ways through the shop: ordered page categories that at least 5% of the sessions share."""
    return paths.frequent_page_sequences(clickstream(spark, folder))


ORDERED_FUNNEL_SQL = f"""
WITH {CLEAN_CTE_SQL},
e AS (SELECT session_id, event_type AS et, (ts, event_id) AS k FROM c WHERE session_id IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT session_id, min(k) AS k FROM e WHERE et = 'page_view' GROUP BY 1),
b AS (SELECT e.session_id, min(e.k) AS k FROM e JOIN a USING (session_id) WHERE et = 'click' AND e.k > a.k GROUP BY 1),
d AS (SELECT e.session_id, min(e.k) AS k FROM e JOIN b USING (session_id) WHERE et = 'add_to_cart' AND e.k > b.k GROUP BY 1),
p AS (SELECT e.session_id, min(e.k) AS k FROM e JOIN d USING (session_id) WHERE et = 'purchase' AND e.k > d.k GROUP BY 1),
n AS (SELECT 1 AS stage_order, 'Page Views' AS stage, (SELECT count(*) FROM a) AS sessions
      UNION ALL SELECT 2, 'Clicks', (SELECT count(*) FROM b)
      UNION ALL SELECT 3, 'Add to Cart', (SELECT count(*) FROM d)
      UNION ALL SELECT 4, 'Purchase', (SELECT count(*) FROM p))
SELECT *, 100.0 * sessions / nullif((SELECT count(*) FROM a), 0) AS conversion_rate FROM n
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH {CLEAN_CTE_SQL},
e AS (SELECT DISTINCT ON (event_id) user_id, ts, event_type FROM c WHERE user_id IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS opens FROM e),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS duration_minutes
FROM v GROUP BY user_id, visit
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {CLEAN_CTE_SQL},
e AS (SELECT DISTINCT event_id, session_id, ts, coalesce(page_category, 'unknown') AS a
      FROM c WHERE session_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT session_id, a, lead(a) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS b FROM e)
SELECT a AS from_category, b AS to_category, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
FROM t WHERE b IS NOT NULL GROUP BY a, b
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH {CLEAN_CTE_SQL},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM c
      WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS active_users, n.cohort_users, 100.0 * count(*) / n.cohort_users AS retention_rate
FROM w JOIN f ON w.user_id = f.user_id JOIN n ON n.cohort_week = f.cohort_week
GROUP BY f.cohort_week, w.week, n.cohort_users
"""

SESSION_DURATION_PROFILE_SQL = f"""
WITH {CLEAN_CTE_SQL},
v AS (SELECT 'session_duration_minutes' AS measure, CAST(session_duration_minutes AS DOUBLE) AS x FROM s
      UNION ALL SELECT 'session_event_count', CAST(session_event_count AS DOUBLE) FROM s)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY measure
"""
