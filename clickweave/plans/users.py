"""User-side feature jobs: metrics, modal device and referrer, profiles, session estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import users
from clickweave.plans.common import clickstream, processed_events_only
from clickweave.plans.preprocess import clean_events
from clickweave.plans.events import PROCESSED_CTE_SQL


def user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_metrics_of_visits(users.user_visits(clean_events(clickstream(spark, folder))))


def user_modal_device_referrer(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_modal_device_referrer(processed_events_only(spark, folder))


def profiles_of(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles straight from the raw clickstream, which is read once."""
    return users.user_profiles_of_visits(users.user_visits(clean_events(clickstream(spark, folder))))


def approx_user_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return users.approx_user_session_counts(clickstream(spark, folder))


USER_METRICS_SELECT_SQL = """
SELECT user_id, avg(session_event_count) AS avg_events_per_session, avg(pageview_count) AS avg_pageviews_per_session,
       avg(click_count) AS avg_clicks_per_session, avg(add_to_cart_count) AS avg_add_to_cart_per_session,
       CAST(sum(purchase_count) AS BIGINT) AS total_purchases, avg(avg_time_spent) AS avg_time_spent,
       avg(session_duration_minutes) AS avg_session_duration, avg(is_bounce) AS bounce_rate,
       count(DISTINCT session_id) AS session_count
FROM processed GROUP BY user_id
"""

USER_METRICS_SQL = f"WITH {PROCESSED_CTE_SQL} {USER_METRICS_SELECT_SQL}"

MODES_CTE_SQL = """
dev AS (SELECT user_id, device_type AS v, count(*) AS n FROM processed GROUP BY 1, 2),
ref AS (SELECT user_id, referrer AS v, count(*) AS n FROM processed GROUP BY 1, 2),
modes AS (
  SELECT d.user_id, d.most_used_device, r.most_common_referrer FROM
    (SELECT DISTINCT ON (user_id) user_id, v AS most_used_device FROM dev ORDER BY user_id, n DESC, v) d
    JOIN (SELECT DISTINCT ON (user_id) user_id, v AS most_common_referrer FROM ref ORDER BY user_id, n DESC, v) r
    ON d.user_id = r.user_id)
"""

USER_MODAL_DEVICE_REFERRER_SQL = f"WITH {PROCESSED_CTE_SQL}, {MODES_CTE_SQL} SELECT * FROM modes"

USER_PROFILES_SQL = f"""
WITH {PROCESSED_CTE_SQL}, {MODES_CTE_SQL}, m AS ({USER_METRICS_SELECT_SQL})
SELECT m.*, modes.most_used_device, modes.most_common_referrer FROM m JOIN modes ON m.user_id = modes.user_id
"""
