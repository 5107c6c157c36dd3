"""Jobs on traffic: unique users, unusual hours, credit of referrers, pages seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import traffic
from clickweave.plans.common import clickstream, output_dir
from clickweave.plans.events import EVENT_TIME_SQL
from clickweave.sources.sinks import publish_parquet


def unique_users_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Unique users per hour, day and week; the hourly sketches are written, so that other periods can be counted later."""
    root = output_dir(spark, folder, "unique_users_by_period") + "/hourly_users"
    return traffic.unique_users(publish_parquet(traffic.hourly_users(clickstream(spark, folder)), root))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with unusually many or few events, to spot crawlers, campaigns and outages."""
    return traffic.traffic_anomalies(clickstream(spark, folder))


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases credited to all referrers on the way to them, not just the last one."""
    return traffic.referrer_attribution(clickstream(spark, folder))


def page_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that are visited together, for recommendations and page links."""
    return traffic.page_association_rules(clickstream(spark, folder))


TRAFFIC_ANOMALIES_SQL = f"""
WITH h AS (SELECT date_trunc('hour', t) AS h, count(DISTINCT event_id) AS n
           FROM (SELECT event_id, {EVENT_TIME_SQL} AS t FROM clickstream) WHERE t IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(h) FROM h), (SELECT max(h) FROM h), INTERVAL 1 HOUR)) AS h),
c AS (SELECT g.h AS hour_start, coalesce(n, 0) AS events, row_number() OVER w AS i,
             avg(coalesce(n, 0)) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS trailing_mean,
             stddev_pop(coalesce(n, 0)) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS trailing_std
      FROM g LEFT JOIN h USING (h) WINDOW w AS (ORDER BY g.h))
SELECT hour_start, events, trailing_mean, trailing_std, (events - trailing_mean) / nullif(trailing_std, 0) AS deviation
FROM c WHERE i > 168 AND abs(events - trailing_mean) > 3 * trailing_std
"""
