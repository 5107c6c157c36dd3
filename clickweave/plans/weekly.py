"""Weekly refresh: takes in the events received in a week and brings events, profiles and reports up to date.

What earlier weeks add up to is kept as counts per visit and per hour, so only the new week is aggregated from
events. Late events change sessions of earlier weeks; the processed events of those sessions are written anew with
the week's own, and readers leave out the earlier ones. A load becomes visible as a whole or not at all.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import reports, users
from clickweave.operators.sessions import finalize_session_metrics, merge_partials
from clickweave.plans.common import clickstream
from clickweave.plans.preprocess import EVENT_KEYS, PROCESSED_COLUMNS, clean_events, with_sessions
from clickweave.sources import versions
from clickweave.workspace import checkpointed, input_version, job_dir

LOADS = (
    "load_week date, new_rows bigint, new_sessions bigint, updated_sessions bigint,"
    " page_views bigint, purchases bigint, purchase_rate double, path string"
)
#: Sessions with late events that are sent to all tasks rather than moving the events of all earlier weeks.
FEW_SESSIONS = 1_000_000
REPORT_COLUMNS = ["load_week", "new_rows", "new_sessions", "updated_sessions", "page_views", "purchases", "purchase_rate"]


def received_weeks(raw: DataFrame) -> list[date | None]:
    """Mondays of the weeks in which events were received; None, for events without a receipt time, comes first."""
    monday = F.date_sub(F.to_date("received_at"), F.weekday("received_at"))
    found = [r[0] for r in raw.select(monday).distinct().collect()]
    return sorted(found, key=lambda week: week or date.min)


def received_in(raw: DataFrame, week: date | None) -> DataFrame:
    """Rows received in the week that begins on ``week``."""
    if week is None:
        return raw.where(F.col("received_at").isNull())
    begins, ends = (F.lit(str(day)).cast("timestamp_ntz") for day in (week, week + timedelta(days=7)))
    return raw.where((F.col("received_at") >= begins) & (F.col("received_at") < ends))


def events_by_hour_and_type(cleaned: DataFrame) -> DataFrame:
    """Number of events, ``n``, per clock hour (as ``timestamp``) and event type."""
    time = F.col("timestamp")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))
    return cleaned.groupBy(hour.alias("timestamp"), "event_type").agg(F.count(F.lit(1)).alias("n"))


def apply_week(spark: SparkSession, root: str, raw: DataFrame, week: date | None) -> bool:
    """Take the rows of ``raw`` received in ``week`` into the tables at ``root``; returns whether anything was done.

    A week that was taken in before changes nothing. ``raw`` still holds the earlier weeks.
    """
    stored = lambda name: versions.read_current_table(spark, root, name)
    loads = stored("loads")
    done = {r["load_week"]: r.asDict() for r in loads.collect()} if loads is not None else {}  # one row per week
    if week in done:
        return False
    cleaned = clean_events(received_in(raw, week))
    visits, hours = users.user_visits(cleaned), events_by_hour_and_type(cleaned)
    new_rows = visits.agg(F.sum("session_event_count")).first()[0] or 0
    own = checkpointed(visits.where(F.col("session_id").isNotNull()).select("session_id").distinct())
    load_week = F.lit(week).cast("date").alias("load_week")
    # The load that holds a session's processed events, and those that held them before.
    latest = own.select("session_id", load_week)
    replaced, met, updated, changing = latest.limit(0), own.count(), 0, received_in(raw, week)
    if done:
        earlier = checkpointed(stored("latest_loads").join(own, "session_id"))
        updated = earlier.count()
        latest = stored("latest_loads").join(own, "session_id", "left_anti").unionByName(latest)
        replaced = stored("replaced").unionByName(earlier)
        before = reduce(DataFrame.unionByName, [received_in(raw, w) for w in done])
        late = earlier.select("session_id")
        changing = changing.unionByName(before.join(F.broadcast(late) if updated <= FEW_SESSIONS else late, "session_id", "left_semi"))
        visits = checkpointed(merge_partials(stored("visits").unionByName(visits), users.VISIT))
        hours = stored("hours").unionByName(hours).groupBy("timestamp", "event_type").agg(F.sum("n").alias("n"))
    hours = checkpointed(hours)
    sessions = checkpointed(finalize_session_metrics(merge_partials(visits.join(own, "session_id", "left_semi"))))
    path = versions.new_version(f"{root}/events")
    marked = clean_events(changing).withColumn("has_session", F.col("session_id").isNotNull())
    with_sessions(marked, sessions, [*EVENT_KEYS, "has_session"]).withColumn("load_week", load_week).write.parquet(path)
    funnel = reports.conversion_funnel(hours, rows_col="n")
    stages = {r["stage"]: r for r in funnel.collect()}
    views, bought = stages["Page Views"], stages["Purchase"]
    done[week] = dict(zip(REPORT_COLUMNS, (week, new_rows, met - updated, updated, views["count"], bought["count"], bought["conversion_rate"])), path=path)
    rows = [[row[c] for c in (*REPORT_COLUMNS, "path")] for row in done.values()]
    tables = {
        "loads": spark.createDataFrame(rows, LOADS),
        "visits": visits,
        "latest_loads": latest,
        "replaced": replaced,
        "hours": hours,
        "profiles": users.user_profiles_of_visits(visits),
        "funnel": funnel,
        "heatmap": reports.conversion_heatmap(reports.conversion_by_time(hours, rows_col="n")),
    }
    versions.commit_tables(spark, root, tables)
    return True


def processed_events(spark: SparkSession, root: str) -> DataFrame:
    """Processed events of all weeks taken in so far, each session's from the last load that changed it."""
    written = spark.read.parquet(*[r["path"] for r in versions.read_current_table(spark, root, "loads").collect()])
    replaced = versions.read_current_table(spark, root, "replaced").toDF("__session", "__load")
    outdated = F.col("has_session") & (F.col("session_id") == F.col("__session")) & F.col("load_week").eqNullSafe(F.col("__load"))
    return written.join(replaced, outdated, "left_anti").select(*PROCESSED_COLUMNS)


def refresh_root(spark: SparkSession, folder: str) -> str:
    """Where the refresh of a folder's clickstream keeps its tables; a replaced clickstream starts anew."""
    return f"{job_dir(spark, folder, 'incremental_report_refresh')}/{input_version(spark, folder, 'clickstream*')}"


def incremental_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Takes in the clickstream week by week; what each week brought and the funnel after it."""
    raw, root = clickstream(spark, folder), refresh_root(spark, folder)
    for week in received_weeks(raw):
        apply_week(spark, root, raw, week)
    loads = versions.read_current_table(spark, root, "loads")
    return (spark.createDataFrame([], LOADS) if loads is None else loads).select(*REPORT_COLUMNS)


INCREMENTAL_REPORT_REFRESH_SQL = """
WITH e AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS load_week, session_id, lower(event_type) AS et FROM clickstream),
s AS (SELECT DISTINCT session_id, load_week, min(load_week) OVER (PARTITION BY session_id) AS first FROM e WHERE session_id IS NOT NULL),
n AS (SELECT load_week, count(*) FILTER (WHERE load_week = first) AS new_sessions,
             count(*) FILTER (WHERE load_week > first) AS updated_sessions FROM s GROUP BY 1),
w AS (SELECT load_week, count(*) AS new_rows, count(*) FILTER (WHERE et = 'page_view') AS v,
             count(*) FILTER (WHERE et = 'purchase') AS p FROM e GROUP BY 1)
SELECT load_week, new_rows, coalesce(new_sessions, 0) AS new_sessions, coalesce(updated_sessions, 0) AS updated_sessions,
       CAST(sum(v) OVER o AS BIGINT) AS page_views, CAST(sum(p) OVER o AS BIGINT) AS purchases,
       100.0 * sum(p) OVER o / nullif(sum(v) OVER o, 0) AS purchase_rate
FROM w LEFT JOIN n USING (load_week) WINDOW o AS (ORDER BY load_week)
"""
