"""Session roll-ups: metrics, flags, first events and incremental merges.

A session is identified by ``session_id`` alone, even when several users share it. Session
metrics are kept as mergeable partial aggregates (counts, dwell sum and count, first and last
time), so one batch, many batches or a stream of micro-batches all reach the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import clean_double, duration_minutes, flag, lowercase, parse_event_time
from clickweave.operators.joins import hot_keys_by_count, skew_safe_join
from clickweave.schemas import SESSION_METRIC_COLUMNS

# Mergeable state behind the session metric columns.
PARTIAL_COLUMNS = [
    "session_event_count",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "purchase_count",
    "dwell_sum",
    "dwell_count",
    "session_start",
    "session_end",
]


def with_event_time(df: DataFrame, source: str = "timestamp", target: str = "event_time") -> DataFrame:
    """Add the parsed, zone-free event time unless ``target`` already holds one."""
    if target in df.columns:
        return df
    return df.withColumn(target, parse_event_time(source))


def partial_session_aggs(event_type: Column, dwell: Column, event_time: Column) -> list[Column]:
    """Aggregate expressions for one batch of a session's rows."""
    et = lowercase(event_type)
    return [
        F.count(F.lit(1)).alias("session_event_count"),
        F.count_if(et == "page_view").alias("pageview_count"),
        F.count_if(et == "click").alias("click_count"),
        F.count_if(et == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(et == "purchase").alias("purchase_count"),
        F.sum(dwell).alias("dwell_sum"),
        F.count(dwell).alias("dwell_count"),
        F.min(event_time).alias("session_start"),
        F.max(event_time).alias("session_end"),
    ]


def session_partials(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per-session partial aggregates of ``events`` (rows without a session are left out).

    The aggregation is partial-then-final, so a session holding a large share of all rows is
    reduced inside each map task before the shuffle.
    """
    ev = events if time_col in events.columns else with_event_time(events, target=time_col)
    return (
        ev.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(*partial_session_aggs(F.col("event_type"), clean_double("time_spent"), F.col(time_col)))
    )


def merge_partials(partials: DataFrame, keys: list[str] = ["session_id"]) -> DataFrame:
    """Combine several partial rows per session, or per ``keys``, into one (sums add, times take min and max)."""
    return partials.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in PARTIAL_COLUMNS[:5]],
        F.sum("dwell_sum").alias("dwell_sum"),
        F.sum("dwell_count").alias("dwell_count"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )


def finalize_session_metrics(partials: DataFrame, keep_state: bool = False) -> DataFrame:
    """Session metric columns from partial aggregates; ``keep_state`` keeps the dwell state."""
    avg = F.when(F.col("dwell_count") > 0, F.col("dwell_sum") / F.col("dwell_count"))
    cols = [
        F.col("session_id"),
        *[F.col(c).cast("bigint").alias(c) for c in PARTIAL_COLUMNS[:5]],
        avg.cast("double").alias("avg_time_spent"),
        F.col("session_start"),
        F.col("session_end"),
        duration_minutes("session_start", "session_end").alias("session_duration_minutes"),
    ]
    if keep_state:
        cols += [F.col("dwell_sum"), F.col("dwell_count").cast("bigint").alias("dwell_count")]
    return partials.select(*cols)


def session_metrics(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One row per session: event and funnel counts, mean dwell, first and last time, duration.

    Event types are compared lower-cased; NaN and null dwell times are skipped by the mean;
    unparsable event times are ignored by the first and last time.
    """
    return finalize_session_metrics(session_partials(events, time_col))


def session_flags(sessions: DataFrame) -> DataFrame:
    """Returning-user, bounce and converted flags per session.

    ``is_returning_user`` means the session has more than one row; ``is_bounce`` means exactly
    one page view whatever else happened; ``converted`` means at least one purchase.
    """
    return sessions.select(
        "session_id",
        flag(F.col("session_event_count") > 1).alias("is_returning_user"),
        flag(F.col("pageview_count") == 1).alias("is_bounce"),
        flag(F.col("purchase_count") > 0).alias("converted"),
    )


def attach_session_metrics(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left-join each event to its session's metrics.

    Rows without a session spread over all partitions, and a session holding a large share
    of the rows (found from the session table's own counts) is split over several tasks; see
    ``operators.joins``. Each task holds its share of the sessions, a row each, in a hash table, so
    the far larger events are not sorted and never spill.
    """
    hot = hot_keys_by_count(sessions, "session_id", "session_event_count")
    right = sessions.select("session_id", *SESSION_METRIC_COLUMNS)
    return skew_safe_join(events, right, "session_id", "left", hot, "shuffle_hash")


def session_first_event(events: DataFrame, order_by: str = "event_id", cols: list[str] | None = None) -> DataFrame:
    """Each session's row with the smallest ``order_by`` value (arrival order, not event time).

    The smallest value per session comes first: a partial aggregate that needs no sorting, unlike one over whole
    rows with texts. Only the events that have it are then compared as a whole, as copies may differ. Neither step
    gathers a session's rows in one place.
    """
    cols = cols or [c for c in events.columns if c not in ("session_id", order_by)]
    known = events.where(F.col("session_id").isNotNull()).select("session_id", order_by, *cols)
    # A missing value comes before all others.
    least = F.when(F.count(F.lit(1)) == F.count(order_by), F.min(order_by)).alias("__least")
    starts = known.groupBy("session_id").agg(least).withColumnRenamed("session_id", "__session")
    at_start = (F.col("session_id") == F.col("__session")) & F.col(order_by).eqNullSafe(F.col("__least"))
    first = (
        known.join(starts.hint("shuffle_hash"), at_start, "left_semi")
        .groupBy("session_id")
        .agg(F.min(F.struct(F.col(order_by), *[F.col(c) for c in cols])).alias("__first"))
    )
    return first.select("session_id", F.col(f"__first.{order_by}").alias(order_by), *[F.col(f"__first.{c}").alias(c) for c in cols])


def merge_session_batch(current_state: DataFrame, batch_events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Merge a later batch of events into a session table that carries its dwell state.

    Only sessions with new rows change: their partial aggregates are added to the stored ones.
    New sessions are inserted and all other rows pass through untouched. Returns the full
    new table, state columns included.
    """
    batch = session_partials(batch_events, time_col)
    stored = current_state.select("session_id", *PARTIAL_COLUMNS)
    touched = stored.join(batch.select("session_id"), "session_id", "left_semi")
    untouched = current_state.join(batch.select("session_id"), "session_id", "left_anti")
    merged = finalize_session_metrics(merge_partials(touched.unionByName(batch)), keep_state=True)
    return untouched.select(*merged.columns).unionByName(merged)
