"""User roll-ups from processed events: metrics, modal device and referrer, profiles.

Means are over a user's event rows, each repeating its session's totals, so a session
weighs by its number of rows; ``total_purchases`` likewise adds a session's purchases once
per row. Partial aggregation keeps a very busy user from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import clean_double
from clickweave.operators.sessions import finalize_session_metrics, merge_partials, partial_session_aggs
from clickweave.schemas import USER_NUMERIC_COLUMNS
from clickweave.workspace import checkpointed


def _metric_aggs():
    return [
        F.avg("session_event_count").alias("avg_events_per_session"),
        F.avg("pageview_count").alias("avg_pageviews_per_session"),
        F.avg("click_count").alias("avg_clicks_per_session"),
        F.avg("add_to_cart_count").alias("avg_add_to_cart_per_session"),
        F.sum("purchase_count").cast("bigint").alias("total_purchases"),
        F.avg("avg_time_spent").alias("avg_time_spent"),
        F.avg("session_duration_minutes").alias("avg_session_duration"),
        F.avg("is_bounce").alias("bounce_rate"),
        F.count_distinct("session_id").cast("bigint").alias("session_count"),
    ]


def _mode_aggs():
    # Deterministic mode: on a tie the value that sorts first (by code point) wins.
    return [
        F.mode("device_type", True).alias("most_used_device"),
        F.mode("referrer", True).alias("most_common_referrer"),
    ]


def user_metrics(processed: DataFrame) -> DataFrame:
    """Per-user behaviour metrics with event-weighted means and the distinct session count."""
    return processed.groupBy("user_id").agg(*_metric_aggs())


def user_modal_device_referrer(processed: DataFrame) -> DataFrame:
    """Each user's most used device and most common referrer; ties go to the first value."""
    return processed.groupBy("user_id").agg(*_mode_aggs())


def user_profiles(processed: DataFrame) -> DataFrame:
    """``user_metrics`` followed by ``user_modal_device_referrer``, for processed events (nothing missing but times).

    Events are first added up per ``VISIT``, in plain numbers that need no sorting; counting values per user right
    from the events would sort them all. Only the far fewer visits are then rolled up per user.
    """
    added = ["purchase_count", *(source for source, _ in _WEIGHTED)]
    visits = checkpointed(processed.groupBy(*VISIT).agg(F.count(F.lit(1)).alias("events"), *[F.sum(c).alias(c) for c in added]))
    metrics = visits.groupBy("user_id").agg(
        *[(F.sum(source) / F.sum("events")).alias(name) for source, name in _WEIGHTED],
        F.sum("purchase_count").cast("bigint").alias("total_purchases"),
        F.count_distinct("session_id").cast("bigint").alias("session_count"),
    )
    device = _most_common(visits, "device_type", "most_used_device", "events")
    referrer = _most_common(visits, "referrer", "most_common_referrer", "events")
    return metrics.join(device, "user_id").join(referrer, "user_id").select(*PROFILE_COLUMNS)


def approx_user_session_counts(events: DataFrame, bits: int = 14) -> DataFrame:
    """Estimated distinct sessions per user with a HyperLogLog sketch per user.

    A sketch is as small as its few entries for most users and never exceeds ``2 ** bits``
    registers, and no (user, session) pairs are shuffled. The relative standard deviation is
    about ``0.83 / 2 ** (bits / 2)``, under 1% by default.
    """
    return (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", bits)).cast("double").alias("approx_sessions"))
    )


PROFILE_COLUMNS = ["user_id", *USER_NUMERIC_COLUMNS, "most_used_device", "most_common_referrer"]

# Session values that user metrics average over events, with the metric each one feeds.
_WEIGHTED = [
    ("session_event_count", "avg_events_per_session"),
    ("pageview_count", "avg_pageviews_per_session"),
    ("click_count", "avg_clicks_per_session"),
    ("add_to_cart_count", "avg_add_to_cart_per_session"),
    ("avg_time_spent", "avg_time_spent"),
    ("session_duration_minutes", "avg_session_duration"),
    ("is_bounce", "bounce_rate"),
]


#: What a visit is: the rows of a user in a session with one device and one referrer.
VISIT = ["user_id", "session_id", "device_type", "referrer"]


def user_visits(events: DataFrame) -> DataFrame:
    """Mergeable session metrics per ``VISIT`` of cleaned events: all that profiles need, from one pass over them.

    Users, devices and referrers are filled with ``unknown``; a missing session stays null. The result is
    checkpointed, since several roll-ups read it.
    """
    filled = events.withColumns({c: F.coalesce(F.col(c), F.lit("unknown")) for c in VISIT if c != "session_id"})
    sums = partial_session_aggs(F.col("event_type"), clean_double("time_spent"), F.col("timestamp"))
    return checkpointed(filled.groupBy(*VISIT).agg(*sums))


def user_metrics_of_visits(visits: DataFrame) -> DataFrame:
    """User metrics from ``user_visits``, without joining session metrics onto every event.

    A user's event-weighted mean of a session value is the sum, over the user's sessions, of
    (the user's rows in that session x the value), divided by the user's rows. So the session metrics
    are joined to one row per user and session. The result equals ``user_metrics`` of the processed
    events (rows without a session counting zero metrics).
    """
    sessions = finalize_session_metrics(merge_partials(visits.where(F.col("session_id").isNotNull())))
    pairs = visits.groupBy("user_id", "session_id").agg(F.sum("session_event_count").alias("__n"))
    # Rows without a session match nothing; a per-user key spreads them over partitions.
    join_key = F.coalesce(F.col("session_id"), F.concat(F.lit("\u0000"), F.col("user_id")))
    values = sessions.select(
        F.col("session_id").alias("__key"),
        *[F.col(c) for c in ("session_event_count", "pageview_count", "click_count", "add_to_cart_count", "purchase_count")],
        F.coalesce(F.col("avg_time_spent"), F.lit(0.0)).alias("avg_time_spent"),
        F.coalesce(F.col("session_duration_minutes"), F.lit(0.0)).alias("session_duration_minutes"),
        F.when(F.col("pageview_count") == 1, 1).otherwise(0).alias("is_bounce"),
    )
    joined = pairs.withColumn("__key", join_key).join(values, "__key", "left")
    n = F.col("__n")
    weighted = [
        (F.sum(n * F.coalesce(F.col(src), F.lit(0))) / F.sum(n)).cast("double").alias(dst) for src, dst in _WEIGHTED
    ]
    return joined.groupBy("user_id").agg(
        *weighted[:4],
        F.sum(n * F.coalesce(F.col("purchase_count"), F.lit(0))).cast("bigint").alias("total_purchases"),
        *weighted[4:],
        F.count_distinct(F.coalesce(F.col("session_id"), F.lit("unknown"))).cast("bigint").alias("session_count"),
    )


def _most_common(visits: DataFrame, column: str, name: str, events: str = "session_event_count") -> DataFrame:
    """Each user's most frequent value of ``column`` by the number of ``events``; ties go to the first value."""
    counts = visits.groupBy("user_id", column).agg(F.sum(events).alias("n"))
    return counts.groupBy("user_id").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias(name))


def user_profiles_of_visits(visits: DataFrame) -> DataFrame:
    """``user_metrics_of_visits`` with each user's most used device and referrer."""
    device = _most_common(visits, "device_type", "most_used_device")
    referrer = _most_common(visits, "referrer", "most_common_referrer")
    return user_metrics_of_visits(visits).join(device, "user_id").join(referrer, "user_id").select(*PROFILE_COLUMNS)
