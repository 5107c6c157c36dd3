"""Declared schemas of the clickstream tables and the fixed event vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw click events as the collector delivers them (event time is still text).
CLICKSTREAM = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("page_category", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("time_spent", T.DoubleType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)

# One line of a nightly CSV export file.
EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SEGMENT_NAMES = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("cluster_name", T.StringType()),
    ]
)

USER_SEGMENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

SESSION_SCORES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("model_run", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "clickstream": CLICKSTREAM,
    "export_lines": EXPORT_LINES,
    "segment_names": SEGMENT_NAMES,
    "user_segments": USER_SEGMENTS,
    "session_scores": SESSION_SCORES,
}

# Header and field order of the CSV export files.
EXPORT_FIELDS = [
    "user_id",
    "session_id",
    "timestamp",
    "page_category",
    "page_url",
    "event_type",
    "device_type",
    "referrer",
    "time_spent",
    "ip_address",
    "browser",
]

# Columns that are lower-cased during cleaning.
CATEGORICAL_COLUMNS = ["page_category", "event_type", "device_type", "referrer", "browser"]

# Valid event types and page categories after lower-casing.
EVENT_TYPES = ["page_view", "click", "add_to_cart", "remove_from_cart", "purchase"]
PAGE_CATEGORIES = ["home", "product", "category", "cart", "checkout", "payment", "confirmation"]

# Weekday short names, Monday first (weekday number 0).
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Funnel stages: display name and the event type each one counts.
FUNNEL_STAGES = [
    ("Page Views", "page_view"),
    ("Clicks", "click"),
    ("Add to Cart", "add_to_cart"),
    ("Purchase", "purchase"),
]

# Session metric columns, in table order.
SESSION_METRIC_COLUMNS = [
    "session_event_count",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "purchase_count",
    "avg_time_spent",
    "session_start",
    "session_end",
    "session_duration_minutes",
]

# Numeric user profile columns, in profile and feature-vector order.
USER_NUMERIC_COLUMNS = [
    "avg_events_per_session",
    "avg_pageviews_per_session",
    "avg_clicks_per_session",
    "avg_add_to_cart_per_session",
    "total_purchases",
    "avg_time_spent",
    "avg_session_duration",
    "bounce_rate",
    "session_count",
]
USER_CATEGORICAL_COLUMNS = ["most_used_device", "most_common_referrer"]

# Conversion model inputs: numeric block first, then the categorical indicators.
CONVERSION_NUMERIC_COLUMNS = [
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "session_duration_minutes",
    "avg_time_spent",
    "is_weekend",
    "hour",
    "is_returning_user",
]
CONVERSION_CATEGORICAL_COLUMNS = ["device_type", "referrer", "page_category"]


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
