"""Preprocessing stage: raw click events to the processed events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import (
    fill_columns,
    flag,
    lowercase_categoricals,
    page_domain,
    parse_event_time,
    weekday_name,
    weekday_number,
    weekend_flag,
)
from clickweave.operators.sessions import attach_session_metrics, session_metrics
from clickweave.schemas import CATEGORICAL_COLUMNS, column_names, CLICKSTREAM
from clickweave.workspace import checkpointed

PROCESSED_COLUMNS = [
    *column_names(CLICKSTREAM),
    "hour",
    "day",
    "day_of_week",
    "is_weekend",
    "page_domain",
    "session_event_count",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "purchase_count",
    "avg_time_spent",
    "session_start",
    "session_end",
    "session_duration_minutes",
    "is_returning_user",
    "is_bounce",
]

_FILL_NUMERIC = [
    "time_spent",
    "hour",
    "day",
    "day_of_week",
    "session_event_count",
    "pageview_count",
    "click_count",
    "add_to_cart_count",
    "purchase_count",
    "avg_time_spent",
    "session_duration_minutes",
]
_FILL_TEXT = [
    "user_id",
    "session_id",
    "page_category",
    "page_url",
    "event_type",
    "device_type",
    "referrer",
    "ip_address",
    "browser",
    "page_domain",
]


def event_times(raw: DataFrame, source: str = "timestamp") -> DataFrame:
    """Parsed event time and its calendar parts: hour, day of month, weekday (Monday 0),
    weekday name and weekend flag. All but the weekend flag are null without a valid time."""
    ts = parse_event_time(source)
    return raw.withColumn("event_time", ts).withColumns(
        {
            "hour": F.hour("event_time").cast("int"),
            "day": F.dayofmonth("event_time").cast("int"),
            "day_of_week": weekday_number("event_time"),
            "weekday_name": weekday_name("event_time"),
            "is_weekend": weekend_flag(weekday_number("event_time")),
        }
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Row-level cleaning: parsed time with calendar parts, lower-cased categoricals and the
    page domain. Row count and order of columns of ``raw`` are kept; ``timestamp`` becomes the
    parsed time."""
    timed = event_times(raw).drop("weekday_name")
    timed = timed.withColumn("timestamp", F.col("event_time")).drop("event_time")
    lowered = lowercase_categoricals(timed, CATEGORICAL_COLUMNS)
    return lowered.withColumn("page_domain", page_domain("page_url"))


EVENT_LEVEL_COLUMNS = PROCESSED_COLUMNS[: PROCESSED_COLUMNS.index("page_domain") + 1]


def processed_event_columns(raw: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The event-level columns of the processed events, without session metrics.

    Joining session metrics keeps every row once and changes none of these columns, so
    reports that use only event type, time, user, category or domain read this cheaper plan:
    no session aggregation and no shuffle of the events.
    """
    cleaned = clean_events(raw)
    numeric = [c for c in _FILL_NUMERIC if c in EVENT_LEVEL_COLUMNS]
    text = [c for c in _FILL_TEXT if c in EVENT_LEVEL_COLUMNS]
    return fill_columns(cleaned, numeric, text).select(*EVENT_LEVEL_COLUMNS, *extra)


#: Columns that tell processed events apart: those of the collector, and those of an exported line.
EVENT_KEYS = ["event_id", "received_at"]
LINE_KEYS = ["line_id", "file_name", "line_no"]


def preprocess_events(raw: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Processed events: cleaned rows, their session's metrics and flags, missing values filled.

    Session metrics are computed on the cleaned rows before filling, so a missing dwell time
    is skipped by the session mean rather than averaged as 0. Rows without a session get zero
    metrics and the session id ``unknown``; null timestamps stay null.
    """
    cleaned = clean_events(raw)
    # Joining reads the sessions twice, once for the hot ones; they are kept, so that events are not rolled up twice.
    sessions = checkpointed(session_metrics(cleaned, time_col="timestamp"))
    return with_sessions(cleaned, sessions, keys)


def with_sessions(cleaned: DataFrame, sessions: DataFrame, keys: list[str] = EVENT_KEYS) -> DataFrame:
    """Processed events from cleaned ones and the metrics of all their sessions."""
    joined = attach_session_metrics(cleaned, sessions)
    flagged = joined.withColumns(
        {
            "is_returning_user": flag(F.col("session_event_count") > 1),
            "is_bounce": flag(F.col("pageview_count") == 1),
        }
    )
    filled = fill_columns(flagged, _FILL_NUMERIC, _FILL_TEXT)
    return filled.select(*keys, *[c for c in PROCESSED_COLUMNS if c not in EVENT_KEYS])


def preprocess_lines(accepted: DataFrame) -> DataFrame:
    """Processed events of exported lines, known by ``LINE_KEYS`` instead of an event id."""
    return preprocess_events(accepted.withColumn("timestamp", F.col("timestamp").cast("string")), LINE_KEYS)
