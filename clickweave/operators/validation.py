"""Row checks of raw click events against the event schema and value rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.events import lowercase, parse_event_time
from clickweave.schemas import EVENT_TYPES, PAGE_CATEGORIES

# Reason codes, in report order.
REASONS = ["missing_session", "bad_timestamp", "bad_event_type", "bad_category", "bad_time_spent"]


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, the array of failed checks of each row (empty when it passes)."""
    et = lowercase("event_type")
    cat = lowercase("page_category")
    ts = F.col("time_spent")
    checks = [
        F.col("session_id").isNull(),
        parse_event_time("timestamp").isNull(),
        et.isNull() | ~et.isin(EVENT_TYPES),
        cat.isNull() | ~cat.isin(PAGE_CATEGORIES),
        ts.isNotNull() & (F.isnan(ts) | (ts < 0)),
    ]
    flagged = F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)])
    return raw.withColumn("reasons", F.filter(flagged, lambda x: x.isNotNull()))


def failed_checks(checked: DataFrame) -> DataFrame:
    """One row per (event_id, failed check) with the number of input rows of that event.

    Copies of an event fail the same checks, so counting rows per (event, reason) gives the
    copies; the count is a partial aggregate, so many copies never meet in one task.
    """
    exploded = checked.select("event_id", F.explode("reasons").alias("reason"))
    return exploded.groupBy("event_id", "reason").agg(F.count(F.lit(1)).alias("copies"))


VALIDATE_CLICKSTREAM_SQL = f"""
WITH r AS (
  SELECT event_id, unnest([
    CASE WHEN session_id IS NULL THEN 'missing_session' END,
    CASE WHEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp' END,
    CASE WHEN lower(event_type) IS NULL OR lower(event_type) NOT IN ({", ".join(repr(x) for x in EVENT_TYPES)})
         THEN 'bad_event_type' END,
    CASE WHEN lower(page_category) IS NULL OR lower(page_category) NOT IN ({", ".join(repr(x) for x in PAGE_CATEGORIES)})
         THEN 'bad_category' END,
    CASE WHEN time_spent IS NOT NULL AND (isnan(time_spent) OR time_spent < 0) THEN 'bad_time_spent' END
  ]) AS reason FROM clickstream)
SELECT event_id, reason, count(*) AS copies FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""
