"""Report tables: funnel, drop-offs, time-of-week conversion, per-user event pivot, confusion
matrix, accuracy and the insight summary.

Reports over the full event table are single aggregation passes; the steps that reshape
their (bounded) results into report form run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.schemas import EVENT_TYPES, FUNNEL_STAGES, WEEKDAY_NAMES


def _events_where(condition: Column, rows_col: str | None) -> Column:
    """Number of events that meet ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col(rows_col))), F.lit(0)) if rows_col else F.count_if(condition)


def conversion_funnel(events: DataFrame, stages: list[tuple[str, str]] = FUNNEL_STAGES, rows_col: str | None = None) -> DataFrame:
    """Event totals per funnel stage, each as a percentage of the first stage.

    Counts are events, not users, in any order, so a later stage can exceed the first. The
    rate is null when the first stage has no events. One global aggregation pass. With ``rows_col``
    a row stands for as many events as that column says.
    """
    counts = events.agg(*[_events_where(F.col("event_type") == et, rows_col).alias(f"s{i}") for i, (_, et) in enumerate(stages)])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("count"))
            for i, (name, _) in enumerate(stages)
        ]
    )
    long = counts.select(F.col("s0").alias("__base"), F.inline(rows))
    return long.select(
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.lit(100.0) * F.col("count"), F.nullif(F.col("__base"), F.lit(0))).cast("double").alias("conversion_rate"),
    )


def funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Each stage's count minus the next stage's count; negative drop-offs are valid.

    The window runs over the four funnel rows only.
    """
    w = Window.orderBy("stage_order")
    return (
        funnel.select(
            "stage_order",
            "stage",
            F.lead("stage").over(w).alias("next_stage"),
            (F.col("count") - F.lead("count").over(w)).cast("bigint").alias("dropoff"),
        )
        .where(F.col("next_stage").isNotNull())
    )


def conversion_by_time(events: DataFrame, time_col: str = "timestamp", rows_col: str | None = None) -> DataFrame:
    """Events, purchases and purchase rate per hour of day and weekday of the event time.

    Rows without an event time are skipped; cells without rows are absent, which keeps "no
    traffic" apart from a 0% rate. ``rows_col`` as in ``conversion_funnel``.
    """
    ts = F.col(time_col)
    keyed = events.where(ts.isNotNull()).select(
        F.hour(ts).cast("int").alias("hour_of_day"),
        F.weekday(ts).cast("int").alias("day_index"),
        F.col("event_type"),
        *([rows_col] if rows_col else []),
    )
    agg = keyed.groupBy("hour_of_day", "day_index").agg(
        _events_where(F.lit(True), rows_col).alias("total_events"),
        _events_where(F.col("event_type") == "purchase", rows_col).alias("conversions"),
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return agg.select(
        "hour_of_day",
        F.when(F.col("day_index").isNotNull(), F.element_at(names, F.col("day_index") + 1)).alias("day_of_week"),
        "day_index",
        F.col("total_events").cast("bigint").alias("total_events"),
        F.col("conversions").cast("bigint").alias("conversions"),
        (F.lit(100.0) * F.col("conversions") / F.col("total_events")).alias("conversion_rate"),
    )


def conversion_heatmap(by_time: DataFrame) -> DataFrame:
    """Purchase rate with hours as rows and the seven weekdays as columns, 0 where a cell has
    no rows. All weekday columns always exist (the pivot values are fixed, so no extra pass
    is made to discover them)."""
    wide = by_time.groupBy("hour_of_day").pivot("day_of_week", WEEKDAY_NAMES).agg(F.first("conversion_rate"))
    return wide.select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        *[F.coalesce(F.col(d), F.lit(0.0)).cast("double").alias(d) for d in WEEKDAY_NAMES],
    )


def user_event_pivot(events: DataFrame, types: list[str] = EVENT_TYPES) -> DataFrame:
    """Per user, the number of rows of each event type, zero-filled; other types not counted."""
    return events.groupBy("user_id").agg(
        *[F.count_if(F.col("event_type") == t).cast("bigint").alias(t) for t in types]
    )


def referrer_conversion(rows: DataFrame) -> DataFrame:
    """Per entry referrer (the referrer of each session's first row): sessions, converted
    sessions, conversion rate and bounce rate, both in percent."""
    return rows.groupBy("referrer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("converted").cast("bigint").alias("converted_sessions"),
        (F.lit(100.0) * F.avg("converted")).alias("conversion_rate"),
        (F.lit(100.0) * F.avg("is_bounce")).alias("bounce_rate"),
    )


def confusion_counts(predictions: DataFrame, actual: str = "converted", predicted: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) label pair that occurs."""
    return predictions.groupBy(
        F.col(actual).cast("int").alias("converted"), F.col(predicted).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def confusion_matrix(counts: DataFrame, labels: tuple[int, int] = (0, 1)) -> DataFrame:
    """Zero-filled cross-tab with ``All`` totals, from confusion counts.

    Every row and column exists even when a label never occurs; the input has at most four
    rows.
    """
    spark = counts.sparkSession
    actual_rows = spark.createDataFrame([(str(a), i) for i, a in enumerate([*labels, "All"])], "Actual string, __ord int")
    cells = counts.select(
        F.col("converted").cast("string").alias("Actual"),
        F.col("prediction").cast("string").alias("__pred"),
        "sessions",
    )
    with_totals = cells.unionByName(
        cells.select(F.lit("All").alias("Actual"), "__pred", "sessions")
    )
    wide = with_totals.groupBy("Actual").pivot("__pred", [str(p) for p in labels]).agg(F.sum("sessions"))
    out = actual_rows.join(wide, "Actual", "left")
    cols = [F.coalesce(F.col(str(p)), F.lit(0)).cast("bigint").alias(str(p)) for p in labels]
    out = out.select("Actual", "__ord", *cols)
    total = sum((F.col(str(p)) for p in labels), F.lit(0))
    return out.withColumn("All", total.cast("bigint")).orderBy("__ord").drop("__ord")


def prediction_accuracy(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per model run: scored sessions that have events, correct predictions and accuracy.

    Scored sessions missing from ``flags`` are left out; a run none of whose sessions has
    events still gets a row, with accuracy null.
    """
    joined = scores.select("model_run", "session_id", "prediction").join(
        flags.select("session_id", "converted"), "session_id", "left"
    )
    agg = joined.groupBy("model_run").agg(
        F.count("converted").alias("sessions"),
        F.count_if(F.col("prediction") == F.col("converted")).alias("correct"),
    )
    return agg.select(
        "model_run",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("correct").cast("bigint").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.nullif(F.col("sessions"), F.lit(0)).cast("double")).alias("accuracy"),
    )


def accuracy(predictions: DataFrame, label: str = "converted", predicted: str = "prediction") -> DataFrame:
    """Unweighted share of rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("accuracy"))


# Fixed wording of the insight report.
INSIGHT_TITLES = [
    "Customer segments",
    "Conversion funnel",
    "Peak conversion times",
    "Predictive factors",
    "Customer journey",
]
INSIGHT_RECOMMENDATIONS = [
    "Tailor campaigns and landing pages to each segment instead of one message for all users.",
    "Work on the stage with the largest drop-off first; small gains there lift every later stage.",
    "Schedule promotions and staff support for the hours and weekdays with the highest purchase rates.",
    "Watch the leading factors in dashboards and test changes that move them.",
    "Surface the page categories each segment visits most on its entry pages.",
]
PEAK_TIMES_DESCRIPTION = "Purchase rates vary by hour of day and weekday; see the conversion heatmap."
PEAK_TIMES_DETAILS = ["Compare rates only where a cell has traffic: empty cells in the heatmap are shown as 0."]
JOURNEY_DESCRIPTION = "Segments differ in the page categories they visit; see the customer journey report."
JOURNEY_DETAILS = ["The journey report counts page visits per segment; it does not describe the order of visits."]


def business_insights(names: DataFrame, funnel: DataFrame, dropoff: DataFrame, top3: DataFrame) -> DataFrame:
    """Five-row insight report: segments, funnel result with drop-offs, peak times, top
    predictive factors and journey, each with a recommendation.

    All inputs are small report tables (segment names, the four-row funnel, its three
    drop-offs and the top three features), each folded to one row with ordered
    ``collect_list`` before the rows are assembled.
    """
    spark = names.sparkSession
    seg = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("cluster_id", "cluster_name"))).alias("items"),
    ).select(
        F.lit(1).alias("insight_order"),
        F.format_string("%d customer segments are defined.", F.col("n")).alias("description"),
        F.transform(
            "items", lambda s: F.format_string("%s (Cluster %d)", s["cluster_name"], s["cluster_id"])
        ).alias("details"),
    )
    purchase_rate = funnel.where(F.col("stage") == "Purchase").select(F.round(F.col("conversion_rate"), 1)).scalar()
    drops = dropoff.agg(F.sort_array(F.collect_list(F.struct("stage_order", "stage", "next_stage", "dropoff"))).alias("items"))
    fun = drops.select(
        F.lit(2).alias("insight_order"),
        F.when(
            purchase_rate.isNull(),
            F.lit("Purchases cannot be compared with page views: there are no page views."),
        )
        .otherwise(F.format_string("Purchases equal %.1f%% of page view events.", purchase_rate))
        .alias("description"),
        F.transform(
            "items",
            lambda s: F.format_string("Drop-off between %s and %s: %d events", s["stage"], s["next_stage"], s["dropoff"]),
        ).alias("details"),
    )
    feats = top3.agg(F.sort_array(F.collect_list(F.struct("rank", "feature"))).alias("items")).select(
        F.lit(4).alias("insight_order"),
        F.concat(
            F.lit("The strongest predictors of conversion are "),
            F.array_join(F.transform("items", lambda s: s["feature"]), ", "),
            F.lit("."),
        ).alias("description"),
        F.transform("items", lambda s: F.format_string("%d. %s", s["rank"], s["feature"])).alias("details"),
    )
    fixed = spark.createDataFrame(
        [(3, PEAK_TIMES_DESCRIPTION, PEAK_TIMES_DETAILS), (5, JOURNEY_DESCRIPTION, JOURNEY_DETAILS)],
        "insight_order int, description string, details array<string>",
    )
    body = seg.unionByName(fun).unionByName(feats).unionByName(fixed)
    text = spark.createDataFrame(
        [(i + 1, t, r) for i, (t, r) in enumerate(zip(INSIGHT_TITLES, INSIGHT_RECOMMENDATIONS))],
        "insight_order int, title string, recommendation string",
    )
    return (
        text.join(body, "insight_order", "left")
        .select(
            F.col("insight_order").cast("int").alias("insight_order"),
            "title",
            "description",
            F.col("details").cast("array<string>").alias("details"),
            "recommendation",
        )
        .orderBy("insight_order")
    )
