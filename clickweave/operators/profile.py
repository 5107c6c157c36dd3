"""Profiling aggregations over the raw clickstream, before any cleaning.

Each profile is a single aggregation pass (map-side partial aggregation, then a small
final merge), so none of them gathers rows of a group in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickweave.functions.events import clean_double, parse_event_time


def table_profile(df: DataFrame) -> DataFrame:
    """One row per stored column: position, name, SQL type name, row count and column count."""
    spark = df.sparkSession
    fields = df.schema.fields
    columns = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    rows = df.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return columns.select(
        "position",
        "column_name",
        "data_type",
        rows.alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )


QUARTILES = (0.25, 0.5, 0.75)
#: Exact quantiles are looked up among the values within this share of all ranks around them.
NEIGHBOURHOOD = 0.001


def exact_quantiles(values: DataFrame, probabilities: tuple[float, ...] = QUARTILES) -> Column:
    """Exact quantiles of the only column of ``values``, interpolated, as an array to use in a select.

    A sketch gives bounds close to each quantile, which cut the values into a few ranges. The
    ranges' totals then tell which of them hold a wanted position, and only those are put in
    order. Bounds that are off make a range longer, never the result wrong. Nulls are skipped;
    without a value every quantile is null.
    """
    rows = values.toDF("value").where(F.col("value").isNotNull())
    counts = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    near = [min(max(p + side * NEIGHBOURHOOD, 0.0), 1.0) for p in probabilities for side in (-1, 1)]
    cuts = rows.agg(F.percentile_approx("value", near, 10_000)).scalar()
    above = reduce(add, [(F.col("value") > F.col("cuts")[i]).cast("int") for i in range(len(near))])
    placed = counts.withColumn("cuts", cuts).select("value", "n", above.alias("range"))
    total = counts.agg(F.sum("n")).scalar()
    positions = [(total - 1) * F.lit(p) for p in probabilities]
    wanted = [place for position in positions for place in (F.floor(position), F.ceil(position))]
    # One row per range: one window over them all, and a bounded broadcast.
    ends = placed.groupBy("range").agg(F.sum("n").alias("size")).withColumn("end", F.sum("size").over(Window.orderBy("range")))
    starts = ends.select("range", (F.col("end") - F.col("size")).alias("start"), "end")
    holding = starts.where(reduce(or_, [(place >= F.col("start")) & (place < F.col("end")) for place in wanted]))
    near = placed.join(F.broadcast(holding.select("range", "start")), "range")
    before = F.col("start") + F.sum("n").over(Window.partitionBy("range").orderBy("value")) - F.col("n")
    near = near.withColumn("before", before)
    at = lambda place: F.max(F.when((F.col("before") <= place) & (place < F.col("before") + F.col("n")), F.col("value")))
    found = near.agg(*[at(place).alias(f"v{i}") for i, place in enumerate(wanted)])
    between = [
        F.col(f"v{2 * i}") + (F.col(f"v{2 * i + 1}") - F.col(f"v{2 * i}")) * (position - F.floor(position))
        for i, position in enumerate(positions)
    ]
    return found.select(F.array(*between)).scalar()


def moment_aggs(col: str) -> list[Column]:
    """Aggregates for the number of values, their mean, sample deviation, minimum and maximum."""
    values = clean_double(col)
    return [
        F.count(values).cast("bigint").alias("count"),
        F.avg(values).alias("mean"),
        # stddev_samp is NaN for a single value; the summary reports null instead.
        F.when(F.count(values) >= 2, F.stddev_samp(values)).alias("std"),
        F.min(values).alias("min"),
        F.max(values).alias("max"),
    ]


def describe_numeric(df: DataFrame, col: str = "time_spent", exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of a numeric column; NaN counts as missing.

    ``exact`` uses interpolated exact quartiles (see ``exact_quantiles``); ``exact=False`` uses a
    mergeable quantile sketch with rank error of about ``1 / accuracy`` of the row count, in the
    same pass as the other figures.
    """
    values = clean_double(col)
    if exact:
        summary = df.agg(*moment_aggs(col)).withColumn("quartiles", exact_quantiles(df.select(values)))
    else:
        summary = df.agg(*moment_aggs(col), F.percentile_approx(values, list(QUARTILES), accuracy).alias("quartiles"))
    quartiles = [F.col("quartiles")[i].cast("double").alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    return summary.select("count", "mean", "std", "min", *quartiles, "max")


def missing_aggs(df: DataFrame) -> list[Column]:
    """Aggregates counting missing values per column; NaN counts as missing in floating columns."""
    aggs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).cast("bigint").alias(f.name))
    return aggs


def null_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing values per column in one pass; NaN counts as missing in floating columns."""
    wide = df.agg(*missing_aggs(df))
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")
    if only_missing:
        long = long.where(F.col("null_count") > 0)
    return long


def events_by_hour(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """Events per hour of day of the parsed event time; rows without a valid time are skipped."""
    hour = F.hour(parse_event_time(col)).cast("int")
    return df.select(hour.alias("hour")).where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("events")
    )


def value_counts(df: DataFrame, col: str, name: str = "events") -> DataFrame:
    """Rows per distinct non-null value of ``col``, exactly as stored."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def event_type_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "event_type")


def page_category_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "page_category")


def device_share(df: DataFrame) -> DataFrame:
    """Rows and percentage share per non-null device type; nulls are not in the denominator.

    The denominator sums the grouped counts in a scalar subquery, so no step moves all groups
    into one partition.
    """
    counts = value_counts(df, "device_type")
    total = counts.agg(F.sum("events")).scalar()
    return counts.select(
        "device_type",
        "events",
        (F.lit(100.0) * F.col("events") / total).alias("share_pct"),
    )


def preview(df: DataFrame, n: int = 5, order_by: str = "event_id") -> DataFrame:
    """The rows of the ``n`` smallest distinct ``order_by`` values, one row per value, ranked.

    Copies of a row share its ``order_by`` value. One pass takes the first rows, with room for copies;
    only if copies fill that room does another pass go on behind them.
    """
    found: dict = {}
    room = 20 * n
    order = [order_by, *[c for c in df.columns if c != order_by]]
    while len(found) < n:
        rest = df.where(F.col(order_by) > max(found) if found else F.col(order_by).isNotNull())
        rows = rest.orderBy(*order).limit(room).collect()
        for row in rows:
            found.setdefault(row[order_by], row)
        if len(rows) < room:
            break
    first = [(rank, *found[value]) for rank, value in enumerate(sorted(found)[:n], 1)]
    schema = T.StructType([T.StructField("rank", T.IntegerType()), *df.schema.fields])
    return df.sparkSession.createDataFrame(first, schema)
