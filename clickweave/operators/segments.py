"""User segments: current assignments, names, per-segment statistics and page counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.events import epoch_micros
from clickweave.operators.joins import hot_keys_of, skew_safe_join
from clickweave.operators.sessions import with_event_time
from clickweave.operators.visits import hour_of
from clickweave.schemas import USER_NUMERIC_COLUMNS


def current_segments(assignments: DataFrame) -> DataFrame:
    """One current segment per user: the latest assignment, ties to the smallest cluster.

    Rows without a cluster are ignored; exact repeats change nothing. The choice is a
    ``min`` over ``(-time, cluster, source)`` per user, an associative and commutative
    partial aggregate, so merging assignments in any order or in batches gives the same table.
    """
    key = F.struct(
        (-epoch_micros("assigned_at")).alias("neg_time"),
        F.col("cluster").alias("cluster"),
        F.col("source").alias("source"),
        F.col("assigned_at").alias("assigned_at"),
    )
    best = (
        assignments.where(F.col("cluster").isNotNull())
        .groupBy("user_id")
        .agg(F.min(key).alias("__best"))
    )
    return best.select(
        "user_id",
        F.col("__best.cluster").cast("int").alias("cluster"),
        F.col("__best.assigned_at").alias("assigned_at"),
        F.col("__best.source").alias("source"),
    )


def merge_segments(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of assignments into a current-segment table.

    Users only in the batch are inserted, users whose batch assignment is later replace
    theirs, all other users are kept as they are.
    """
    if current is None:
        return current_segments(batch)
    incoming = current_segments(batch)
    touched = current.join(incoming.select("user_id"), "user_id", "left_semi")
    untouched = current.join(incoming.select("user_id"), "user_id", "left_anti")
    return untouched.unionByName(current_segments(touched.unionByName(incoming)))


def name_segments(current: DataFrame, names: DataFrame) -> DataFrame:
    """Display name of every assigned segment, ``Cluster <n>`` when none is defined.

    The join to the names table is left to Catalyst, which broadcasts it when its size is
    under the broadcast threshold.
    """
    clusters = current.select("cluster").distinct()
    joined = clusters.join(names, clusters["cluster"] == names["cluster_id"], "left")
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.coalesce(F.col("cluster_name"), F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))).alias("cluster_name"),
    )


def join_cluster_features(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users present in both tables, with the cluster first and then their profile columns.

    Only ``user_id`` and ``cluster`` are taken from the segment side, so no columns clash.
    """
    seg = current.select("user_id", "cluster")
    prof_cols = [c for c in profiles.columns if c not in ("user_id", "cluster")]
    return seg.join(profiles, "user_id", "inner").select("user_id", "cluster", *prof_cols)


def cluster_stats(joined: DataFrame, numeric: list[str] = USER_NUMERIC_COLUMNS) -> DataFrame:
    """Per cluster, the mean of each numeric column and the number of users."""
    return joined.groupBy("cluster").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric],
        F.count(F.lit(1)).cast("bigint").alias("count"),
    )


def event_segments(events: DataFrame, current: DataFrame) -> DataFrame:
    """Tag each event with its user's current segment; users without one drop out.

    A very busy user is a hot join key: it is found by counting events per user (a partial
    aggregate) and split over several tasks; see ``operators.joins``.
    """
    rows = events.select("event_id", "user_id", "page_category")
    hot = hot_keys_of(rows, "user_id")
    return skew_safe_join(rows, current.select("user_id", "cluster"), "user_id", "inner", hot).select(
        "event_id", "user_id", "cluster", "page_category"
    )


def segment_at_event_time(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each event with the segment that its user had when it happened.

    That is the user's latest assignment made at or before the event; among equal times the smallest
    cluster counts. Assignments without a cluster are ignored. Events before any assignment, or without a user
    or valid time, stay with nulls. Copies of an event count once.

    Events and assignments are ordered together within each hour of a user, so a busy user is spread over many
    tasks; every hour starts with the last assignment of the hours before it.
    """
    once = with_event_time(events).select("event_id", "user_id", "event_time").dropDuplicates(["event_id"])
    placed = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    happened = once.where(placed).withColumn("hour", hour_of("event_time"))
    known = assignments.where(F.col("user_id").isNotNull() & F.col("assigned_at").isNotNull() & F.col("cluster").isNotNull())
    changes = known.groupBy("user_id", "assigned_at").agg(F.min("cluster").alias("cluster")).select(
        "user_id", hour_of("assigned_at").alias("hour"), F.struct("assigned_at", "cluster").alias("segment")
    )
    hours = changes.withColumn("busy", F.lit(False)).unionByName(
        happened.select("user_id", "hour", F.lit(True).alias("busy")).distinct(), allowMissingColumns=True
    ).groupBy("user_id", "hour").agg(F.max("segment").alias("segment"), F.bool_or("busy").alias("busy"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.withColumn("segment", F.last("segment", ignorenulls=True).over(earlier)).where("busy").drop("busy")
    # Without a time, an hour's first segment sorts before all else; at equal times a change sorts before events.
    moments = (
        happened.withColumn("is_event", F.lit(True))
        .unionByName(changes.withColumns({"event_time": F.col("segment.assigned_at"), "is_event": F.lit(False)}), allowMissingColumns=True)
        .unionByName(starts.withColumn("is_event", F.lit(False)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("user_id", "hour").orderBy("event_time", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    tagged = moments.withColumn("segment", F.last("segment", ignorenulls=True).over(so_far)).where("is_event")
    rest = once.where(~placed)
    return tagged.select("event_id", "user_id", "event_time", "segment.cluster", "segment.assigned_at").unionByName(
        rest, allowMissingColumns=True
    )


def segment_page_counts(events: DataFrame, current: DataFrame) -> DataFrame:
    """Events per (cluster, page category) for users with a current segment.

    Events are first counted per (user, page category), which collapses even the busiest
    user to a few rows inside each map task, so the join moves per-user counts instead of
    events and no hot user reaches a single reducer.
    """
    per_user = events.groupBy("user_id", "page_category").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_user.join(current.select("user_id", "cluster"), "user_id", "inner")
    return tagged.groupBy("cluster", "page_category").agg(F.sum("n").cast("bigint").alias("count"))


def top_pages_per_segment(counts: DataFrame, n: int = 5) -> DataFrame:
    """Each cluster's ``n`` most visited page categories, ties by category name.

    The window is partitioned by cluster over the already aggregated counts, and Spark
    applies the rank limit per partition before the window is computed.
    """
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), F.asc("page_category"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("cluster", "rank", "page_category", "count")


def customer_journey(counts: DataFrame, named: DataFrame) -> DataFrame:
    """Page categories visited per segment with the segment's display name; a frequency
    table that says nothing about the order of visits."""
    return counts.join(named, "cluster", "left").select("cluster", "page_category", "count", "cluster_name")


def segment_reassignments(assignments: DataFrame) -> DataFrame:
    """Users per (previous cluster, current cluster) among users assigned more than once.

    The previous assignment is the latest one strictly before the current one. Both are
    partial aggregates per user, joined on the user, so no user's history is gathered in
    one place.
    """
    current = current_segments(assignments)
    hot = hot_keys_of(assignments, "user_id")
    earlier = skew_safe_join(
        assignments, current.select("user_id", F.col("assigned_at").alias("__current_at")), "user_id", "inner", hot
    ).where(F.col("assigned_at") < F.col("__current_at"))
    previous = current_segments(earlier.drop("__current_at"))
    pairs = previous.select("user_id", F.col("cluster").alias("previous_cluster")).join(
        current.select("user_id", F.col("cluster").alias("current_cluster")), "user_id"
    )
    return pairs.groupBy("previous_cluster", "current_cluster").agg(F.count(F.lit(1)).alias("users"))
