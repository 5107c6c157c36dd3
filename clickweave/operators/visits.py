"""How visits unfold: steps between page categories, ordered funnels, visits split by inactivity, carts left
behind, and users coming back in later weeks.

A session or user may hold a large share of all events. Events are therefore ordered within hours (or half
hours) of it, each by a task of its own, and only what sums up an hour is brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.events import duration_minutes, epoch_micros, flag, lowercase
from clickweave.operators.sessions import with_event_time

#: Stages of the funnel: event type and name, in order.
FUNNEL = {"page_view": "Page Views", "click": "Clicks", "add_to_cart": "Add to Cart", "purchase": "Purchase"}
#: A visit ends when the user does nothing for so long; a cart is abandoned if nothing is bought for so long.
INACTIVITY = "INTERVAL 30 MINUTES"
#: Events that a task puts in order at once, at a few hundred bytes each.
ROWS_PER_TASK = 250_000


def hour_of(time: str):
    """The clock hour of a zone-free time, as a value that sorts by time."""
    return F.struct(F.to_date(time).alias("day"), F.hour(time).alias("hour"))


def page_transitions(events: DataFrame) -> DataFrame:
    """How often one page category directly follows another within a session.

    Events are ordered by time, then ``event_id``; copies of an event count once. Events are
    ordered within each hour of a session, and the hours are then linked by their first and
    last categories, so that a session with very many events is spread over many tasks. The number of
    tasks grows with the events, and so their memory does not.
    """
    timed = with_event_time(events).where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    steps = timed.select(
        "session_id",
        hour_of("event_time").alias("hour"),
        "event_time",
        "event_id",
        F.coalesce(F.lower("page_category"), F.lit("unknown")).alias("from_category"),
    )
    rows = events.count()

    def spread(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(-(-rows // ROWS_PER_TASK), *keys) if rows > ROWS_PER_TASK else df

    steps = spread(steps, "session_id", "hour")
    in_hour = Window.partitionBy("session_id", "hour").orderBy("event_time", "event_id")
    once = steps.withColumn("before", F.lag("event_id").over(in_hour)).where(
        F.col("before").isNull() | (F.col("before") != F.col("event_id"))
    )
    linked = once.withColumns(
        {"to_category": F.lead("from_category").over(in_hour), "place": F.row_number().over(in_hour)}
    )
    # One row per hour and pair, and the categories at which the hour begins and ends.
    pair = ["session_id", "hour", "from_category", "to_category"]
    within = linked.where(F.col("to_category").isNotNull()).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    hours = linked.groupBy("session_id", "hour").agg(
        F.max(F.when(F.col("place") == 1, F.col("from_category"))).alias("first"),
        F.max(F.when(F.col("to_category").isNull(), F.col("from_category"))).alias("from_category"),
    )
    by_hour = Window.partitionBy("session_id").orderBy("hour")
    across = spread(hours, "session_id").withColumn("to_category", F.lead("first").over(by_hour)).where(F.col("to_category").isNotNull())
    pairs = spread(within.unionByName(across.select(*pair, F.lit(1).cast("bigint").alias("n"))), "session_id")
    per_session = pairs.groupBy("session_id", "from_category", "to_category").agg(F.sum("n").alias("n"))
    counts = per_session.groupBy("from_category", "to_category").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )
    leaving = F.sum("transitions").over(Window.partitionBy("from_category"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Share of the users first seen in a week who have events in that week and each later one.

    Events are reduced to one row per user and week before users are grouped, so a busy user
    holds as many rows as weeks.
    """
    timed = with_event_time(events).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    day = F.to_date("event_time")
    weeks = timed.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    whole = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", whole).withColumn(
        "retention_rate", F.lit(100.0) * F.col("active_users") / F.col("cohort_users")
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Sessions that pass the stages of ``FUNNEL`` in order, whatever lies between; always one row per stage.

    Events are ordered by time, then ``event_id``; copies change nothing. An hour of a session is summed up by
    the stage it leads to from each stage it may start at; the hours are then followed one after another.
    """
    timed = with_event_time(events).where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    last = len(FUNNEL)
    stage = F.array_position(F.array(*map(F.lit, FUNNEL)), lowercase("event_type"))
    steps = timed.select("session_id", hour_of("event_time").alias("hour"), "event_time", "event_id", stage.alias("stage"))
    steps = steps.where(F.col("stage") > 0)
    so_far = Window.partitionBy("session_id", "hour").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0)

    def reaches(start: int, end: int):
        """Whether this event brings a session that began the hour at stage ``start`` to stage ``end``."""
        here = F.col("stage") == end
        return here & F.col(f"{start}_to_{end - 1}") if end - start > 1 else here

    for length in range(1, last):
        pairs = [(start, start + length) for start in range(last - length)]
        steps = steps.withColumns({f"{a}_to_{b}": F.bool_or(reaches(a, b)).over(so_far) for a, b in pairs})
    leads_to = [
        sum((F.bool_or(reaches(start, end)).cast("int") for end in range(start + 1, last + 1)), F.lit(start))
        for start in range(last)
    ]
    hours = steps.groupBy("session_id", "hour").agg(F.array(*leads_to, F.lit(last)).alias("leads_to"))
    course = F.array_sort(F.collect_list(F.struct("hour", "leads_to")))  # at most one entry per hour
    reached = hours.groupBy("session_id").agg(course.alias("course")).select(
        F.aggregate("course", F.lit(0), lambda at, hour: F.get(hour["leads_to"], at)).alias("reached")
    )
    counts = reached.agg(*[F.count_if(F.col("reached") >= i).alias(f"n{i}") for i in range(1, last + 1)])
    rows = [F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"n{i}").alias("sessions")) for i, name in enumerate(FUNNEL.values(), 1)]
    rate = F.try_divide(F.lit(100.0) * F.col("sessions"), F.col("n1"))
    return counts.select("n1", F.inline(F.array(*rows))).select("stage_order", "stage", "sessions", rate.alias("conversion_rate"))


def visit_parts(events: DataFrame) -> DataFrame:
    """Stretches of activity of each user within clock hours, from events with a user and a valid time.

    Parts of several batches of different events can be put together before ``joined_visits``.
    """
    timed = with_event_time(events).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    once = timed.dropDuplicates(["event_id"]).select(
        "user_id", hour_of("event_time").alias("hour"), "event_time", (lowercase("event_type") == "purchase").alias("bought")
    )
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_time")
    pause = F.col("event_time") - F.lag("event_time").over(in_hour)
    parts = once.withColumn("opens", flag(pause >= F.expr(INACTIVITY))).withColumn("part", F.sum("opens").over(in_hour))
    return parts.groupBy("user_id", "hour", "part").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("bought").alias("purchases"),
    ).drop("hour", "part")


def joined_visits(parts: DataFrame) -> DataFrame:
    """Visits from ``visit_parts``: parts less than the allowed inactivity apart belong together."""
    by_user = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    opens = flag(F.col("session_start") - earlier >= F.expr(INACTIVITY))
    visits = parts.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(by_user)).groupBy("user_id", "visit")
    joined = visits.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return joined.drop("visit").withColumn("duration_minutes", duration_minutes("session_start", "session_end"))


def inactivity_sessions(events: DataFrame) -> DataFrame:
    """Each user's visits, split wherever the user did nothing for 30 minutes; ``session_id`` is not used."""
    return joined_visits(visit_parts(events))


def abandoned_carts(events: DataFrame, latest) -> DataFrame:
    """Sessions that put something in the cart and bought nothing from then until 30 minutes later.

    ``events`` has ``session_id``, ``user_id``, ``event_id``, ``event_time`` and the lower-cased ``event_type``; times up to ``latest``
    have been seen. Returns the latest such moment per session and its user. Half hours of a session
    are looked at on their own, each with the purchases of the next one.
    """
    slot = F.floor(epoch_micros("event_time") / F.lit(1_800_000_000))
    known = events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull())
    carts = known.where(F.col("event_type") == "add_to_cart").withColumn("slot", slot)
    bought = known.where(F.col("event_type") == "purchase").withColumn("slot", F.explode(F.array(slot, slot - 1)))
    later = Window.partitionBy("session_id", "slot").orderBy(F.desc("event_time")).rangeBetween(Window.unboundedPreceding, 0)
    purchase = F.min(F.when(F.col("event_type") == "purchase", F.col("event_time"))).over(later)
    deadline = F.col("event_time") + F.expr(INACTIVITY)
    left = carts.unionByName(bought).withColumn("bought_at", purchase).where(
        (F.col("event_type") == "add_to_cart") & (deadline <= latest) & (F.col("bought_at").isNull() | (F.col("bought_at") > deadline))
    )
    last = left.groupBy("session_id").agg(F.max(F.struct("event_time", "event_id", "user_id")).alias("cart"))
    return last.select("session_id", F.col("cart.user_id").alias("user_id"), F.col("cart.event_time").alias("cart_time"))
