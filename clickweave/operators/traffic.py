"""Traffic over time and where it comes from: unique users, unusual hours, credit of referrers, pages seen together."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.events import lowercase
from clickweave.operators.sessions import with_event_time
from clickweave.operators.visits import hour_of

#: Size of the user sketches, as a power of two; the standard error is about 0.8%.
SKETCH_BITS = 14
#: Hours that an hour is compared with, and how many standard deviations make it unusual.
TRAILING_HOURS, UNUSUAL = 168, 3
#: Share of the sessions that pages must have in common to make a rule.
LEAST_SUPPORT = 0.01


def _hours_after(start: Column, hours: Column) -> Column:
    return start + F.make_dt_interval(F.lit(0), hours)


def hour_start(time: str) -> Column:
    """Beginning of the clock hour of a zone-free time."""
    return _hours_after(F.to_date(time).cast("timestamp_ntz"), F.hour(time))


def hourly_users(events: DataFrame) -> DataFrame:
    """A mergeable sketch of the users of every hour: ``hour`` and ``users``."""
    timed = with_event_time(events).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return timed.groupBy(hour_start("event_time").alias("hour")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def unique_users(hourly: DataFrame) -> DataFrame:
    """Estimated users per hour, day and week (from Monday), from ``hourly_users`` alone."""
    day = F.to_date("hour")
    week = F.date_sub(day, F.weekday(day))
    starts = {"hour": F.col("hour"), "day": day.cast("timestamp_ntz"), "week": week.cast("timestamp_ntz")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    each = hourly.select(F.inline(periods), "users")
    return each.groupBy("period", "period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))


def traffic_anomalies(events: DataFrame) -> DataFrame:
    """Hours whose number of events is far from that of the week before them.

    Hours without events count 0; the first week is not judged. Every hour hands its count to the hours that are
    compared with it, so no task orders all hours.
    """
    timed = with_event_time(events).where(F.col("event_time").isNotNull())
    hours = timed.groupBy(hour_start("event_time").alias("hour")).agg(F.count_distinct("event_id").alias("events"))
    own = hours.withColumn("before", F.lit(0).cast("bigint"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(TRAILING_HOURS)), lambda i: _hours_after(F.col("hour"), i)))
    handed = hours.select(later.alias("hour"), F.lit(0).cast("bigint").alias("events"), F.col("events").alias("before"))
    sums = own.unionByName(handed).groupBy(F.col("hour").alias("hour_start")).agg(
        F.sum("events").alias("events"), F.sum("before").alias("sum"), F.sum(F.col("before").cast("double") * F.col("before")).alias("squares")
    )
    mean = F.col("sum") / TRAILING_HOURS
    # The numerator is a whole number, so equal counts give exactly 0.
    spread = F.sqrt(F.lit(TRAILING_HOURS) * F.col("squares") - F.col("sum").cast("double") * F.col("sum")) / TRAILING_HOURS
    judged = sums.withColumns({"trailing_mean": mean, "trailing_std": spread}).where(
        (F.col("hour_start") >= _hours_after(hours.agg(F.min("hour")).scalar(), F.lit(TRAILING_HOURS)))
        & (F.col("hour_start") <= hours.agg(F.max("hour")).scalar())
    )
    off = F.col("events") - F.col("trailing_mean")
    return judged.where(F.abs(off) > UNUSUAL * F.col("trailing_std")).select(
        "hour_start", "events", "trailing_mean", "trailing_std", F.try_divide(off, "trailing_std").alias("deviation")
    )


def referrer_steps(events: DataFrame) -> DataFrame:
    """How often each referrer follows another on the users' ways to a purchase: ``origin``, ``target`` and ``n``.

    A null ``origin`` starts a way. A null ``target`` ends it, with a purchase if ``bought``. Events are ordered within
    the hours of a user, and the hours are then linked.
    """
    timed = with_event_time(events).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    step = F.struct(
        F.coalesce(lowercase("referrer"), F.lit("unknown")).alias("referrer"),
        F.coalesce(lowercase("event_type") == "purchase", F.lit(False)).alias("bought"),
    )
    once = timed.dropDuplicates(["event_id"]).select("user_id", hour_of("event_time").alias("hour"), "event_time", "event_id", step.alias("step"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("event_time", "event_id")
    linked = once.withColumns({"next": F.lead("step").over(in_hour), "place": F.row_number().over(in_hour)})
    edges = linked.groupBy("user_id", "hour").agg(
        F.max(F.when(F.col("place") == 1, F.col("step"))).alias("first"), F.max(F.when(F.col("next").isNull(), F.col("step"))).alias("step")
    )
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    edges = edges.withColumns({"next": F.lead("first").over(by_hour), "opens": F.lag("hour").over(by_hour).isNull()})
    pairs = linked.where(F.col("next").isNotNull()).select("step", "next").unionByName(edges.select("step", "next"))
    bought, onward = F.col("step.bought"), F.col("next.referrer")
    moves = [
        F.struct(F.col("step.referrer").alias("origin"), F.when(~bought, onward).alias("target"), bought.alias("bought")),
        F.when(bought & onward.isNotNull(), F.struct(F.lit(None).cast("string").alias("origin"), onward.alias("target"), F.lit(False).alias("bought"))),
    ]
    opened = edges.where("opens").select(F.lit(None).cast("string").alias("origin"), F.col("first.referrer").alias("target"), F.lit(False).alias("bought"))
    steps = pairs.select(F.inline(F.array_compact(F.array(*moves)))).unionByName(opened)
    return steps.groupBy("origin", "target", "bought").agg(F.count(F.lit(1)).alias("n"))


def referrer_attribution(events: DataFrame) -> DataFrame:
    """Purchases shared among all referrers on the way to them, by what would be lost without each.

    The steps form a Markov chain that ends with a purchase or without one. A referrer's removal effect is the
    share of the chance of a purchase that is lost if its visits end without one. Only the steps between
    different referrers reach the driver.
    """
    steps = referrer_steps(events).collect()
    names = sorted({r["origin"] for r in steps if r["origin"] is not None})
    at = {name: i for i, name in enumerate(names)}
    start, moves, buys = len(names), np.zeros((len(names) + 1, len(names))), np.zeros(len(names) + 1)
    totals = np.zeros(len(names) + 1)
    for r in steps:
        origin = start if r["origin"] is None else at[r["origin"]]
        totals[origin] += r["n"]
        if r["target"] is not None:
            moves[origin, at[r["target"]]] += r["n"]
        elif r["bought"]:
            buys[origin] += r["n"]
    purchases = buys.sum()
    moves, buys = moves / np.maximum(totals, 1)[:, None], buys / np.maximum(totals, 1)

    def chance(removed: int | None = None) -> float:
        """Chance that a way ends with a purchase."""
        kept = np.ones(len(names))
        if removed is not None:
            kept[removed] = 0
        ends = np.linalg.solve(np.eye(len(names)) - moves[:-1] * kept[:, None], buys[:-1] * kept)
        return float(moves[-1] @ ends)

    whole = chance() if purchases else 0.0
    effects = [1 - chance(i) / whole if whole else 0.0 for i in range(len(names))]
    total = sum(effects) or 1.0
    rows = [(name, float(e), float(purchases * e / total)) for name, e in zip(names, effects)]
    return events.sparkSession.createDataFrame(rows, "referrer string, removal_effect double, attributed_purchases double")


def page_association_rules(events: DataFrame) -> DataFrame:
    """Rules "who sees these pages also sees that one", from pages that at least 1% of the sessions have in common.

    A page is its URL without the query text; a session counts as the set of its pages.
    """
    pages = events.where(F.col("session_id").isNotNull() & F.col("page_url").isNotNull())
    baskets = pages.groupBy("session_id").agg(F.collect_set(F.substring_index("page_url", "?", 1)).alias("items"))
    n = pages.agg(F.count_distinct("session_id")).first()[0]
    least = max(-(-n * round(LEAST_SUPPORT * 10_000) // 10_000), 1)
    # Half a session less than the least number, since the share is not exact as a fraction.
    frequent = FPGrowth(minSupport=(least - 0.5) / max(n, 1), minConfidence=1.0).fit(baskets).freqItemsets
    sets = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("sessions"))
    rules = sets.where(F.size("items") > 1).select("items", "sessions", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("sessions").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("sessions").alias("alone"))
    confidence = F.col("sessions") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent",
        "consequent",
        "sessions",
        (F.col("sessions") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / n)).alias("lift"),
    )
