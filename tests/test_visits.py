"""Page transitions, ordered funnels, visits, segments over time and retention on hand-computed rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import functions as F

from clickweave.operators import segments, visits
from clickweave.plans.common import clickstream

SCHEMA = "event_id long, user_id string, session_id string, timestamp string, page_category string"


def test_transitions_cross_hours_and_skip_copies(spark):
    rows = [
        (3, "u", "s", "2026-03-02 10:59:00", "Home"),
        (1, "u", "s", "2026-03-02 11:00:00", "cart"),
        (1, "u", "s", "2026-03-02 11:00:00", "cart"),
        (2, "u", "s", "2026-03-02 11:00:00", None),
        (4, "u", "s", "2026-03-03 01:00:00", "home"),
        (5, "u", "s", "2026-03-03 02:00:00", "cart"),
        (6, "u", "t", "2026-03-03 02:00:00", "cart"),
        (7, "u", "t", "no time", "home"),
        (8, "u", None, "2026-03-03 02:00:00", "home"),
    ]
    found = visits.page_transitions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {
        ("home", "cart", 2, 1, 1.0),
        ("cart", "unknown", 1, 1, 1.0),
        ("unknown", "home", 1, 1, 1.0),
    }


def test_retention_counts_from_the_first_week(spark):
    rows = [
        (1, "a", "s", "2026-03-16 00:00:00", None),
        (2, "a", "s", "2026-03-08 23:59:59", None),  # arrives later, yet opens the cohort
        (3, "b", "s", "2026-03-02 00:00:00", None),
        (4, None, "s", "2026-03-02 00:00:00", None),
    ]
    found = visits.weekly_user_retention(spark.createDataFrame(rows, SCHEMA)).collect()
    first = date(2026, 3, 2)
    assert {tuple(r) for r in found} == {(first, 0, 2, 2, 100.0), (first, 2, 1, 2, 50.0)}


EVENTS = "event_id long, user_id string, session_id string, timestamp string, event_type string"


def test_ordered_funnel_follows_sessions_across_hours(spark):
    # Made-up sessions: event types and the minute of each.
    sessions = {
        "whole": [("page_view", 0), ("click", 59), ("ADD_TO_CART", 61), ("x", 62), ("purchase", 200)],
        "backwards": [("purchase", 0), ("add_to_cart", 1), ("click", 2), ("page_view", 3)],
        "late click": [("page_view", 0), ("add_to_cart", 10), ("click", 70), ("purchase", 80)],
        "no view": [("click", 0), ("add_to_cart", 5), ("purchase", 6)],
        "same time": [("page_view", 5), ("click", 5), ("add_to_cart", 5), ("purchase", 5)],
    }
    rows = [(10 * k + i, "u", s, f"2026-03-02 {10 + m // 60}:{m % 60:02d}:00", t) for k, (s, said) in enumerate(sessions.items()) for i, (t, m) in enumerate(said)]
    rows += [rows[0], (99, "u", None, "2026-03-02 10:00:00", "page_view"), (98, "u", "void", "no time", "page_view")]
    found = visits.ordered_funnel(spark.createDataFrame(rows, EVENTS)).orderBy("stage_order").collect()
    assert [tuple(r) for r in found] == [
        (1, "Page Views", 4, 100.0),
        (2, "Clicks", 3, 75.0),
        (3, "Add to Cart", 2, 50.0),
        (4, "Purchase", 2, 50.0),
    ]
    empty = visits.ordered_funnel(spark.createDataFrame([], EVENTS)).collect()
    assert sorted((r.stage_order, r.sessions, r.conversion_rate) for r in empty) == [(i, 0, None) for i in range(1, 5)]


def test_ordered_funnel_equals_a_walk_through_each_session(spark):
    rng, kinds = random.Random(2), list(visits.FUNNEL)
    rows = [(i, "u", f"s{rng.randrange(60)}", f"2026-03-02 {rng.randrange(10, 14)}:{rng.randrange(60):02d}:00", rng.choice(kinds)) for i in range(700)]
    reached = Counter()
    for session in {r[2] for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r[2] == session), key=lambda r: (r[3], r[0])):
            at += at < 4 and row[4] == kinds[at]
        reached.update(range(1, at + 1))
    found = visits.ordered_funnel(spark.createDataFrame(rows, EVENTS).repartition(5)).collect()
    assert {r.stage_order: r.sessions for r in found} == {i: reached[i] for i in range(1, 5)}


def test_visits_are_the_same_taken_in_at_once_or_bit_by_bit(spark):
    start = datetime(2026, 3, 2, 9)
    minutes = [0, 29, 58, 88, 117, 118, 500, 529, 600]  # 58 to 88 is a pause of 30 minutes
    rows = [(i, "u", None, str(start + timedelta(minutes=m)), "Purchase" if m == 29 else "click") for i, m in enumerate(minutes)]
    rows += [(50, None, "s", str(start), "click"), (51, "u", "s", "", "click")]
    events = spark.createDataFrame([*rows, rows[1]], EVENTS)
    expected = [(0, 58, 3, 1), (88, 118, 3, 0), (500, 529, 2, 0), (600, 600, 1, 0)]
    expected = [(start + timedelta(minutes=a), start + timedelta(minutes=b), n, p, float(b - a)) for a, b, n, p in expected]
    assert sorted(tuple(r)[1:] for r in visits.inactivity_sessions(events).collect()) == expected
    batches = [spark.createDataFrame(rows[k::3], EVENTS) for k in range(3)]
    parts = reduce(lambda a, b: a.unionByName(b), map(visits.visit_parts, batches))
    assert sorted(tuple(r)[1:] for r in visits.joined_visits(parts).collect()) == expected


def test_events_keep_the_segment_of_their_time(spark):
    time = lambda day, hour: datetime(2026, 3, day, hour)
    assigned = [("u", 1, time(2, 10)), ("u", 3, time(2, 12)), ("u", 2, time(2, 12)), ("u", None, time(3, 0)), ("u", 0, time(4, 9)), ("w", 7, time(1, 0)), (None, 5, time(1, 0))]
    happened = {1: ("u", "2026-03-02 09:59:59"), 2: ("u", "2026-03-02 10:00:00"), 3: ("u", "2026-03-02 12:00:00"), 4: ("u", "2026-03-03 23:00:00"),
                5: ("u", "2026-03-04 09:00:01"), 6: (None, "2026-03-04 09:00:00"), 7: ("u", None), 8: ("v", "2026-03-04 09:00:00")}
    events = spark.createDataFrame([(i, u, "s", t, "click") for i, (u, t) in happened.items()] * 2, EVENTS)
    found = segments.segment_at_event_time(events, spark.createDataFrame(assigned, "user_id string, cluster int, assigned_at timestamp_ntz"))
    assert {r.event_id: (r.cluster, r.assigned_at) for r in found.collect()} == {
        1: (None, None), 2: (1, time(2, 10)), 3: (2, time(2, 12)), 4: (2, time(2, 12)), 5: (0, time(4, 9)), 6: (None, None), 7: (None, None), 8: (None, None)
    }
    assert found.count() == len(happened)


def test_a_busy_user_is_spread_over_tasks(spark):
    # Made-up events of one user over two days, and of a few others.
    rows = [(i, "busy" if i % 3 else f"u{i}", "s", f"2026-03-0{2 + i % 2} {i % 24:02d}:{i % 60:02d}:00", "click") for i in range(9000)]
    assigned = spark.createDataFrame([("busy", 1, datetime(2026, 3, 1))], "user_id string, cluster int, assigned_at timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = segments.segment_at_event_time(spark.createDataFrame(rows, EVENTS).repartition(4), assigned)
        sizes = [r["count"] for r in found.where("user_id = 'busy'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 6000 and max(sizes) < 3000


def test_events_of_page_transitions_are_ordered_by_as_many_tasks_as_they_need(spark, sf_small, monkeypatch):
    raw = clickstream(spark, sf_small)
    rows = sorted(map(str, visits.page_transitions(raw).select("from_category", "to_category", "transitions").collect()))
    monkeypatch.setattr(visits, "ROWS_PER_TASK", 100)
    spread = visits.page_transitions(raw)
    tasks = -(-raw.count() // 100)
    assert f", {tasks})" in spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, spread.select("from_category", "to_category", "transitions").collect())) == rows
