"""Traffic operators against plain versions, on made-up events."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.operators import traffic
from clickweave.plans import traffic as jobs
from clickweave.sources.tables import read_table
from conftest import duckdb_rows

EVENTS = "event_id long, user_id string, session_id string, timestamp string, event_type string, referrer string, page_url string"


def test_unique_users_are_close_to_exact_counts(spark, sf_mid):
    found = {(r.period, r.period_start): r.approx_users for r in jobs.unique_users_by_period(spark, sf_mid).collect()}
    time = "try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')"
    exact = {}
    for period in ("hour", "day", "week"):
        sql = f"SELECT date_trunc('{period}', {time}) AS p, count(DISTINCT user_id) AS n FROM clickstream WHERE user_id IS NOT NULL AND {time} IS NOT NULL GROUP BY 1"
        exact |= {(period, datetime(p.year, p.month, p.day, getattr(p, "hour", 0))): n for p, n in duckdb_rows(sf_mid, sql)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_a_spike_and_an_outage_are_found(spark):
    start = datetime(2026, 3, 2)
    counts = {h: 3 + h % 2 for h in range(400)} | {200: 30, 390: 0, 60: 0}
    rows = [(1000 * h + i, "u", "s", str(start + timedelta(hours=h, minutes=i)), "click", None, "/") for h, n in counts.items() for i in range(n)]
    found = {r.hour_start: r for r in traffic.traffic_anomalies(spark.createDataFrame(rows + rows[:50], EVENTS)).collect()}
    expected = {}
    for h in range(168, 400):
        past = np.array([counts[i] for i in range(h - 168, h)], float)
        if abs(counts[h] - past.mean()) > 3 * past.std():
            expected[start + timedelta(hours=h)] = (counts[h], past.mean(), past.std())
    assert start + timedelta(hours=200) in found
    assert {k: (r.events, r.trailing_mean, r.trailing_std) for k, r in found.items()} == {k: pytest.approx(v) for k, v in expected.items()}


def test_credit_of_referrers_equals_walks_through_the_chain(spark):
    rng, names = random.Random(4), ["Google", "email", None, "direct"]
    rows = [(i, f"u{rng.randrange(25)}", "s", f"2026-03-0{rng.randrange(2, 5)} {rng.randrange(24):02d}:{rng.randrange(60):02d}:00", "purchase" if rng.random() < 0.2 else "click", rng.choice(names), "/") for i in range(400)]
    steps, purchases = defaultdict(Counter), 0
    for user in {r[1] for r in rows}:
        at = "start"
        for row in sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0])):
            name = (row[5] or "unknown").lower()
            steps[at][name] += 1
            at = name
            if row[4] == "purchase":
                steps[at]["bought"] += 1
                at, purchases = "start", purchases + 1
        if at != "start":
            steps[at]["left"] += 1

    def chance(removed=None):
        """Follows the chain until next to nothing is left under way."""
        there, bought = Counter(start=1.0), 0.0
        for _ in range(3000):
            onward = Counter()
            for state, weight in there.items():
                for target, n in steps[state].items():
                    onward[target] += weight * n / steps[state].total()
            bought += onward.pop("bought", 0)
            there = Counter({s: w for s, w in onward.items() if s not in ("left", removed)})
        return bought

    effects = {name: 1 - chance(name) / chance() for name in ("google", "email", "unknown", "direct")}
    found = {r.referrer: (r.removal_effect, r.attributed_purchases) for r in traffic.referrer_attribution(spark.createDataFrame(rows + rows[:9], EVENTS)).collect()}
    assert found == {name: pytest.approx((e, purchases * e / sum(effects.values()))) for name, e in effects.items()}
    assert traffic.referrer_attribution(spark.createDataFrame([], EVENTS)).count() == 0
    idle = spark.createDataFrame([r for r in rows if r[4] == "click"], EVENTS)
    assert {(r.removal_effect, r.attributed_purchases) for r in traffic.referrer_attribution(idle).collect()} == {(0.0, 0.0)}


def test_rules_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(traffic, "LEAST_SUPPORT", 0.07)
    rng = random.Random(6)
    baskets = {f"s{i}": set(rng.choices(["/", "/a", "/b", "/ü", "/c"], [5, 4, 3, 2, 1], k=rng.randrange(1, 6))) for i in range(100)}
    rows = [(i, "u", s, "", "click", None, page + rng.choice(["", "?x=1?y"])) for i, (s, page) in enumerate((s, p) for s, ps in baskets.items() for p in ps)]
    held = Counter(frozenset(c) for pages in baskets.values() for k in range(1, 6) for c in combinations(sorted(pages), k))
    expected = {}
    for pages, n in held.items():
        for page in pages if n >= 7 and len(pages) > 1 else ():
            given = pages - {page}
            expected[tuple(sorted(given)), page] = (n, n / 100, n / held[given], n / held[given] / (held[frozenset([page])] / 100))
    found = traffic.page_association_rules(spark.createDataFrame([*rows, (999, "u", None, "", "click", None, "/")], EVENTS)).collect()
    assert len(found) == len(expected)
    assert {(tuple(r[0]), r[1]): tuple(r)[2:] for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
    assert any(held[frozenset([*a, c])] == 7 for a, c in expected)


def test_rules_cover_all_sessions_of_a_table(spark, sf_small):
    rules = jobs.page_association_rules(spark, sf_small).collect()
    n = read_table(spark, sf_small, "clickstream").where("session_id is not null and page_url is not null").agg(F.count_distinct("session_id")).first()[0]
    assert rules and all(100 * r.sessions >= n and r.support == r.sessions / n for r in rules)
