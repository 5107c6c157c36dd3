"""Common page paths against a plain search, on given and made-up events."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweave.operators import paths
from clickweave.operators.sessions import with_event_time
from clickweave.plans import visits
from clickweave.sources.tables import read_table

EVENTS = "event_id long, session_id string, timestamp string, page_category string"


def plain_paths(events) -> dict[tuple, int]:
    """Common paths and their sessions, by extending each one in every session that contains it."""
    own = defaultdict(set)
    for r in with_event_time(events).where("session_id is not null and event_time is not null").collect():
        own[r.session_id].add((r.event_time, r.event_id, (r.page_category or "unknown").lower()))
    sequences = [[step for *_, step in sorted(steps)] for steps in own.values()]
    found = {}

    def extend(path: tuple, ends: dict[int, int]) -> None:
        further = defaultdict(dict)
        for i, end in ends.items():
            for at in range(end, len(sequences[i])):
                further[sequences[i][at]].setdefault(i, at + 1)
        for step, reached in further.items():
            if 20 * len(reached) >= len(sequences):
                found[*path, step] = len(reached)
                extend((*path, step), reached)

    extend((), dict.fromkeys(range(len(sequences)), 0))
    return found


def as_found(df) -> dict[tuple, int]:
    rows = df.collect()
    assert len({tuple(r.path) for r in rows}) == len(rows)
    return {tuple(r.path): r.sessions for r in rows}


def test_common_paths_equal_a_plain_search(spark, sf_small):
    assert as_found(visits.frequent_page_sequences(spark, sf_small)) == plain_paths(read_table(spark, sf_small, "clickstream"))


def test_steps_that_do_not_matter_are_left_out():
    rng = random.Random(5)
    contains = lambda steps, path: all(s in rest for rest in [iter(steps)] for s in path)
    for longest in (1, 2, 4):
        for kinds in (1, 2, 3):
            steps = [rng.randrange(kinds) for _ in range(60)] + [kinds]
            short = paths.essential_steps(steps, kinds + 1, longest)
            for path in product(range(kinds + 1), repeat=longest):
                assert contains(short, path) == contains(steps, path)
            assert len(short) <= (kinds + 1) * (longest + 1) ** 2 // 2 + 1
    assert paths.essential_steps([], 3, 2) == []


def test_a_session_with_most_events_is_shared_by_tasks_and_counted_once(spark, monkeypatch):
    monkeypatch.setattr(paths, "BLOCK", 16)
    rng = random.Random(6)
    pages = ["Home", "product", None, "cart ", "checkout"]
    rows = [(i, f"s{i % 30}", f"2026-03-02 10:{rng.randrange(60):02d}:00", rng.choice(pages)) for i in range(150)]
    rows += [(1000 + i, "busy", f"2026-03-0{2 + i // 400} {i // 60 % 24:02d}:{i % 60:02d}:00", pages[i % 4]) for i in range(1500)]
    rows += [(5000, None, "2026-03-02 10:00:00", "home"), (5001, "s1", "0000-00-00 00:00:00", "home"), *rows[:20], *rows[900:950]]
    events = spark.createDataFrame(rows, EVENTS)
    expected = plain_paths(events)
    assert max(map(len, expected)) > 3
    assert as_found(paths.frequent_page_sequences(events.repartition(5))) == expected


def test_support_is_a_share_of_all_sessions_and_exactly_five_percent_is_enough(spark):
    rows = [(i, f"s{i}", "2026-03-02 10:00:00", "cart" if i < 2 else f"page {i}") for i in range(40)]
    found = paths.frequent_page_sequences(spark.createDataFrame(rows, EVENTS)).collect()
    assert [(r.path, r.sessions, r.support) for r in found] == [(["cart"], 2, pytest.approx(0.05))]
    assert paths.frequent_page_sequences(spark.createDataFrame(rows, EVENTS).where(F.lit(False))).count() == 0


def test_stretches_go_on_over_batches_and_leave_out_copies():
    rows = [("a", 1, 5, 0), ("a", 1, 5, 0), ("a", 1, None, 1), ("a", 1, None, 1), ("a", 2, 5, 2), ("b", 2, 5, 3), ("c", 2, 5, 4)]
    names = ["session_id", "event_time", "event_id", "step"]
    for size in range(1, len(rows) + 1):
        batches = [
            pa.RecordBatch.from_arrays([pa.array(c) for c in (*zip(*rows[at : at + size]), [7] * len(rows[at : at + size]))], [*names, "part"])
            for at in range(0, len(rows), size)
        ]
        typed = [b.cast(pa.schema([("session_id", pa.string()), *[(n, pa.int64()) for n in (*names[1:], "part")]])) for b in batches]
        whole: list = []
        for part, session, steps in paths.stretches(typed):
            assert part == 7
            whole += [(session, steps)] if session else []
            if not session:
                whole[-1] = (whole[-1][0], whole[-1][1] + steps)
        assert whole == [("a", [0, 1, 2]), ("b", [3]), ("c", [4])]
