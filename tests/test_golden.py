"""Hand-computed results on the made-up ten-row clickstream."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickweave.operators import features as feat
from clickweave.operators import profile, reports, sampling
from clickweave.operators import sessions as sess
from clickweave.operators import users
from clickweave.plans.events import conversion_rows_of
from clickweave.plans.preprocess import preprocess_events
from clickweave.schemas import USER_NUMERIC_COLUMNS
from fixtures import ten_row_clickstream


@pytest.fixture(scope="module")
def raw(spark):
    return ten_row_clickstream(spark)


@pytest.fixture(scope="module")
def processed(raw):
    return preprocess_events(raw).cache()


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_session_metrics(processed):
    got = by_key(processed.dropDuplicates(["session_id"]), "session_id")
    # session: events, page views, clicks, add to cart, purchases, mean dwell, minutes, returning, bounce
    expected = {
        "s1": (4, 1, 1, 1, 1, 25.0, 20.0, 1, 1),
        "s2": (2, 2, 0, 0, 0, 30.0, 2.0, 1, 0),
        "s3": (1, 1, 0, 0, 0, 10.0, 0.0, 0, 1),
        "s4": (1, 0, 0, 0, 0, 0.0, 0.0, 0, 0),
        "s5": (2, 0, 0, 0, 2, 10.0, 15.0, 1, 0),
    }
    for s, exp in expected.items():
        r = got[s]
        row = (
            r.session_event_count,
            r.pageview_count,
            r.click_count,
            r.add_to_cart_count,
            r.purchase_count,
            r.avg_time_spent,
            r.session_duration_minutes,
            r.is_returning_user,
            r.is_bounce,
        )
        assert row == pytest.approx(exp), s


def test_converted_label(processed):
    rows = by_key(conversion_rows_of(processed), "session_id")
    assert {s: r.converted for s, r in rows.items()} == {"s1": 1, "s2": 0, "s3": 0, "s4": 0, "s5": 1}


def test_session_first_event_is_arrival_order(raw):
    first = by_key(sess.session_first_event(raw), "session_id")
    assert {s: r.event_id for s, r in first.items()} == {"s1": 1, "s2": 5, "s3": 7, "s4": 8, "s5": 9}
    # s1's first arrival is the mobile product click, not the earlier page view.
    assert first["s1"].event_type == "CLICK"


def test_user_profiles(processed):
    got = by_key(users.user_profiles(processed), "user_id")
    expected = {
        "u1": (3.2, 1.4, 0.6, 0.6, 3, 27.0, 12.8, 0.6, 2, "desktop", "email"),
        "u2": (2.5, 1.0, 0.5, 0.5, 1, 17.5, 10.0, 1.0, 2, "tablet", "direct"),
        "u3": (5 / 3, 0.0, 0.0, 0.0, 4, 20 / 3, 10.0, 0.0, 2, "mobile", "twitter"),
    }
    for u, exp in expected.items():
        r = got[u]
        assert tuple(r[c] for c in USER_NUMERIC_COLUMNS) == pytest.approx(exp[:9]), u
        assert (r.most_used_device, r.most_common_referrer) == exp[9:], u


def test_user_profiles_do_not_collect_values_per_user(processed):
    # Such aggregates sort all their rows once there are more than a few users.
    plan = users.user_profiles(processed)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan


def test_describe_and_nulls(raw):
    d = profile.describe_numeric(raw, "time_spent").first()
    assert (d["count"], d["mean"], d["min"], d["max"]) == (8, 20.0, 4.0, 60.0)
    assert d["std"] == pytest.approx(18.047556, abs=1e-6)
    assert (d["p25"], d["p50"], d["p75"]) == (9.5, 14.0, 22.5)
    nulls = {r.column_name: r.null_count for r in profile.null_counts(raw).collect()}
    assert nulls == {"device_type": 1, "time_spent": 2}


def test_page_domain_after_filling(processed):
    got = {r.event_id: r.page_domain for r in processed.collect()}
    assert (got[1], got[2], got[6]) == ("product", "unknown", "category")


def test_funnel_and_dropoff(processed):
    funnel = reports.conversion_funnel(processed).orderBy("stage_order").collect()
    assert [r["count"] for r in funnel] == [4, 1, 1, 3]
    assert [r.conversion_rate for r in funnel] == [100.0, 25.0, 25.0, 75.0]
    drops = reports.funnel_dropoff(reports.conversion_funnel(processed)).orderBy("stage_order").collect()
    assert [r.dropoff for r in drops] == [3, 0, -2]


def test_funnel_without_page_views_has_null_rates(spark):
    events = spark.createDataFrame([("click",), ("purchase",)], "event_type string")
    rates = [r.conversion_rate for r in reports.conversion_funnel(events).collect()]
    assert rates == [None, None, None, None]


def test_conversion_by_time(processed):
    cells = {(r.day_of_week, r.hour_of_day): (r.conversions, r.total_events) for r in reports.conversion_by_time(processed).collect()}
    assert cells[("Fri", 10)] == (1, 4)
    assert cells[("Mon", 10)] == (2, 3)
    assert cells[("Sat", 23)] == (0, 1)
    assert cells[("Sun", 0)] == (0, 1)
    assert cells[("Sun", 9)] == (0, 1)
    heat = by_key(reports.conversion_heatmap(reports.conversion_by_time(processed)), "hour_of_day")
    assert heat[10]["Fri"] == 25.0 and heat[10]["Tue"] == 0.0


def test_population_scaling(processed):
    profiles = users.user_profiles(processed)
    spec = feat.fit_features(profiles, USER_NUMERIC_COLUMNS)
    scaled = by_key(feat.scaled_columns(profiles, spec, "user_id"), "user_id")
    assert [scaled[u].total_purchases for u in ("u1", "u2", "u3")] == pytest.approx([0.267261, -1.336306, 1.069045], abs=1e-6)
    assert {scaled[u].session_count for u in ("u1", "u2", "u3")} == {0.0}


def test_balanced_weights_over_five_sessions(processed):
    rows = conversion_rows_of(processed)
    weights = {r.converted: r.weight for r in sampling.balanced_weights(rows, "converted").collect()}
    assert weights[1] == pytest.approx(1.25) and weights[0] == pytest.approx(5 / 6)


def test_one_hot_unseen_value_gives_zeros(spark, processed):
    profiles = users.user_profiles(processed)
    spec = feat.fit_features(profiles, [], ["most_used_device"])
    assert spec.vocabularies == [["desktop", "mobile", "tablet"]]
    new = spark.createDataFrame([("x", "watch")], "user_id string, most_used_device string")
    vec = feat.feature_vectors(new, spec, ["user_id"]).first().features
    assert vec == [0.0, 0.0, 0.0]


def test_results_do_not_depend_on_partitioning(raw):
    a = sorted(sess.session_metrics(raw).collect())
    b = sorted(sess.session_metrics(raw.repartition(7)).collect())
    assert a == b


def test_empty_input(spark):
    empty = ten_row_clickstream(spark).limit(0)
    assert preprocess_events(empty).count() == 0
    assert [r["count"] for r in reports.conversion_funnel(preprocess_events(empty)).collect()] == [0, 0, 0, 0]


def test_null_session_rows_get_zero_metrics(spark):
    df = ten_row_clickstream(spark).withColumn("session_id", F.when(F.col("event_id") == 3, None).otherwise(F.col("session_id")))
    got = {r.event_id: r for r in preprocess_events(df).collect()}
    assert got[3].session_id == "unknown" and got[3].session_event_count == 0 and got[3].session_start is None
    assert got[1].session_event_count == 3
    assert not math.isnan(got[3].avg_time_spent)


def test_event_level_plan_equals_processed_columns(spark, raw, sf_small):
    from clickweave.plans.preprocess import EVENT_LEVEL_COLUMNS, processed_event_columns
    from clickweave.sources.tables import read_table

    for source in (raw, read_table(spark, sf_small, "clickstream")):
        full = preprocess_events(source).select(*EVENT_LEVEL_COLUMNS)
        light = processed_event_columns(source)
        assert full.exceptAll(light).count() == 0 and light.exceptAll(full).count() == 0


def test_profiles_from_visits_equal_per_event_profiles(spark, raw, sf_small):
    from clickweave.plans.preprocess import clean_events
    from clickweave.sources.tables import read_table

    for source in (raw, read_table(spark, sf_small, "clickstream")):
        cleaned = clean_events(source)
        fast = {r.user_id: r for r in users.user_profiles_of_visits(users.user_visits(cleaned)).collect()}
        slow = {r.user_id: r for r in users.user_profiles(preprocess_events(source)).collect()}
        assert fast.keys() == slow.keys()
        for u, s in slow.items():
            f = fast[u]
            assert tuple(f[c] for c in USER_NUMERIC_COLUMNS) == pytest.approx(tuple(s[c] for c in USER_NUMERIC_COLUMNS), rel=1e-12)
            assert (f.most_used_device, f.most_common_referrer) == (s.most_used_device, s.most_common_referrer)


def test_conversion_rows_from_sessions_equal_first_processed_rows(spark, raw, sf_small):
    from clickweave.plans.events import conversion_rows_from_sessions
    from clickweave.sources.tables import read_table

    odd = raw.withColumn("session_id", F.when(F.col("event_id").isin(3, 8), None).otherwise(F.col("session_id")))
    for source in (raw, odd, read_table(spark, sf_small, "clickstream")):
        fast = conversion_rows_from_sessions(source)
        slow = conversion_rows_of(preprocess_events(source)).select(*fast.columns)
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
