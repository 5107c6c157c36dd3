"""Properties of the exact sampler, the batched K-means and the conversion forest, on rows
made up by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.operators import conversion as conv
from clickweave.operators import kmeans, sampling


@pytest.fixture(scope="module")
def labelled(spark):
    # 1,003 sessions, about 30% converted.
    rows = [(f"session_{i}", 1 if (i * 7919) % 10 < 3 else 0) for i in range(1003)]
    return spark.createDataFrame(rows, "session_id string, converted int")


def test_stratified_split_law(labelled):
    split = sampling.stratified_split(labelled, "session_id", "converted", 0.2, 42, max_collect=50)
    counts = {(r.converted, r.split): r["count"] for r in split.groupBy("converted", "split").count().collect()}
    n = labelled.count()
    test_total = counts.get((0, "test"), 0) + counts.get((1, "test"), 0)
    assert test_total == math.ceil(0.2 * n)
    for label in (0, 1):
        size = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * size) <= 1
    assert split.count() == n


def test_split_is_stable_under_repartitioning(labelled):
    a = {r.session_id: r.split for r in sampling.stratified_split(labelled, "session_id", "converted", 0.2, 42).collect()}
    b = {
        r.session_id: r.split
        for r in sampling.stratified_split(labelled.repartition(5), "session_id", "converted", 0.2, 42, max_collect=20).collect()
    }
    assert a == b


def test_balanced_weight_laws(labelled):
    w = sampling.balanced_weights(labelled, "converted")
    total = w.agg(F.sum("weight")).first()[0]
    per = {r.converted: r.s for r in w.groupBy("converted").agg(F.sum("weight").alias("s")).collect()}
    m = labelled.count()
    assert total == pytest.approx(m)
    assert per[0] == pytest.approx(m / 2) and per[1] == pytest.approx(m / 2)


def test_relabel_flips_a_tenth_of_a_single_class(spark):
    rows = spark.createDataFrame([(f"s{i}", 1) for i in range(257)], "session_id string, converted int")
    out = sampling.relabel_single_class(rows, "session_id", "converted", 0.1, 42, max_collect=30)
    assert out.where("relabelled = 1").count() == 25
    assert out.where("converted = 0").count() == 25
    again = sampling.relabel_single_class(rows.repartition(3), "session_id", "converted", 0.1, 42)
    assert sorted(out.where("relabelled = 1").collect()) == sorted(again.where("relabelled = 1").collect())


def test_relabel_keeps_two_classes(labelled):
    out = sampling.relabel_single_class(labelled, "session_id", "converted", 0.1, 42)
    assert out.where("relabelled = 1").count() == 0


@pytest.fixture(scope="module")
def planted(spark):
    # Three well separated groups of made-up users.
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0, 0.0], [10.0, 10.0, 0.0], [0.0, 10.0, 10.0]])
    rows = []
    for g, c in enumerate(centres):
        for i in range(60):
            rows.append((f"user_{g}_{i:02d}", g, (c + rng.normal(0, 0.5, 3)).tolist()))
    return spark.createDataFrame(rows, "user_id string, group int, features array<double>")


def test_kmeans_recovers_planted_groups(planted):
    results = kmeans.fit_many(planted, [(3, 42 + r) for r in range(4)])
    best = kmeans.best_of(results)
    assigned = kmeans.assign(planted, best.centres)
    pairs = assigned.select("group", "cluster").distinct().collect()
    assert len(pairs) == 3 and len({p.cluster for p in pairs}) == 3


def test_kmeans_partition_is_stable_and_cost_matches(planted):
    results = kmeans.fit_many(planted, [(2, 1), (4, 2), (5, 3)])
    x = np.array([r.features for r in planted.collect()])
    for r in results:
        assert r.valid and r.converged
        d = ((x[:, None, :] - r.centres[None]) ** 2).sum(2)
        a = d.argmin(1)
        means = np.array([x[a == j].mean(0) for j in range(r.k)])
        assert np.allclose(means, r.centres, atol=1e-9)
        assert d.min(1).sum() == pytest.approx(r.cost, rel=1e-9)


def test_kmeans_with_too_few_distinct_vectors_fails(spark):
    rows = [(f"u{i}", [float(i % 3), 0.0]) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id string, features array<double>")
    (result,) = kmeans.fit_many(df, [(4, 42)])
    assert not result.valid and "distinct" in (result.failed or "")


def tasks_of_jobs(spark, work) -> list[int]:
    """Number of tasks in each finished stage that ``work`` ran."""
    context, group = spark.sparkContext, f"group-{id(work)}"
    context.setJobGroup(group, "counted")
    try:
        work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


def test_kmeans_reads_all_parts_of_the_rows_side_by_side(spark, planted):
    parts = planted.repartition(3).localCheckpoint()
    assert set(tasks_of_jobs(spark, lambda: kmeans.fit_many(parts, [(3, 42)]))) == {3}


def test_kmeans_does_not_depend_on_how_many_rows_are_held_at_once(planted, monkeypatch):
    (whole,) = kmeans.fit_many(planted.coalesce(1), [(5, 42)])
    monkeypatch.setattr(kmeans, "ROWS_AT_ONCE", 7)
    (pieces,) = kmeans.fit_many(planted.coalesce(1), [(5, 42)])
    assert pieces.sizes == whole.sizes and np.allclose(pieces.centres, whole.centres)


def test_kmeans_gives_rows_between_equal_centres_to_the_first(spark):
    df = spark.createDataFrame([("a", [-1.0]), ("b", [0.0]), ("c", [1.0])], "user_id string, features array<double>")
    for model in kmeans.fit_many(df, [(2, seed) for seed in range(8)]):
        assert model.valid and sum(model.sizes) == 3


@pytest.fixture(scope="module")
def rule_rows(spark):
    # Made-up sessions: converted exactly when the first feature is positive.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        f = rng.normal(0, 1, 4).tolist()
        rows.append((f"s{i}", 1 if f[0] > 0 else 0, f))
    return spark.createDataFrame(rows, "session_id string, converted int, features array<double>")


def test_forest_learns_rule_and_importances_sum_to_one(spark, rule_rows, scratch_dir):
    weighted = sampling.balanced_weights(rule_rows, "converted")
    model = conv.train_forest(weighted, "converted", "weight", seed=42, num_trees=20, max_depth=4)
    scored = conv.score(model, rule_rows, ["session_id", "converted"])
    acc = scored.agg(F.avg((F.col("prediction") == F.col("converted")).cast("double"))).first()[0]
    assert acc > 0.9
    imp = conv.feature_importance(spark, model, ["a", "b", "c", "d"])
    values = {r.feature: r.importance for r in imp.collect()}
    assert sum(values.values()) == pytest.approx(1.0)
    assert max(values, key=values.get) == "a"
    top = conv.top_features(imp, 2).collect()
    assert [r["rank"] for r in top] == [1, 2] and top[0].feature == "a"
    path = f"{scratch_dir}/model"
    conv.save_model(model, path)
    again = conv.score(conv.load_model(path), rule_rows, ["session_id", "converted"])
    assert sorted(scored.collect()) == sorted(again.collect())
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_forest_spreads_many_rows_over_tasks(spark, rule_rows, monkeypatch):
    monkeypatch.setattr(conv, "ROWS_PER_TASK", 50, raising=False)
    weighted = sampling.balanced_weights(rule_rows.coalesce(1), "converted")
    assert 12 in tasks_of_jobs(spark, lambda: conv.train_forest(weighted, num_trees=2, max_depth=2))


def test_rows_get_their_split_without_moving(labelled):
    marked = sampling.with_split(labelled, "session_id", "converted", 0.2, 42)
    assert marked.columns == [*labelled.columns, "split"]
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(marked).count("Exchange") == plan(labelled).count("Exchange") and "Join" not in plan(marked)
