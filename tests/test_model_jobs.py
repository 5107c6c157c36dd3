"""Laws of the registered model jobs on the smallest data folder."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.plans import modelling
from clickweave.plans.stages import StageRun


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return StageRun(spark, sf_small)


def test_segments_are_a_stable_partition_numbered_by_size(spark, sf_small, run):
    seg = modelling.segment_users(spark, sf_small)
    features, _ = run.user_features()
    rows = seg.join(features, "user_id").collect()
    x = np.array([r.features for r in rows])
    labels = np.array([r.cluster for r in rows])
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([x[labels == j].mean(0) for j in range(4)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(1) + 1e-9).all()
    sizes = [int((labels == j).sum()) for j in range(4)]
    assert sizes == sorted(sizes, reverse=True)
    elbow = {r.k: r.cost for r in modelling.kmeans_elbow(spark, sf_small).collect()}
    assert sorted(elbow) == list(range(2, 11))
    assert elbow[4] == pytest.approx(float(d[np.arange(len(x)), labels].sum()), rel=1e-6)


def test_split_and_weights_laws(spark, sf_small):
    split = modelling.stratified_holdout_split(spark, sf_small)
    n = split.count()
    counts = {(r.converted, r.split): r["count"] for r in split.groupBy("converted", "split").count().collect()}
    assert sum(v for (c, s), v in counts.items() if s == "test") == math.ceil(0.2 * n)
    for label in {c for c, _ in counts}:
        size = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * size) <= 1
    weights = modelling.balanced_class_weights(spark, sf_small)
    m = weights.count()
    assert m == n - math.ceil(0.2 * n)
    assert weights.agg(F.sum("weight")).first()[0] == pytest.approx(m)
    per = [r.s for r in weights.groupBy("converted").agg(F.sum("weight").alias("s")).collect()]
    assert all(s == pytest.approx(m / len(per)) for s in per)


def test_model_accuracy_scores_and_reload(spark, sf_small):
    summary = modelling.train_conversion_model(spark, sf_small).first()
    scored = modelling.score_sessions(spark, sf_small)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("converted")).cast("double"))).first()[0]
    assert summary.test_rows == scored.count()
    assert summary.accuracy == pytest.approx(acc)
    rescored = {r.session_id: r for r in modelling.persisted_model_rescore(spark, sf_small).collect()}
    for r in scored.collect():
        again = rescored[r.session_id]
        assert again.prediction == r.prediction
        assert again.probability == pytest.approx(r.probability, rel=1e-12)
        assert (r.prediction == 1) == (r.probability > 0.5) or r.probability == 0.5
    imp = [r.importance for r in modelling.forest_feature_importance(spark, sf_small).collect()]
    assert len(imp) == summary.feature_count and min(imp) >= 0 and sum(imp) == pytest.approx(1.0)
    top = modelling.top_features(spark, sf_small).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and top[0].importance == max(imp)


def test_single_label_fails_unless_relabelling(spark, sf_small, scratch_dir):
    from clickweave.plans.stages import SingleClassError, StageFailed

    data = f"{scratch_dir}/data"
    run = StageRun(spark, sf_small, root=f"{scratch_dir}/stages")
    rows = run.conversion_rows().withColumn("converted", F.lit(1))
    one = StageRun(spark, data, root=f"{scratch_dir}/one")
    one._run("conversion_rows", lambda: one._write(rows, "conversion_rows", "conversion_rows"))
    with pytest.raises(StageFailed) as err:
        one.model()
    assert isinstance(err.value.__cause__, SingleClassError)
    relabelled = StageRun(spark, data, root=f"{scratch_dir}/one", relabel=True)
    labels = {r.converted for r in relabelled.split().select("converted").distinct().collect()}
    assert labels == {0, 1}


def test_holdout_confusion_matrix_counts_the_held_out_sessions(spark, sf_small):
    rows = {r["Actual"]: r for r in modelling.holdout_confusion_matrix(spark, sf_small).collect()}
    summary = modelling.train_conversion_model(spark, sf_small).first()
    assert sorted(rows) == ["0", "1", "All"]
    assert rows["All"]["All"] == summary.test_rows
    assert (rows["0"]["0"] + rows["1"]["1"]) / summary.test_rows == pytest.approx(summary.accuracy)
    for column in ("0", "1", "All"):
        assert rows["0"][column] + rows["1"][column] == rows["All"][column]


def test_fitted_segment_journey_counts_every_event_once(spark, sf_small, run):
    journey = modelling.fitted_segment_journey(spark, sf_small)
    assert {r.cluster for r in journey.select("cluster").distinct().collect()} == {0, 1, 2, 3}
    found = {r.page_category: r["n"] for r in journey.groupBy("page_category").agg(F.sum("count").alias("n")).collect()}
    events = {r.page_category: r["count"] for r in run.processed().groupBy("page_category").count().collect()}
    assert found == events
