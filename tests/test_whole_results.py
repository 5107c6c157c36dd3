"""Results cover all values and the present input, however many values there are."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from clickweave.functions.events import parse_event_time
from clickweave.operators import kmeans
from clickweave.operators.features import fit_features
from clickweave.operators.reports import referrer_conversion
from clickweave.plans import events


def test_impossible_times_are_null(spark):
    texts = ["2026-03-02 10:00:59", "2026-03-02 10:00:60", "2026-03-02 10:60:00", "0000-01-01 00:00:00", "2026-03-02 10:00:00\n", "2026-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_event_time("t")).collect()] == [True] + [False] * 5


def test_every_category_value_gets_a_feature(spark):
    df = spark.range(25_000).select(F.concat(F.lit("r"), "id").alias("referrer"), F.lit("mobile").alias("device"))
    spec = fit_features(df, [], ["referrer", "device"])
    assert [len(v) for v in spec.vocabularies] == [25_000, 1]


def test_kmeans_ends_when_no_row_moves(spark):
    rng = np.random.default_rng(5)
    rows = [(f"u{i}", x.tolist()) for i, x in enumerate(rng.normal(size=(600, 3)))]
    df = spark.createDataFrame(rows, "user_id string, features array<double>")
    for model in kmeans.fit_many(df, [(4, 1), (6, 2)]):
        x = np.array([r[1] for r in rows])
        own = ((x[:, None] - model.centres[None]) ** 2).sum(2).argmin(1)
        means = np.array([x[own == k].mean(0) for k in range(model.k)])
        assert model.valid and np.allclose(means, model.centres, atol=1e-12)
    assert not kmeans.KMeansResult(1, 0, np.zeros((1, 1)), sizes=[3]).valid


def test_referrer_report_counts_sessions(spark):
    rows = spark.createDataFrame([("google", 1, 0), ("google", 0, 1), (None, 0, 0)], "referrer string, converted int, is_bounce int")
    got = {r.referrer: (r.sessions, r.converted_sessions, r.conversion_rate) for r in referrer_conversion(rows).collect()}
    assert got == {"google": (2, 1, 50.0), None: (1, 0, 0.0)}
