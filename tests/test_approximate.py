"""Error bounds of the approximate jobs, checked against exact answers computed here."""

from __future__ import annotations

import bisect
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.plans import profiling, users
from clickweave.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sketch_quartiles_within_rank_bound(spark, data_root, which):
    folder = os.path.join(data_root, which)
    approx = profiling.describe_time_spent_approx(spark, folder).first()
    exact = profiling.describe_time_spent(spark, folder).first()
    values = sorted(
        r.time_spent
        for r in read_table(spark, folder, "clickstream").select("time_spent").collect()
        if r.time_spent is not None and not np.isnan(r.time_spent)
    )
    n = len(values)
    assert approx["count"] == exact["count"] == n
    for key in ("mean", "std", "min", "max"):
        assert approx[key] == pytest.approx(exact[key], rel=1e-9)
    for key, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        v = approx[key]
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
        assert lo < hi, f"{key} is not an input value"
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_session_estimates_within_bounds(spark, sf_mid):
    est = {r.user_id: r.approx_sessions for r in users.approx_user_session_counts(spark, sf_mid).collect()}
    raw = read_table(spark, sf_mid, "clickstream").where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    exact = {r.user_id: r.n for r in raw.groupBy("user_id").agg(F.count_distinct("session_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    close = 0
    for u, n in exact.items():
        err = abs(est[u] - n)
        assert err <= 0.15 * n
        close += err <= (1 if n < 20 else 0.05 * n)
    assert close >= 0.99 * len(exact)
