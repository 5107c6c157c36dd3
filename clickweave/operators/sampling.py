"""Exact, seeded, partition-independent sampling by hash rank.

Rows are ordered by ``(xxhash64(seed, key), key)``. To take exactly ``q`` rows of a stratum,
the job finds the ``q``-th smallest order value without sorting the table: it counts rows
per hash-prefix bucket (a small, partially aggregated table), descends into the one bucket
that holds the cut, and repeats with longer prefixes until that bucket is small enough to
read. The result is a threshold per stratum, so the final pick is a plain column predicate.
Only bucket counts and at most ``max_collect`` keys per stratum ever reach the driver, and the
choice depends on the data and the seed only, not on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_BITS = 12


def order_hash(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k)


def hash_thresholds(
    df: DataFrame,
    key: str,
    quotas: dict,
    seed: int,
    stratum: str | None = None,
    max_collect: int = 10_000,
) -> dict:
    """For each stratum with a positive quota, the ``(hash, key)`` of its ``quota``-th row in
    hash order. Quotas larger than a stratum's size select the whole stratum."""
    s_col = F.col(stratum) if stratum else F.lit(0)
    base = df.select(s_col.alias("s"), F.col(key).alias("k"), order_hash(key, seed).alias("h"))
    # Per stratum: known prefix length (bits), prefix value, and rows still to take.
    state = {s: (0, 0, q) for s, q in quotas.items() if q > 0}
    result: dict = {}
    while state:
        cond = None
        for s, (bits, prefix, _) in state.items():
            c = F.col("s") == F.lit(s)
            if bits > 0:
                c = c & (F.shiftright(F.col("h"), 64 - bits) == F.lit(prefix))
            cond = c if cond is None else (cond | c)
        window = base.where(cond)
        sizes = {r["s"]: r["n"] for r in window.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
        small = [s for s in state if sizes.get(s, 0) <= max_collect or state[s][0] >= 64]
        if small:
            scond = None
            for s in small:
                bits, prefix, _ = state[s]
                c = F.col("s") == F.lit(s)
                if bits > 0:
                    c = c & (F.shiftright(F.col("h"), 64 - bits) == F.lit(prefix))
                scond = c if scond is None else (scond | c)
            rows = window.where(scond).select("s", "h", "k").collect()
            by_stratum: dict = {}
            for r in rows:
                by_stratum.setdefault(r["s"], []).append((r["h"], r["k"]))
            for s in small:
                items = sorted(by_stratum.get(s, []))
                need = state[s][2]
                result[s] = items[min(need, len(items)) - 1] if items else None
                del state[s]
        big = list(state)
        if not big:
            break
        next_bits = {s: min(state[s][0] + _PREFIX_BITS, 64) for s in big}
        bcond = None
        bucket = None
        for s in big:
            nb = next_bits[s]
            c = F.col("s") == F.lit(s)
            if state[s][0] > 0:
                c = c & (F.shiftright(F.col("h"), 64 - state[s][0]) == F.lit(state[s][1]))
            bcond = c if bcond is None else (bcond | c)
            b = F.shiftright(F.col("h"), 64 - nb)
            is_s = F.col("s") == F.lit(s)
            bucket = F.when(is_s, b) if bucket is None else bucket.when(is_s, b)
        counts = (
            window.where(bcond)
            .groupBy("s", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        per: dict = {}
        for r in counts:
            per.setdefault(r["s"], []).append((r["b"], r["n"]))
        for s in big:
            need = state[s][2]
            taken = 0
            for b, n in sorted(per.get(s, [])):
                if taken + n >= need:
                    state[s] = (next_bits[s], b, need - taken)
                    break
                taken += n
    return result


def pick_predicate(key: str, seed: int, thresholds: dict, stratum: str | None = None) -> Column:
    """True for rows at or before their stratum's threshold in ``(hash, key)`` order."""
    h = order_hash(key, seed)
    s_col = F.col(stratum) if stratum else F.lit(0)
    pred = F.lit(False)
    for s, t in thresholds.items():
        if t is None:
            continue
        th, tk = t
        inside = (h < F.lit(th)) | ((h == F.lit(th)) & (F.col(key) <= F.lit(tk)))
        pred = F.when(s_col == F.lit(s), inside).otherwise(pred)
    return pred


def stratified_quotas(counts: dict, share: float = 0.2) -> dict:
    """Per-label quotas summing to ceil(share * n), each within 1 of share * label count.

    Each label first gets floor(share * n_label); the remaining rows go to the labels with
    the largest fractional parts (ties by label).
    """
    from fractions import Fraction

    frac = Fraction(share).limit_denominator(1_000_000)
    n = sum(counts.values())
    total = -((-frac * n).numerator // (frac * n).denominator) if n else 0
    base = {s: (frac * c).numerator // (frac * c).denominator for s, c in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda s: (-(frac * counts[s] - base[s]), s))
    for s in order[:rest]:
        base[s] += 1
    return base


def with_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42, max_collect: int = 10_000
) -> DataFrame:
    """``df`` with ``split`` (train or test): exactly ceil(test_share * n) test rows, per label within one row of
    its proportional share, stable for a given input and seed. Rows stay where they are; nothing is joined."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_share)
    thresholds = hash_thresholds(df, key, quotas, seed, stratum=label, max_collect=max_collect)
    test = pick_predicate(key, seed, thresholds, stratum=label)
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42, max_collect: int = 10_000
) -> DataFrame:
    """``key``, ``label`` and the ``split`` of ``with_split``."""
    return with_split(df, key, label, test_share, seed, max_collect).select(key, label, "split")


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Weight m / (c * n_label) per row, so each present label's weights sum to m / c."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    m = sum(counts.values())
    c = len(counts)
    weight = F.lit(None).cast("double")
    for lab, n in counts.items():
        weight = F.when(F.col(label) == F.lit(lab), F.lit(m / (c * n))).otherwise(weight)
    return train.withColumn("weight", weight.cast("double"))


def relabel_single_class(
    df: DataFrame, key: str, label: str, fraction: float = 0.1, seed: int = 42, max_collect: int = 10_000
) -> DataFrame:
    """When only one label occurs, flip exactly floor(n * fraction) rows to the other label.

    Returns ``key``, the possibly flipped ``label`` and ``relabelled`` (1 for flipped rows).
    With both labels present nothing changes.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) != 1:
        return df.select(key, F.col(label).cast("int").alias(label), F.lit(0).alias("relabelled"))
    (only, n), = counts.items()
    from fractions import Fraction

    share = Fraction(fraction).limit_denominator(1_000_000)
    flips = (share * n).numerator // (share * n).denominator
    thresholds = hash_thresholds(df, key, {only: flips}, seed, stratum=label, max_collect=max_collect) if flips else {}
    flip = pick_predicate(key, seed, thresholds, stratum=label)
    return df.select(
        key,
        F.when(flip, F.lit(1 - int(only))).otherwise(F.col(label)).cast("int").alias(label),
        F.when(flip, 1).otherwise(0).alias("relabelled"),
    )
