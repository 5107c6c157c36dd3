"""K-means with restarts, many models per pass over the data.

MLlib fits one model per job sequence, so a sweep of k = 2..10 with ten restarts each would
be ninety separate fits. Here every (k, restart) model advances together: each k-means++
seeding step and each Lloyd iteration is one pass over the feature table. Inside a task,
NumPy computes the distances of the task's rows to all current centres; each task emits only
per-(model, cluster) sums, counts and costs, which Spark aggregates. Only the centres (a few
hundred short vectors) go back to the driver and out to the tasks again.

Seeding is k-means++: the first centre of each model is the row with the smallest seeded
hash, later ones are drawn with probability proportional to the squared distance to the
nearest chosen centre, using an exponential race on seeded per-row uniforms. The draws
depend on the row keys and seeds only, so results do not depend on partitioning.

Lloyd iterations run until no row changes cluster; at
that point every row is assigned to its nearest centre and every centre is the mean of its
rows, which is the stable partition the segment report relies on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _kernels():
    """NumPy helpers for the tasks, built inside a function so that they travel to the
    Python workers by value together with the closures that use them."""
    import numpy as np

    mask = (1 << 64) - 1

    def mix64(x):
        # SplitMix64 finaliser on uint64 arrays.
        x = x.astype(np.uint64, copy=True)
        with np.errstate(over="ignore"):
            x ^= x >> np.uint64(30)
            x *= np.uint64(0xBF58476D1CE4E5B9)
            x ^= x >> np.uint64(27)
            x *= np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(31)
        return x

    def uniform(row_hash, seed, step):
        # Seeded uniforms in (0, 1) from a per-row 64-bit hash.
        salt = np.uint64(((seed * 0x9E3779B97F4A7C15) ^ (step * 0xD1B54A32D192ED03)) & mask)
        with np.errstate(over="ignore"):
            x = mix64(row_hash.astype(np.int64).view(np.uint64) ^ salt)
        return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)

    def matrix(pdf, col):
        vals = pdf[col].to_numpy()
        if len(vals) == 0:
            return np.zeros((0, 0))
        return np.stack([np.asarray(v, dtype=np.float64) for v in vals])

    def sq_dist(c, x):
        # One row per centre, so that what is done for a centre runs over neighbouring numbers.
        d = (-2.0 * c) @ x.T
        d += (c * c).sum(1)[:, None]
        d += (x * x).sum(1)
        return np.maximum(d, 0.0, out=d)

    def mark_nearest(d, marks):
        # Sets ``marks`` to 1 at each row's nearest centre, else 0; returns the distances to it.
        least = d.min(0)
        np.equal(d, least, out=marks)
        if marks.sum() != d.shape[1]:  # of equally near centres the first
            np.equal(np.arange(len(d))[:, None], d.argmin(0), out=marks)
        return least

    return uniform, matrix, sq_dist, mark_nearest


#: Relative move of the centres below which moved rows are counted.
NEARLY_STOPPED = 1e-3

#: Rows whose distances to all centres are held at once; they fit in a processor's cache.
ROWS_AT_ONCE = 2048


@dataclass
class KMeansResult:
    k: int
    seed: int
    centres: np.ndarray
    cost: float = float("inf")
    sizes: list[int] = field(default_factory=list)
    iterations: int = 0
    converged: bool = False
    failed: str | None = None

    @property
    def valid(self) -> bool:
        return self.failed is None and self.converged and len(self.sizes) == self.k and min(self.sizes) > 0


def _blocks(features: DataFrame, features_col: str, key_col: str):
    """The feature table as cached NumPy blocks: one ``(matrix, row hashes)`` pair per Arrow
    batch, built in one Arrow pass and persisted for the iterations that follow."""
    data = features.select(F.col(features_col).alias("f"), F.xxhash64(F.col(key_col)).alias("kh"))
    _, _matrix, _, _ = _kernels()

    def pack(batches):
        import pandas as pd

        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _matrix(pdf, "f")
            h = pdf["kh"].to_numpy(dtype=np.int64)
            yield pd.DataFrame({"n": [x.shape[0]], "d": [x.shape[1]], "x": [x.tobytes()], "h": [h.tobytes()]})

    packed = data.mapInPandas(pack, "n int, d int, x binary, h binary")

    def unpack(row):
        import numpy as np

        x = np.frombuffer(row["x"], dtype=np.float64).reshape(row["n"], row["d"])
        return x, np.frombuffer(row["h"], dtype=np.int64)

    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _seed_step(blocks, models: list[tuple[int, int, int]], chosen: dict, step: int) -> dict:
    """One k-means++ seeding step for every model still choosing centres.

    ``models`` holds (model id, k, seed); returns model id -> (vector, any positive weight).
    Each block proposes its best candidate per model; candidates are reduced pairwise.
    """
    active = [(m, k, s) for (m, k, s) in models if k > step and len(chosen[m]) == step]
    if not active:
        return {}
    stacked = np.array([c for m, _, _ in active for c in chosen[m]])
    _uniform, _, _sq_dist, _ = _kernels()
    at_once = ROWS_AT_ONCE

    def pick(block):
        import numpy as np

        best = {}
        for start in range(0, len(block[0]), at_once):
            x, h = (part[start : start + at_once] for part in block)
            if step:
                nearest = _sq_dist(stacked, x).reshape(len(active), step, len(x)).min(1)
            for j, (m, _, s) in enumerate(active):
                key, positive = _uniform(h, s, step), True
                if step:
                    w = nearest[j]
                    with np.errstate(divide="ignore"):
                        key = np.where(w > 0, -np.log(key) / np.where(w > 0, w, 1.0), np.inf)
                    positive = bool((w > 0).any())
                i = int(np.argmin(key))
                best = better(best, {m: (float(key[i]), x[i].copy(), positive)})
        return best

    def better(a, b):
        out = dict(a)
        for m, cand in b.items():
            prev = out.get(m)
            if prev is None:
                out[m] = cand
            else:
                keep = prev if prev[0] <= cand[0] else cand
                out[m] = (keep[0], keep[1], prev[2] or cand[2])
        return out

    merged = blocks.map(pick).treeAggregate({}, better, better, depth=2)
    return {m: (v[1], v[2]) for m, v in merged.items()}


def _lloyd_step(blocks, centres: dict, before: dict) -> dict:
    """Assign rows to the nearest centre of every model and return per-model sums, counts,
    costs and moves: model id -> (sums k x d, counts k, cost, rows that changed cluster).
    Moves are counted against the centres in ``before``, for the models it holds. Partial sums
    of the blocks are added in a tree, so the driver receives a few model-sized results."""
    items = list(centres.items())
    _, _, _sq_dist, _mark_nearest = _kernels()
    at_once = ROWS_AT_ONCE

    # The centres of all models, then the earlier ones of those whose moves are counted.
    counted = [m for m, _ in items if m in before]
    stacked = np.vstack([c for _, c in items] + [before[m] for m in counted])
    ends = np.cumsum([len(c) for _, c in items] + [len(before[m]) for m in counted])
    places = [slice(end - len(c), end) for end, (_, c) in zip(ends, items)]
    earlier = {m: slice(end - len(before[m]), end) for end, m in zip(ends[len(items) :], counted)}

    def accumulate(block):
        import numpy as np

        # Distances to every centre of every model in one product, then a one-hot matrix of
        # the nearest centre per model gives all per-cluster sums in a second product.
        whole, _ = block
        current = places[-1].stop
        sums, counts = np.zeros((current, whole.shape[1])), np.zeros(current)
        costs, moves = [0.0] * len(items), [0] * len(items)
        for start in range(0, len(whole), at_once):
            x = whole[start : start + at_once]
            d = _sq_dist(stacked, x)
            onehot = np.empty_like(d)
            for place in earlier.values():
                _mark_nearest(d[place], onehot[place])
            for j, (m, _) in enumerate(items):
                own = onehot[places[j]]
                costs[j] += float(_mark_nearest(d[places[j]], own).sum())
                moves[j] += len(x) - (int((own * onehot[earlier[m]]).sum()) if m in earlier else 0)
            sums += onehot[:current] @ x
            counts += onehot[:current].sum(1)
        counts = counts.round().astype(np.int64)
        return {m: (sums[p], counts[p], costs[j], moves[j]) for j, ((m, _), p) in enumerate(zip(items, places))}

    def add(a, b):
        out = dict(a)
        for m, parts in b.items():
            out[m] = tuple(p + q for p, q in zip(out[m], parts)) if m in out else parts
        return out

    total = blocks.map(accumulate).treeReduce(add, depth=2)
    return {m: total.get(m, (np.zeros_like(c), np.zeros(c.shape[0], dtype=np.int64), 0.0, 0)) for m, c in items}


def fit_many(
    features: DataFrame,
    configs: list[tuple[int, int]],
    features_col: str = "features",
    key_col: str = "user_id",
) -> list[KMeansResult]:
    """Fit one K-means model per ``(k, seed)`` in ``configs``, all in the same passes.

    A model is done once no row changes cluster. Moves are counted only when the centres have
    nearly stopped, since rows surely move while the centres do. Rows between equally near
    centres could change for ever by rounding, so a pass that moves rows without lowering the
    cost also ends a model.
    """
    data = _blocks(features, features_col, key_col)
    try:
        models = [(i, k, s) for i, (k, s) in enumerate(configs)]
        results = {i: KMeansResult(k, s, np.zeros((0, 0))) for i, k, s in models}
        chosen: dict = {i: [] for i, _, _ in models}
        for step in range(max(k for _, k, _ in models)):
            picks = _seed_step(data, models, chosen, step)
            for i, k, _ in models:
                if k <= step or results[i].failed:
                    continue
                if i not in picks:
                    results[i].failed = "no rows"
                    continue
                vec, positive = picks[i]
                if step > 0 and not positive:
                    results[i].failed = f"fewer than {k} distinct feature vectors"
                    continue
                chosen[i].append(vec)
        centres = {i: np.array(chosen[i]) for i, _, _ in models if not results[i].failed}
        active = dict(centres)
        before: dict = {}
        it = 0
        while active:
            it += 1
            stats = _lloyd_step(data, active, before)
            nxt = {}
            for i, c in active.items():
                sums, counts, cost, moves = stats[i]
                new = c.copy()
                nonempty = counts > 0
                new[nonempty] = sums[nonempty] / counts[nonempty][:, None]
                r = results[i]
                settled = moves == 0 or (i in before and cost >= r.cost)
                r.cost, r.sizes, r.iterations = cost, counts.tolist(), it
                scale = max(1.0, float(np.abs(c).max()) if c.size else 1.0)
                r.centres = new
                if settled:
                    r.converged = True
                else:
                    nxt[i] = new
                    if float(np.abs(new - c).max()) <= NEARLY_STOPPED * scale:
                        before[i] = c
                    else:
                        before.pop(i, None)
            active = nxt
        for i, _, _ in models:
            if results[i].failed is None and results[i].centres.size == 0:
                results[i].centres = centres.get(i, np.zeros((0, 0)))
        return [results[i] for i, _, _ in models]
    finally:
        data.unpersist()


def best_of(results: list[KMeansResult]) -> KMeansResult | None:
    """Lowest-cost valid model (all clusters non-empty); ties by seed."""
    valid = [r for r in results if r.valid]
    return min(valid, key=lambda r: (r.cost, r.seed)) if valid else None


def assign(features: DataFrame, centres: np.ndarray, features_col: str = "features") -> DataFrame:
    """Add ``cluster``, the index of the nearest centre (ties to the lower index), and
    ``distance``, the squared distance to it."""
    centres = np.asarray(centres, dtype=np.float64)
    schema_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema.fields)
    _, _matrix, _sq_dist, _ = _kernels()

    def nearest(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(cluster=np.zeros(0, dtype=np.int32), distance=np.zeros(0))
                continue
            x = _matrix(pdf, features_col)
            d = _sq_dist(centres, x)
            yield pdf.assign(cluster=d.argmin(0).astype(np.int32), distance=d.min(0))

    return features.mapInPandas(nearest, f"{schema_fields}, cluster int, distance double")
