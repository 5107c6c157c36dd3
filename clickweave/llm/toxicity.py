"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct n-grams of a text, hashed. Each is worth the log ratio of its
smoothed document shares among toxic and other labelled texts; a logistic regression then
weighs these values. Scoring is one pass over the texts with the weights held by every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import held, table
from clickweave.llm.logistic import fit_logistic, sigmoid

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
#: Labelled documents that the fit uses at most, taken in the order of a hash of their ids.
TRAINING_ROWS = 8000
#: A feature needs this many documents and this log ratio to count.
LEAST_DOCUMENTS = 5
LEAST_RATIO = 2.0
#: Characters hashed at once, to bound memory for very long texts.
BLOCK = 1 << 20
FOLDS = 5


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of the character n-grams of ``text``, lower-cased, with a space at either end."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + max(ORDERS) - 1]
        grams = part
        for order in range(2, max(ORDERS) + 1):
            if len(part) < order:
                break
            grams = grams[:-1] * np.uint32(0x9E3779B1) + part[order - 1 :]
            if order in ORDERS:
                mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * order)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class Toxicity:
    """A weight per hash bucket, most of them 0, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic, from its distinct n-grams."""
        used = [found[self.weights[found] != 0] for found in buckets(text)]
        distinct = np.unique(np.concatenate(used)) if used else np.zeros(0, np.int64)
        return float(sigmoid(np.array(self.weights[distinct].sum(dtype=float) + self.intercept)))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Toxicity:
    """Fit on at most ``rows`` rows of ``labels`` (``doc_id``, ``toxic``) that have a document.

    Rows with a null id or label are left out. Without labelled documents every score is 0.5,
    and with labels of one kind every score leans to that kind.
    """
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    size = 1 << BUCKET_BITS

    def distinct(text: str | None) -> np.ndarray:
        return np.unique(np.concatenate([*buckets(text), np.zeros(0, np.uint32)]))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, toxic = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for frame in frames:
            for label, text in zip(frame["toxic"], frame["text"]):
                found = distinct(text)
                both[found] += 1
                toxic[found] += label
        used = np.flatnonzero(both)
        yield pd.DataFrame({"bucket": used, "both": both[used], "toxic": toxic[used]})

    # At most ``rows`` rows: a bounded broadcast, and texts stored once for the two passes below.
    # The first counts every feature, the second brings only features that count to the driver.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    with held(sample.select("text", F.col("toxic").cast("int")), "toxicity-sample") as texts:
        totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
        if not totals:
            return Toxicity(np.zeros(size, np.float32), 0.0)
        n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
        counts = texts.mapInPandas(counted, "bucket int, both long, toxic long")
        counts = counts.groupBy("bucket").agg(F.sum("both").alias("both"), F.sum("toxic").alias("toxic"))
        share = lambda part, whole: F.log((part + 1) / F.lit(float(whole + 2)))
        counts = counts.withColumn("ratio", share(F.col("toxic"), n_toxic) - share(F.col("both") - F.col("toxic"), n_other))
        counts = counts.filter((F.col("both") >= LEAST_DOCUMENTS) & (F.abs("ratio") >= LEAST_RATIO))
        weighty = counts.select("bucket", "ratio").toPandas()
        ratio = np.zeros(size)
        ratio[weighty["bucket"].to_numpy(int)] = weighty["ratio"].to_numpy(float)
        counting = documents.sparkSession.sparkContext.broadcast(ratio != 0)

        def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = [distinct(t) for t in frame["text"]]
                kept = [f[counting.value[f]].astype("<i4").tobytes() for f in found]
                yield pd.DataFrame({"toxic": frame["toxic"], "features": kept})

        data = texts.mapInPandas(features, "toxic int, features binary").collect()
    data.sort(key=lambda r: (r["toxic"], bytes(r["features"])))
    y = np.array([r["toxic"] for r in data], float)
    found = [np.frombuffer(r["features"], "<i4") for r in data]
    row, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    used, place = np.unique(column, return_inverse=True)
    value = ratio[column]
    dot = lambda w: np.bincount(row, weights=value * w[place], minlength=len(y))
    back = lambda g: np.bincount(place, weights=value * g[row], minlength=len(used))
    weights, intercept = fit_logistic(dot, back, len(used), y, l2=3.0)
    full = np.zeros(size, np.float32)
    full[used] = weights * ratio[used]
    return Toxicity(full, intercept)


def score(documents: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null texts score as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [shared.value.score(t) for t in frame["text"]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(scores, f"doc_id {kind}, score double")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the labels outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = fit(documents, table(spark, folder, "labels").filter(~_held_out()))
    found = score(documents, model)
    return found.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
