"""Quality classifier by co-training a text view and a metadata view.

Two logistic regressions see different columns: one the text, by its measures and by the words
and word pairs in it that tell good from bad, one language, source and stored length. Over some rounds each scores all unlabelled documents and labels a
sample of those it is sure of for the other one. Both are then calibrated on labelled documents that neither was fitted on, and
the calibrated views are combined. All documents are scored in the tasks that read them; only the search for the
telling words needs Python there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import BATCH_BYTES, SPACES, TEXTS_AT_ONCE, held, let, setting, stored, table, without
from clickweave.llm.logistic import fit_dense
from clickweave.llm.quality_rules import CAPITALS, SYMBOLS

#: Labelled documents used at most for the fit, in the order of a hash of their ids.
TRAINING_ROWS = 10_000
ROUNDS = 3
#: A view is sure of a pseudo-label if it gives it at least this probability. Of all documents it
#: is sure of, it hands on so many a round at most, by the same hash and in the labels' proportions.
SURE = 0.95
HANDED_ON = 1000
KINDS = 32
TEXT_FEATURES = 10
#: Words and word pairs that the text view knows at most, of so many characters at most. Each is in
#: so many of the labelled documents at least.
TERMS = 1000
TERM_CHARS = 60
LEAST_DOCUMENTS = 5
#: Characters whose words are held at once, to bound memory for very long texts.
BLOCK = 1 << 20
#: One in so many labelled documents is kept for the calibration.
CALIBRATION = 5


def terms_of(text: str | None) -> Iterator[set[str]]:
    """Lower-cased words of ``text`` and pairs of neighbours, as sets that together hold all of them."""
    text, at, words = text or "", 0, []
    while at < len(text):
        end = text.find(" ", at + BLOCK)
        end = len(text) if end < 0 else end
        words = [*words[-1:], *text[at:end].lower().split()]
        yield {*words, *map(" ".join, zip(words, words[1:]))}
        at = end


def telling_terms(documents: DataFrame, known: DataFrame) -> tuple[str, ...]:
    """Terms whose shares of good and of bad documents differ most; ``known`` has few enough rows to broadcast."""

    def distinct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, quality in zip(frame["text"], frame["quality"]):
                found = [t for t in set().union(*terms_of(text)) if len(t) <= TERM_CHARS]
                if found:
                    yield pd.DataFrame({"term": found, "quality": quality})

    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", F.col("quality").cast("int"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    counts = texts.mapInPandas(distinct, "term string, quality int").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("good"))
    share = lambda part, label: part / float(max(sizes.get(label, 0), 1))
    apart = F.abs(share(F.col("good"), 1) - share(F.col("n") - F.col("good"), 0))
    best = counts.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(apart.desc(), "term").limit(TERMS)
    with setting(documents.sparkSession, BATCH_BYTES, TEXTS_AT_ONCE):
        return tuple(sorted(r["term"] for r in best.collect()))


def known_terms(text: Column, terms: tuple[str, ...]) -> Column:
    """Places in ``terms`` of those that ``text`` contains, ascending."""
    places = {term: float(i) for i, term in enumerate(terms)}

    @F.pandas_udf("array<double>")
    def contained(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({places[t] for found in terms_of(text) for t in found & places.keys()}) for text in texts], dtype=object)

    # Spark may repeat a deterministic function wherever its result is used.
    return contained.asNondeterministic()(text) if terms else F.array().cast("array<double>")


def text_features(text: Column) -> Column:
    """Measures of a text as an array; shares are per character or per word."""
    text = F.coalesce(text, F.lit(""))
    chars = F.char_length(text)
    count = lambda characters: chars - F.char_length(F.translate(text, characters, ""))
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")

    def measured(m: Column) -> Column:
        n, w = m["n"], m["words"]
        per_word = lambda c: F.least(c / w, F.lit(3.0))
        return F.array(
            F.log1p(n),
            F.least(n / w, F.lit(30.0)),
            per_word(count(SYMBOLS)),
            per_word(count("!?")),
            per_word(count(".,;:")),
            count(CAPITALS) / F.greatest(n, F.lit(1)),
            count("0123456789") / F.greatest(n, F.lit(1)),
            F.log1p(m["distinct"]) / F.log1p(w),
            F.least(count("\n") / w, F.lit(1.0)),
            (w < 10).cast("double"),
        )

    size = lambda w: F.struct(chars.alias("n"), F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct"))
    return let(let(words, size), measured)


def metadata_features(lang: Column, source: Column, n_chars: Column) -> Column:
    """Buckets of language and source, and the stored length; missing values are a kind of their own."""
    kind = lambda c: F.pmod(F.xxhash64(c.cast("string")), F.lit(KINDS)).cast("double")
    return F.array(kind(lang), kind(source), F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0))), n_chars.isNull().cast("double"))


@dataclass(frozen=True)
class View:
    """A logistic regression over buckets, scaled numbers and the terms of a text.

    A row has ``kinds`` buckets, then the numbers, then the places of any number of terms. The
    terms of a row share one unit of length, so that a long text is not judged by its length.
    """

    kinds: int
    terms: int
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    @staticmethod
    def of(rows: list[list[float]], kinds: int, numbers: int, terms: int = 0) -> View:
        """A view scaled to ``rows`` and not fitted yet."""
        found = np.array([r[kinds : kinds + numbers] for r in rows], float)
        return View(kinds, terms, found.mean(0), np.maximum(found.std(0), 1e-3), np.zeros(0), 0.0)

    def matrix(self, rows: list[list[float]]) -> np.ndarray:
        first = self.kinds + len(self.centre)
        fixed = np.array([r[:first] for r in rows], float)
        kinds = [np.eye(KINDS)[fixed[:, i].astype(int)] for i in range(self.kinds)]
        terms = np.zeros((len(rows), self.terms))
        for own, row in zip(terms, rows):
            own[np.array(row[first:], int)] = 1 / np.sqrt(max(len(row) - first, 1))
        return np.hstack([*kinds, np.clip((fixed[:, self.kinds :] - self.centre) / self.scale, -5, 5), terms])

    def fitted(self, rows: list[list[float]], labels: np.ndarray) -> View:
        weights, intercept = fit_dense(self.matrix(rows), labels, l2=2.0)
        return replace(self, weights=weights, intercept=intercept)

    def margins(self, rows: list[list[float]]) -> np.ndarray:
        return self.matrix(rows) @ self.weights + self.intercept

    def margin(self, features: Column) -> Column:
        """The same as ``margins``, as an expression over an array column."""
        total = F.lit(self.intercept)
        for i in range(self.kinds):
            own = F.array(*[F.lit(float(w)) for w in self.weights[i * KINDS : (i + 1) * KINDS]])
            total += F.get(own, F.get(features, F.lit(i)).cast("int"))
        for i, (centre, scale) in enumerate(zip(self.centre, self.scale)):
            scaled = (F.get(features, F.lit(i + self.kinds)) - float(centre)) / float(scale)
            scaled = F.least(F.greatest(scaled, F.lit(-5.0)), F.lit(5.0))
            total += scaled * float(self.weights[self.kinds * KINDS + i])
        if self.terms:
            # One constant instead of an expression per weight.
            own = F.split(F.lit(",".join(map(repr, self.weights[-self.terms :].tolist()))), ",").cast("array<double>")
            first = self.kinds + len(self.centre)
            places = F.slice(features, first + 1, F.size(features) - first)
            found = F.aggregate(places, F.lit(0.0), lambda acc, place: acc + F.get(own, place.cast("int")))
            total += found / F.sqrt(F.greatest(F.size(features) - first, F.lit(1)))
        return total


@dataclass(frozen=True)
class QualityModel:
    """Both views, and the weights of their calibrated margins."""

    text: View | None
    metadata: View | None
    combined: tuple[float, float, float]
    terms: tuple[str, ...] = ()

    def views(self, text: Column, metadata: Column) -> list[Column]:
        """Probability of good quality by text, by metadata and by both."""
        if self.text is None or self.metadata is None:
            return [F.lit(1.0)] * 3
        chance = lambda m: 1 / (1 + F.exp(-m))
        a, b = self.text.margin(text), self.metadata.margin(metadata)
        u, v, w = self.combined
        return [chance(a), chance(b), chance(a * u + b * v + w)]


def _sure_of(documents: DataFrame, turn: int, view: View, label: int, most: int, known: set[int]) -> dict[int, tuple]:
    """At most ``most`` documents outside ``known`` that view ``turn`` gives ``label``: both feature arrays by id hash."""
    margin = view.margin(F.col(("text", "metadata")[turn])) * (1 if label else -1)
    sure = documents.filter(margin >= float(np.log(SURE / (1 - SURE))))
    rows = sure.orderBy("at", "text", "metadata").limit(most + len(known)).collect() if most else []
    found = {r["at"]: (r["text"], r["metadata"]) for r in reversed(rows) if r["at"] not in known}
    return {at: found[at] for at in sorted(found)[:most]}


def co_train(labelled: list[tuple], sure_of: Callable[..., dict[int, tuple]], terms: tuple[str, ...] = (), rounds: int = ROUNDS) -> QualityModel:
    """Fit on rows of text features, metadata features, the label and whether to keep the row for the calibration, and on what ``sure_of`` finds.

    ``sure_of(turn, view, label, most, known)`` is asked for unlabelled documents as in ``_sure_of``.
    ``terms`` are those that the text features refer to. Fewer than ten labelled rows, or
    labels of one kind only, give a model that accepts everything.
    """
    y = np.array([r[2] for r in labelled], float)
    kept = np.array([r[3] for r in labelled], bool)
    if len(y) < 10 or len(set(y[~kept])) < 2:
        return QualityModel(None, None, (0.0, 0.0, 0.0))
    part = lambda i, held_out: [r[i] for r in labelled if r[3] == held_out]
    views = [View.of(part(0, False), 0, TEXT_FEATURES, len(terms)), View.of(part(1, False), 2, 2)]
    share = y[~kept].mean()
    # What each view was handed: its features and pseudo-label by document.
    given: list[dict[int, tuple]] = [{}, {}]
    for turn in range(rounds + 1):
        for i in (0, 1):
            more = list(given[i].values())
            rows = [*part(i, False), *[r for r, _ in more]]
            views[i] = views[i].fitted(rows, np.concatenate([y[~kept], [label for _, label in more]]))
        if turn == rounds:
            break
        for i in (0, 1):
            known = set(given[1 - i])
            for label, most in ((1, share), (0, 1 - share)):
                found = sure_of(i, views[i], label, round(HANDED_ON * most), known)
                given[1 - i] |= {at: (both[1 - i], label) for at, both in found.items()}
    if len(set(y[kept])) < 2:
        return QualityModel(*views, (1.0, 0.0, 0.0), terms)
    margins = np.column_stack([v.margins(part(i, True)) for i, v in enumerate(views)])
    # Penalised towards the text view as it is, so that few rows change little.
    base = margins[:, 0].copy()
    scaled = np.column_stack([base, margins[:, 1] - np.log(y.mean() / (1 - y.mean()))])
    (u, v), w = fit_dense(scaled, y[kept], l2=1.0)
    prior = np.log(y.mean() / (1 - y.mean()))
    return QualityModel(*views, (float(max(u, 0)), float(max(v, 0)), float(w - max(v, 0) * prior)), terms)


def _features(documents: DataFrame, terms: tuple[str, ...]) -> list[Column]:
    column = lambda name, kind: F.col(name) if name in documents.columns else F.lit(None).cast(kind)
    metadata = metadata_features(column("lang", "string"), column("source", "string"), column("n_chars", "long"))
    return [F.concat(text_features(F.col("text")), known_terms(F.col("text"), terms)), metadata]


def _labelled(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labels, and whether each is kept for the calibration."""
    at = F.xxhash64("doc_id")
    chosen = labels.select("doc_id", "quality").dropna().orderBy(at, "quality").limit(rows)
    return chosen.withColumn("held_out", F.pmod(at, F.lit(CALIBRATION)) == 0)


def measure(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """``documents`` with a struct ``__quality``: hash ``at`` of the id, features ``text`` and ``metadata``.

    Also returns the terms that the text features refer to, chosen by the ``labels`` outside the calibration.
    A column ``__quality`` of its own is replaced. Null texts are empty, and missing metadata
    counts as a kind of its own.
    """
    terms = telling_terms(documents, _labelled(labels).where("not held_out").drop("held_out"))
    text, metadata = _features(documents, terms)
    features = F.struct(F.xxhash64("doc_id").alias("at"), text.alias("text"), metadata.alias("metadata"))
    return documents.withColumn("__quality", features), terms


def fit(measured: DataFrame, terms: tuple[str, ...], labels: DataFrame) -> QualityModel:
    """Co-train on at most ``TRAINING_ROWS`` measured documents with a ``quality`` label and on all without one.

    ``measured`` are the stored rows of ``measure``, read in every round. Rows with a null id or
    label are left out.
    """
    measures = measured.select("doc_id", "__quality.*")
    known = labels.select("doc_id", "quality").dropna()
    found = measures.join(F.broadcast(_labelled(labels)), "doc_id").collect()
    sample = sorted((r["at"], r["text"], r["metadata"], r["quality"], r["held_out"]) for r in found)
    unlabelled = without(measures.filter("doc_id is not null"), known.select("doc_id"), "doc_id").drop("doc_id")
    with held(unlabelled, "quality-unlabelled") as free:
        return co_train([r[1:] for r in sample], partial(_sure_of, free), terms)


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of ``measure`` with a struct ``quality_score`` instead: chances by ``text``, ``metadata`` and ``both``."""
    chances = model.views(F.col("__quality.text"), F.col("__quality.metadata"))
    named = F.struct(*[c.alias(n) for c, n in zip(chances, ("text", "metadata", "both"))])
    return measured.withColumn("quality_score", named).drop("__quality")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those whose combined chance of good quality is under one half.

    Documents are stored with their features, so that their texts are measured once.
    """
    measured, terms = measure(documents, labels)
    measured = stored(measured, "quality-measures")
    model = fit(measured, terms, labels)
    both = model.views(F.col("__quality.text"), F.col("__quality.metadata"))[2]
    return measured.filter(both >= 0.5).select(*documents.columns)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from ``labels``."""
    labels = table(spark, folder, "labels")
    measured, terms = measure(table(spark, folder, "documents"), labels)
    measured = stored(measured.select("doc_id", "__quality"), "quality-measures")
    found = score(measured, fit(measured, terms, labels))
    text, metadata, both = (F.col(f"quality_score.{n}") for n in ("text", "metadata", "both"))
    return found.select("doc_id", text.alias("text_score"), metadata.alias("metadata_score"), both.alias("score"), (both >= 0.5).alias("kept"))
