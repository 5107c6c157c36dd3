"""Model features: z-scored numeric columns and one-hot indicators, as one array column.

``fit_features`` makes one aggregation pass for the means and population standard
deviations and one grouping-sets pass for the vocabularies; only those statistics and
vocabularies reach the driver. ``FeatureSpec.vector`` then builds the feature array as a
plain column expression, so applying a fitted spec is a narrow, code-generated projection.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FeatureSpec:
    """Fitted scaling and vocabularies, with the name of every vector position."""

    numeric: list[str]
    means: list[float]
    stds: list[float]
    categorical: list[str] = field(default_factory=list)
    vocabularies: list[list[str]] = field(default_factory=list)

    def names(self) -> list[str]:
        out = list(self.numeric)
        for col, vocab in zip(self.categorical, self.vocabularies):
            out += [f"{col}={v}" for v in vocab]
        return out

    def scaled(self) -> list[Column]:
        """z = (x - mean) / std with the population std; a constant column gives 0."""
        cols = []
        for name, mean, std in zip(self.numeric, self.means, self.stds):
            x = F.col(name).cast("double")
            if std is None or std == 0.0 or mean is None:
                cols.append(F.lit(0.0).alias(name))
            else:
                cols.append(((x - F.lit(mean)) / F.lit(std)).alias(name))
        return cols

    def indicators(self) -> list[Column]:
        """1.0 where the value equals a vocabulary entry exactly, else 0.0 (unseen values give
        0.0 for every entry of their column)."""
        cols = []
        for col, vocab in zip(self.categorical, self.vocabularies):
            for v in vocab:
                cols.append(F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0).alias(f"{col}={v}"))
        return cols

    def vector(self) -> Column:
        return F.array(*self.scaled(), *self.indicators())

    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric": self.numeric,
                "means": self.means,
                "stds": self.stds,
                "categorical": self.categorical,
                "vocabularies": self.vocabularies,
                "names": self.names(),
            }
        )

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(d["numeric"], d["means"], d["stds"], d["categorical"], d["vocabularies"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("errorifexists").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureSpec":
        return FeatureSpec.from_json(spark.read.text(path).first()[0])


def fit_features(
    df: DataFrame, numeric: list[str], categorical: list[str] | None = None
) -> FeatureSpec:
    """Fit means, population standard deviations and sorted vocabularies.

    Vocabularies are the distinct non-null values sorted by code point. Every feature vector
    holds an entry per value, so the vocabularies are no larger than one row of the result.
    """
    categorical = categorical or []
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = df.agg(*aggs).first() if aggs else None
    means = [stats[f"m_{c}"] for c in numeric] if stats else []
    stds = [stats[f"s_{c}"] for c in numeric] if stats else []
    vocabularies: list[list[str]] = [[] for _ in categorical]
    if categorical:
        grouped = (
            df.select(*[F.col(c).cast("string").alias(c) for c in categorical])
            .groupingSets([[c] for c in categorical], *categorical)
            .agg(F.grouping_id().alias("gid"))
        )
        rows = grouped.collect()
        n = len(categorical)
        for r in rows:
            # grouping_id has bit (n - 1 - i) clear for the column being grouped.
            for i, c in enumerate(categorical):
                if r["gid"] == ((1 << n) - 1) ^ (1 << (n - 1 - i)) and r[c] is not None:
                    vocabularies[i].append(r[c])
        vocabularies = [sorted(v) for v in vocabularies]
    return FeatureSpec(list(numeric), means, stds, list(categorical), vocabularies)


def scaled_columns(df: DataFrame, spec: FeatureSpec, key: str) -> DataFrame:
    """The key and the z-scored numeric columns under their own names."""
    return df.select(F.col(key), *spec.scaled())


def one_hot_long(df: DataFrame, spec: FeatureSpec, key: str) -> DataFrame:
    """One row per (key, vocabulary entry): ``feature`` as ``column=value`` and its 0/1 value."""
    items = F.array(
        *[
            F.struct(F.lit(f"{col}={v}").alias("feature"), F.when(F.col(col) == F.lit(v), 1.0).otherwise(0.0).alias("value"))
            for col, vocab in zip(spec.categorical, spec.vocabularies)
            for v in vocab
        ]
    )
    return df.select(F.col(key), F.inline(items))


def feature_vectors(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """``keep`` columns and the feature array ``features``."""
    return df.select(*[F.col(c) for c in keep], spec.vector().alias("features"))
