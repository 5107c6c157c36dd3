"""Session conversion model: a weighted MLlib random forest on the feature arrays."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FOREST_PARAMS = dict(numTrees=100, maxDepth=5, impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True)


#: Training rows of a task. With their part in the bootstrap samples of all trees they take under 1 KB each.
ROWS_PER_TASK = 50_000


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "fvec") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def train_forest(
    train: DataFrame,
    label: str = "converted",
    weight: str | None = "weight",
    seed: int = 42,
    num_trees: int = 100,
    max_depth: int = 5,
) -> RandomForestClassificationModel:
    """Fit a random forest: Gini impurity, bootstrap samples, square-root feature sampling,
    per-row weights (so each label can carry equal total weight).

    Every level of the trees reads all rows again, so many rows are spread over as many tasks as they need."""
    params = dict(FOREST_PARAMS, numTrees=num_trees, maxDepth=max_depth)
    rf = RandomForestClassifier(
        featuresCol="fvec", labelCol="__label", seed=seed, **params
    )
    if weight:
        rf = rf.setWeightCol(weight)
    rows = train.count()
    used = train.select("features", F.col(label).cast("double").alias("__label"), *([weight] if weight else []))
    if rows > ROWS_PER_TASK:
        used = used.repartition(-(-rows // ROWS_PER_TASK))
    return rf.fit(with_vector(used))


def score(model: RandomForestClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` (chance of label 1) and ``prediction``.

    The prediction is 1 when the probability is above 0.5 (the forest's majority of
    normalised tree votes), scoring is a narrow map over the rows.
    """
    scored = model.transform(with_vector(df))
    return scored.select(
        *[F.col(c) for c in keep],
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel, names: list[str]) -> DataFrame:
    """Impurity-based importance per feature position, averaged over trees and normalised."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(i, names[i] if i < len(names) else f"feature_{i}", float(imp[i]) if i < len(imp) else 0.0) for i in range(len(names))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def top_features(importances: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most important features, ties by name; ranked 1 to n (the window runs over
    the feature table, one row per vector position)."""
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("rank", "feature", "importance")


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    """Save to the new folder ``path`` (an existing folder is an error, never replaced)."""
    model.write().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)
