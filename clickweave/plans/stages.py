"""The stages from raw events to reports, each writing its outputs for the next.

Stages, in order:

1. ``preprocess_clickstream``   raw events -> processed events
2. ``user_profiles``            processed events -> one profile per user
3. ``user_feature_table``       profiles -> scaled, one-hot feature arrays (+ fitted spec)
4. ``conversion_rows``          processed events -> one labelled row per session
5. ``conversion_feature_table`` conversion rows -> feature arrays (+ fitted spec)
6. ``segment_users``            user features -> K-means segments (+ cost sweep, means, model)
7. ``train_conversion_model``   conversion features -> split, weighted forest, importances
8. ``write_evaluation_reports`` processed events, segments, scores, model -> CSV reports

Every stage reads the written outputs of earlier stages, never their in-memory plans, so
each stage's lineage starts at storage. Every build of a stage writes a new version, which becomes
current once all its outputs are written; a stage is complete if it has a current version. A
rerun after a stop or failure starts at the first incomplete stage. A failing stage stops
the run with an error naming it, and never damages the last complete output.

``ExportRun`` runs the same stages on the events of CSV exports, from the lines on. Its reports use the
segments and scores of the run itself.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import conversion as conv
from clickweave.operators import features as feat
from clickweave.operators import kmeans
from clickweave.operators import reports
from clickweave.operators import sampling
from clickweave.operators import segments as seg
from clickweave.operators.users import user_profiles as build_profiles
from clickweave.plans.preprocess import preprocess_events, preprocess_lines
from clickweave.schemas import (
    CONVERSION_CATEGORICAL_COLUMNS,
    CONVERSION_NUMERIC_COLUMNS,
    USER_CATEGORICAL_COLUMNS,
    USER_NUMERIC_COLUMNS,
)
from clickweave.sources import exports, versions
from clickweave.sources.sinks import sink_csv
from clickweave.sources.tables import read_table
from clickweave.workspace import checkpointed, input_version, job_dir

#: Stages and the output of each whose rows are reported, in order.
STAGE_OUTPUTS = {
    "preprocess_clickstream": "processed_events",
    "user_profiles": "user_profiles",
    "user_feature_table": "features",
    "conversion_rows": "conversion_rows",
    "conversion_feature_table": "features",
    "segment_users": "assignments",
    "train_conversion_model": "summary",
    "write_evaluation_reports": "summary",
}
STAGES = list(STAGE_OUTPUTS)

SEED = 42
RESTARTS = 10
SEGMENT_K = 4
ELBOW_KS = list(range(2, 11))
TEST_SHARE = 0.2
REPORT_MODEL_RUN = "forest_2026_03_31"
REPORTS = ["funnel", "heatmap", "journey", "confusion_matrix", "insights"]


class StageFailed(RuntimeError):
    """A stage raised; the message names the stage."""


class SingleClassError(ValueError):
    """Conversion rows hold one label and relabelling was not requested."""


class StageRun:
    """Stage outputs of one data folder below ``root``.

    Accessors return a stage's main output read back from storage, building the stage (and,
    recursively, any incomplete stage it needs) on first use. ``rebuild`` names stages to
    build again even when complete.
    """

    outputs = STAGE_OUTPUTS
    #: Table that the events come from, the stage that processes them, and their order of arrival.
    source = "clickstream"
    events_stage = "preprocess_clickstream"
    arrival = "event_id"

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None, relabel: bool = False, rebuild=()):
        self.spark = spark
        self.folder = folder
        # Stages of an earlier state of the input are never taken for finished. All but the reports
        # depend on the events only, so other tables may change or arrive later.
        base = (root or job_dir(spark, folder, f"{self.source}_stages")).rstrip("/")
        self.root = f"{base}/{input_version(spark, folder, f'{self.source}.parquet')}"
        self._all_tables = input_version(spark, folder)
        self.relabel = relabel
        self.rebuild = set(rebuild)
        self._current: dict[str, str] = {}
        self._building: dict[str, str] = {}

    # ------------------------------------------------------------ bookkeeping

    def _home(self, stage: str) -> str:
        return f"{self.root}/{stage}/{self._all_tables}" if stage == STAGES[-1] else f"{self.root}/{stage}"

    def complete(self, stage: str) -> bool:
        if stage not in self._current and (path := versions.current_path(self.spark, self._home(stage))):
            self._current[stage] = path
        return stage in self._current

    def rows(self, stage: str) -> int:
        return self._read(stage, self.outputs[stage]).count()

    def path(self, stage: str, name: str) -> str:
        if stage not in self._building and not self.complete(stage):
            raise RuntimeError(f"stage {stage} has no complete output")
        return f"{self._building.get(stage) or self._current[stage]}/{name}"

    def _run(self, stage: str, build) -> None:
        if stage not in self.rebuild and self.complete(stage):
            return
        version = self._building[stage] = versions.new_version(self._home(stage))
        try:
            build()
        except Exception as exc:
            raise StageFailed(f"stage {stage} failed: {exc}") from exc
        finally:
            del self._building[stage]
        versions.point_to(self.spark, self._home(stage), version)
        self._current[stage] = version
        self.rebuild.discard(stage)

    def _write(self, df: DataFrame, stage: str, name: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(stage, name))

    def _read(self, stage: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, name))

    # ----------------------------------------------------------------- inputs

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # ----------------------------------------------------------------- stages

    def _process(self) -> DataFrame:
        return preprocess_events(self.table(self.source))

    def processed(self) -> DataFrame:
        stage = self.events_stage
        self._run(stage, lambda: self._write(self._process(), stage, "processed_events"))
        return self._read(stage, "processed_events")

    def profiles(self) -> DataFrame:
        stage = "user_profiles"
        self._run(stage, lambda: self._write(build_profiles(self.processed()), stage, "user_profiles"))
        return self._read(stage, "user_profiles")

    def _features(self, stage: str, source: DataFrame, numeric, categorical, keep) -> None:
        spec = feat.fit_features(source, numeric, categorical)
        spec.save(self.spark, self.path(stage, "spec"))
        self._write(feat.feature_vectors(source, spec, keep), stage, "features")

    def user_features(self) -> tuple[DataFrame, feat.FeatureSpec]:
        stage = "user_feature_table"
        self._run(
            stage,
            lambda: self._features(stage, self.profiles(), USER_NUMERIC_COLUMNS, USER_CATEGORICAL_COLUMNS, ["user_id"]),
        )
        return self._read(stage, "features"), feat.FeatureSpec.load(self.spark, self.path(stage, "spec"))

    def conversion_rows(self) -> DataFrame:
        from clickweave.plans.events import conversion_rows_of

        stage = "conversion_rows"
        self._run(stage, lambda: self._write(conversion_rows_of(self.processed(), self.arrival), stage, "conversion_rows"))
        return self._read(stage, "conversion_rows")

    def conversion_features(self) -> tuple[DataFrame, feat.FeatureSpec]:
        stage = "conversion_feature_table"
        self._run(
            stage,
            lambda: self._features(
                stage,
                self.conversion_rows(),
                CONVERSION_NUMERIC_COLUMNS,
                CONVERSION_CATEGORICAL_COLUMNS,
                ["session_id", "converted"],
            ),
        )
        return self._read(stage, "features"), feat.FeatureSpec.load(self.spark, self.path(stage, "spec"))

    # segments ----------------------------------------------------------------

    def _segment(self) -> None:
        stage = "segment_users"
        features, spec = self.user_features()
        configs = [(k, SEED + r) for k in ELBOW_KS for r in range(RESTARTS)]
        results = kmeans.fit_many(features, configs, "features", "user_id")
        self._write(elbow_table(self.spark, results), stage, "elbow")
        best = kmeans.best_of([r for r in results if r.k == SEGMENT_K])
        if best is None:
            reasons = sorted({r.failed or "an empty cluster" for r in results if r.k == SEGMENT_K})
            raise ValueError(f"no valid {SEGMENT_K}-cluster segmentation: {', '.join(reasons)}")
        assigned = kmeans.assign(features, best.centres).select("user_id", "cluster")
        self._write(renumber_clusters(assigned), stage, "assignments")
        names = spec.names()
        joined = self._read(stage, "assignments").join(features, "user_id")
        means = joined.groupBy("cluster").agg(
            *[F.avg(F.col("features")[i]).alias(c) for i, c in enumerate(names)],
            F.count(F.lit(1)).cast("bigint").alias("count"),
        )
        self._write(means, stage, "cluster_means")
        model = {"k": SEGMENT_K, "seed": best.seed, "cost": best.cost, "feature_names": names, "centres": best.centres.tolist()}
        self.spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.mode("errorifexists").text(
            self.path(stage, "model")
        )

    def segments(self) -> DataFrame:
        self._run("segment_users", self._segment)
        return self._read("segment_users", "assignments")

    def elbow(self) -> DataFrame:
        self.segments()
        return self._read("segment_users", "elbow")

    # conversion model ------------------------------------------------------

    def _labelled(self) -> DataFrame:
        features, _ = self.conversion_features()
        labels = [r["converted"] for r in features.groupBy("converted").count().collect()]
        if len(labels) >= 2:
            return features
        if not self.relabel:
            raise SingleClassError("conversion rows hold a single label; request relabelling to train anyway")
        flipped = sampling.relabel_single_class(features, "session_id", "converted", 0.1, SEED)
        # Kept, since choosing the test rows reads it several times.
        return checkpointed(features.drop("converted").join(flipped.select("session_id", "converted"), "session_id"))

    def _train(self) -> None:
        stage = "train_conversion_model"
        # Each row carries its split, so that no later step joins the features to it.
        self._write(sampling.with_split(self._labelled(), "session_id", "converted", TEST_SHARE, SEED), stage, "labelled")
        labelled = self._read(stage, "labelled")
        train = labelled.where(F.col("split") == "train").drop("split")
        weighted = sampling.balanced_weights(train, "converted")
        model = conv.train_forest(weighted, "converted", "weight", SEED)
        conv.save_model(model, self.path(stage, "model"))
        _, spec = self.conversion_features()
        self._write(conv.feature_importance(self.spark, model, spec.names()), stage, "importances")
        scored = conv.score(model, self.test_rows(), ["converted"])
        acc = scored.agg(F.avg((F.col("prediction") == F.col("converted")).cast("double")).alias("a")).first()["a"]
        counts = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        summary = self.spark.createDataFrame(
            [(counts.get("train", 0), counts.get("test", 0), model.numFeatures, acc)],
            "train_rows bigint, test_rows bigint, feature_count int, accuracy double",
        )
        self._write(summary, stage, "summary")

    def _ensure_model(self) -> None:
        self._run("train_conversion_model", self._train)

    def model(self):
        self._ensure_model()
        return conv.load_model(self.path("train_conversion_model", "model"))

    def split(self) -> DataFrame:
        self._ensure_model()
        return self._read("train_conversion_model", "labelled").select("session_id", "converted", "split")

    def importances(self) -> DataFrame:
        self._ensure_model()
        return self._read("train_conversion_model", "importances")

    def model_summary(self) -> DataFrame:
        self._ensure_model()
        return self._read("train_conversion_model", "summary")

    def test_rows(self) -> DataFrame:
        return self._read("train_conversion_model", "labelled").where(F.col("split") == "test").drop("split")

    def _score(self, model) -> DataFrame:
        users = self.conversion_rows().select("session_id", "user_id")
        return conv.score(model, self.test_rows().join(users, "session_id", "left"), ["session_id", "user_id", "converted"])

    def scored(self, model=None) -> DataFrame:
        return self._score(model or self.model())

    # reports ---------------------------------------------------------------

    def report_segments(self) -> DataFrame:
        """One segment per user, for the journey."""
        return seg.current_segments(self.table("user_segments"))

    def report_scores(self) -> DataFrame:
        """``converted`` and ``prediction`` per scored session, for the confusion matrix."""
        scores = self.table("session_scores").where(F.col("model_run") == REPORT_MODEL_RUN)
        actual = self.conversion_rows().where(F.col("session_id") != "unknown").select("session_id", "converted")
        return scores.select("session_id", "prediction").join(actual, "session_id")

    def report_tables(self) -> dict[str, DataFrame]:
        """The five evaluation reports as DataFrames (inputs must all exist)."""
        processed, users = self.processed(), self.report_segments()
        counts = seg.segment_page_counts(processed, users)
        return {
            "funnel": reports.conversion_funnel(processed),
            "heatmap": reports.conversion_heatmap(reports.conversion_by_time(processed)),
            "journey": seg.customer_journey(counts, seg.name_segments(users, self.table("segment_names"))),
            "confusion_matrix": reports.confusion_matrix(reports.confusion_counts(self.report_scores())),
            "insights": self.insights(),
        }

    def insights(self) -> DataFrame:
        """Insight report; of the supplied tables it needs only the segment names and the events."""
        funnel = reports.conversion_funnel(self.processed())
        funnel = self.spark.createDataFrame(funnel.collect(), funnel.schema)  # four rows
        top3 = conv.top_features(self.importances(), 3)
        return reports.business_insights(self.table("segment_names"), funnel, reports.funnel_dropoff(funnel), top3)

    def _reports(self) -> None:
        stage = "write_evaluation_reports"
        rows = []
        for name, df in self.report_tables().items():
            path = self.path(stage, name)
            sink_csv(df, path, single_file=True)
            written = self.spark.read.option("header", True).csv(path).count()
            rows.append((name, written))
        summary = self.spark.createDataFrame(rows, "report string, rows bigint")
        self._write(summary, stage, "summary")

    def reports(self) -> DataFrame:
        self._run("write_evaluation_reports", self._reports)
        return self._read("write_evaluation_reports", "summary")

    # whole run -------------------------------------------------------------

    def steps(self) -> list:
        """What builds each stage, in order."""
        return [
            self.processed,
            self.profiles,
            self.user_features,
            self.conversion_rows,
            self.conversion_features,
            self.segments,
            self._ensure_model,
            self.reports,
        ]

    def run_all(self) -> DataFrame:
        """Run every stage in order, resuming at the first incomplete stage."""
        stages = list(self.outputs)
        first = next((i for i, s in enumerate(stages) if not self.complete(s)), len(stages))
        self.rebuild |= set(stages[first:])
        for build in self.steps():
            build()
        rows = [(i + 1, name, self.rows(name)) for i, name in enumerate(stages)]
        return self.spark.createDataFrame(rows, "stage_order int, stage string, rows bigint")


class ExportRun(StageRun):
    """The stages over exported events, in the order of their lines."""

    outputs = {
        "ingest_csv_exports": "raw_events",
        "preprocess_csv_exports": "processed_events",
        **{stage: output for stage, output in STAGE_OUTPUTS.items() if stage not in (STAGES[0], STAGES[-1])},
        "score_sessions": "scores",
        STAGES[-1]: STAGE_OUTPUTS[STAGES[-1]],
    }
    source = "export_lines"
    events_stage = "preprocess_csv_exports"
    arrival = "line_id"

    def ingested(self) -> DataFrame:
        stage = "ingest_csv_exports"

        def ingest() -> None:
            accepted, rejected = exports.ingest_lines(self.table(self.source), keep=["line_id"])
            self._write(accepted, stage, "raw_events")
            self._write(rejected, stage, "quarantine")

        self._run(stage, ingest)
        return self._read(stage, "raw_events")

    def _process(self) -> DataFrame:
        return preprocess_lines(self.ingested())

    def written_scores(self) -> DataFrame:
        stage = "score_sessions"
        self._run(stage, lambda: self._write(self.scored(), stage, "scores"))
        return self._read(stage, "scores")

    def report_segments(self) -> DataFrame:
        return self.segments()

    def report_scores(self) -> DataFrame:
        return self.written_scores()

    def steps(self) -> list:
        return [self.ingested, *super().steps()[:-1], self.written_scores, self.reports]


def elbow_table(spark: SparkSession, results: list[kmeans.KMeansResult]) -> DataFrame:
    rows = []
    for k in sorted({r.k for r in results}):
        best = kmeans.best_of([r for r in results if r.k == k])
        rows.append((k, float(best.cost) if best else None))
    return spark.createDataFrame(rows, "k int, cost double")


def renumber_clusters(assigned: DataFrame) -> DataFrame:
    """Clusters numbered by member count descending, ties by their smallest user id."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first")).collect()
    order = sorted(sizes, key=lambda r: (-r["n"], r["first"]))
    expr = F.lit(None).cast("int")
    for new, r in enumerate(order):
        expr = F.when(F.col("cluster") == F.lit(r["cluster"]), F.lit(new)).otherwise(expr)
    return assigned.withColumn("cluster", expr.cast("int"))
