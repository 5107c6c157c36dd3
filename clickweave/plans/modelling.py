"""Feature, segmentation, conversion-model and evaluation jobs over a data folder.

Stage jobs build their own stage again ("replacing earlier output") and reuse complete
outputs of the stages they depend on; the other jobs read stage outputs, building any that
are missing. All stage outputs of a data folder live in one ``StageRun`` folder below the
workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import conversion as conv
from clickweave.operators import features as feat
from clickweave.operators import reports, sampling
from clickweave.operators import segments as seg
from clickweave.plans.stages import SEED, ExportRun, StageRun
from clickweave.plans.users import profiles_of
from clickweave.schemas import USER_CATEGORICAL_COLUMNS, USER_NUMERIC_COLUMNS
from clickweave.sources import versions
from clickweave.sources.sinks import publish_report
from clickweave.workspace import checkpointed, job_dir


def _run(spark: SparkSession, folder: str, *rebuild: str) -> StageRun:
    return StageRun(spark, folder, rebuild=rebuild)


# ---------------------------------------------------------------- user features


def standard_scale_user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The nine numeric profile columns z-scored with the population standard deviation."""
    profiles = checkpointed(profiles_of(spark, folder))  # read to fit and to apply
    spec = feat.fit_features(profiles, USER_NUMERIC_COLUMNS)
    return feat.scaled_columns(profiles, spec, "user_id")


def one_hot_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """One indicator row per user and vocabulary entry of modal device and referrer."""
    profiles = checkpointed(profiles_of(spark, folder))  # read to fit and to apply
    spec = feat.fit_features(profiles, [], USER_CATEGORICAL_COLUMNS)
    return feat.one_hot_long(profiles, spec, "user_id")


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Feature stage, user side: write the user profile table."""
    return _run(spark, folder, "user_profiles").profiles()


def user_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature stage: write one scaled, one-hot feature array per user and the fitted spec."""
    return _run(spark, folder, "user_feature_table").user_features()[0]


def conversion_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write one labelled row per session, taken from its first processed row."""
    return _run(spark, folder, "conversion_rows").conversion_rows()


def conversion_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature stage: write one labelled feature array per session and the fitted spec."""
    return _run(spark, folder, "conversion_feature_table").conversion_features()[0]


# ------------------------------------------------------------------- segments


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Mining stage: K-means segments (k = 4, ten restarts, seed 42) with the k = 2..10 cost
    sweep, per-cluster feature means and sizes, and the saved model."""
    return _run(spark, folder, "segment_users").segments()


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Best-of-ten-restarts within-cluster sum of squared distances for k = 2..10."""
    return _run(spark, folder).elbow()


# ---------------------------------------------------------- conversion model


def stratified_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 80/20 split of labelled sessions used to train and test the forest."""
    return _run(spark, folder).split()


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Training sessions weighted so each label carries equal total weight."""
    train = _run(spark, folder).split().where(F.col("split") == "train")
    return sampling.balanced_weights(train.select("session_id", "converted"), "converted")


def relabel_single_class(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in training aid applied to the conversion rows (no change when both labels occur)."""
    rows = _run(spark, folder).conversion_rows()
    return sampling.relabel_single_class(rows, "session_id", "converted", 0.1, SEED)


def train_conversion_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted forest, described in one row."""
    model = _run(spark, folder).model()
    return spark.createDataFrame(
        [(model.getNumTrees, model.getOrDefault("maxDepth"), model.numFeatures, model.totalNumNodes)],
        "num_trees int, max_depth int, feature_count int, total_nodes int",
    )


def train_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mining stage: split, fit the balanced forest, save it and its importances, and report
    the hold-out accuracy."""
    return _run(spark, folder, "train_conversion_model").model_summary()


def score_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out sessions with the forest's probability of conversion and predicted label."""
    return _run(spark, folder).scored()


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).importances()


def top_features(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return conv.top_features(_run(spark, folder).importances(), n)


def persisted_model_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted forest as the job's current model (a new version replaces the earlier
    one), load the current model back in a new job and rescore the test rows."""
    run = _run(spark, folder)
    root = job_dir(spark, folder, "persisted_model_rescore") + "/model"
    version = versions.new_version(root)
    conv.save_model(run.model(), version)
    versions.point_to(spark, root, version)
    reloaded = conv.load_model(versions.current_path(spark, root))
    return run.scored(reloaded).select("session_id", "probability", "prediction")


# --------------------------------------------------------------------- reports


def business_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Five-row insight report, also written as CSV with the details as JSON text."""
    return publish_report(_run(spark, folder).insights(), job_dir(spark, folder, "business_insights") + "/insights")


def holdout_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the fitted forest on the sessions held out from its training, also
    written as CSV with a header."""
    matrix = reports.confusion_matrix(reports.confusion_counts(_run(spark, folder).scored()))
    return publish_report(matrix, job_dir(spark, folder, "holdout_confusion_matrix") + "/confusion_matrix")


def fitted_segment_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Page categories per segment that the clustering found, also written as CSV with a header.

    The assignments are those that the segment stage has written.
    """
    run = _run(spark, folder)
    assigned = run.segments()
    counts = seg.segment_page_counts(run.processed(), assigned)
    journey = seg.customer_journey(counts, seg.name_segments(assigned, run.table("segment_names")))
    return publish_report(journey, job_dir(spark, folder, "fitted_segment_journey") + "/journey")


def write_evaluation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation stage: write the five CSV reports and return the data rows of each."""
    return _run(spark, folder, "write_evaluation_reports").reports()


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage in order in this job's own folder, resuming at the first incomplete one."""
    return StageRun(spark, folder, root=job_dir(spark, folder, "run_all_stages")).run_all()


def preprocess_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocessing stage of the CSV exports: write the processed events of all accepted lines.

    Events keep the id, file name and number of their line. A session may span several files.
    """
    return ExportRun(spark, folder, rebuild=["ingest_csv_exports", "preprocess_csv_exports"]).processed()


def analyse_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage from raw export lines to the reports, with the run's own segments and scores."""
    return ExportRun(spark, folder, root=job_dir(spark, folder, "analyse_csv_exports")).run_all()


def score_exported_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of conversion of the exported sessions under the saved model of the clickstream.

    The features are made with the scaling and vocabularies saved with that model's features, so a
    session's score does not depend on the sessions it is scored with.
    """
    trained = _run(spark, folder)
    _, spec = trained.conversion_features()
    keep = ["session_id", "user_id", "converted"]
    rows = feat.feature_vectors(ExportRun(spark, folder).conversion_rows(), spec, keep)
    return conv.score(trained.model(), rows, keep)


def _scaled_sql() -> str:
    from clickweave.plans.segments import PROFILES_CTE_SQL

    cols = ",\n       ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in USER_NUMERIC_COLUMNS
    )
    return f"WITH {PROFILES_CTE_SQL}\nSELECT user_id,\n       {cols}\nFROM prof"


def _one_hot_sql() -> str:
    from clickweave.plans.segments import PROFILES_CTE_SQL

    return f"""WITH {PROFILES_CTE_SQL},
vocab AS (SELECT DISTINCT 'most_used_device' AS col, most_used_device AS v FROM prof
          UNION ALL SELECT DISTINCT 'most_common_referrer', most_common_referrer FROM prof)
SELECT p.user_id, vocab.col || '=' || vocab.v AS feature,
       CASE WHEN (vocab.col = 'most_used_device' AND p.most_used_device = vocab.v)
              OR (vocab.col = 'most_common_referrer' AND p.most_common_referrer = vocab.v)
            THEN 1.0 ELSE 0.0 END AS value
FROM prof p CROSS JOIN vocab"""


# DuckDB statements of the scaled metrics and the long one-hot table.
STANDARD_SCALE_USER_METRICS_SQL = _scaled_sql()
ONE_HOT_CATEGORICALS_SQL = _one_hot_sql()


def _report_rows_sql() -> str:
    from clickweave.plans.reporting import CONVERSION_HEATMAP_SQL
    from clickweave.plans.segments import SEGMENT_PAGE_COUNTS_SQL

    return f"""SELECT 'funnel' AS report, CAST(4 AS BIGINT) AS rows
UNION ALL SELECT 'heatmap', (SELECT count(*) FROM ({CONVERSION_HEATMAP_SQL}))
UNION ALL SELECT 'journey', (SELECT count(*) FROM ({SEGMENT_PAGE_COUNTS_SQL}))
UNION ALL SELECT 'confusion_matrix', 3
UNION ALL SELECT 'insights', 5"""


def _stage_rows_sql() -> str:
    return """WITH p AS (SELECT coalesce(user_id, 'unknown') AS u, coalesce(session_id, 'unknown') AS s FROM clickstream)
SELECT CAST(1 AS INTEGER) AS stage_order, 'preprocess_clickstream' AS stage, (SELECT count(*) FROM p) AS rows
UNION ALL SELECT 2, 'user_profiles', (SELECT count(DISTINCT u) FROM p)
UNION ALL SELECT 3, 'user_feature_table', (SELECT count(DISTINCT u) FROM p)
UNION ALL SELECT 4, 'conversion_rows', (SELECT count(DISTINCT s) FROM p)
UNION ALL SELECT 5, 'conversion_feature_table', (SELECT count(DISTINCT s) FROM p)
UNION ALL SELECT 6, 'segment_users', (SELECT count(DISTINCT u) FROM p)
UNION ALL SELECT 7, 'train_conversion_model', 1
UNION ALL SELECT 8, 'write_evaluation_reports', 5"""


# DuckDB statements of the rows each report and each stage writes.
WRITE_EVALUATION_REPORTS_SQL = _report_rows_sql()
RUN_ALL_STAGES_SQL = _stage_rows_sql()
