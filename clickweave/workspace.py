"""Where jobs write their tables.

Stage outputs, reports, fitted models and streaming checkpoints go below one shared folder.
It is taken, in order, from the session setting ``spark.clickweave.workspace`` (a stable
location: set it to resume stages or streams across applications) and the context's
checkpoint folder, which Spark derives from ``spark.checkpoint.dir``. A session with neither
setting writes below its warehouse folder, which all executors share as well.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.clickweave.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def workspace_root(spark: SparkSession) -> str:
    root = _conf(spark, WORKSPACE_CONF)
    if root:
        return root.rstrip("/")
    # The context's checkpoint folder is the shared folder named by spark.checkpoint.dir plus
    # a folder of this application, so unrelated applications never read each other's state.
    checkpoint = spark.sparkContext.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/clickweave"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/clickweave/{spark.sparkContext.applicationId}"


def dataset_tag(folder: str) -> str:
    """Short, stable name for an input data folder."""
    norm = os.path.normpath(folder)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, data_folder: str, job: str) -> str:
    """Output folder of one job over one input data folder."""
    return f"{workspace_root(spark)}/{dataset_tag(data_folder)}/{job}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder; one below the workspace if the session names none."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{workspace_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def input_version(spark: SparkSession, data_folder: str, tables: str = "*") -> str:
    """Short name of the present state of an input folder, from its tables' sizes and times.

    ``tables`` is a file name or pattern, for output that depends on some of the tables only.

    Output that must not outlive a change of its input is kept under this name.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{data_folder}/{tables}")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    state = []
    for found in files.globStatus(pattern) or []:
        size = files.getContentSummary(found.getPath())
        state.append((found.getPath().getName(), found.getModificationTime(), size.getLength(), size.getFileCount()))
    return hashlib.sha1(repr(sorted(state)).encode("utf-8")).hexdigest()[:10]
