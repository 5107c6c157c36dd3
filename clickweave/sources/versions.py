"""Versioned tables for upserts on plain Parquet storage.

An upsert never overwrites the folder it reads. Each new table state is written to a fresh
version folder, and only after that write succeeds is a pointer entry naming it appended
to the pointer folder. Version names sort by commit time, readers take the newest entry,
and nothing is ever deleted, so a failed or interrupted commit leaves the previous version
current. Old versions are kept; removing them is left to the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current"

#: Session setting for the number of partitions of a table that a task writes at once.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions whose files a task keeps open. A task of a table partitioned by date or status sees few of them.
OPEN_PARTITIONS = 64


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned tables written in the ``with`` block keep a file per partition open in each task.

    Otherwise a task sorts all its rows by partition first, which takes as much memory as it has rows;
    now it sorts only what lies beyond ``OPEN_PARTITIONS``.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version of the table at ``root``, or None before the first commit."""
    try:
        newest = spark.read.schema("path string").json(f"{root}/{POINTER}").agg(F.max("path")).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return newest[0] if newest else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_path(spark, root)
    return None if path is None else spark.read.parquet(path)


def new_version(root: str) -> str:
    """A fresh, not yet existing version folder below ``root``; names sort by time."""
    return f"{root}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def point_to(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` (written completely beforehand) the current version of ``root``."""
    spark.createDataFrame([(version,)], "path string").coalesce(1).write.mode("append").json(f"{root}/{POINTER}")


def commit_batch(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Make ``attempt``, written below ``root`` beforehand, the current one of a micro-batch."""
    point_to(spark, root, f"{batch_id}/{attempt}")


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """``batch`` and its current ``attempt`` for every committed micro-batch."""
    entry = F.split("path", "/")
    entries = spark.read.schema("path string").json(f"{root}/{POINTER}")
    return entries.select(entry[0].cast("bigint").alias("batch"), entry[1].alias("attempt")).groupBy("batch").agg(
        F.max("attempt").alias("attempt")
    )


def commit(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    spark = df.sparkSession
    version = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(spark):
        writer.parquet(version)
    point_to(spark, root, version)
    return version


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write several tables into one new version folder and make it current in one step, so
    readers see all of them from the same version or none."""
    version = new_version(root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    point_to(spark, root, version)
    return version


def read_current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the current version written by ``commit_tables``."""
    path = current_path(spark, root)
    return None if path is None else spark.read.parquet(f"{path}/{name}")
