"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.workspace import workspace_root

#: White space that separates words: space, tab, line breaks, vertical tab and form feed.
SPACES = " \t\n\x0b\x0c\r"
#: Rows that ``mapped`` hands back to Spark together.
ROWS_AT_ONCE = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Session setting under which Spark deletes a query's shuffle files once the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Session setting for the bytes that Spark hands to Python together, and its value for texts. A task holds
#: them several times over, in Spark and in Python, and Python keeps the memory for later tasks.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS_AT_ONCE = str(4 << 20)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Session setting ``key`` with ``value`` for what runs within the ``with`` block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _write(df: DataFrame, name: str) -> str:
    """Path of a new folder that holds ``df`` as Parquet."""
    spark = df.sparkSession
    path = f"{workspace_root(spark)}/text/{name}-{uuid.uuid4().hex}"
    with setting(spark, CLEANUP, "true"), setting(spark, BATCH_BYTES, TEXTS_AT_ONCE):
        df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Later steps then start from files that every executor sees, so a lost executor costs its
    running tasks only, and what needed Python is computed once. The shuffle files behind
    ``df`` are of no more use then, and are deleted at once to keep disks free.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is needed within the ``with`` block only and deleted after it."""
    spark = df.sparkSession
    path = _write(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the only column of ``ids``; null keys stay."""
    gone = ids.toDF("__gone")
    return df.join(gone, df[key] == gone["__gone"], "left_anti")


def mapped(df: DataFrame, function: Callable[[Iterable[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """``df`` with ``function`` applied to the stream of each partition's rows, in their order.

    Rows are plain tuples, nulls ``None``, so numbers keep their type. ``columns`` is the result's schema.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        results = iter(function(rows))
        while held := list(islice(results, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return df.mapInArrow(apply, columns)
