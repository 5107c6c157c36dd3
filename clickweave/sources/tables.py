"""Table readers for the clickstream data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``folder`` and conform it to its declared schema.

    Columns are selected by name in declared order and cast to the declared types, so a
    missing column raises instead of being guessed, and Catalyst can still prune columns and
    push filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} at {folder} lacks columns {missing}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by an earlier stage."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema=None, null_value: str | None = None) -> DataFrame:
    """Read CSV files with a header; with a schema no inference pass is made."""
    reader = spark.read.option("header", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = None
    for getter in ("getCondition", "getErrorClass"):
        fn = getattr(exc, getter, None)
        if fn is not None:
            condition = fn()
            if condition:
                break
    return condition == "PATH_NOT_FOUND"


def scan_first_available(
    spark: SparkSession,
    paths: Sequence[str],
    fmt: str = "parquet",
    schema=None,
    **options,
) -> DataFrame:
    """Load the first location in ``paths`` that exists.

    Only a missing location moves on to the next candidate; any other error (an unreadable
    or corrupt file, a schema mismatch) is raised. When no location exists the call fails
    with an error naming all of them; no stand-in rows are ever produced.
    """
    for path in paths:
        reader = spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.load(path)
        except AnalysisException as exc:
            if _is_missing_path(exc):
                continue
            raise
        return df
    raise FileNotFoundError(f"none of the candidate locations exists: {list(paths)}")
