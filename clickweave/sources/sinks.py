"""Writers for stage tables and CSV reports.

Writers never delete: ``sink_*`` write to a path that must not exist yet, and ``publish_*``
replace earlier output by writing a new version below a root and pointing the root at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV has no nested types: arrays, maps and structs are written as JSON text."""
    exprs = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            exprs[field.name] = F.to_json(F.col(field.name))
    return df.withColumns(exprs) if exprs else df


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header to the new folder ``path``.

    ``single_file`` is for reports whose size is bounded by design (a funnel, a heatmap, a
    confusion matrix); large tables keep one file per partition.
    """
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table to the new folder ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_report(df: DataFrame, root: str) -> DataFrame:
    """Compute a report-sized table once, publish it as one CSV file and return its rows."""
    report = df.sparkSession.createDataFrame(df.collect(), df.schema)
    publish_csv(report, root, single_file=True)
    return report


def publish_csv(df: DataFrame, root: str, single_file: bool = False) -> str:
    """Replace the report at ``root``: write a new version and make it current; returns the
    version folder holding the CSV files."""
    from clickweave.sources import versions

    version = versions.new_version(root)
    sink_csv(df, version, single_file)
    versions.point_to(df.sparkSession, root, version)
    return version


def publish_parquet(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``root`` with a new version and return it read back, which also
    cuts the plan's lineage."""
    from clickweave.sources import versions

    return df.sparkSession.read.parquet(versions.commit(df, root, partition_by))
