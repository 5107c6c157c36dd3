"""Column housekeeping for feature and result tables: standard names, numeric coercion and
surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.workspace import checkpointed

# Accepted alternative names of the id, label and prediction columns of model inputs.
STANDARD_ALIASES = {
    "user_id": ["user_id", "userId", "user", "customer_id"],
    "session_id": ["session_id", "sessionId", "session"],
    "converted": ["converted", "label", "target", "is_converted"],
    "prediction": ["prediction", "predicted", "cluster"],
}


def conform_columns(df: DataFrame, wanted: list[str], aliases: dict[str, list[str]] = STANDARD_ALIASES) -> DataFrame:
    """Rename the first present alias of each wanted column to its standard name.

    A wanted column with no present alias is an error; names are never guessed from
    substrings.
    """
    renames = {}
    for name in wanted:
        if name in df.columns:
            continue
        found = next((a for a in aliases.get(name, []) if a in df.columns), None)
        if found is None:
            raise ValueError(f"no column for {name}: looked for {aliases.get(name, [name])}")
        renames[found] = name
    return df.withColumnsRenamed(renames) if renames else df


def coerce_numeric(df: DataFrame, cols: list[str] | None = None, fill: float = 0.0) -> DataFrame:
    """Cast ``cols`` to double; unparsable text, NaN and null become ``fill``.

    Without ``cols`` every numeric column is coerced; other columns never change.
    """
    cols = cols if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    exprs = {}
    for c in cols:
        value = F.col(c).try_cast("double")
        exprs[c] = F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(fill))
    return df.withColumns(exprs)


def surrogate_ids(df: DataFrame, prefix: str, order_by: list[str], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``<prefix>0``, ``<prefix>1``, ... in ``order_by`` order, for tables without an id.

    Rows are range-partitioned and sorted by ``order_by`` and checkpointed, so the order is
    fixed even if tasks are re-run. Within a partition, ``monotonically_increasing_id`` counts
    rows consecutively; adding the number of rows in all earlier partitions (a table with
    one row per partition) makes the numbers contiguous. No step gathers the rows in one
    place. Rows with equal ``order_by`` values get distinct, arbitrary but stable numbers.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ordered = checkpointed(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__pid", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__pid"), 33)
    )
    counts = sorted((r["__pid"], r["n"]) for r in tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    table = spark.createDataFrame(offsets or [(0, 0)], "__pid bigint, __offset bigint")
    joined = tagged.join(F.broadcast(table), "__pid")
    out = joined.withColumn(id_col, F.concat(F.lit(prefix), (F.col("__offset") + F.col("__local")).cast("string")))
    return out.drop("__mid", "__pid", "__local", "__offset")
