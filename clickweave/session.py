"""Session settings for running the jobs on large inputs.

The jobs work with any session; these settings are what they are tuned for: adaptive
execution (runtime coalescing, broadcast conversion and skew splitting), input splits and
shuffle partitions of a few hundred megabytes, and Arrow for the few Python steps. Nothing
here is applied unless the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Runtime SQL settings the jobs are tuned for.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def shuffle_partitions(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions: enough for ``target``-sized partitions of the input, at
    least two per core; adaptive execution coalesces them at run time."""
    return max(2 * cores, -(-int(input_bytes) // target))


def tune(spark: SparkSession, input_bytes: int | None = None) -> dict[str, str]:
    """Apply ``SQL_SETTINGS`` (and a shuffle partition count when the input size is known)
    to ``spark``; returns the settings applied."""
    settings = dict(SQL_SETTINGS)
    if input_bytes is not None:
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes, cores))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
