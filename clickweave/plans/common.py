"""Shared inputs of the named jobs: the tables of a data folder and derived plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.preprocess import preprocess_events, processed_event_columns
from clickweave.sources.tables import read_table
from clickweave.workspace import job_dir


def clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clickstream")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_segments")


def segment_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_names")


def session_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_scores")


def processed(spark: SparkSession, folder: str) -> DataFrame:
    """Processed events of the folder's clickstream, as a lazy plan."""
    return preprocess_events(clickstream(spark, folder))


def processed_events_only(spark: SparkSession, folder: str) -> DataFrame:
    """Event-level columns of the processed events (no session metrics), as a lazy plan."""
    return processed_event_columns(clickstream(spark, folder))


def output_dir(spark: SparkSession, folder: str, job: str) -> str:
    return job_dir(spark, folder, job)
