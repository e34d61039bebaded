"""Step-log analytics jobs over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import steplog
from tidemark.schemas import DEFAULT_AS_OF
from tidemark.sources.files import SourceFolder


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return SourceFolder(spark, folder)["task_log"]


def failed_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed load step with the exception type of its traceback."""
    return steplog.failed_steps(_log(spark, folder))


def error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per job, step and exception type, first and last seen."""
    return steplog.error_signatures(_log(spark, folder))


def step_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures, mean and longest successful duration per step."""
    return steplog.step_duration_stats(_log(spark, folder))


def run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One line per load run: span, steps, failures and whether it finished."""
    return steplog.run_summaries(_log(spark, folder))


def missed_load_days(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Days on which a load job never completed its final step."""
    return steplog.missed_load_days(_log(spark, folder), as_of)


def failure_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed steps per job and day."""
    return steplog.failure_rate_by_day(_log(spark, folder))


def approx_step_duration_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 95th percentile of successful step durations."""
    return steplog.approx_step_duration_p95(_log(spark, folder))
