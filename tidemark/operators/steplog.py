"""Analytics over the step log (task_log) of the load jobs.

A step row written twice is an exact repeat of every column; such repeats
are counted once everywhere here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import error_type
from tidemark.functions.time import calendar, utc_day
from tidemark.operators.activity import SPAN_START
from tidemark.schemas import DEFAULT_AS_OF

JOBS = ("customers_etl", "products_etl", "sales_etl")


def distinct_steps(log: DataFrame) -> DataFrame:
    """Step rows with exact repeats counted once."""
    return log.distinct()


def failed_steps(log: DataFrame) -> DataFrame:
    """Every failed step with the exception type of its traceback."""
    failed = distinct_steps(log.where(~F.col("status")))
    return failed.select("dag_id", "task_id", "run_id", "start_time", "end_time",
                         error_type(F.col("error_message")).alias("error_type"))


ERROR_TYPE_SQL = """
CASE WHEN error_message IS NULL OR trim(error_message, ' \t\r\n') = '' THEN NULL
     ELSE trim(split_part(list_filter(string_split(error_message, chr(10)),
                                      lambda x: trim(x, ' \t\r\n') <> '')[-1], ':', 1),
               ' \t\r\n') END
"""

FAILED_STEPS_SQL = f"""
SELECT dag_id, task_id, run_id, start_time, end_time, {ERROR_TYPE_SQL} AS error_type
FROM (SELECT DISTINCT * FROM task_log WHERE NOT status) t
"""


def error_signatures(log: DataFrame) -> DataFrame:
    """Failures per job, step and exception type, first and last seen."""
    failed = distinct_steps(log.where(~F.col("status")))
    typed = failed.select("dag_id", "task_id", "start_time",
                          error_type(F.col("error_message")).alias("error_type"))
    return typed.groupBy("dag_id", "task_id", "error_type").agg(
        F.count(F.lit(1)).alias("failures"), F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))


ERROR_SIGNATURES_SQL = f"""
SELECT dag_id, task_id, error_type, count(*) AS failures, min(start_time) AS first_seen,
       max(start_time) AS last_seen
FROM (SELECT dag_id, task_id, start_time, {ERROR_TYPE_SQL} AS error_type
      FROM (SELECT DISTINCT * FROM task_log WHERE NOT status) t) u
GROUP BY dag_id, task_id, error_type
"""


def step_duration_stats(log: DataFrame) -> DataFrame:
    """Runs, failures, mean and longest successful duration per step."""
    ok = F.col("status")
    return distinct_steps(log).groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(~ok).alias("failures"),
        F.avg(F.when(ok, F.col("duration_seconds").cast("double"))).alias("avg_seconds"),
        F.max(F.when(ok, F.col("duration_seconds"))).alias("max_seconds"))


STEP_DURATION_STATS_SQL = """
SELECT dag_id, task_id, count(*) AS steps, count(*) FILTER (WHERE NOT status) AS failures,
       avg(CAST(duration_seconds AS DOUBLE)) FILTER (WHERE status) AS avg_seconds,
       max(duration_seconds) FILTER (WHERE status) AS max_seconds
FROM (SELECT DISTINCT * FROM task_log) t GROUP BY dag_id, task_id
"""


def run_summaries(log: DataFrame) -> DataFrame:
    """One line per (job, run id): span, steps, failures, finished or not."""
    done = (F.col("task_id") == "update_mark") & F.col("status")
    return distinct_steps(log).groupBy("dag_id", "run_id").agg(
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"),
        F.count(F.lit(1)).alias("steps"), F.count_if(~F.col("status")).alias("failed_steps"),
        F.max(done).alias("succeeded"))


RUN_SUMMARIES_SQL = """
SELECT dag_id, run_id, min(start_time) AS first_start, max(end_time) AS last_end,
       count(*) AS steps, count(*) FILTER (WHERE NOT status) AS failed_steps,
       bool_or(task_id = 'update_mark' AND status) AS succeeded
FROM (SELECT DISTINCT * FROM task_log) t GROUP BY dag_id, run_id
"""


def missed_load_days(log: DataFrame, as_of: date = DEFAULT_AS_OF, start: date = SPAN_START,
                     jobs=JOBS) -> DataFrame:
    """(job, day) pairs on which the job never completed its last step."""
    spark = log.sparkSession
    completed = (log.where((F.col("task_id") == "update_mark") & F.col("status"))
                 .select("dag_id", utc_day(F.col("start_time")).alias("day")).distinct())
    grid = calendar(spark, start, as_of).select(
        F.explode(F.array(*[F.lit(j) for j in jobs])).alias("dag_id"), "day")
    return grid.join(completed, ["dag_id", "day"], "left_anti").select("dag_id", "day")


MISSED_LOAD_DAYS_SQL = """
SELECT j.dag_id, CAST(d.day AS DATE) AS day
FROM (SELECT unnest(['customers_etl', 'products_etl', 'sales_etl']) AS dag_id) j,
     (SELECT unnest(generate_series(DATE '2025-09-01', DATE '2026-03-01', INTERVAL 1 DAY))
      AS day) d
WHERE NOT EXISTS (SELECT 1 FROM task_log t WHERE t.dag_id = j.dag_id
                  AND t.task_id = 'update_mark' AND t.status
                  AND CAST(t.start_time AS DATE) = CAST(d.day AS DATE))
"""


def failure_rate_by_day(log: DataFrame) -> DataFrame:
    """Share of failed steps per job and UTC day."""
    return (distinct_steps(log).groupBy("dag_id", utc_day(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.count_if(~F.col("status")).alias("failed_steps"))
            .withColumn("failure_rate", F.col("failed_steps") / F.col("steps")))


FAILURE_RATE_BY_DAY_SQL = """
SELECT dag_id, CAST(start_time AS DATE) AS day, count(*) AS steps,
       count(*) FILTER (WHERE NOT status) AS failed_steps,
       count(*) FILTER (WHERE NOT status) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM task_log) t GROUP BY dag_id, CAST(start_time AS DATE)
"""


def approx_step_duration_p95(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile of successful step durations.

    ``percentile_approx`` returns one of the observed values, within
    1/``accuracy`` of the requested rank, from a mergeable sketch per group.
    """
    ok = distinct_steps(log.where(F.col("status")))
    return ok.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.percentile_approx("duration_seconds", 0.95, accuracy).cast("double")
        .alias("p95_seconds"))
