"""Streaming jobs over a folder of tables.

Each job streams a table of the folder through its query with an
available-now trigger, so the run ends once everything present has been
processed, and returns the sink's contents.  Checkpoints and sinks live in
the folder ``run``.  A job called again with the same folder goes on where
it stopped; result tables are found again as long as the catalog keeps them.
Without ``run``, a new folder below the shared working folder is used.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.activity import SPAN_START
from tidemark.operators.increment import latest_per_key, read_mark
from tidemark.plans.loading import merge_source
from tidemark.schemas import DEFAULT_AS_OF, SALES, SOURCE_SALES_SCHEMA
from tidemark.session import run_folder
from tidemark.sources.files import SourceFolder
from tidemark.sources.store import Warehouse
from tidemark.streaming import queries as sq

#: Newest line per pair of each micro-batch that the streamed sales load has read.
SALES_CHANGES = "sales_changes"

DAILY_QTY_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                 T.StructField("row_count", T.LongType()),
                                 T.StructField("total_qty", T.LongType())])


def _warehouse(spark: SparkSession, label: str, run: str | None) -> Warehouse:
    """The warehouse in the folder ``run``, or a new one without it."""
    if run is None:
        return Warehouse.scratch(spark, label)
    return Warehouse(spark, run, f"tidemark_{hashlib.sha256(run.encode()).hexdigest()[:12]}")


def stream_sales_to_mirror(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF,
                           run: str | None = None) -> DataFrame:
    """Continuous extract: sales lines after the sales mark (read once at
    start) appended to the mirror table."""
    wh = _warehouse(spark, "stream_sales_to_mirror", run)
    mark = read_mark(SourceFolder(spark, folder)["high_water_mark"], "sales", as_of)
    mirror = f"{wh.root}/{SALES.mirror}"
    sq.run_to_end(sq.sales_to_mirror(sq.table_stream(spark, folder, "opr_sales"), mark, mirror,
                                     f"{wh.root}/_checkpoint"))
    wh.attach(SALES.mirror, mirror, SOURCE_SALES_SCHEMA)
    return wh.read(SALES.mirror)


def stream_sales_upsert(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Continuous sales load.  Every micro-batch is cleaned, deduplicated
    and added to a table of changes.  At the end of the run the newest
    change per pair is upserted into the fact, in one rewrite.

    The newest changes of earlier runs take part, so a late line never
    replaces a newer quantity, however the stream was cut.  The table of
    changes keeps one line per pair from run to run.  Returns the fact afterwards.
    """
    wh = _warehouse(spark, "stream_sales_upsert", run)
    if not wh.exists(SALES.target):
        wh.attach(SALES.target, SourceFolder(spark, folder).path(SALES.target))
    wh.create(SALES_CHANGES, SOURCE_SALES_SCHEMA)
    sq.run_to_end(sq.start_foreach(
        sq.table_stream(spark, folder, "opr_sales"), sq.collect_changes(wh, SALES_CHANGES),
        f"{wh.root}/_checkpoint", "append"))
    if run:
        wh.replace(SALES_CHANGES, latest_per_key(wh.read(SALES_CHANGES), SALES.dedup_key))
    return merge_source(wh, SALES, wh.read(SALES_CHANGES))


def stream_daily_qty(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF,
                     run: str | None = None) -> DataFrame:
    """Daily rows and qty of the source stream in one-day event-time windows."""
    wh = _warehouse(spark, "stream_daily_qty", run)
    wh.create("daily_qty", DAILY_QTY_SCHEMA)
    windows = sq.daily_qty(sq.table_stream(spark, folder, "opr_sales"), SPAN_START, as_of)
    sink = sq.keyed_upsert_sink(wh, "daily_qty", ["day"], ["row_count", "total_qty"])
    sq.run_to_end(sq.start_foreach(windows, sink, f"{wh.root}/_checkpoint", "update"))
    return wh.read("daily_qty")


def stream_failed_step_alerts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One alert per distinct failed step-log row."""
    run = run or run_folder(spark, "stream_failed_step_alerts")
    alerts = sq.failed_step_alerts(sq.table_stream(spark, folder, "task_log"))
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
             .start(f"{run}/alerts"))
    sq.run_to_end(query)
    return spark.read.parquet(f"{run}/alerts")


def stream_run_sessions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Sessions of load activity per job, split by 30-minute gaps."""
    wh = _warehouse(spark, "stream_run_sessions", run)
    sessions = sq.run_sessions(sq.table_stream(spark, folder, "task_log"))
    wh.create("load_sessions", sessions.schema)
    sq.run_to_end(sq.start_foreach(sessions, sq.latest_result_sink(wh, "load_sessions"),
                                   f"{wh.root}/_checkpoint", "complete"))
    return wh.read("load_sessions")


# Reference SQL (DuckDB dialect) for the final results of the streams.

STREAM_DAILY_QTY_SQL = """
SELECT updated_at AS day, count(*) AS row_count, CAST(sum(qty) AS BIGINT) AS total_qty
FROM opr_sales WHERE updated_at BETWEEN DATE '2025-09-01' AND DATE '2026-03-01'
GROUP BY updated_at
"""

STREAM_FAILED_STEP_ALERTS_SQL = """
SELECT dag_id, task_id, run_id, start_time,
       CASE WHEN error_message IS NULL OR trim(error_message, ' \t\r\n') = '' THEN NULL
            ELSE trim(split_part(list_filter(string_split(error_message, chr(10)),
                                             lambda x: trim(x, ' \t\r\n') <> '')[-1], ':', 1),
                      ' \t\r\n') END AS error_type
FROM (SELECT DISTINCT * FROM task_log WHERE NOT status) t
"""

STREAM_RUN_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_log),
g AS (SELECT *, CASE WHEN lag(start_time) OVER w IS NULL
                       OR start_time >= lag(start_time) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM d WINDOW w AS (PARTITION BY dag_id ORDER BY start_time)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY dag_id ORDER BY start_time, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT dag_id, min(start_time) AS session_start,
       max(start_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS steps, count(*) FILTER (WHERE NOT status) AS failures
FROM s GROUP BY dag_id, sid
"""
