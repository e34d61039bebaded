"""Streaming queries: continuous extract and upsert of sales, event-time
daily quantities, failed-step alerts and load sessions.

Each builder takes a streaming DataFrame and returns either a started
query or the streaming DataFrame for the caller to start.  Queries use an
available-now trigger: a run processes everything present and stops, and
the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import error_type
from tidemark.operators.increment import clean, latest_per_key
from tidemark.operators.merge import upsert
from tidemark.schemas import SALES, TABLE_SCHEMAS
from tidemark.sources.files import table_path
from tidemark.sources.store import Warehouse


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder`` with its declared schema.

    A table stored as a folder of Parquet files (``<name>.parquet/``) is
    streamed as that folder, so files added to it later are picked up.  A
    table stored as a single file is streamed from its parent folder,
    filtered to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of all columns: equal exactly for exact repeats, and small
    enough to keep in deduplication state instead of the whole row."""
    microseconds = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*df.columns), microseconds), 256)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- continuous extract ------------------------------------------------------

def sales_to_mirror(stream: DataFrame, mark: date, mirror_path: str, checkpoint: str
                    ) -> StreamingQuery:
    """Append every arriving sales line dated after ``mark`` to the mirror.

    The file sink commits each micro-batch in its metadata log, so a
    restarted query resumes after the last committed batch.
    """
    kept = stream.where(F.col("updated_at") > F.lit(mark))
    return (kept.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .start(mirror_path))


# -- continuous upsert -------------------------------------------------------

def collect_changes(warehouse: Warehouse, changes: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: clean one micro-batch and append its newest line
    per pair to the table ``changes``, which is small next to the fact.

    A batch applied again after a restart repeats its lines.  That is
    harmless, because only the newest line per pair of the whole table is
    ever upserted into the fact.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(changes, latest_per_key(clean(batch, SALES.required), SALES.dedup_key))
    return apply


# -- event-time daily quantity ------------------------------------------------

def daily_qty(stream: DataFrame, first: date, last: date) -> DataFrame:
    """Rows and qty per one-day event-time window of ``updated_at``.

    Rows outside [first, last] are dropped before windowing; the watermark
    allows lateness across the whole span, so no row inside it is lost,
    and window state older than the span is evicted.  Event time is the
    UTC midnight of each date and windows align to UTC days, so a day is
    the same calendar day whatever the session time zone.
    """
    span_days = (last - first).days + 1
    events = (stream.where(F.col("updated_at").between(F.lit(first), F.lit(last)))
              .withColumn("event_time",
                          F.timestamp_seconds(F.unix_date("updated_at") * F.lit(86400))))
    return (events.withWatermark("event_time", f"{span_days} days")
            .groupBy(F.window("event_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("qty").alias("total_qty"))
            .select(F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))
                .alias("day"), "row_count", "total_qty"))


def keyed_upsert_sink(warehouse: Warehouse, table: str, keys: list[str], columns: list[str]
                      ) -> Callable[[DataFrame, int], None]:
    """foreachBatch body for update-mode aggregates: each emitted row
    replaces the stored row of its key."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        warehouse.replace(table, upsert(warehouse.read(table), batch.select(*keys, *columns),
                                        keys, columns, broadcast_batch=True))
    return apply


# -- step-log monitors ---------------------------------------------------------

def failed_step_alerts(stream: DataFrame) -> DataFrame:
    """One alert per distinct failed step row.

    Deduplication state holds one fingerprint per failed row seen, across
    batches and restarts; successful rows never enter it.
    """
    failed = stream.where(~F.col("status"))
    keyed = failed.withColumn("_row", row_fingerprint(failed)).dropDuplicates(["_row"])
    return keyed.select("dag_id", "task_id", "run_id", "start_time",
                        error_type(F.col("error_message")).alias("error_type"))


def run_sessions(stream: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions of step activity per job, split by ``gap`` of inactivity.

    Exact repeats are counted once by collecting row fingerprints per
    session.  Session end is the last start plus the gap.
    """
    keyed = stream.withColumn("_row", row_fingerprint(stream))
    # Session windows also merge rows that lie exactly their gap apart, which
    # here begin a new session.  So the window's gap is a microsecond shorter.
    tick = timedelta(microseconds=1)
    window = F.session_window("start_time", f"{(gap - tick) // tick} microseconds")
    return (keyed.groupBy("dag_id", window.alias("s"))
            .agg(F.size(F.collect_set("_row")).cast("bigint").alias("steps"),
                 F.size(F.collect_set(F.when(~F.col("status"), F.col("_row"))))
                 .cast("bigint").alias("failures"))
            .select("dag_id",
                    F.col("s.start").cast("timestamp_ntz").alias("session_start"),
                    (F.col("s.end") + F.lit(tick)).cast("timestamp_ntz").alias("session_end"),
                    "steps", "failures"))


def latest_result_sink(warehouse: Warehouse, table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body for complete-mode aggregates: the table is
    replaced by the full current result of each batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(table, batch)
    return apply


def start_foreach(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str) -> StreamingQuery:
    """Start ``df`` through a foreachBatch sink with an available-now trigger."""
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
