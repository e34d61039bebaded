"""Streams resume from their checkpoints without losing or repeating rows.

Source files are split into parts that arrive between two runs of the same
query; the rows come from the given tables.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_folder
from tidemark.plans.load_jobs import merge_sales
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.session import run_folder
from tidemark.streaming import jobs
from tidemark.streaming import queries as sq


def _split_table(spark, name: str, first_share: float):
    """A folder holding table ``name`` as a folder of files, plus the rows
    of a second part to add later.  Every row of the given table is used."""
    given = spark.read.parquet(f"{data_folder('sf0.01')}/{name}.parquet")
    with_rank = given.withColumn("_r", F.rand(11))
    first = with_rank.where(F.col("_r") < first_share).drop("_r")
    second = with_rank.where(F.col("_r") >= first_share).drop("_r")
    folder = tempfile.mkdtemp(prefix="stream-source-")
    first.write.parquet(f"{folder}/{name}.parquet")
    return folder, given, second


def test_mirror_stream_resumes_exactly_once(spark):
    folder, given, second = _split_table(spark, "opr_sales", 0.6)
    out = tempfile.mkdtemp(prefix="stream-out-")
    mark = date(2026, 2, 20)
    for _ in range(2):
        stream = sq.table_stream(spark, folder, "opr_sales", max_files_per_trigger=1)
        sq.run_to_end(sq.sales_to_mirror(stream, mark, f"{out}/mirror", f"{out}/checkpoint"))
        second.write.mode("append").parquet(f"{folder}/opr_sales.parquet")
        second = second.limit(0)
    mirror = spark.read.schema(TABLE_SCHEMAS["opr_sales"]).parquet(f"{out}/mirror")
    expected = given.where(F.col("updated_at") > F.lit(mark))
    assert_same_rows([tuple(r) for r in mirror.collect()],
                     [tuple(r) for r in expected.collect()], "mirror")


def test_failed_step_alerts_deduplicate_across_batches_and_restarts(spark):
    folder, given, _ = _split_table(spark, "task_log", 1.1)
    failed = given.where(~F.col("status"))
    repeats = failed.limit(5)
    out = tempfile.mkdtemp(prefix="alerts-")
    for extra in (None, repeats, repeats):
        if extra is not None:
            extra.write.mode("append").parquet(f"{folder}/task_log.parquet")
        alerts = sq.failed_step_alerts(sq.table_stream(spark, folder, "task_log"))
        query = (alerts.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
                 .start(f"{out}/alerts"))
        sq.run_to_end(query)
    got = spark.read.parquet(f"{out}/alerts").select("dag_id", "task_id", "run_id", "start_time")
    expected = failed.distinct().select("dag_id", "task_id", "run_id", "start_time")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()],
                     "alerts")


def test_daily_windows_resume_from_checkpoint_without_loss(spark):
    from tests.conftest import duck
    from tidemark.sources.store import Warehouse
    from tidemark.streaming.jobs import DAILY_QTY_SCHEMA, STREAM_DAILY_QTY_SQL
    folder, given, second = _split_table(spark, "opr_sales", 0.5)
    wh = Warehouse.scratch(spark, "daily-windows")
    wh.create("daily_qty", DAILY_QTY_SCHEMA)
    checkpoint = f"{wh.root}/_checkpoint"
    for part in (second, None):
        windows = sq.daily_qty(sq.table_stream(spark, folder, "opr_sales"), date(2025, 9, 1),
                               date(2026, 3, 1))
        sink = sq.keyed_upsert_sink(wh, "daily_qty", ["day"], ["row_count", "total_qty"])
        sq.run_to_end(sq.start_foreach(windows, sink, checkpoint, "update"))
        if part is not None:
            part.write.mode("append").parquet(f"{folder}/opr_sales.parquet")
    expected = duck(data_folder("sf0.01")).execute(STREAM_DAILY_QTY_SQL).fetchall()
    assert_same_rows([tuple(r) for r in wh.read("daily_qty").collect()], expected, "daily")


@pytest.mark.parametrize("newest_first", [False, True])
def test_streamed_upsert_keeps_the_newest_quantity_in_any_order(spark, newest_first):
    given = data_folder("sf0.001")
    sales = spark.read.parquet(f"{given}/opr_sales.parquet")
    recent = F.coalesce(F.col("updated_at") >= F.lit(date(2026, 1, 1)), F.lit(True))
    parts = [sales.where(~recent), sales.where(recent)]
    folder = tempfile.mkdtemp(prefix="stream-source-")
    spark.read.parquet(f"{given}/dwh_fact_sales.parquet").write.parquet(f"{folder}/dwh_fact_sales.parquet")
    run = run_folder(spark, "stream-upsert")
    for part in reversed(parts) if newest_first else parts:
        part.write.mode("append").parquet(f"{folder}/opr_sales.parquet")
        fact = jobs.stream_sales_upsert(spark, folder, run)
    kept = jobs._warehouse(spark, "stream_sales_upsert", run).read(jobs.SALES_CHANGES)
    assert kept.count() == kept.select("customerid", "productid").distinct().count()
    columns = ("customer_id", "product_id", "qty")
    assert_same_rows([tuple(r) for r in fact.select(*columns).collect()],
                     [tuple(r) for r in merge_sales(spark, given).select(*columns).collect()], "upsert")


def test_mirror_job_goes_on_where_it_stopped(spark):
    folder, given, second = _split_table(spark, "opr_sales", 0.5)
    marks = spark.createDataFrame([("sales", date(2026, 2, 20))], TABLE_SCHEMAS["high_water_mark"])
    marks.write.parquet(f"{folder}/high_water_mark.parquet")
    run = run_folder(spark, "mirror-job")
    jobs.stream_sales_to_mirror(spark, folder, run=run)
    second.write.mode("append").parquet(f"{folder}/opr_sales.parquet")
    mirror = jobs.stream_sales_to_mirror(spark, folder, run=run)
    expected = given.where(F.col("updated_at") > F.lit(date(2026, 2, 20)))
    assert_same_rows([tuple(r) for r in mirror.collect()],
                     [tuple(r) for r in expected.collect()], "mirror")


def test_sessions_split_at_exactly_half_an_hour_and_tell_microseconds_apart(spark):
    """Made-up steps of one job; the second differs from the first by a microsecond."""
    start, tick = datetime(2026, 1, 5, 10), timedelta(microseconds=1)
    half_hour = timedelta(minutes=30)
    times = [(start, start), (start, start + tick), (start, start), (start + half_hour - tick, start + half_hour),
             (start + 2 * half_hour - tick, start + 2 * half_hour)]
    rows = [("sales_etl", "get_mark", "manual__1", True, a, b, None, None, None) for a, b in times]
    folder = tempfile.mkdtemp(prefix="sessions-")
    spark.createDataFrame(rows, TABLE_SCHEMAS["task_log"]).write.parquet(f"{folder}/task_log.parquet")
    got = [tuple(r) for r in jobs.stream_run_sessions(spark, folder).collect()]
    assert sorted(got) == [
        ("sales_etl", start, start + 2 * half_hour - tick, 3, 0),
        ("sales_etl", start + 2 * half_hour - tick, start + 3 * half_hour - tick, 1, 0)]
