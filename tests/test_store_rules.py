"""Rules of the warehouse store and the loads that protect data: ownership, nulls, marks and the step log."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tests.conftest import data_folder
from tidemark.operators.merge import upsert
from tidemark.plans import loading, report_jobs
from tidemark.schemas import CUSTOMERS, SALES, TABLE_SCHEMAS
from tidemark.session import run_folder
from tidemark.sources.files import SourceFolder
from tidemark.sources.store import Warehouse


def test_reopened_warehouse_never_writes_into_a_folder_with_a_similar_name(spark):
    root = run_folder(spark, "w1")
    outside = f"{root}_archive/task_log"
    spark.read.parquet(f"{data_folder('sf0.001')}/task_log.parquet").limit(3).write.parquet(outside)
    Warehouse(spark, root, "similar_names").attach("task_log", outside)
    again = Warehouse(spark, root, "similar_names")
    again.append("task_log", spark.read.parquet(outside).limit(1))
    assert spark.read.parquet(outside).count() == 3 and again.read("task_log").count() == 4
    assert Warehouse(spark, root, "similar_names").owns("task_log")


def test_append_refuses_nulls_in_required_columns(spark):
    wh = Warehouse.scratch(spark, "nulls")
    wh.create("task_log")
    with pytest.raises(Exception, match="null in required column"):
        wh.append("task_log", wh.read("task_log").unionByName(
            spark.range(1).selectExpr("'sales_etl' as dag_id"), allowMissingColumns=True))
    assert wh.read("task_log").count() == 0


def test_overlapping_loads_keep_each_others_marks_and_every_step_is_logged(spark):
    source = SourceFolder(spark, data_folder("sf0.001"))
    wh = Warehouse.scratch(spark, "overlap")
    loading.initialize(wh)
    logged = []

    def sales_meanwhile(step: str) -> None:
        logged.append(wh.read("task_log").where("dag_id = 'customers_etl'").count())
        if step == "load_to_warehouse":
            loading.run_load(wh, SALES, source.raw("opr_sales")).check()

    loading.run_load(wh, CUSTOMERS, source.raw("opr_customers"), interrupt=sales_meanwhile).check()
    marks = {r["table_name"]: r["last_update"] for r in wh.read("high_water_mark").collect()}
    assert marks["sales"] > date(2026, 1, 1) and marks["customers"] > date(2026, 1, 1)
    assert logged == [0, 1, 2, 3, 4]


def test_sample_does_not_depend_on_how_files_are_split(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = report_jobs.sample_sales_by_country(spark, data_folder("sf0.01"), 7).collect()
            samples.append(sorted(map(str, rows)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_expiry_deletes_only_replaced_versions_of_its_own(spark):
    outside = run_folder(spark, "given")
    first = spark.createDataFrame([(1, "a", "Peru", date(2026, 1, 1))], TABLE_SCHEMAS["dwh_dim_customers"])
    first.write.parquet(outside)
    wh = Warehouse.scratch(spark, "expiry")
    wh.attach("dwh_dim_customers", outside)
    versions = [wh.replace("dwh_dim_customers", first).location for _ in range(3)]
    assert wh.expire_versions() == 2
    assert [os.path.exists(v) for v in versions] == [False, False, True]
    assert wh.read("dwh_dim_customers").count() == spark.read.parquet(outside).count() == 1


def test_upsert_of_whole_rows_scans_the_target_once(spark, capsys):
    path = run_folder(spark, "target")
    rows = spark.createDataFrame([(1, "a", "Peru", date(2026, 1, 1))], TABLE_SCHEMAS["dwh_dim_customers"])
    rows.write.parquet(path)
    upsert(spark.read.parquet(path), rows, CUSTOMERS.upsert_key, CUSTOMERS.update_cols, plan="broadcast").explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
