"""Constraint checks, schema validation and the column profile."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, data_folder, duck
from tidemark.operators.checks import SchemaMismatch, schema_problems, validate_schemas
from tidemark.plans import loading, quality_jobs
from tidemark.schemas import CUSTOMERS, MONITORED_TABLES, TABLE_SCHEMAS
from tidemark.sources.store import ConstraintViolation, Warehouse


def _profile_sql(folder: str) -> list[tuple]:
    con = duck(folder)
    parts = []
    for table in MONITORED_TABLES:
        for f in TABLE_SCHEMAS[table].fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.StringType):
                extra = (f"count(*) FILTER (WHERE {c} = ''), "
                         f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \t\r\n]+'))")
            else:
                extra = "CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)"
            parts.append(f"SELECT '{table}', '{f.name}', count(*), "
                         f"count(*) FILTER (WHERE {c} IS NULL), {extra} FROM {table}")
    return con.execute(" UNION ALL ".join(parts)).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_column_null_profile_matches_counts(spark, folder_name):
    folder = data_folder(folder_name)
    actual = [tuple(r) for r in quality_jobs.column_null_profile(spark, folder).collect()]
    assert_same_rows(actual, _profile_sql(folder), "column_null_profile")


def test_column_reports_cover_undeclared_columns(spark, tmp_path):
    for name in MONITORED_TABLES:
        table = spark.createDataFrame([], TABLE_SCHEMAS[name])
        if name == "opr_sales":
            table = spark.createDataFrame(
                [(1, 2, 3, None, "a"), (1, 2, 3, None, "b"), (1, 2, 3, None, "b")],
                "customerid long, productid long, qty long, updated_at date, `sales.channel` string")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    profile = quality_jobs.column_null_profile(spark, str(tmp_path)).where("column_name = 'sales.channel'")
    assert [tuple(r) for r in profile.collect()] == [("opr_sales", "sales.channel", 3, 0, 0, 0)]
    repeats = quality_jobs.duplicate_source_rows(spark, str(tmp_path)).where("table_name = 'opr_sales'")
    assert [tuple(r) for r in repeats.collect()] == [("opr_sales", 1, 1)]


def test_schema_validation_reports_missing_extra_and_wrong_types(spark):
    odd = spark.createDataFrame([(1, "a", date(2026, 1, 1), "x")],
                                "ID int, name string, updated_at date, extra string")
    rows = {(r.column_name, r.expected_type, r.actual_type, r.ok) for r in validate_schemas(
        spark, {"opr_customers": (odd, TABLE_SCHEMAS["opr_customers"])}).collect()}
    assert rows == {("id", "bigint", "int", False), ("name", "string", "string", True),
                    ("country", "string", None, False), ("updated_at", "date", "date", True),
                    ("extra", None, "string", False)}
    assert schema_problems(odd, TABLE_SCHEMAS["opr_customers"])
    given = quality_jobs.validate_source_schemas(spark, data_folder("sf0.01")).collect()
    assert len(given) == 12 and all(r.ok for r in given)


def test_load_refuses_a_source_with_the_wrong_schema(spark):
    wh = Warehouse.scratch(spark, "schema")
    loading.initialize(wh)
    bad = spark.createDataFrame([(1, "a", date(2026, 1, 1))], "id int, name string, "
                                "updated_at date")
    result = loading.run_load(wh, CUSTOMERS, bad)
    assert not result.succeeded and result.failed_step == "extract_to_mirror"
    assert SchemaMismatch.__name__ in result.error
    assert wh.read("mrr_dim_customers").count() == 0


def test_store_refuses_new_nulls_and_repeated_keys(spark):
    wh = Warehouse.scratch(spark, "constraints")
    good = spark.createDataFrame([(1, "a", "X", date(2026, 1, 1))], TABLE_SCHEMAS["dwh_dim_customers"])
    wh.replace("dwh_dim_customers", good)
    with pytest.raises(ConstraintViolation):
        wh.replace("dwh_dim_customers", good.union(spark.createDataFrame(
            [(None, "b", "Y", None)], TABLE_SCHEMAS["dwh_dim_customers"])))
    with pytest.raises(ConstraintViolation):
        wh.replace("dwh_dim_customers", good.union(good), unique_key=("id",))
    assert [tuple(r) for r in wh.read("dwh_dim_customers").collect()] == [tuple(good.first())]


def test_warehouse_key_and_null_checks_on_odd_rows(spark):
    folder = data_folder("odd")
    nulls = {(r.table_name, r.column_name): r.null_count
             for r in quality_jobs.not_null_violations(spark, folder).collect()}
    assert len(nulls) == 12
    violations = quality_jobs.warehouse_key_violations(spark, folder).collect()
    fact_nulls = nulls[("dwh_fact_sales", "customer_id")] + nulls[("dwh_fact_sales", "product_id")]
    if fact_nulls:
        assert any("null" in r.key_value for r in violations if r.table_name == "dwh_fact_sales")


def test_load_job_refuses_a_source_folder_with_a_wrong_table(spark):
    import tempfile

    from tidemark.plans import load_jobs
    from tidemark.plans.loading import LoadFailed
    folder = data_folder("sf0.001")
    bad = tempfile.mkdtemp(prefix="bad-source-")
    for name in ("high_water_mark", "dwh_fact_sales", "task_log"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    (spark.read.parquet(f"{folder}/opr_sales.parquet").withColumnRenamed("qty", "quantity")
     .write.parquet(f"{bad}/opr_sales.parquet"))
    with pytest.raises(LoadFailed, match="extract_to_mirror"):
        load_jobs.load_sales(spark, bad)
    log = load_jobs.log_load_steps(spark, bad).collect()
    assert [(r.task_id, r.status) for r in sorted(log, key=lambda r: r.start_time)] == [
        ("get_mark", True), ("extract_to_mirror", False)]
    assert "SchemaMismatch" in [r for r in log if not r.status][0].error_message
