"""Jobs whose result needs more than one statement to state: daily replays
(checked against a day-by-day DuckDB replay), the daily entry point,
snapshots, demonstration seeding, and upsert properties."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows, data_folder, duck
from tidemark.operators.increment import stage
from tidemark.operators.merge import PLANS, upsert
from tidemark.plans import export_jobs, load_jobs
from tidemark.schemas import SALES, TABLE_SCHEMAS

AS_OF = date(2026, 3, 1)


def _replay_in_duckdb(folder: str, entity: str) -> list[tuple]:
    """Day-by-day replay in DuckDB, one statement per daily run."""
    con = duck(folder)
    target, source = (("dwh_fact_sales", "opr_sales") if entity == "sales"
                      else ("dwh_dim_customers", "opr_customers"))
    con.execute(f"CREATE TABLE t AS SELECT * FROM {target}")
    mark = con.execute(f"SELECT COALESCE(last_update, DATE '{AS_OF}') FROM high_water_mark "
                       f"WHERE table_name = '{entity}'").fetchall()[0][0]
    day = mark + timedelta(days=1)
    while day <= AS_OF:
        visible = source if day == AS_OF else (
            f"(SELECT * FROM {source} WHERE updated_at <= DATE '{day}')")
        if entity == "sales":
            batch = (f"SELECT customerid AS customer_id, productid AS product_id, qty, updated_at "
                     f"FROM (SELECT *, row_number() OVER (PARTITION BY customerid, productid "
                     f"ORDER BY updated_at DESC, qty DESC NULLS LAST) rn FROM {visible} "
                     f"WHERE updated_at > DATE '{mark}' AND customerid IS NOT NULL "
                     f"AND productid IS NOT NULL) x WHERE rn = 1")
            con.execute(f"""CREATE OR REPLACE TABLE t AS
                WITH b AS ({batch})
                SELECT d.customer_id, d.product_id,
                       CASE WHEN b.customer_id IS NOT NULL THEN b.qty ELSE d.qty END AS qty,
                       d.updated_at
                FROM t d LEFT JOIN b ON d.customer_id = b.customer_id
                                    AND d.product_id = b.product_id
                UNION ALL SELECT * FROM b WHERE NOT EXISTS (
                    SELECT 1 FROM t d WHERE d.customer_id = b.customer_id
                    AND d.product_id = b.product_id)""")
        else:
            batch = (f"SELECT id, name, country, updated_at FROM (SELECT *, row_number() OVER "
                     f"(PARTITION BY id ORDER BY updated_at DESC, name DESC, country DESC) rn "
                     f"FROM {visible} WHERE updated_at > DATE '{mark}' AND id IS NOT NULL "
                     f"AND name IS NOT NULL AND country IS NOT NULL) x WHERE rn = 1")
            con.execute(f"""CREATE OR REPLACE TABLE t AS
                WITH b AS ({batch})
                SELECT * FROM t WHERE id NOT IN (SELECT id FROM b)
                UNION ALL SELECT * FROM b""")
        mark = con.execute("SELECT COALESCE(max(updated_at), DATE '2000-01-01') FROM t"
                           ).fetchall()[0][0]
        day += timedelta(days=1)
    return con.execute("SELECT * FROM t").fetchall()


@pytest.mark.parametrize("entity", ["sales", "customers"])
def test_daily_replay_matches_day_by_day_replay(spark, entity):
    folder = data_folder("sf0.01")
    job = (load_jobs.replay_daily_sales_loads if entity == "sales"
           else load_jobs.replay_daily_customer_loads)
    actual = [tuple(r) for r in job(spark, folder).collect()]
    assert_same_rows(actual, _replay_in_duckdb(folder, entity), f"replay {entity}")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_load_leaves_each_loads_mark(spark, folder_name):
    folder = data_folder(folder_name)
    con = duck(folder)
    marks = dict(con.execute("SELECT table_name, last_update FROM high_water_mark").fetchall())
    expected = dict(marks)
    for name, sql in (("customers", load_jobs.LOAD_CUSTOMERS_SQL),
                      ("products", load_jobs.LOAD_PRODUCTS_SQL),
                      ("sales", load_jobs.LOAD_SALES_SQL)):
        expected[name] = con.execute(
            f"SELECT COALESCE(max(updated_at), DATE '2000-01-01') FROM ({sql}) t").fetchall()[0][0]
    conflicts = con.execute(
        "SELECT count(*) FROM opr_products WHERE updated_at > "
        "(SELECT last_update FROM high_water_mark WHERE table_name = 'products') "
        "AND id IS NOT NULL AND name IS NOT NULL GROUP BY id HAVING count(DISTINCT name) > 1"
    ).fetchall()
    if conflicts:
        expected["products"] = marks["products"]
    got = {r.table_name: r.last_update for r in load_jobs.daily_load(spark, folder).collect()}
    assert got == expected


def test_snapshot_round_trip_and_earlier_snapshots_untouched(spark):
    folder = data_folder("sf0.001")
    out = tempfile.mkdtemp(prefix="snapshots-")
    manifest = {r.table_name: r.row_count
                for r in export_jobs.snapshot_export(spark, folder, out).collect()}
    stamps = os.listdir(out)
    assert len(stamps) == 1 and len(manifest) == 8
    first = {}
    for table, count in manifest.items():
        copy = spark.read.parquet(f"{out}/{stamps[0]}/{table}")
        given = spark.read.parquet(f"{folder}/{table}.parquet")
        assert copy.count() == count == given.count()
        assert copy.exceptAll(given).count() == 0 and given.exceptAll(copy).count() == 0
        files = os.listdir(f"{out}/{stamps[0]}/{table}")
        assert any(f.endswith(".gz.parquet") for f in files)
        first[table] = sorted(files)
    time.sleep(1.1)
    export_jobs.snapshot_export(spark, folder, out).collect()
    assert len(os.listdir(out)) == 2
    for table, files in first.items():
        assert sorted(os.listdir(f"{out}/{stamps[0]}/{table}")) == files


def test_seed_fills_only_empty_source_tables(spark):
    given = [r.asDict() for r in export_jobs.seed_demo_source(spark, data_folder("sf0.001"))
             .collect()]
    assert all(r["seeded_rows"] == 0 and r["rows_after"] == r["rows_before"] > 0 for r in given)
    empty = tempfile.mkdtemp(prefix="empty-source-")
    for name in ("opr_customers", "opr_products", "opr_sales", "dwh_dim_customers",
                 "dwh_dim_products", "dwh_fact_sales", "high_water_mark", "task_log"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{empty}/{name}.parquet")
    seeded = {r.table_name: (r.rows_before, r.seeded_rows, r.rows_after)
              for r in export_jobs.seed_demo_source(spark, empty, date(2026, 3, 1)).collect()}
    assert seeded == {"opr_customers": (0, 5, 5), "opr_products": (0, 4, 4), "opr_sales": (0, 7, 7)}


# -- properties of staging and upsert ----------------------------------------------

DAYS = [None, date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 3)]
sales_rows = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 1, 2]),
                                st.sampled_from([None, -2, 0, 1, 5]), st.sampled_from(DAYS)),
                      max_size=14)
fact_rows = st.dictionaries(st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from([1, 2])),
                            st.tuples(st.sampled_from([None, 3, 7]), st.sampled_from(DAYS[1:])),
                            max_size=6)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=sales_rows, target=fact_rows, plan=st.sampled_from(PLANS),
       again=st.sampled_from(PLANS))
def test_upsert_is_idempotent_order_free_and_keeps_keys_unique(spark, rows, target, plan, again):
    src = spark.createDataFrame(rows, TABLE_SCHEMAS["opr_sales"])
    shuffled = spark.createDataFrame(list(reversed(rows)), TABLE_SCHEMAS["opr_sales"])
    fact = spark.createDataFrame([(c, p, q, d) for (c, p), (q, d) in target.items()],
                                 TABLE_SCHEMAS["dwh_fact_sales"])
    batch = stage(SALES, src)
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(
        map(tuple, stage(SALES, shuffled).collect()), key=str)
    once = upsert(fact, batch, SALES.upsert_key, SALES.update_cols, plan=plan)
    twice = upsert(once, batch, SALES.upsert_key, SALES.update_cols, plan=again)
    a, b = sorted(map(tuple, once.collect()), key=str), sorted(map(tuple, twice.collect()), key=str)
    assert a == b
    keys = [(r[0], r[1]) for r in a]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(target) | {(r[0], r[1]) for r in batch.collect()}


def test_count_products_is_callable_from_sql(spark):
    from tidemark.functions.sql import register_count_products
    folder = data_folder("sf0.01")
    spark.read.parquet(f"{folder}/dwh_dim_products.parquet").createOrReplaceTempView("dim_p")
    register_count_products(spark, "dim_p")
    expected = duck(folder).execute("SELECT count(*) FROM dwh_dim_products").fetchall()[0][0]
    assert spark.sql("SELECT count_products() AS n").first()["n"] == expected


def test_daily_load_report_agrees_with_batch_preview(spark):
    from tidemark.plans import quality_jobs
    folder = data_folder("sf0.01")
    report = {r.entity: r for r in load_jobs.daily_load_report(spark, folder).collect()}
    preview = {r.entity: r for r in quality_jobs.batch_size_preview(spark, folder).collect()}
    marks = {r.table_name: r.last_update for r in load_jobs.daily_load(spark, folder).collect()}
    assert set(report) == {"customers", "products", "sales"}
    for entity, row in report.items():
        assert row.extracted_rows == preview[entity].extracted_rows
        assert row.mark_after == marks[entity]
        if row.succeeded:
            assert row.staged_rows == preview[entity].staged_rows
        else:
            assert row.failed_step == "transform_to_staging" and row.mark_after == row.mark_before
