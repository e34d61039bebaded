"""Incremental loads on small hand-built tables: a golden run on the
demonstration rows and one test per load rule.

All other rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import quality, reports
from tidemark.operators.increment import MissingMark, latest_per_key, read_mark, stage
from tidemark.operators.marks import max_updated
from tidemark.plans import loading
from tidemark.schemas import (CUSTOMERS, PRODUCTS, SALES, TABLE_SCHEMAS)
from tidemark.sources import seed
from tidemark.sources.store import Warehouse

T = date(2026, 3, 1)
D1, D2, D3 = date(2026, 1, 10), date(2026, 1, 11), date(2026, 1, 12)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def warehouse(spark, marks=None, **tables):
    wh = Warehouse.scratch(spark, "test")
    loading.initialize(wh)
    if marks is not None:
        wh.replace("high_water_mark", frame(spark, "high_water_mark", list(marks.items())))
    for name, rows in tables.items():
        path = f"{wh.root}/given/{name}"
        frame(spark, name, rows).write.parquet(path)
        wh.attach(name, path)
    return wh


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


# -- golden run ----------------------------------------------------------------

def test_golden_run_on_demonstration_rows(spark):
    wh = warehouse(spark)
    sources = seed.demo_frames(spark, T)
    results = loading.daily_load(wh, sources, as_of=T)
    assert all(r.succeeded for r in results)

    customers = wh.read("dwh_dim_customers")
    products = wh.read("dwh_dim_products")
    fact = wh.read("dwh_fact_sales")
    assert sorted(r.id for r in customers.collect()) == [1, 2, 3, 4]
    assert sorted(r.id for r in products.collect()) == [101, 102, 103]
    assert fact.count() == 6
    assert fact.agg(F.sum("qty")).first()[0] == 26
    assert rows_of(wh.read("high_water_mark")) == [
        ("customers", date(2026, 3, 2)), ("products", date(2026, 3, 2)),
        ("sales", date(2026, 3, 2))]
    assert rows_of(reports.sales_by_country(fact, customers)) == [
        ("Kenya", 13), ("Norway", 12), ("Peru", 1)]
    assert rows_of(reports.avg_qty_by_product_30d(fact, products, T)) == [
        ("Desk lamp", 3.0), ("Hand drill", 5.5), ("Rain coat", 1.0)]
    assert reports.sales_star(fact, customers, products).count() == 5
    assert reports.count_products(products).first()[0] == 3
    assert quality.audit_customers(customers, T).count() == 0
    log = wh.read("task_log")
    assert log.count() == 15
    assert log.where(~F.col("status") | F.col("error_message").isNotNull()).count() == 0

    again = loading.daily_load(wh, sources, as_of=T)
    assert all(r.succeeded and r.extracted_rows == 0 for r in again)
    assert rows_of(wh.read("dwh_fact_sales")) == rows_of(fact)
    assert wh.read("task_log").count() == 30


# -- extraction and marks ------------------------------------------------------

def test_strict_after_mark_and_null_dates_never_extracted(spark):
    wh = warehouse(spark, {"customers": D2, "products": D2, "sales": D2})
    src = frame(spark, "opr_customers", [(1, "a", "X", D1), (2, "b", "X", D2), (3, "c", "X", D3),
                                         (4, "d", "X", None)])
    result = loading.run_load(wh, CUSTOMERS, src, as_of=T)
    assert result.succeeded and result.extracted_rows == 1
    assert rows_of(wh.read("dwh_dim_customers")) == [(3, "c", "X", D3)]


def test_mark_defaults(spark):
    marks = frame(spark, "high_water_mark", [("customers", None)])
    assert read_mark(marks, "customers", T) == T
    with pytest.raises(MissingMark):
        read_mark(marks, "sales", T)
    empty = frame(spark, "dwh_dim_customers", [])
    assert empty.agg(max_updated()).first()[0] == date(2000, 1, 1)


def test_mark_missing_fails_the_load_and_is_logged(spark):
    wh = warehouse(spark, {"customers": D1})
    result = loading.run_load(wh, SALES, frame(spark, "opr_sales", [(1, 1, 1, D2)]), as_of=T)
    assert not result.succeeded and result.failed_step == "get_mark"
    log = wh.read("task_log").collect()
    assert len(log) == 1 and not log[0].status and "MissingMark" in log[0].error_message


# -- upsert rules ---------------------------------------------------------------

def test_sales_update_keeps_stored_date_and_mark(spark):
    wh = warehouse(spark, {"sales": D1}, dwh_fact_sales=[(1, 1, 5, D1)])
    result = loading.run_load(wh, SALES, frame(spark, "opr_sales", [(1, 1, 7, D2)]), as_of=T)
    assert result.succeeded
    assert rows_of(wh.read("dwh_fact_sales")) == [(1, 1, 7, D1)]
    assert read_mark(wh.read("high_water_mark"), "sales") == D1


def test_customer_update_replaces_date_and_moves_mark(spark):
    wh = warehouse(spark, {"customers": D1}, dwh_dim_customers=[(1, "a", "X", D1)])
    loading.run_load(wh, CUSTOMERS, frame(spark, "opr_customers", [(1, "b", "Y", D2)]), as_of=T)
    assert rows_of(wh.read("dwh_dim_customers")) == [(1, "b", "Y", D2)]
    assert read_mark(wh.read("high_water_mark"), "customers") == D2


def test_repeat_sales_replace_not_sum(spark):
    staged = stage(SALES, frame(spark, "opr_sales", [(1, 1, 5, D1), (1, 1, 7, D2)]))
    assert rows_of(staged) == [(1, 1, 7, D2)]


def test_empty_extract_replays_stale_staging(spark):
    wh = warehouse(spark, {"customers": D1})
    src = frame(spark, "opr_customers", [(1, "a", "X", D2)])
    loading.run_load(wh, CUSTOMERS, src, as_of=T)
    wh.replace("dwh_dim_customers", frame(spark, "dwh_dim_customers", [(1, "edited", "X", D2)]))
    result = loading.run_load(wh, CUSTOMERS, src, as_of=T)
    assert result.succeeded and result.extracted_rows == 0
    assert rows_of(wh.read("dwh_dim_customers")) == [(1, "a", "X", D2)]


def test_two_names_for_one_id_fail_the_product_load(spark):
    wh = warehouse(spark, {"products": D1}, dwh_dim_products=[(9, "z", "G", D1)])
    src = frame(spark, "opr_products", [(1, "a", "G", D2), (1, "b", "G", D3)])
    assert len(stage(PRODUCTS, src).collect()) == 2
    result = loading.run_load(wh, PRODUCTS, src, as_of=T)
    assert not result.succeeded and result.failed_step == "transform_to_staging"
    assert "ConstraintViolation" in result.error
    assert wh.read("stg_dim_products").count() == 0
    assert rows_of(wh.read("dwh_dim_products")) == [(9, "z", "G", D1)]
    assert read_mark(wh.read("high_water_mark"), "products") == D1
    steps = [(r.task_id, r.status) for r in wh.read("task_log").orderBy("start_time").collect()]
    assert steps == [("get_mark", True), ("extract_to_mirror", True),
                     ("transform_to_staging", False)]


def test_filter_runs_before_ranking(spark):
    src = frame(spark, "opr_customers", [(1, "a", "X", D1), (1, "a", None, D2)])
    assert rows_of(stage(CUSTOMERS, src)) == [(1, "a", "X", D1)]


def test_same_day_tie_goes_to_greater_qty(spark):
    src = frame(spark, "opr_sales", [(1, 1, 5, D1), (1, 1, 7, D1), (1, 1, None, D1)])
    assert rows_of(stage(SALES, src)) == [(1, 1, 7, D1)]


def test_null_date_ranks_newest(spark):
    src = frame(spark, "opr_sales", [(1, 1, 5, None), (1, 1, 7, D1)])
    assert rows_of(latest_per_key(src, ["customerid", "productid"])) == [(1, 1, 5, None)]


def test_null_payload_overwrites(spark):
    wh = warehouse(spark, {"products": D1}, dwh_dim_products=[(1, "a", "G", D1)])
    loading.run_load(wh, PRODUCTS, frame(spark, "opr_products", [(1, "a", None, D2)]), as_of=T)
    assert rows_of(wh.read("dwh_dim_products")) == [(1, "a", None, D1)]


def test_target_rows_with_null_keys_stay(spark):
    wh = warehouse(spark, {"sales": D1}, dwh_fact_sales=[(None, 1, 3, D1), (1, 1, 5, D1)])
    result = loading.run_load(wh, SALES, frame(spark, "opr_sales", [(1, 1, 9, D2), (2, 2, 1, D2)]),
                              as_of=T)
    assert result.succeeded
    assert rows_of(wh.read("dwh_fact_sales")) == [(1, 1, 9, D1), (2, 2, 1, D2),
                                                  (None, 1, 3, D1)]


def test_deleted_source_rows_stay_in_warehouse(spark):
    wh = warehouse(spark, {"customers": D1})
    loading.run_load(wh, CUSTOMERS, frame(spark, "opr_customers", [(1, "a", "X", D2)]), as_of=T)
    loading.run_load(wh, CUSTOMERS, frame(spark, "opr_customers", []), as_of=T)
    assert rows_of(wh.read("dwh_dim_customers")) == [(1, "a", "X", D2)]


def test_rejected_rows_do_not_advance_mark(spark):
    wh = warehouse(spark, {"customers": date(2000, 1, 1)})
    src = frame(spark, "opr_customers", [(1, "a", "X", D1), (2, "b", None, D2)])
    loading.run_load(wh, CUSTOMERS, src, as_of=T)
    assert read_mark(wh.read("high_water_mark"), "customers") == D1


def test_loading_twice_equals_once(spark):
    src = frame(spark, "opr_sales", [(1, 1, 5, D2), (1, 2, None, D3), (2, 1, -3, D2),
                                     (1, 1, 5, D2), (None, 1, 4, D3)])
    once = warehouse(spark, {"sales": D1}, dwh_fact_sales=[(1, 1, 1, D1), (3, 3, 3, D1)])
    loading.run_load(once, SALES, src, as_of=T)
    twice = warehouse(spark, {"sales": D1}, dwh_fact_sales=[(1, 1, 1, D1), (3, 3, 3, D1)])
    loading.run_load(twice, SALES, src, as_of=T)
    loading.backfill(twice, SALES, src, D1, as_of=T)
    assert rows_of(once.read("dwh_fact_sales")) == rows_of(twice.read("dwh_fact_sales"))


def test_interrupted_load_leaves_fact_and_mark(spark):
    wh = warehouse(spark, {"sales": D1}, dwh_fact_sales=[(1, 1, 1, D1)])
    src = frame(spark, "opr_sales", [(1, 1, 2, D2), (5, 5, 5, D3)])

    def stop(step):
        if step == "load_to_warehouse":
            raise RuntimeError("stopped")

    first = loading.run_load(wh, SALES, src, as_of=T, interrupt=stop)
    assert not first.succeeded
    assert rows_of(wh.read("dwh_fact_sales")) == [(1, 1, 1, D1)]
    assert wh.read("stg_fact_sales").count() == 2
    second = loading.run_load(wh, SALES, src, as_of=T)
    assert second.succeeded and second.mark == D3
    assert rows_of(wh.read("dwh_fact_sales")) == [(1, 1, 2, D1), (5, 5, 5, D3)]
    log = [(r.task_id, r.status) for r in wh.read("task_log").orderBy("start_time").collect()]
    assert log[3] == ("load_to_warehouse", False) and len(log) == 9


def test_step_log_durations_match_times(spark):
    wh = warehouse(spark, {"sales": D1})
    result = loading.run_load(wh, SALES, frame(spark, "opr_sales", [(1, 1, 1, D2)]), as_of=T,
                              run_id="manual__check")
    rows = wh.read("task_log").collect()
    assert [r.task_id for r in sorted(rows, key=lambda r: r.start_time)] == list(
        ("get_mark", "extract_to_mirror", "transform_to_staging", "load_to_warehouse",
         "update_mark"))
    for r in rows:
        assert r.start_time <= r.end_time and r.run_id == "manual__check"
        micros = (r.end_time - r.start_time) // timedelta(microseconds=1)
        assert abs(r.duration_seconds - Decimal(micros) / Decimal(10**6)) <= Decimal("0.0005")
    assert result.succeeded


# -- reports on edge rows ---------------------------------------------------------

def test_country_with_only_null_quantities_sums_to_null(spark):
    fact = frame(spark, "dwh_fact_sales", [(1, 1, None, D1), (2, 1, 3, D1)])
    dim = frame(spark, "dwh_dim_customers", [(1, "a", "X", D1), (2, "b", "Y", D1)])
    assert rows_of(reports.sales_by_country(fact, dim)) == [("X", None), ("Y", 3)]


def test_orphan_fact_counts_in_country_report_only(spark):
    fact = frame(spark, "dwh_fact_sales", [(1, 99, 4, T)])
    cust = frame(spark, "dwh_dim_customers", [(1, "a", "X", D1)])
    prod = frame(spark, "dwh_dim_products", [(1, "p", "G", D1)])
    assert rows_of(reports.sales_by_country(fact, cust)) == [("X", 4)]
    assert reports.avg_qty_by_product_30d(fact, prod, T).count() == 0
    assert reports.sales_star(fact, cust, prod).count() == 0
    assert rows_of(reports.orphan_facts(fact, cust, prod)) == [(1, 99, 4, T, False, True)]


def test_thirty_day_window_bounds(spark):
    fact = frame(spark, "dwh_fact_sales", [(1, 1, 1, T - timedelta(days=30)),
                                           (1, 2, 1, T - timedelta(days=29)),
                                           (1, 3, 1, T + timedelta(days=1))])
    assert sorted(r.product_id for r in reports.recent_sales(fact, T).collect()) == [2, 3]


def test_products_sharing_a_name_merge(spark):
    fact = frame(spark, "dwh_fact_sales", [(1, 1, 2, T), (1, 2, 4, T)])
    prod = frame(spark, "dwh_dim_products", [(1, "a", "G", D1), (2, "a", "H", D1)])
    assert rows_of(reports.avg_qty_by_product_30d(fact, prod, T)) == [("a", 3.0)]


def test_audit_logs_every_run(spark):
    dim = frame(spark, "dwh_dim_customers", [(1, "a", None, D1), (2, "b", "", D1)])
    wh = warehouse(spark)
    for _ in range(2):
        wh.append("action_log", quality.audit_customers(dim, T))
    rows = wh.read("action_log").collect()
    assert [r.id for r in rows] == [1, 1]
    assert all(r.duration_seconds == Decimal("0.000") and r.error_message == "Country is null"
               for r in rows)


def test_change_history_numbers_states_across_and_within_days(spark):
    rows = [(1, "b", "X", D1), (1, "a", "X", D1), (1, None, "Y", D1), (1, "a", "X", D2),
            (1, "a", "X", D2), (1, "c", None, D3), (2, "z", "Q", None), (2, "z", "Q", D1)]
    got = rows_of(quality.customer_change_history(frame(spark, "opr_customers", rows)))
    assert got == [(1, 1, None, "Y", D1, D1), (1, 2, "a", "X", D1, D1), (1, 3, "b", "X", D1, D2),
                   (1, 4, "a", "X", D2, D3), (1, 5, "c", None, D3, None),
                   (2, 1, "z", "Q", D1, None)]
