"""The physical plans keep the properties the design relies on."""

from __future__ import annotations

import contextlib
import io
from datetime import date

from tests.conftest import data_folder
from tidemark.operators import activity, purchases, reports
from tidemark.operators.increment import extract, stage
from tidemark.operators.merge import upsert
from tidemark.plans import log_jobs, quality_jobs, report_jobs
from tidemark.schemas import SALES, TABLE_SCHEMAS
from tidemark.sources.files import SourceFolder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_mark_is_pushed_into_scan_and_dedup_limits_before_shuffle(spark):
    t = SourceFolder(spark, data_folder("sf0.01"))
    plan = plan_text(stage(SALES, extract(SALES, t["opr_sales"], date(2026, 2, 20))))
    assert "GreaterThan(updated_at,2026-02-20)" in plan
    as_stored = plan_text(extract(SALES, t.raw("opr_sales"), date(2026, 2, 20)))
    assert "GreaterThan(updated_at,2026-02-20)" in as_stored
    assert "WindowGroupLimit" in plan and "Partial" in plan
    partial = plan.index("row_number(), 1, Partial")
    exchange = plan.index("Exchange")
    assert partial > exchange, "partial limit must sit below (print after) the exchange"


def test_broadcast_upsert_never_shuffles_target(spark):
    t = SourceFolder(spark, data_folder("sf0.01"))
    batch = stage(SALES, extract(SALES, t["opr_sales"], date(2026, 2, 20)))
    plan = plan_text(upsert(t["dwh_fact_sales"], batch, SALES.upsert_key, SALES.update_cols,
                            broadcast_batch=True), "simple")
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(customer_id" not in plan
    assert "LeftOuter, BuildRight" in plan


def test_reports_aggregate_before_joining(spark):
    t = SourceFolder(spark, data_folder("sf0.01"))
    plan = plan_text(reports.sales_by_country(t["dwh_fact_sales"], t["dwh_dim_customers"]),
                     "simple")
    assert "partial_sum" in plan
    assert "ReadSchema: struct<customer_id:bigint,qty:bigint>" in plan


def test_no_python_evaluation_in_query_plans(spark):
    folder = data_folder("sf0.01")
    jobs = [report_jobs.sales_by_country, report_jobs.sales_star, report_jobs.top_customers_by_qty,
            report_jobs.monthly_qty_rollup, report_jobs.rolling_7d_qty,
            report_jobs.sample_sales_by_country, report_jobs.forecast_daily_qty_by_group,
            report_jobs.customer_segments, quality_jobs.customer_drift,
            quality_jobs.same_day_conflicts, quality_jobs.column_null_profile,
            log_jobs.failed_steps, log_jobs.run_summaries]
    for job in jobs:
        plan = plan_text(job(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_key_broadcast_upsert_shuffles_only_matched_rows(spark):
    t = SourceFolder(spark, data_folder("sf0.01"))
    batch = stage(SALES, extract(SALES, t["opr_sales"], date(2026, 2, 20)))
    plan = plan_text(upsert(t["dwh_fact_sales"], batch, SALES.upsert_key, SALES.update_cols,
                            plan="broadcast_keys"), "simple")
    assert "LeftOuter, BuildRight" in plan
    assert "FullOuter" in plan


def test_plan_choice_follows_measured_size():
    from tidemark.operators.merge import choose_plan
    limit = 128 << 20
    assert choose_plan(1_000, 50_000, 2, limit) == "broadcast"
    assert choose_plan(1_000_000, 200 << 20, 2, limit) == "broadcast_keys"
    assert choose_plan(50_000_000, 4 << 30, 2, limit) == "shuffle"


def test_no_cross_products_or_python_in_any_read_only_job(spark):
    import inspect

    from tidemark.plans import log_jobs as logs
    from tidemark.plans import quality_jobs as quality
    from tidemark.plans import report_jobs as reports_
    writing = {"quarantine_rejected_rows", "audit_customers"}
    folder = data_folder("sf0.01")
    for module in (reports_, quality, logs):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ != module.__name__ or name.startswith("_") or name in writing:
                continue
            plan = plan_text(job(spark, folder), "simple")
            for node in ("CartesianProduct", "BroadcastNestedLoopJoin") + PYTHON_NODES:
                assert node not in plan, (name, node)


def test_purchase_spans_sum_a_bounded_number_of_sales_lines_per_task(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_AT_ONCE", 1000)
    sales = SourceFolder(spark, data_folder("sf0.01"))["opr_sales"]
    plan = plan_text(activity.customer_purchase_span(sales), "simple")
    dealt = plan.index(f", {1 + sales.count() // 1000}), REPARTITION_BY_NUM")
    assert "HashAggregate" not in plan[dealt:], "nothing is summed before the rows are dealt to tasks"


def test_pairs_of_products_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(purchases, "LINES_PER_COUNT", 10)
    lines = [(c, p, 1, None) for c in range(15) for p in range(4)] + [(None, 1, 1, None), (1, None, 1, None)]
    for sales, tasks in ((lines, 7), (lines[:20], 3)):
        found = purchases.products_bought_together(spark.createDataFrame(sales, TABLE_SCHEMAS["opr_sales"]), 5)
        counted = plan_text(found, "simple").split("keys=[product_a", 2)[2]
        assert f", {tasks}), REPARTITION_BY_NUM" in counted.split("SortMergeJoin")[0]
        assert found.count() == 6
