"""Approximate, sampled and forecast results stay within their error bounds.

Exact counterparts are computed with DuckDB over the same files.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.conftest import data_folder, duck
from tidemark.operators.analytics import customer_segments, daily_group_series, weekday_profile_forecast
from tidemark.plans import log_jobs, report_jobs
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.sources.files import SourceFolder

FOLDERS = ["sf0.01", "odd"]


def _position_ok(value, values_sorted, q, n) -> bool:
    lo = q * n - (0.01 * n + 1)
    hi = q * n + (0.01 * n + 1)
    return any(v == value and lo <= i + 1 <= hi for i, v in enumerate(values_sorted))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distinct_customers_within_bound(spark, folder_name):
    folder = data_folder(folder_name)
    exact = dict((c, n) for c, n in duck(folder).execute("""
        SELECT c.country, count(DISTINCT s.customerid) FROM opr_sales s
        JOIN dwh_dim_customers c ON s.customerid = c.id GROUP BY c.country""").fetchall())
    got = {r["country"]: r["approx_customers"]
           for r in report_jobs.approx_distinct_customers_per_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[country] - n) <= allowed, (country, got[country], n)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_quantiles_are_observed_values_near_rank(spark, folder_name):
    folder = data_folder(folder_name)
    rows = duck(folder).execute("""
        SELECT p.groupname, s.qty FROM opr_sales s JOIN dwh_dim_products p ON s.productid = p.id
        WHERE s.qty IS NOT NULL""").fetchall()
    groups: dict = {}
    for g, q in rows:
        groups.setdefault(g, []).append(q)
    got = report_jobs.approx_qty_quantiles_by_group(spark, folder).collect()
    assert {r["groupname"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["groupname"]])
        assert r["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _position_ok(r[col], values, q, len(values)), (r["groupname"], col)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_step_p95_is_observed_value_near_rank(spark, folder_name):
    folder = data_folder(folder_name)
    rows = duck(folder).execute("""
        SELECT dag_id, task_id, CAST(duration_seconds AS DOUBLE)
        FROM (SELECT DISTINCT * FROM task_log WHERE status) t""").fetchall()
    groups: dict = {}
    for d, t, v in rows:
        groups.setdefault((d, t), []).append(v)
    got = log_jobs.approx_step_duration_p95(spark, folder).collect()
    assert {(r["dag_id"], r["task_id"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["dag_id"], r["task_id"])])
        assert r["steps"] == len(values)
        assert _position_ok(r["p95_seconds"], values, 0.95, len(values))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_heavy_hitters_complete_and_accurate(spark, folder_name):
    folder = data_folder(folder_name)
    counts = dict(duck(folder).execute(
        "SELECT customerid, count(*) FROM opr_sales WHERE customerid IS NOT NULL "
        "GROUP BY customerid").fetchall())
    n = sum(counts.values())
    got = {r["customerid"]: r for r in report_jobs.heavy_hitter_customers(spark, folder).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.009 * n:
            assert cid not in got
    for cid, r in got.items():
        assert abs(r["approx_rows"] - counts[cid]) <= 0.001 * n
        assert math.isclose(r["share"], r["approx_rows"] / n)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stratified_sample_bounds_and_reproducible(spark, folder_name):
    folder = data_folder(folder_name)
    population = duck(folder).execute("""
        SELECT c.country, s.customerid, s.productid, s.qty, s.updated_at FROM opr_sales s
        JOIN dwh_dim_customers c ON s.customerid = c.id""").fetchall()
    pop = Counter(population)
    sample = [tuple(r) for r in report_jobs.sample_sales_by_country(spark, folder, 7).collect()]
    got = Counter(sample)
    assert all(got[r] <= pop[r] for r in got), "sample is not a sub-multiset"
    strata = Counter(r[0] for r in population)
    drawn = Counter(r[0] for r in sample)
    for country, n in strata.items():
        k = drawn[country]
        spread = 4 * math.sqrt(0.0099 * n)
        assert max(1, 0.01 * n - spread) <= k <= 0.01 * n + spread + 1, (country, n, k)
    again = [tuple(r) for r in report_jobs.sample_sales_by_country(spark, folder, 7).collect()]
    assert Counter(again) == got


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_forecast_shape_and_backtest_quality(spark, folder_name):
    folder = data_folder(folder_name)
    out = report_jobs.forecast_daily_qty_by_group(spark, folder).toPandas()
    groups = duck(folder).execute("SELECT DISTINCT groupname FROM dwh_dim_products").fetchall()
    assert len(out) == 14 * len(groups)
    assert out["forecast_qty"].map(math.isfinite).all()
    assert sorted(out["day"].unique()) == [date(2026, 3, 1) + timedelta(days=i)
                                           for i in range(1, 15)]

    t = SourceFolder(spark, folder)
    cut = date(2026, 2, 15)
    series = daily_group_series(t["opr_sales"], t["dwh_dim_products"], date(2025, 9, 1),
                                date(2026, 3, 1)).toPandas()
    fitted = spark.createDataFrame(series[series.day <= cut])
    fc = weekday_profile_forecast(fitted, cut).toPandas()
    actual = series[series.day > cut]
    shifted = series.assign(day=series.day + timedelta(days=7)).rename(columns={"qty": "naive"})
    m = (actual.merge(fc, on=["groupname", "day"], how="left")
         .merge(shifted, on=["groupname", "day"], how="left"))
    key = m.groupname.fillna("\0null")
    mae_model = (m.qty - m.forecast_qty).abs().groupby(key).mean().sum()
    mae_naive = (m.qty - m.naive).abs().groupby(key).mean().sum()
    assert mae_model <= 1.1 * mae_naive


def test_customer_segments_cover_buying_customers(spark):
    folder = data_folder("sf0.01")
    out = report_jobs.customer_segments(spark, folder).collect()
    expected = {r[0] for r in duck(folder).execute("""
        SELECT DISTINCT s.customerid FROM opr_sales s JOIN dwh_dim_customers c
        ON s.customerid = c.id WHERE s.updated_at <= DATE '2026-03-01'""").fetchall()}
    assert {r["customerid"] for r in out} == expected
    assert len(out) == len(expected)
    for r in out:
        assert {r["r_score"], r["f_score"], r["m_score"]} <= {1, 2, 3, 4}
        assert r["segment"] is not None


def test_customer_segments_of_known_customers(spark):
    """Eight made-up customers, two of each kind of buying behaviour."""
    today = date(2026, 3, 1)
    sales = []
    for customer, days_ago, lines, products in (
            (1, 1, 20, (11, 12)), (2, 2, 18, (11, 11)),      # recent and frequent
            (3, 3, 1, (11,)), (4, 4, 1, (12,)),              # recent, one line
            (5, 60, 15, (11, 12)), (6, 61, 14, (11, 12)),    # frequent until two months ago
            (7, 150, 2, (11,)), (8, 151, 2, (12,))):         # few lines long ago
        sales += [(customer, products[k % len(products)], 5, today - timedelta(days=days_ago + k))
                  for k in range(lines)]
    out = customer_segments(
        spark.createDataFrame(sales, TABLE_SCHEMAS["opr_sales"]),
        spark.createDataFrame([(c, f"c{c}", "Peru", today) for c in range(1, 9)],
                              TABLE_SCHEMAS["dwh_dim_customers"]),
        spark.createDataFrame([(11, "a", "home", today), (12, "b", "tools", today)],
                              TABLE_SCHEMAS["dwh_dim_products"]), today)
    assert {r["customerid"]: r["segment"] for r in out.collect()} == {
        1: "champions", 2: "specialists", 3: "new", 4: "new", 5: "at_risk", 6: "at_risk",
        7: "lapsed", 8: "lapsed"}


def test_forecast_uses_the_whole_series(spark):
    cut = date(2026, 3, 1)
    # One made-up group that sold 100 a day until eight weeks ago and nothing since.
    series = spark.createDataFrame(
        [("home", cut - timedelta(days=k), 100.0 if k >= 56 else 0.0) for k in range(112)],
        "groupname string, day date, qty double")
    assert all(0 < r["forecast_qty"] < 50 for r in weekday_profile_forecast(series, cut).collect())


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_forecast_backtest_beats_seasonal_naive(spark, folder_name):
    row = report_jobs.forecast_backtest(spark, data_folder(folder_name)).first()
    assert row["mae_forecast"] <= 1.1 * row["mae_naive"]
    assert math.isclose(row["ratio"], row["mae_forecast"] / row["mae_naive"])
