"""Report and analytics jobs over a folder of tables.

Each function takes the session and the folder that holds the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import activity, analytics, purchases, reports
from tidemark.operators.increment import read_mark
from tidemark.schemas import DEFAULT_AS_OF
from tidemark.sources.files import SourceFolder


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded quantity per customer country (column ``count`` holds the sum)."""
    t = SourceFolder(spark, folder)
    return reports.sales_by_country(t["dwh_fact_sales"], t["dwh_dim_customers"])


def avg_qty_by_product_30d(spark: SparkSession, folder: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Mean loaded quantity per product name over facts of the last 30 days."""
    t = SourceFolder(spark, folder)
    return reports.avg_qty_by_product_30d(t["dwh_fact_sales"], t["dwh_dim_products"], as_of)


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised star: one row per fact with both of its dimension rows."""
    t = SourceFolder(spark, folder)
    return reports.sales_star(t["dwh_fact_sales"], t["dwh_dim_customers"], t["dwh_dim_products"])


def sales_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their customer's name and country."""
    t = SourceFolder(spark, folder)
    return reports.sales_with_customers(t["dwh_fact_sales"], t["dwh_dim_customers"])


def sales_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their product's name and group."""
    t = SourceFolder(spark, folder)
    return reports.sales_with_products(t["dwh_fact_sales"], t["dwh_dim_products"])


def recent_sales_30d(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows stored after ``as_of`` minus 30 days, with no upper bound."""
    return reports.recent_sales(SourceFolder(spark, folder)["dwh_fact_sales"], as_of, 30)


def sales_by_country_and_group(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and fact rows per customer country and product group."""
    t = SourceFolder(spark, folder)
    return reports.sales_by_country_and_group(t["dwh_fact_sales"], t["dwh_dim_customers"],
                                              t["dwh_dim_products"])


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling product names of each country, ties included."""
    t = SourceFolder(spark, folder)
    return reports.top_products_per_country(t["dwh_fact_sales"], t["dwh_dim_customers"],
                                            t["dwh_dim_products"])


def top_customers_by_qty(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the largest loaded quantity, ties included."""
    return reports.top_customers_by_qty(SourceFolder(spark, folder)["dwh_fact_sales"])


def country_share_of_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of the total loaded quantity."""
    t = SourceFolder(spark, folder)
    return reports.country_share_of_qty(t["dwh_fact_sales"], t["dwh_dim_customers"])


def count_products(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the product dimension."""
    return reports.count_products(SourceFolder(spark, folder)["dwh_dim_products"])


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose customer or product is missing from its dimension."""
    t = SourceFolder(spark, folder)
    return reports.orphan_facts(t["dwh_fact_sales"], t["dwh_dim_customers"], t["dwh_dim_products"])


def daily_source_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and quantity per day of the raw source sales."""
    return activity.daily_source_qty(SourceFolder(spark, folder)["opr_sales"])


def rolling_7d_qty(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing seven-day rows and quantity for every day of the reporting span."""
    return activity.rolling_7d_qty(SourceFolder(spark, folder)["opr_sales"], as_of)


def monthly_qty_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Source quantity per month and country, with month subtotals and a total."""
    t = SourceFolder(spark, folder)
    return activity.monthly_qty_rollup(t["opr_sales"], t["dwh_dim_customers"])


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale, active days, rows and quantity per source customer."""
    return activity.customer_purchase_span(SourceFolder(spark, folder)["opr_sales"])


def negative_qty_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines per product: how many, and the quantity returned."""
    return activity.negative_qty_report(SourceFolder(spark, folder)["opr_sales"])


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension products that no fact row and no source line mentions."""
    t = SourceFolder(spark, folder)
    return activity.products_never_sold(t["dwh_dim_products"], t["dwh_fact_sales"],
                                        t["opr_sales"])


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension customers that no fact row and no source line mentions."""
    t = SourceFolder(spark, folder)
    return activity.customers_without_sales(t["dwh_dim_customers"], t["dwh_fact_sales"],
                                            t["opr_sales"])


def inactive_customers_30d(spark: SparkSession, folder: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers who bought before but not in the 30 days ending on ``as_of``."""
    t = SourceFolder(spark, folder)
    return activity.inactive_customers(t["dwh_dim_customers"], t["opr_sales"], as_of, 30)


def approx_distinct_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per country."""
    t = SourceFolder(spark, folder)
    return analytics.approx_distinct_customers_per_country(t["opr_sales"],
                                                           t["dwh_dim_customers"])


def approx_qty_quantiles_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile quantity per group."""
    t = SourceFolder(spark, folder)
    return analytics.approx_qty_quantiles_by_group(t["opr_sales"], t["dwh_dim_products"])


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least one percent of all source sales lines."""
    return analytics.heavy_hitter_customers(SourceFolder(spark, folder)["opr_sales"])


def sample_sales_by_country(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of source lines per country."""
    t = SourceFolder(spark, folder)
    return analytics.sample_sales_by_country(t["opr_sales"], t["dwh_dim_customers"], 0.01, seed)


def forecast_daily_qty_by_group(spark: SparkSession, folder: str,
                                as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily quantity forecast per product group for two weeks ahead."""
    t = SourceFolder(spark, folder)
    return analytics.forecast_daily_qty_by_group(t["opr_sales"], t["dwh_dim_products"], as_of)


def customer_segments(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Recency, frequency and quantity segments of the buying customers."""
    t = SourceFolder(spark, folder)
    return analytics.customer_segments(t["opr_sales"], t["dwh_dim_customers"],
                                       t["dwh_dim_products"], as_of)


def forecast_backtest(spark: SparkSession, folder: str, cutoff: date = date(2026, 2, 15)
                      ) -> DataFrame:
    """Forecast error on the two weeks after ``cutoff`` next to seasonal naive."""
    t = SourceFolder(spark, folder)
    return analytics.forecast_backtest(t["opr_sales"], t["dwh_dim_products"], cutoff)


def late_sales_not_loaded(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Source lines dated on or before the sales mark whose pair the fact lacks."""
    t = SourceFolder(spark, folder)
    mark = read_mark(t["high_water_mark"], "sales", as_of)
    return activity.late_sales_not_loaded(t["opr_sales"], t["dwh_fact_sales"], mark)


def products_bought_together(spark: SparkSession, folder: str, min_customers: int = 20) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance."""
    return purchases.products_bought_together(SourceFolder(spark, folder)["opr_sales"], min_customers)


def sales_by_country_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per country where the customer lived on the day of the sale."""
    t = SourceFolder(spark, folder)
    return purchases.sales_by_country_at_sale(t["opr_sales"], t["opr_customers"])


def customer_retention(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers of each monthly cohort who buy again in later months."""
    return purchases.customer_retention(SourceFolder(spark, folder)["opr_sales"], as_of)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes A, B and C by their share of the sold quantity."""
    return purchases.product_abc_classes(SourceFolder(spark, folder)["opr_sales"])
