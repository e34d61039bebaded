"""Activity reports over the raw source sales and the dimensions.

Daily and monthly series are aggregated first (one row per day or per
customer and month) and only the small aggregate meets calendars, windows
and joins.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import calendar
from tidemark.schemas import DEFAULT_AS_OF

# First day of the reporting span of the daily series.
SPAN_START = date(2025, 9, 1)

#: Sales lines that one task sums per customer and day.
ROWS_AT_ONCE = 500_000


def daily_source_qty(sales: DataFrame) -> DataFrame:
    """Rows and summed qty per date of the raw source (null dates left out)."""
    return (sales.where(F.col("updated_at").isNotNull()).groupBy("updated_at")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("qty").alias("total_qty")))


DAILY_SOURCE_QTY_SQL = """
SELECT updated_at, count(*) AS row_count, CAST(sum(qty) AS BIGINT) AS total_qty
FROM opr_sales WHERE updated_at IS NOT NULL GROUP BY updated_at
"""


def rolling_7d_qty(sales: DataFrame, as_of: date = DEFAULT_AS_OF,
                   start: date = SPAN_START) -> DataFrame:
    """Trailing seven-day rows and qty for every day from ``start`` to ``as_of``.

    The source is reduced to one row per day first; the window then runs
    over one row per calendar day, so it is tiny whatever the data size.
    """
    first = start - timedelta(days=6)
    daily = (sales.where(F.col("updated_at").between(F.lit(first), F.lit(as_of)))
             .groupBy(F.col("updated_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q")))
    days = calendar(sales.sparkSession, first, as_of).join(daily, "day", "left")
    w = (Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    rolled = days.select("day",
                         F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("rows_7d"),
                         F.coalesce(F.sum("q").over(w), F.lit(0)).cast("bigint").alias("qty_7d"))
    return rolled.where(F.col("day") >= F.lit(start))


ROLLING_7D_QTY_SQL = """
SELECT d.day,
       (SELECT count(*) FROM opr_sales s
         WHERE s.updated_at BETWEEN d.day - 6 AND d.day) AS rows_7d,
       (SELECT COALESCE(CAST(sum(qty) AS BIGINT), 0) FROM opr_sales s
         WHERE s.updated_at BETWEEN d.day - 6 AND d.day) AS qty_7d
FROM (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2026-03-01', INTERVAL 1 DAY))
              AS DATE) AS day) d
"""


def monthly_qty_rollup(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Qty per month and country, month subtotals and a grand total.

    Sales are reduced per (customer, month) before the customer join; the
    rollup then expands only that aggregate.
    """
    per_customer = (sales.where(F.col("customerid").isNotNull()
                                & F.col("productid").isNotNull()
                                & F.col("updated_at").isNotNull())
                    .groupBy("customerid", F.trunc("updated_at", "month").alias("month"))
                    .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n")))
    joined = per_customer.join(customers.select(F.col("id").alias("customerid"), "country"),
                               "customerid")
    rolled = joined.rollup("month", "country").agg(
        F.sum("qty").alias("total_qty"), F.sum("n").alias("rows"),
        F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, "month_country")
             .when(F.col("_level") == 1, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "month", "country", "total_qty",
                         F.col("rows").cast("bigint").alias("rows"))


MONTHLY_QTY_ROLLUP_SQL = """
SELECT CASE grouping(month, country) WHEN 0 THEN 'month_country' WHEN 1 THEN 'month'
            ELSE 'all' END AS level,
       month, country, CAST(sum(qty) AS BIGINT) AS total_qty, count(*) AS rows
FROM (SELECT CAST(date_trunc('month', s.updated_at) AS DATE) AS month, c.country, s.qty
      FROM opr_sales s JOIN dwh_dim_customers c ON s.customerid = c.id
      WHERE s.productid IS NOT NULL AND s.updated_at IS NOT NULL) t
GROUP BY ROLLUP (month, country)
"""


def customer_purchase_span(sales: DataFrame) -> DataFrame:
    """First and last sale, active days, rows and qty per source customer.

    Most customers buy once a day at most, so summing each file's rows per
    customer and day would hold almost all of them in memory and save little.
    The rows are first dealt by customer and day, to as many tasks as keep
    ``ROWS_AT_ONCE`` each.
    """
    rows = sales.where(F.col("customerid").isNotNull() & F.col("updated_at").isNotNull())
    per_day = (rows.select("customerid", "updated_at", "qty")
               .repartition(1 + sales.count() // ROWS_AT_ONCE, "customerid", "updated_at")
               .groupBy("customerid", "updated_at").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q")))
    return per_day.groupBy("customerid").agg(
        F.min("updated_at").alias("first_date"), F.max("updated_at").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"), F.sum("n").alias("rows"),
        F.sum("q").alias("total_qty"))


CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customerid, min(updated_at) AS first_date, max(updated_at) AS last_date,
       count(DISTINCT updated_at) AS active_days, count(*) AS rows,
       CAST(sum(qty) AS BIGINT) AS total_qty
FROM opr_sales WHERE customerid IS NOT NULL AND updated_at IS NOT NULL
GROUP BY customerid
"""


def negative_qty_report(sales: DataFrame) -> DataFrame:
    """Return lines (negative qty) per product: count and returned amount."""
    return (sales.where((F.col("qty") < 0) & F.col("productid").isNotNull())
            .groupBy("productid")
            .agg(F.count(F.lit(1)).alias("return_rows"),
                 (-F.sum("qty")).alias("returned_qty")))


NEGATIVE_QTY_REPORT_SQL = """
SELECT productid, count(*) AS return_rows, CAST(-sum(qty) AS BIGINT) AS returned_qty
FROM opr_sales WHERE qty < 0 AND productid IS NOT NULL GROUP BY productid
"""


def _distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()


def without_references(dim: DataFrame, references: list[DataFrame]) -> DataFrame:
    """Dimension rows whose id appears in none of the id lists.

    Each list is deduplicated before the anti join, with map-side
    partial aggregation, so hot ids cost one row per task.
    """
    used = references[0]
    for more in references[1:]:
        used = used.unionByName(more)
    return dim.join(used.distinct(), "id", "left_anti")


def products_never_sold(products: DataFrame, fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Dimension products whose id appears in no fact row and no source line."""
    refs = [_distinct_ids(fact, "product_id"), _distinct_ids(sales, "productid")]
    return without_references(products, refs).select("id", "name", "groupname")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT id, name, groupname FROM dwh_dim_products p
WHERE NOT EXISTS (SELECT 1 FROM dwh_fact_sales f WHERE f.product_id = p.id)
  AND NOT EXISTS (SELECT 1 FROM opr_sales s WHERE s.productid = p.id)
"""


def customers_without_sales(customers: DataFrame, fact: DataFrame, sales: DataFrame
                            ) -> DataFrame:
    """Dimension customers whose id appears in no fact row and no source line."""
    refs = [_distinct_ids(fact, "customer_id"), _distinct_ids(sales, "customerid")]
    return without_references(customers, refs).select("id", "name", "country")


CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT id, name, country FROM dwh_dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM dwh_fact_sales f WHERE f.customer_id = c.id)
  AND NOT EXISTS (SELECT 1 FROM opr_sales s WHERE s.customerid = c.id)
"""


def inactive_customers(customers: DataFrame, sales: DataFrame, as_of: date = DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    """Dimension customers whose last sale up to ``as_of`` is older than
    the ``days`` days ending on ``as_of``."""
    last = (sales.where(F.col("customerid").isNotNull()
                        & (F.col("updated_at") <= F.lit(as_of)))
            .groupBy(F.col("customerid").alias("id"))
            .agg(F.max("updated_at").alias("last_sale_date")))
    idle = last.where(F.col("last_sale_date") < F.lit(as_of - timedelta(days=days - 1)))
    return idle.join(customers.select("id"), "id", "left_semi")


INACTIVE_CUSTOMERS_30D_SQL = """
SELECT c.id, max(s.updated_at) AS last_sale_date
FROM dwh_dim_customers c JOIN opr_sales s ON s.customerid = c.id
WHERE s.updated_at <= DATE '2026-03-01'
GROUP BY c.id
HAVING max(s.updated_at) < DATE '2026-03-01' - 29
"""


def late_sales_not_loaded(sales: DataFrame, fact: DataFrame, mark: date) -> DataFrame:
    """Source lines dated on or before the sales mark whose pair is absent
    from the fact: late arrivals that the strict mark filter never loads.

    The fact's pairs are deduplicated map-side before the anti join.
    """
    late = sales.where(F.col("customerid").isNotNull() & F.col("productid").isNotNull()
                       & (F.col("updated_at") <= F.lit(mark)))
    loaded = fact.select(F.col("customer_id").alias("customerid"),
                         F.col("product_id").alias("productid")).distinct()
    return late.join(loaded, ["customerid", "productid"], "left_anti")


LATE_SALES_NOT_LOADED_SQL = """
SELECT customerid, productid, qty, updated_at FROM opr_sales s
WHERE customerid IS NOT NULL AND productid IS NOT NULL
  AND updated_at <= (SELECT COALESCE(last_update, DATE '2026-03-01') FROM high_water_mark
                     WHERE table_name = 'sales')
  AND NOT EXISTS (SELECT 1 FROM dwh_fact_sales f
                  WHERE f.customer_id = s.customerid AND f.product_id = s.productid)
"""
