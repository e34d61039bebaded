"""Reports over the star schema.

Where a report aggregates, the fact is first reduced per dimension key
(partial aggregation happens before the shuffle), and only then joined to
the dimension.  A customer holding a tenth of all fact rows therefore
reaches the join as one row per map task, and the join input shrinks from
the fact to the number of distinct keys.

Each report has a reference SQL text (DuckDB dialect, default ``as_of``)
stating the same result over the tables registered under their names.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_AS_OF


def _customers(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"),
                            F.col("name").alias("customer_name"), "country")


def _products(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"),
                           F.col("name").alias("product_name"), "groupname")


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum of qty per customer country (the column is named ``count``)."""
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("qty").alias("qty")))
    joined = per_customer.join(_customers(customers), "customer_id")
    return joined.groupBy("country").agg(F.sum("qty").alias("count"))


SALES_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(s.qty) AS BIGINT) AS count
FROM dwh_fact_sales s JOIN dwh_dim_customers c ON s.customer_id = c.id
GROUP BY c.country
"""


def avg_qty_by_product_30d(fact: DataFrame, products: DataFrame,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Mean qty per product name over facts dated after ``as_of - 30``.

    Products sharing a name merge.  Sums and counts are exact integers
    until the final division.
    """
    recent = (fact.where(F.col("updated_at") > F.lit(as_of - timedelta(days=30)))
              .where(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.sum("qty").alias("s"), F.count("qty").alias("n")))
    joined = recent.join(_products(products), "product_id")
    totals = joined.groupBy(F.col("product_name").alias("name")).agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    return totals.select("name", F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n"))
                         .alias("avagadro"))


AVG_QTY_BY_PRODUCT_30D_SQL = """
SELECT p.name, avg(s.qty) AS avagadro
FROM dwh_fact_sales s JOIN dwh_dim_products p ON s.product_id = p.id
WHERE s.updated_at > DATE '2026-03-01' - 30
GROUP BY p.name
"""


def sales_star(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The denormalised star: one row per fact with both dimension rows."""
    joined = (fact.join(_customers(customers), "customer_id")
              .join(_products(products), "product_id"))
    return joined.select("product_name", "customer_name", "country", "groupname",
                         F.col("qty").alias("quantity"))


SALES_STAR_SQL = """
SELECT p.name AS product_name, c.name AS customer_name, c.country, p.groupname,
       s.qty AS quantity
FROM dwh_fact_sales s
JOIN dwh_dim_customers c ON s.customer_id = c.id
JOIN dwh_dim_products p ON s.product_id = p.id
"""


def sales_with_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with their customer's name and country (inner join)."""
    return fact.join(_customers(customers), "customer_id").select(
        "customer_id", "product_id", "qty", "updated_at", "customer_name", "country")


SALES_WITH_CUSTOMERS_SQL = """
SELECT s.customer_id, s.product_id, s.qty, s.updated_at, c.name AS customer_name, c.country
FROM dwh_fact_sales s JOIN dwh_dim_customers c ON s.customer_id = c.id
"""


def sales_with_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with their product's name and group (inner join)."""
    return fact.join(_products(products), "product_id").select(
        "customer_id", "product_id", "qty", "updated_at", "product_name", "groupname")


SALES_WITH_PRODUCTS_SQL = """
SELECT s.customer_id, s.product_id, s.qty, s.updated_at, p.name AS product_name, p.groupname
FROM dwh_fact_sales s JOIN dwh_dim_products p ON s.product_id = p.id
"""


def recent_sales(fact: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Facts dated after ``as_of - days``; no upper bound."""
    return fact.where(F.col("updated_at") > F.lit(as_of - timedelta(days=days)))


RECENT_SALES_30D_SQL = """
SELECT * FROM dwh_fact_sales WHERE updated_at > DATE '2026-03-01' - 30
"""


def sales_by_country_and_group(fact: DataFrame, customers: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Quantity and star rows per (country, product group).

    The fact is joined to products and reduced per (customer, group) before
    the customer join, so the second join sees one row per pair of those.
    """
    with_group = (fact.join(_products(products), "product_id")
                  .groupBy("customer_id", "groupname")
                  .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n")))
    joined = with_group.join(_customers(customers), "customer_id")
    return joined.groupBy("country", "groupname").agg(
        F.sum("qty").alias("total_qty"), F.sum("n").alias("fact_rows"))


SALES_BY_COUNTRY_AND_GROUP_SQL = """
SELECT c.country, p.groupname, CAST(sum(s.qty) AS BIGINT) AS total_qty, count(*) AS fact_rows
FROM dwh_fact_sales s
JOIN dwh_dim_customers c ON s.customer_id = c.id
JOIN dwh_dim_products p ON s.product_id = p.id
GROUP BY c.country, p.groupname
"""


def top_products_per_country(fact: DataFrame, customers: DataFrame, products: DataFrame,
                             top: int = 3) -> DataFrame:
    """The ``top`` product names per country by total qty, ties included.

    ``rank() <= top`` lets Spark keep only the leading rows of each country
    inside every task before the window shuffle.
    """
    per_product = (fact.join(_customers(customers), "customer_id")
                   .groupBy("country", "product_id").agg(F.sum("qty").alias("qty")))
    per_name = (per_product.join(_products(products), "product_id")
                .groupBy("country", "product_name").agg(F.sum("qty").alias("total_qty"))
                .where(F.col("total_qty").isNotNull()))
    w = Window.partitionBy("country").orderBy(F.col("total_qty").desc())
    return (per_name.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= top))


TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT * FROM (
  SELECT country, product_name, total_qty,
         CAST(rank() OVER (PARTITION BY country ORDER BY total_qty DESC) AS INTEGER) AS rank
  FROM (SELECT c.country, p.name AS product_name, CAST(sum(s.qty) AS BIGINT) AS total_qty
        FROM dwh_fact_sales s
        JOIN dwh_dim_customers c ON s.customer_id = c.id
        JOIN dwh_dim_products p ON s.product_id = p.id
        GROUP BY c.country, p.name) t
  WHERE total_qty IS NOT NULL) r
WHERE rank <= 3
"""


def top_customers_by_qty(fact: DataFrame, top: int = 100) -> DataFrame:
    """Customers ranked by total qty; every customer with rank <= ``top``.

    The cut-off is the ``top``-th largest total, found with a distributed
    top-k (each task keeps ``top`` rows).  Only customers at or above it
    reach the final ranking window, which is therefore small even though
    it has no partition key.
    """
    totals = (fact.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.sum("qty").alias("total_qty"))
              .where(F.col("total_qty").isNotNull()))
    cutoff = (totals.select("total_qty").orderBy(F.col("total_qty").desc()).limit(top)
              .agg(F.min("total_qty")))
    leaders = totals.where(F.col("total_qty") >= cutoff.scalar())
    w = Window.orderBy(F.col("total_qty").desc())
    return leaders.withColumn("rank", F.rank().over(w))


TOP_CUSTOMERS_BY_QTY_SQL = """
SELECT * FROM (
  SELECT customer_id, total_qty,
         CAST(rank() OVER (ORDER BY total_qty DESC) AS INTEGER) AS rank
  FROM (SELECT customer_id, CAST(sum(qty) AS BIGINT) AS total_qty
        FROM dwh_fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) t
  WHERE total_qty IS NOT NULL) r
WHERE rank <= 100
"""


def country_share_of_qty(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each country's share of the total loaded quantity.

    The grand total is a scalar subquery over the per-country totals (the
    same aggregate, reused), so no step gathers all countries in one task.
    """
    totals = (sales_by_country(fact, customers).withColumnRenamed("count", "total_qty")
              .where(F.col("total_qty").isNotNull()))
    grand = totals.agg(F.sum("total_qty")).scalar()
    return totals.select("country", "total_qty",
                         F.when(grand != 0, F.col("total_qty") / grand).alias("share"))


COUNTRY_SHARE_OF_QTY_SQL = """
SELECT country, total_qty,
       CASE WHEN sum(total_qty) OVER () <> 0
            THEN total_qty / sum(total_qty) OVER () END AS share
FROM (SELECT c.country, CAST(sum(s.qty) AS BIGINT) AS total_qty
      FROM dwh_fact_sales s JOIN dwh_dim_customers c ON s.customer_id = c.id
      GROUP BY c.country) t
WHERE total_qty IS NOT NULL
"""


def count_products(products: DataFrame) -> DataFrame:
    """Number of rows of the product dimension, as an int."""
    return products.agg(F.count(F.lit(1)).cast("int").alias("product_count"))


COUNT_PRODUCTS_SQL = """
SELECT CAST(count(*) AS INTEGER) AS product_count FROM dwh_dim_products
"""


def flag_missing(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true when ``key`` matches no value of ``ids.id``.

    A left join keeps every row; a null key never matches.  When the join
    shuffles, the partition of a hot or null key is split by adaptive skew
    handling, which applies to the preserved side of a left join.
    """
    known = ids.select(F.col("id").alias(key), F.lit(False).alias(flag))
    return (df.join(known, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(True))))


def orphan_facts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose customer or product is missing from its dimension.

    The fact is scanned once and meets each dimension's ids in a left join.
    """
    flagged = flag_missing(fact, "customer_id", customers, "missing_customer")
    flagged = flag_missing(flagged, "product_id", products, "missing_product")
    return (flagged.where(F.col("missing_customer") | F.col("missing_product"))
            .select("customer_id", "product_id", "qty", "updated_at",
                    "missing_customer", "missing_product"))


ORPHAN_FACTS_SQL = """
SELECT s.customer_id, s.product_id, s.qty, s.updated_at,
       c.id IS NULL AS missing_customer, p.id IS NULL AS missing_product
FROM dwh_fact_sales s
LEFT JOIN dwh_dim_customers c ON s.customer_id = c.id
LEFT JOIN dwh_dim_products p ON s.product_id = p.id
WHERE c.id IS NULL OR p.id IS NULL
"""
