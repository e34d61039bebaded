"""What customers buy, together and over time, from the source sales lines.

Source sales repeat, and one customer may hold a tenth of them.  Every
operator therefore first reduces the lines to distinct purchases or sums,
in the map tasks, before anything is joined or ordered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.increment import all_present
from tidemark.schemas import DEFAULT_AS_OF

#: Most products of one customer that are paired with his others in a single task.
PAIRED_AT_ONCE = 512

#: Customers that must make a pair before the greatest buyers of its products are compared.
MADE_AT_LEAST = 4

#: Sales lines whose pairs one task counts.
LINES_PER_COUNT = 400_000


def made_pairs(baskets: DataFrame) -> DataFrame:
    """Each customer's pairs ``product_a`` and ``product_b`` that at most one product sets the customer ``aside`` for.

    ``baskets`` has one row per ``customerid`` and ``productid``, with the
    customer's number of ``products``.  These are dealt to parts of about
    ``PAIRED_AT_ONCE``, and each part is a join key of its own.  So the pairs
    of one customer are made in many tasks.
    """
    parts = baskets.withColumn("parts", F.ceil(F.col("products") / PAIRED_AT_ONCE))
    left = parts.where(~F.col("aside")).select(
        "customerid", F.col("productid").alias("one"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    right = parts.select("customerid", F.col("productid").alias("two"), "aside",
                         F.pmod(F.xxhash64("productid"), F.col("parts")).alias("part"))
    return (left.join(right, ["customerid", "part"])
            .where((F.col("one") < F.col("two")) | (F.col("aside") & (F.col("one") != F.col("two"))))
            .select(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")))


def products_bought_together(sales: DataFrame, min_customers: int = 20) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers have both bought, with their lift.

    A lift of 2 means that twice as many customers bought both as if the
    products were independent.  Products with too few buyers can't be in any
    pair and go first.

    Pairs are made from each customer's products, so customers with very many
    would make almost all of them.  Every product therefore sets aside its
    greatest buyers, those with the most products, ``MADE_AT_LEAST`` fewer
    than a pair needs.  So every pair of the result is still made by that many
    others, which leaves few to look at.  For these, the buyers that both
    products have set aside are compared as short lists.

    Most pairs are made only once or twice, so counting them where they are
    made would hold almost all of them in memory and save little.  They are
    dealt out by pair first, to more tasks the more sales lines there are.
    """
    bought = (sales.where(all_present(("customerid", "productid")) & (F.col("qty") > 0))
              .select("customerid", "productid").distinct())
    buyers = (bought.groupBy("productid").agg(F.count(F.lit(1)).alias("buyers"))
              .where(F.col("buyers") >= min_customers))
    everyone = sales.where(all_present(("customerid", "productid")) & (F.col("qty") > 0)) \
        .agg(F.count_distinct("customerid"))
    set_aside = max(0, min_customers - MADE_AT_LEAST)
    greatest_first = Window.partitionBy("productid").orderBy(F.col("products").desc(), "customerid")
    baskets = (bought.join(buyers.select("productid"), "productid", "left_semi")
               .withColumn("products", F.count(F.lit(1)).over(Window.partitionBy("customerid")))
               .withColumn("aside", F.row_number().over(greatest_first) <= set_aside))
    aside = baskets.where("aside").groupBy("productid").agg(F.collect_list("customerid").alias("aside"))
    both = made_pairs(baskets).repartition(1 + sales.count() // LINES_PER_COUNT, "product_a", "product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("made")) \
        .where(F.col("made") >= min_customers - set_aside)
    for side in ("a", "b"):
        both = both.join(buyers.join(aside, "productid", "left").select(
            F.col("productid").alias(f"product_{side}"), F.col("buyers").alias(f"customers_{side}"),
            F.coalesce("aside", F.array().cast("array<bigint>")).alias(f"aside_{side}")), f"product_{side}")
    both = both.withColumn("customers_both", F.col("made") + F.size(F.array_intersect("aside_a", "aside_b"))) \
        .where(F.col("customers_both") >= min_customers)
    lift = (F.col("customers_both").cast("double") * everyone.scalar()
            / (F.col("customers_a").cast("double") * F.col("customers_b")))
    return both.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT customerid AS c, productid AS p FROM opr_sales
           WHERE customerid IS NOT NULL AND productid IS NOT NULL AND qty > 0),
n AS (SELECT p, count(*) AS n FROM p GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS customers_both,
       any_value(a.n) AS customers_a, any_value(b.n) AS customers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT c) FROM p) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM p x JOIN p y ON x.c = y.c AND x.p < y.p JOIN n a ON a.p = x.p JOIN n b ON b.p = y.p
GROUP BY x.p, y.p HAVING count(*) >= 20
"""


def sales_by_country_at_sale(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows and quantity of all sales per country in which the customer lived on the day of the sale.

    Sales are summed per customer and day, and customer states are reduced to
    one a day.  Both are then put in order for each customer, and every day
    of sales takes the country of the last state before it.  So no customer
    has more rows to order than there are days.  Sales without a customer or
    date, or before the customer's first state, have a null country.
    """
    days = (sales.groupBy(F.col("customerid").alias("id"), "updated_at")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("qty").alias("qty")))
    states = (customers.where(all_present(("id", "name", "country", "updated_at")))
              .groupBy("id", "updated_at")
              .agg(F.max(F.struct("name", "country")).alias("state"))
              .select("id", "updated_at", F.col("state.country").alias("country")))
    in_order = Window.partitionBy("id").orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("row_count").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (days.unionByName(states, allowMissingColumns=True)
              .withColumn("country", F.last("country", ignorenulls=True).over(in_order))
              .where(F.col("row_count").isNotNull()))
    return placed.groupBy("country").agg(F.sum("row_count").alias("row_count"), F.sum("qty").alias("total_qty"))


SALES_BY_COUNTRY_AT_SALE_SQL = """
WITH c AS (SELECT id, updated_at, country FROM
  (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY name DESC, country DESC) AS rn
   FROM opr_customers WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND updated_at IS NOT NULL) t
  WHERE rn = 1)
SELECT c.country, count(*) AS row_count, CAST(sum(s.qty) AS BIGINT) AS total_qty
FROM opr_sales s ASOF LEFT JOIN c ON s.customerid = c.id AND s.updated_at >= c.updated_at
GROUP BY c.country
"""


def customer_retention(sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many customers first seen in a month (their cohort) buy in each later month.

    Purchases have a customer, a quantity above 0 and a date up to ``as_of``.
    """
    month = F.trunc("updated_at", "month").alias("month")
    active = (sales.where(F.col("customerid").isNotNull() & (F.col("qty") > 0) & (F.col("updated_at") <= F.lit(as_of)))
              .select("customerid", month).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerid")))
    counts = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customerid AS c, CAST(date_trunc('month', updated_at) AS DATE) AS m FROM opr_sales
           WHERE customerid IS NOT NULL AND qty > 0 AND updated_at <= DATE '2026-03-01'),
f AS (SELECT c, min(m) AS cohort FROM p GROUP BY c),
n AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT f.cohort AS cohort_month, p.m AS month, any_value(n.n) AS cohort_size, count(*) AS customers,
       count(*) / any_value(n.n) AS retention
FROM p JOIN f ON p.c = f.c JOIN n ON n.cohort = f.cohort GROUP BY f.cohort, p.m
"""

#: A product is in the first class if better sellers carry less than this share of the quantity.
ABC_BOUNDS = (("A", 0.8), ("B", 0.95))


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Products with a positive total quantity, classed by the share that better sellers carry.

    A running sum over all products would order them in one task.  Equal
    totals are merged first, and totals with the same number of digits and
    the same first three digits form a range.  The few thousand ranges are
    summed in order, and each range orders its own totals.
    """
    products = (sales.where(F.col("productid").isNotNull()).groupBy("productid")
                .agg(F.sum("qty").alias("total_qty")).where(F.col("total_qty") > 0))
    digits = F.col("total_qty").cast("string")
    totals = (products.groupBy("total_qty").agg(F.sum("total_qty").alias("carried"))
              .withColumn("range", F.char_length(digits) * 1000 + F.left(digits, F.lit(3)).cast("int")))
    best_first = Window.orderBy(F.col("range").desc())
    ranges = totals.groupBy("range").agg(F.sum("carried").alias("range_qty")).select(
        "range",
        (F.sum("range_qty").over(best_first) - F.col("range_qty")).alias("better_ranges"),
        F.sum("range_qty").over(Window.partitionBy(F.lit(0))).alias("all_qty"))
    within = Window.partitionBy("range").orderBy(F.col("total_qty").desc())
    shares = (totals.withColumn("better", F.sum("carried").over(within) - F.col("carried"))
              .join(F.broadcast(ranges), "range")   # at most 19,000 rows, whatever the data
              .select("total_qty", ((F.col("better_ranges") + F.col("better")) / F.col("all_qty")).alias("share_above")))
    label = F.lit("C")
    for name, bound in reversed(ABC_BOUNDS):
        label = F.when(F.col("share_above") < bound, name).otherwise(label)
    return products.join(shares, "total_qty").select("productid", "total_qty", "share_above", label.alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = """
WITH p AS (SELECT productid, CAST(sum(qty) AS BIGINT) AS total_qty FROM opr_sales
           WHERE productid IS NOT NULL GROUP BY productid HAVING sum(qty) > 0),
s AS (SELECT *, (sum(total_qty) OVER (ORDER BY total_qty DESC) - sum(total_qty) OVER (PARTITION BY total_qty))
              / (SELECT sum(total_qty) FROM p) AS share_above FROM p)
SELECT productid, total_qty, share_above,
       CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM s
"""
