"""Approximate statistics, sampling, forecasting and segmentation.

All of these run as ordinary aggregates: sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna style summary behind
``percentile_approx``) merge across tasks, so no group is ever gathered
in one place.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.activity import SPAN_START
from tidemark.schemas import DEFAULT_AS_OF
from tidemark.session import checkpointed


def approx_distinct_customers_per_country(sales: DataFrame, customers: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country.

    Sales are reduced to distinct customer ids (map-side) before the join,
    then a HyperLogLog++ sketch per country counts them.
    """
    buyers = sales.where(F.col("customerid").isNotNull()).select(
        F.col("customerid").alias("id")).distinct()
    joined = buyers.join(customers.select("id", "country"), "id")
    return joined.groupBy("country").agg(
        F.approx_count_distinct("id", rsd).alias("approx_customers"))


def approx_qty_quantiles_by_group(sales: DataFrame, products: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line qty per product group.

    One mergeable quantile summary per group is built from partial
    summaries of every task, so a hot group is never gathered in one place;
    each reported value is an observed quantity within 1/``accuracy`` of
    the requested rank.
    """
    lines = sales.where(F.col("productid").isNotNull() & F.col("qty").isNotNull())
    joined = lines.select(F.col("productid").alias("id"), "qty").join(
        products.select("id", "groupname"), "id")
    return joined.groupBy("groupname").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy).alias("_q")) \
        .select("groupname", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def heavy_hitter_customers(sales: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of all sales lines.

    Counts per customer are exact (map-side partial counts, so the hot
    customer is one row per task); the total is the sum of those counts, a
    scalar subquery over the same exchange, so the source is scanned once.
    """
    rows = sales.where(F.col("customerid").isNotNull())
    counts = rows.groupBy("customerid").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return (counts.where(F.col("approx_rows") >= F.lit(threshold) * total)
            .select("customerid", "approx_rows",
                    (F.col("approx_rows") / total).alias("share")))


def sample_sales_by_country(sales: DataFrame, customers: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Reproducible ~``fraction`` sample of source lines per customer country.

    Every line draws a number from a hash of the seed, its file's name and
    its place in the file, so the draw doesn't depend on how Spark splits
    the files.  Lines that draw less than ``fraction`` are kept, each
    independently of the others.  A country that kept none keeps the line
    with its smallest draw.  Sizes and smallest draws are reduced per
    customer before the customer join, so no hot stratum meets in one task.
    ``sales`` must be a scan of files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = sales.withColumn("_u", F.shiftrightunsigned(place, 11) / float(1 << 53)) \
        .where(F.col("customerid").isNotNull())
    line = F.struct("_u", "customerid", "productid", "qty", "updated_at")
    country_of = customers.select(F.col("id").alias("customerid"), "country")
    per_customer = drawn.groupBy("customerid").agg(
        F.count_if(F.col("_u") < fraction).alias("_kept"), F.min(line).alias("_first"))
    stats = per_customer.join(country_of, "customerid").groupBy("country").agg(
        F.sum("_kept").alias("_kept"), F.min("_first").alias("_first"))
    cols = ["country", "customerid", "productid", "qty", "updated_at"]
    kept = drawn.where(F.col("_u") < fraction).join(country_of, "customerid")
    fallback = stats.where(F.col("_kept") == 0).select("country", "_first.*")
    return kept.select(*cols).unionByName(fallback.select(*cols))


def daily_group_series(sales: DataFrame, products: DataFrame, first: date, last: date
                       ) -> DataFrame:
    """Daily summed qty per product group, zero-filled from ``first`` to ``last``.

    Lines are reduced per (product, day) before the product join; the
    zero-filled grid is generated per group with ``sequence``, not a join.
    """
    per_product = (sales.where(F.col("updated_at").between(F.lit(first), F.lit(last)))
                   .where(F.col("productid").isNotNull())
                   .groupBy(F.col("productid").alias("id"), F.col("updated_at").alias("day"))
                   .agg(F.sum("qty").alias("q")))
    per_group = (per_product.join(products.select("id", "groupname"), "id")
                 .groupBy("groupname", "day").agg(F.sum("q").alias("q")))
    grid = products.select("groupname").distinct().select(
        "groupname", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    joined = grid.join(per_group, (grid.groupname.eqNullSafe(per_group.groupname))
                       & (grid.day == per_group.day), "left")
    return joined.select(grid.groupname, grid.day,
                         F.coalesce(per_group.q, F.lit(0)).cast("double").alias("qty"))


def weekday_profile_forecast(series: DataFrame, as_of: date, horizon: int = 14,
                             half_life: float = 3.0) -> DataFrame:
    """Forecast each group's daily qty for the ``horizon`` days after ``as_of``.

    The forecast for a day is the weighted mean of the same weekday over the
    whole series, where a day weighs half as much for every ``half_life``
    weeks of age.  It keeps the weekly pattern of a seasonal-naive forecast,
    averages out single-day noise and follows slow changes.
    """
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(as_of), "day") / F.lit(7.0 * half_life))
    profile = series.groupBy("groupname", F.dayofweek("day").alias("dow")).agg(
        (F.sum(F.col("qty") * weight) / F.sum(weight)).alias("forecast_qty"))
    future = series.select("groupname").distinct().select(
        "groupname", F.explode(F.sequence(F.lit(as_of + timedelta(days=1)),
                                          F.lit(as_of + timedelta(days=horizon)))).alias("day"))
    joined = future.join(profile, future.groupname.eqNullSafe(profile.groupname)
                         & (F.dayofweek(future.day) == profile.dow), "left")
    return joined.select(future.groupname, future.day,
                         F.coalesce(profile.forecast_qty, F.lit(0.0)).alias("forecast_qty"))


def forecast_daily_qty_by_group(sales: DataFrame, products: DataFrame,
                                as_of: date = DEFAULT_AS_OF, horizon: int = 14,
                                half_life: float = 3.0, start: date = SPAN_START) -> DataFrame:
    """Forecast of each group's daily quantity for ``horizon`` days after ``as_of``."""
    series = daily_group_series(sales, products, start, as_of)
    return weekday_profile_forecast(series, as_of, horizon, half_life)


def forecast_backtest(sales: DataFrame, products: DataFrame, cutoff: date, horizon: int = 14,
                      half_life: float = 3.0, start: date = SPAN_START) -> DataFrame:
    """Backtest of :func:`weekday_profile_forecast`: fitted on days through
    ``cutoff`` and scored on the ``horizon`` days after it.

    Returns one row: the mean absolute error per group summed over groups,
    for the forecast and for the seasonal-naive forecast that repeats each
    day's value from seven days earlier, and their ratio.
    """
    end = cutoff + timedelta(days=horizon)
    series = daily_group_series(sales, products, start, end)
    forecast = weekday_profile_forecast(series.where(F.col("day") <= F.lit(cutoff)), cutoff,
                                        horizon, half_life)
    actual = series.where(F.col("day") > F.lit(cutoff)).alias("a")
    week_before = series.select(F.col("groupname").alias("g"),
                                F.date_add("day", 7).alias("d"), F.col("qty").alias("naive"))
    scored = (actual.join(forecast.alias("f"), F.col("a.groupname").eqNullSafe(F.col("f.groupname"))
                          & (F.col("a.day") == F.col("f.day")))
              .join(week_before, F.col("a.groupname").eqNullSafe(F.col("g"))
                    & (F.col("a.day") == F.col("d"))))
    per_group = scored.groupBy(F.col("a.groupname")).agg(
        F.avg(F.abs(F.col("a.qty") - F.col("forecast_qty"))).alias("m"),
        F.avg(F.abs(F.col("a.qty") - F.col("naive"))).alias("n"))
    totals = per_group.agg(F.sum("m").alias("mae_forecast"), F.sum("n").alias("mae_naive"))
    return totals.select("*", (F.col("mae_forecast") / F.col("mae_naive")).alias("ratio"))


def customer_segments(sales: DataFrame, customers: DataFrame, products: DataFrame,
                      as_of: date = DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Recency / frequency / quantity segments of dimension customers.

    Per customer: lines, active days, days since the last sale up to
    ``as_of``, net quantity and distinct product groups bought.  The
    profile (one row per customer) is checkpointed to the shared folder so
    it is computed once; recency, frequency and quantity are then scored
    1-4 against quartiles estimated with ``percentile_approx`` (nine numbers
    reach the driver), and the scores name the segment.  The best customers
    are ``champions`` if they buy from several product groups, and
    ``specialists`` otherwise.
    """
    lines = sales.where(F.col("customerid").isNotNull() & (F.col("updated_at") <= F.lit(as_of)))
    per_day = lines.groupBy("customerid", "updated_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q"))
    base = per_day.groupBy("customerid").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum("q"), F.lit(0)).alias("total_qty"),
        F.max("updated_at").alias("last_sale"))
    bought = lines.where(F.col("productid").isNotNull()).select("customerid", "productid") \
        .distinct().join(products.select(F.col("id").alias("productid"), "groupname"),
                         "productid")
    groups = bought.groupBy("customerid").agg(F.count_distinct("groupname").alias("groups"))
    profile = (base.join(groups, "customerid", "left")
               .withColumn("groups", F.coalesce("groups", F.lit(0)))
               .join(customers.select(F.col("id").alias("customerid"), "country"), "customerid")
               .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_sale"))))
    profile = checkpointed(profile)
    cuts = profile.agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75], accuracy).alias("r"),
        F.percentile_approx("lines", [0.25, 0.5, 0.75], accuracy).alias("f"),
        F.percentile_approx("total_qty", [0.25, 0.5, 0.75], accuracy).alias("m")).first()

    def score(column: str, cut: str, high_is_good: bool = True):
        q = [F.lit(v) for v in cuts[cut]]
        value = F.col(column)
        s = (F.when(value <= q[0], 1).when(value <= q[1], 2).when(value <= q[2], 3)
             .otherwise(4))
        return s if high_is_good else F.lit(5) - s

    scored = profile.select("*", score("recency_days", "r", False).alias("r_score"),
                            score("lines", "f").alias("f_score"),
                            score("total_qty", "m").alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    good = (r >= 3) & (f >= 3) & (m >= 3)
    segment = (F.when(good & (F.col("groups") > 1), "champions")
               .when(good, "specialists")
               .when((r >= 3) & (f <= 2) & (F.col("active_days") <= 2), "new")
               .when((r >= 3), "active")
               .when((r == 2) & (f >= 3), "at_risk")
               .when(r == 2, "cooling")
               .when(f >= 3, "lapsed_loyal")
               .otherwise("lapsed"))
    return scored.select("customerid", "country", "lines", "active_days", "total_qty",
                         "groups", "last_sale", "recency_days", "r_score", "f_score", "m_score",
                         segment.alias("segment"))
