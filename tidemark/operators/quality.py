"""Data-quality reports over the source and the warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalized_text, trimmed
from tidemark.functions.time import timestamp_literal
from tidemark.operators.increment import all_present, latest_per_key


def customer_change_history(customers: DataFrame) -> DataFrame:
    """Validity interval of every distinct dated state of each customer.

    States are numbered per id in (date, name, country) order without a
    window over all states of an id, so a customer with a huge history is
    not sorted in one task:

    * one row per (id, date) counts its states; a window over those small
      rows gives the number of states on earlier dates and the next date;
    * a window over (id, date) numbers the states of one day.

    A state's version is the earlier-date count plus its number within the
    day, and it stays valid until the next state of the same day, or else
    until the next date of the id.
    """
    states = customers.where(F.col("updated_at").isNotNull()).dropDuplicates()
    per_day = states.groupBy("id", "updated_at").agg(F.count(F.lit(1)).alias("_day_states"))
    by_date = Window.partitionBy("id").orderBy("updated_at")
    days = per_day.select(
        "id", "updated_at", "_day_states",
        F.coalesce(F.sum("_day_states").over(
            by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("updated_at").over(by_date).alias("_next_day"))
    in_day = Window.partitionBy("id", "updated_at").orderBy(
        F.col("name").asc_nulls_first(), F.col("country").asc_nulls_first())
    numbered = states.join(days, ["id", "updated_at"]).withColumn(
        "_n", F.row_number().over(in_day))
    return numbered.select(
        "id", (F.col("_before") + F.col("_n")).cast("int").alias("version"), "name", "country",
        F.col("updated_at").alias("valid_from"),
        F.when(F.col("_n") < F.col("_day_states"), F.col("updated_at"))
        .otherwise(F.col("_next_day")).alias("valid_to"))


CUSTOMER_CHANGE_HISTORY_SQL = """
SELECT id,
       CAST(row_number() OVER w AS INTEGER) AS version, name, country,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM (SELECT DISTINCT id, name, country, updated_at FROM opr_customers
      WHERE updated_at IS NOT NULL) t
WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, name ASC NULLS FIRST,
             country ASC NULLS FIRST)
"""


def latest_valid_customer_states(customers: DataFrame) -> DataFrame:
    """Newest fully present source state per id (ties: greater name, country)."""
    return latest_per_key(customers.where(all_present(["id", "name", "country", "updated_at"])),
                          ["id"])


def customer_drift(dim: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose stored name or country differs from the newest
    valid source state; null-safe exact comparison."""
    src = latest_valid_customer_states(customers).select(
        "id", F.col("name").alias("src_name"), F.col("country").alias("src_country"))
    joined = dim.select("id", F.col("name").alias("dim_name"),
                        F.col("country").alias("dim_country")).join(src, "id")
    out = joined.select(
        "id", "dim_name", "src_name", "dim_country", "src_country",
        (~F.col("dim_name").eqNullSafe(F.col("src_name"))).alias("name_differs"),
        (~F.col("dim_country").eqNullSafe(F.col("src_country"))).alias("country_differs"))
    return out.where(F.col("name_differs") | F.col("country_differs"))


CUSTOMER_DRIFT_SQL = """
WITH src AS (
  SELECT id, name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, name DESC,
                                 country DESC) AS rn
    FROM opr_customers
    WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL
      AND updated_at IS NOT NULL) t WHERE rn = 1)
SELECT d.id, d.name AS dim_name, s.name AS src_name, d.country AS dim_country,
       s.country AS src_country,
       d.name IS DISTINCT FROM s.name AS name_differs,
       d.country IS DISTINCT FROM s.country AS country_differs
FROM dwh_dim_customers d JOIN src s ON d.id = s.id
WHERE d.name IS DISTINCT FROM s.name OR d.country IS DISTINCT FROM s.country
"""


def dim_rows_without_source_state(dim: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers whose (name, country) matches no source state of
    their id: hand edits or lost states."""
    states = customers.select("id", "name", "country").distinct()
    stored = dim.select("id", F.col("name").alias("d_name"), F.col("country").alias("d_country"))
    matched = states.join(stored, "id").groupBy("id").agg(
        F.count(F.lit(1)).alias("source_states"),
        F.max((F.col("name").eqNullSafe(F.col("d_name"))
               & F.col("country").eqNullSafe(F.col("d_country"))).cast("int")).alias("_hit"))
    lost = matched.where(F.col("_hit") == 0).select("id", "source_states")
    return dim.join(lost, "id").select("id", "name", "country", "updated_at", "source_states")


DIM_ROWS_WITHOUT_SOURCE_STATE_SQL = """
SELECT d.id, d.name, d.country, d.updated_at,
       (SELECT count(*) FROM (SELECT DISTINCT name, country FROM opr_customers o
                              WHERE o.id = d.id) t) AS source_states
FROM dwh_dim_customers d
WHERE EXISTS (SELECT 1 FROM opr_customers o WHERE o.id = d.id)
  AND NOT EXISTS (SELECT 1 FROM opr_customers o WHERE o.id = d.id
                  AND o.name IS NOT DISTINCT FROM d.name
                  AND o.country IS NOT DISTINCT FROM d.country)
"""


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, and the extra copies."""
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counted.agg(F.lit(table_name).alias("table_name"),
                       F.count(F.lit(1)).alias("repeated_values"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                       .alias("extra_copies"))


DUPLICATE_SOURCE_ROWS_SQL = """
SELECT 'opr_customers' AS table_name, count(*) AS repeated_values,
       COALESCE(CAST(sum(n - 1) AS BIGINT), 0) AS extra_copies
FROM (SELECT count(*) AS n FROM opr_customers GROUP BY ALL_COLUMNS_C HAVING count(*) > 1) t
UNION ALL
SELECT 'opr_products', count(*), COALESCE(CAST(sum(n - 1) AS BIGINT), 0)
FROM (SELECT count(*) AS n FROM opr_products GROUP BY id, name, groupname, updated_at
      HAVING count(*) > 1) t
UNION ALL
SELECT 'opr_sales', count(*), COALESCE(CAST(sum(n - 1) AS BIGINT), 0)
FROM (SELECT count(*) AS n FROM opr_sales GROUP BY customerid, productid, qty, updated_at
      HAVING count(*) > 1) t
""".replace("ALL_COLUMNS_C", "id, name, country, updated_at")


def country_spelling_variants(*tables: DataFrame) -> DataFrame:
    """Countries that differ only by case or surrounding blanks.

    Raw spellings are collected as sets per normalized value, merged
    map-side; a value is reported when its set holds more than one.
    """
    values = tables[0].select("country")
    for t in tables[1:]:
        values = values.unionByName(t.select("country"))
    spelled = (values.select(normalized_text(F.col("country")).alias("normalized"),
                             F.col("country").alias("raw"))
               .where(F.col("normalized").isNotNull() & (F.col("normalized") != "")))
    grouped = spelled.groupBy("normalized").agg(
        F.array_sort(F.collect_set("raw")).alias("variants"))
    return (grouped.select("normalized", F.size("variants").cast("bigint").alias("variant_count"),
                           "variants")
            .where(F.col("variant_count") > 1))


def name_variants(products: DataFrame) -> DataFrame:
    """Ids with more than one distinct (exactly compared) name.

    One aggregation: name sets are merged map-side, so an id with many
    rows crosses the shuffle as one small set per task.
    """
    named = products.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    grouped = named.groupBy("id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return (grouped.select("id", F.size("names").cast("bigint").alias("name_count"), "names")
            .where(F.col("name_count") > 1))


def by_name_conflict(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A product batch in two: rows of ids with one name, and rows of ids with several.

    Rows without an id or a name are in neither.
    """
    named = batch.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    several = name_variants(named).select("id")
    return named.join(several, "id", "left_anti"), named.join(several, "id", "left_semi")


PRODUCT_RENAMES_SQL = """
SELECT id, count(*) AS name_count, list_sort(list(name)) AS names
FROM (SELECT DISTINCT id, name FROM opr_products WHERE name IS NOT NULL) t
GROUP BY id HAVING count(*) > 1
"""


def deleted_in_source(customers_dim: DataFrame, products_dim: DataFrame,
                      customers: DataFrame, products: DataFrame) -> DataFrame:
    """Warehouse dimension ids that no source row carries any more."""
    gone_c = customers_dim.join(customers.select("id").distinct(), "id", "left_anti")
    gone_p = products_dim.join(products.select("id").distinct(), "id", "left_anti")
    return (gone_c.select(F.lit("customers").alias("entity"), "id", "name", "updated_at")
            .unionByName(gone_p.select(F.lit("products").alias("entity"), "id", "name",
                                       "updated_at")))


def common_spellings(customers: DataFrame) -> DataFrame:
    """``key`` and ``spelling``: how most customer rows write each country, with case and outer spaces aside.

    Ties go to the smallest spelling in binary order.
    """
    spelled = customers.select(trimmed(F.col("country")).alias("spelling")).where("spelling <> ''")
    counts = spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.groupBy(F.lower("spelling").alias("key"))
            .agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("first"))
            .select("key", F.col("first.spelling").alias("spelling")))


def with_common_spelling(customers: DataFrame) -> DataFrame:
    """``customers`` with the column ``new_country``: the common spelling of their country, or the value itself."""
    keyed = customers.withColumn("key", F.lower(trimmed(F.col("country"))))
    return (keyed.join(common_spellings(customers), "key", "left")
            .select(*customers.columns, F.coalesce("spelling", "country").alias("new_country")))


DELETED_IN_SOURCE_SQL = """
SELECT 'customers' AS entity, id, name, updated_at FROM dwh_dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM opr_customers o WHERE o.id = d.id)
UNION ALL
SELECT 'products', id, name, updated_at FROM dwh_dim_products d
WHERE NOT EXISTS (SELECT 1 FROM opr_products o WHERE o.id = d.id)
"""


def audit_customers(dim: DataFrame, now) -> DataFrame:
    """Action-log rows for customers whose country is null.

    ``now`` is read once per run, so start, end and creation times are
    equal and every duration is 0.000.
    """
    ts = timestamp_literal(now)
    return dim.where(F.col("country").isNull()).select(
        F.lit("dwh_dim_customers").alias("object_name"), "id",
        ts.alias("start_time"), ts.alias("end_time"),
        F.lit(0).cast("decimal(12,3)").alias("duration_seconds"),
        F.lit("Country is null").alias("error_message"), ts.alias("created_at"))


COUNTRY_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT DISTINCT lower(regexp_replace(country, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))
         AS normalized, country AS raw
  FROM (SELECT country FROM opr_customers UNION ALL SELECT country FROM dwh_dim_customers) t
  WHERE country IS NOT NULL)
SELECT normalized, count(*) AS variant_count, list_sort(list(raw)) AS variants
FROM v WHERE normalized <> '' GROUP BY normalized HAVING count(*) > 1
"""
