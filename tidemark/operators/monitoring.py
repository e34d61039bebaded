"""Load monitoring: table counts and profiles, mark lag, batch previews.

Marks are read from the small mark table and passed to the source scans
as literals, so every date filter here is pushed into the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import is_blank
from tidemark.functions.time import timestamp_literal
from tidemark.operators.increment import (all_present, clean, extract, first_missing,
                                          latest_sql, mark_sql, read_mark, stage)
from tidemark.operators.quality import name_variants
from tidemark.schemas import DEFAULT_AS_OF, ENTITIES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every table, repeats and all-null rows included."""
    return _union([df.agg(F.lit(name).alias("table_name"),
                          F.count(F.lit(1)).alias("row_count"))
                   for name, df in tables.items()])


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls, empty strings and blank strings per column, one scan per table."""
    parts = []
    for name, df in tables.items():
        aggs, stacked = [F.count(F.lit(1)).alias("_rows")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == "").alias(f"e{i}"))
                aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
                stacked.append(f"'{f.name}', n{i}, e{i}, b{i}")
            else:
                stacked.append(f"'{f.name}', n{i}, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)")
        counted = df.agg(*aggs)
        parts.append(counted.select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(stacked)}, {', '.join(stacked)}) "
                   "as (column_name, nulls, empty_strings, blank_strings)"),
            F.col("_rows").alias("row_count"))
            .select("table_name", "column_name", "row_count", "nulls", "empty_strings",
                    "blank_strings"))
    return _union(parts)


def max_updated_per_table(tables: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Latest date (2000-01-01 if none), null dates and dates after ``as_of``."""
    return _union([df.agg(F.lit(name).alias("table_name"),
                          F.coalesce(F.max("updated_at"), F.lit(date(2000, 1, 1)))
                          .alias("max_updated_at"),
                          F.count_if(F.col("updated_at").isNull()).alias("null_dates"),
                          F.count_if(F.col("updated_at") > F.lit(as_of)).alias("after_as_of"))
                   for name, df in tables.items()])


def future_dated_rows(tables: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per table and date for dates after ``as_of``."""
    return _union([df.where(F.col("updated_at") > F.lit(as_of)).groupBy("updated_at")
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "updated_at", "row_count")
                   for name, df in tables.items()])


def _marks(marks: DataFrame) -> list[tuple[str, date | None]]:
    """The mark table on the driver; it holds one row per entity."""
    return [(r["table_name"], r["last_update"]) for r in marks.collect()]


def rows_behind_mark(marks: DataFrame, sources: dict[str, DataFrame],
                     as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per source table: null-dated rows, rows on or before the mark, and
    rows after it (a null mark counts as ``as_of``)."""
    parts = []
    for entity in ENTITIES.values():
        mark = read_mark(marks, entity.name, as_of)
        d = F.col("updated_at")
        parts.append(sources[entity.source].agg(
            F.lit(entity.source).alias("table_name"),
            F.count_if(d.isNull()).alias("null_dated"),
            F.count_if(d <= F.lit(mark)).alias("not_after_mark"),
            F.count_if(d > F.lit(mark)).alias("after_mark")))
    return _union(parts)


def mark_staleness(marks: DataFrame, sources: dict[str, DataFrame],
                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per mark row: days behind ``as_of`` and source rows waiting after it."""
    spark = marks.sparkSession
    parts = []
    for name, mark in _marks(marks):
        entity = ENTITIES.get(name)
        head = spark.createDataFrame([(name, mark)], "table_name string, last_update date")
        if entity is None or mark is None:
            parts.append(head.select("*", F.lit(None).cast("bigint").alias("rows_waiting")))
            continue
        waiting = sources[entity.source].agg(
            F.count_if(F.col("updated_at") > F.lit(mark)).alias("rows_waiting"))
        parts.append(head.select("*", waiting.scalar().alias("rows_waiting")))
    out = _union(parts)
    return out.select("table_name", "last_update",
                      F.datediff(F.lit(as_of), F.col("last_update")).cast("int")
                      .alias("days_behind"), "rows_waiting")


def _key_count(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.lit(1).alias("_k")).agg(F.count(F.lit(1)).alias("k"))


def batch_size_preview(marks: DataFrame, sources: dict[str, DataFrame],
                       as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows the next load of each entity extracts, keeps and stages."""
    parts = []
    for entity in ENTITIES.values():
        batch = extract(entity, sources[entity.source],
                        read_mark(marks, entity.name, as_of))
        staged = _key_count(clean(batch, entity.required), entity.dedup_key)
        parts.append(batch.agg(
            F.lit(entity.name).alias("entity"),
            F.count(F.lit(1)).alias("extracted_rows"),
            F.count_if(all_present(entity.required)).alias("valid_rows"))
            .select("*", staged.scalar().alias("staged_rows")))
    return _union(parts)


def rejected_rows_by_reason(marks: DataFrame, sources: dict[str, DataFrame],
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How every batch row fares: dropped for a missing value (by the first
    missing column), kept, or superseded by a newer row of its key."""
    parts = []
    for entity in ENTITIES.values():
        batch = extract(entity, sources[entity.source], read_mark(marks, entity.name, as_of))
        reason = first_missing(entity.required)
        kept = _key_count(clean(batch, entity.required), entity.dedup_key)
        aggs = [F.count_if(reason == F.lit(f"null_{c}")).alias(f"null_{c}")
                for c in entity.required]
        counted = batch.agg(*aggs, F.count_if(reason.isNull()).alias("_valid")) \
            .select("*", kept.scalar().alias("kept"))
        stacked = ", ".join([f"'null_{c}', null_{c}" for c in entity.required]
                            + ["'kept', kept", "'superseded', _valid - kept"])
        n = len(entity.required) + 2
        parts.append(counted.select(
            F.lit(entity.name).alias("entity"),
            F.expr(f"stack({n}, {stacked}) as (reason, row_count)")))
    return _union(parts)


def rejected_rows(marks: DataFrame, sources: dict[str, DataFrame], loaded_at,
                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Batch rows that a load drops for a missing required value."""
    parts = []
    for entity in ENTITIES.values():
        batch = extract(entity, sources[entity.source], read_mark(marks, entity.name, as_of))
        key1, key2 = (("customerid", "productid") if entity.name == "sales" else ("id", None))
        parts.append(batch.select(
            F.lit(entity.name).alias("entity"), first_missing(entity.required).alias("reason"),
            F.col(key1).alias("key1"),
            (F.col(key2) if key2 else F.lit(None).cast("bigint")).alias("key2"),
            "updated_at", timestamp_literal(loaded_at).alias("loaded_at"))
            .where(F.col("reason").isNotNull()))
    return _union(parts)


def upsert_change_summary(marks: DataFrame, sources: dict[str, DataFrame],
                          dims: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Insert / update / unchanged counts of the next customer and sales loads.

    The staged batch is joined to the target with an inner join (Spark
    broadcasts the batch when its measured size allows), so the large
    target is never shuffled; inserts are the staged rows left unmatched.
    A staged row counts once even if its key repeats in the target, and
    is an update when any matching target row would change.
    """
    parts = []
    for name in ("customers", "sales"):
        entity = ENTITIES[name]
        staged = stage(entity, extract(entity, sources[entity.source],
                                       read_mark(marks, entity.name, as_of)))
        target = dims[entity.target].select(
            *entity.upsert_key, *[F.col(c).alias(f"_old_{c}") for c in entity.update_cols])
        changed = F.lit(False)
        for c in entity.update_cols:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        per_row = staged.join(target, list(entity.upsert_key)).groupBy(
            *entity.upsert_key).agg(F.max(changed).alias("_changed"))
        matched = per_row.agg(F.count_if(F.col("_changed")).alias("update"),
                              F.count_if(~F.col("_changed")).alias("unchanged"))
        total = staged.agg(F.count(F.lit(1)).alias("n"))
        counted = matched.select("*", total.scalar().alias("_n"))
        parts.append(counted.select(
            F.lit(name).alias("entity"),
            F.expr("stack(3, 'insert', _n - `update` - unchanged, 'update', `update`, "
                   "'unchanged', unchanged) as (action, row_count)")))
    return _union(parts)


def sales_upsert_diff(marks: DataFrame, sales: DataFrame, fact: DataFrame,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Existing fact rows whose qty the next sales load changes."""
    entity = ENTITIES["sales"]
    staged = stage(entity, extract(entity, sales, read_mark(marks, "sales", as_of)))
    joined = staged.select("customer_id", "product_id", F.col("qty").alias("new_qty"),
                           F.col("updated_at").alias("batch_date")).join(
        fact.select("customer_id", "product_id", F.col("qty").alias("old_qty"), "updated_at"),
        ["customer_id", "product_id"])
    return joined.where(~F.col("old_qty").eqNullSafe(F.col("new_qty"))).select(
        "customer_id", "product_id", "old_qty", "new_qty", "updated_at", "batch_date")


def same_day_conflicts(marks: DataFrame, sales: DataFrame, as_of: date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Pairs whose latest batch date carries more than one distinct qty.

    Lines are first counted per (pair, date, qty), with map-side partial
    aggregation, so a hot pair shrinks to one row per distinct quantity
    and day.  Those rows are hash-partitioned by pair once; the per-day
    and per-pair steps then reuse that partitioning.  A null qty is one of
    the distinct values.
    """
    entity = ENTITIES["sales"]
    batch = clean(extract(entity, sales, read_mark(marks, "sales", as_of)), entity.required)
    pair = ["customerid", "productid"]
    per_qty = batch.groupBy(*pair, "updated_at", "qty").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_qty.repartition(*pair).groupBy(*pair, "updated_at").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_qty"),
        F.max("qty").alias("chosen_qty"))
    latest = per_day.groupBy(*pair).agg(
        F.max_by(F.struct("updated_at", "row_count", "distinct_qty", "chosen_qty"),
                 "updated_at").alias("d"))
    return latest.select(F.col("customerid").alias("customer_id"),
                         F.col("productid").alias("product_id"), "d.*") \
        .where(F.col("distinct_qty") > 1)


def product_name_conflicts(marks: DataFrame, products: DataFrame,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Ids the next product load would stage with more than one name."""
    entity = ENTITIES["products"]
    batch = extract(entity, products, read_mark(marks, "products", as_of))
    return name_variants(batch)


# Reference SQL (DuckDB dialect, default as_of 2026-03-01).

_SOURCE_MARKS = (("opr_customers", "customers"), ("opr_products", "products"),
                 ("opr_sales", "sales"))
_REQUIRED_SQL = {"customers": ("id", "name", "country"), "products": ("id", "name"),
                 "sales": ("customerid", "productid")}
_KEYS_SQL = {"customers": "id", "products": "id, name", "sales": "customerid, productid"}


def _union_sql(parts) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_ROW_COUNTS_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("opr_customers", "opr_products", "opr_sales", "dwh_dim_customers",
              "dwh_dim_products", "dwh_fact_sales", "high_water_mark", "task_log"))

MAX_UPDATED_PER_TABLE_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, COALESCE(max(updated_at), DATE '2000-01-01') AS max_updated_at,"
    f" count(*) FILTER (WHERE updated_at IS NULL) AS null_dates,"
    f" count(*) FILTER (WHERE updated_at > DATE '2026-03-01') AS after_as_of FROM {t}"
    for t in ("opr_customers", "opr_products", "opr_sales", "dwh_dim_customers",
              "dwh_dim_products", "dwh_fact_sales"))

FUTURE_DATED_ROWS_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, updated_at, count(*) AS row_count FROM {t} "
    f"WHERE updated_at > DATE '2026-03-01' GROUP BY updated_at"
    for t, _ in _SOURCE_MARKS)

EFFECTIVE_MARKS_SQL = """
SELECT table_name, COALESCE(last_update, DATE '2026-03-01') AS mark FROM high_water_mark
"""

ROWS_BEHIND_MARK_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_dated, "
    f"count(*) FILTER (WHERE updated_at <= {mark_sql(e)}) AS not_after_mark, "
    f"count(*) FILTER (WHERE updated_at > {mark_sql(e)}) AS after_mark FROM {t}"
    for t, e in _SOURCE_MARKS)

MARK_STALENESS_SQL = """
SELECT m.table_name, m.last_update,
       CAST(DATE '2026-03-01' - m.last_update AS INTEGER) AS days_behind,
       CASE WHEN m.last_update IS NULL THEN NULL
            WHEN m.table_name = 'customers'
              THEN (SELECT count(*) FROM opr_customers WHERE updated_at > m.last_update)
            WHEN m.table_name = 'products'
              THEN (SELECT count(*) FROM opr_products WHERE updated_at > m.last_update)
            WHEN m.table_name = 'sales'
              THEN (SELECT count(*) FROM opr_sales WHERE updated_at > m.last_update)
       END AS rows_waiting
FROM high_water_mark m
"""


def _valid_sql(entity: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED_SQL[entity])


BATCH_SIZE_PREVIEW_SQL = _union_sql(
    f"SELECT '{e}' AS entity, count(*) AS extracted_rows, "
    f"count(*) FILTER (WHERE {_valid_sql(e)}) AS valid_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_KEYS_SQL[e]} FROM {t} "
    f"WHERE updated_at > {mark_sql(e)} AND {_valid_sql(e)}) k) AS staged_rows "
    f"FROM {t} WHERE updated_at > {mark_sql(e)}"
    for t, e in _SOURCE_MARKS)


def _reason_sql(entity: str) -> str:
    cases = " ".join(f"WHEN {c} IS NULL THEN 'null_{c}'" for c in _REQUIRED_SQL[entity])
    return f"CASE {cases} END"


REJECTED_ROWS_BY_REASON_SQL = _union_sql(
    [f"SELECT '{e}' AS entity, r.reason, "
     f"(SELECT count(*) FROM {t} WHERE updated_at > {mark_sql(e)} "
     f"AND {_reason_sql(e)} = r.reason) AS row_count "
     f"FROM (SELECT unnest([{', '.join(repr('null_' + c) for c in _REQUIRED_SQL[e])}]) "
     f"AS reason) r"
     for t, e in _SOURCE_MARKS]
    + [f"SELECT '{e}', 'kept', (SELECT count(*) FROM (SELECT DISTINCT {_KEYS_SQL[e]} FROM {t} "
       f"WHERE updated_at > {mark_sql(e)} AND {_valid_sql(e)}) k)"
       for t, e in _SOURCE_MARKS]
    + [f"SELECT '{e}', 'superseded', (SELECT count(*) FROM {t} WHERE updated_at > "
       f"{mark_sql(e)} AND {_valid_sql(e)}) - (SELECT count(*) FROM (SELECT DISTINCT "
       f"{_KEYS_SQL[e]} FROM {t} WHERE updated_at > {mark_sql(e)} AND {_valid_sql(e)}) k)"
       for t, e in _SOURCE_MARKS])

QUARANTINE_REJECTED_ROWS_SQL = _union_sql(
    f"SELECT '{e}' AS entity, {_reason_sql(e)} AS reason, "
    f"{'customerid' if e == 'sales' else 'id'} AS key1, "
    f"{'productid' if e == 'sales' else 'CAST(NULL AS BIGINT)'} AS key2, updated_at "
    f"FROM {t} WHERE updated_at > {mark_sql(e)} AND NOT ({_valid_sql(e)})"
    for t, e in _SOURCE_MARKS)

_STAGED_CUSTOMERS = latest_sql(
    "opr_customers", f"updated_at > {mark_sql('customers')} AND {_valid_sql('customers')}",
    "id", "updated_at DESC NULLS FIRST, name DESC, country DESC",
    "id, name, country, updated_at")
_STAGED_SALES = latest_sql(
    "opr_sales", f"updated_at > {mark_sql('sales')} AND {_valid_sql('sales')}",
    "customerid, productid", "updated_at DESC NULLS FIRST, qty DESC NULLS LAST",
    "customerid AS customer_id, productid AS product_id, qty, updated_at")

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH c AS ({_STAGED_CUSTOMERS}), s AS ({_STAGED_SALES}),
cc AS (SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM dwh_dim_customers d WHERE d.id = c.id)
                   THEN 'insert'
                   WHEN EXISTS (SELECT 1 FROM dwh_dim_customers d WHERE d.id = c.id
                                AND (c.name IS DISTINCT FROM d.name
                                     OR c.country IS DISTINCT FROM d.country
                                     OR c.updated_at IS DISTINCT FROM d.updated_at))
                   THEN 'update' ELSE 'unchanged' END AS action FROM c),
sc AS (SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM dwh_fact_sales d
                                    WHERE d.customer_id = s.customer_id
                                      AND d.product_id = s.product_id) THEN 'insert'
                   WHEN EXISTS (SELECT 1 FROM dwh_fact_sales d
                                WHERE d.customer_id = s.customer_id
                                  AND d.product_id = s.product_id
                                  AND s.qty IS DISTINCT FROM d.qty) THEN 'update'
                   ELSE 'unchanged' END AS action FROM s),
a AS (SELECT unnest(['insert', 'update', 'unchanged']) AS action)
SELECT 'customers' AS entity, a.action, (SELECT count(*) FROM cc WHERE cc.action = a.action)
  AS row_count FROM a
UNION ALL
SELECT 'sales', a.action, (SELECT count(*) FROM sc WHERE sc.action = a.action) FROM a
"""

SALES_UPSERT_DIFF_SQL = f"""
WITH s AS ({_STAGED_SALES})
SELECT s.customer_id, s.product_id, d.qty AS old_qty, s.qty AS new_qty, d.updated_at,
       s.updated_at AS batch_date
FROM s JOIN dwh_fact_sales d ON s.customer_id = d.customer_id AND s.product_id = d.product_id
WHERE s.qty IS DISTINCT FROM d.qty
"""

SAME_DAY_CONFLICTS_SQL = f"""
WITH b AS (SELECT * FROM opr_sales
           WHERE updated_at > {mark_sql('sales')} AND {_valid_sql('sales')}),
l AS (SELECT customerid, productid, max(updated_at) AS d FROM b GROUP BY customerid, productid)
SELECT b.customerid AS customer_id, b.productid AS product_id, b.updated_at,
       count(*) AS row_count,
       count(DISTINCT b.qty) + max(CASE WHEN b.qty IS NULL THEN 1 ELSE 0 END) AS distinct_qty,
       max(b.qty) AS chosen_qty
FROM b JOIN l ON b.customerid = l.customerid AND b.productid = l.productid
             AND b.updated_at = l.d
GROUP BY b.customerid, b.productid, b.updated_at
HAVING count(DISTINCT b.qty) + max(CASE WHEN b.qty IS NULL THEN 1 ELSE 0 END) > 1
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT id, count(*) AS name_count, list_sort(list(name)) AS names
FROM (SELECT DISTINCT id, name FROM opr_products
      WHERE updated_at > {mark_sql('products')} AND id IS NOT NULL AND name IS NOT NULL) t
GROUP BY id HAVING count(*) > 1
"""
