"""Load jobs over a folder of source and warehouse tables.

Each job builds a private warehouse in the shared working folder, attaches
the given tables to it read-only, runs the load and returns the resulting
table.  The given files are never modified: every write goes to new
version folders of the job's own warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.increment import extract, latest_sql, mark_sql, read_mark, stage
from tidemark.operators.marks import advance_all, seed_marks
from tidemark.plans import loading
from tidemark.schemas import (CUSTOMERS, DEFAULT_AS_OF, ENTITIES, PRODUCTS, SALES,
                              TASK_LOG_SCHEMA, Entity)
from tidemark.sources.files import SourceFolder
from tidemark.sources.store import ConstraintViolation, Warehouse


def open_warehouse(spark: SparkSession, folder: str, label: str,
                   tables=("high_water_mark", "dwh_dim_customers", "dwh_dim_products",
                           "dwh_fact_sales")) -> Warehouse:
    """A new job warehouse with the given folder's tables attached."""
    src = SourceFolder(spark, folder)
    wh = Warehouse.scratch(spark, label)
    for name in tables:
        wh.attach(name, src.path(name))
    return wh


def _load(spark: SparkSession, folder: str, entity: Entity, as_of: date,
          label: str) -> DataFrame:
    wh = open_warehouse(spark, folder, label, ("high_water_mark", entity.target))
    loading.run_load(wh, entity, SourceFolder(spark, folder).raw(entity.source), as_of=as_of).check()
    return wh.read(entity.target)


def load_customers(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One incremental customer load; returns the dimension afterwards."""
    return _load(spark, folder, CUSTOMERS, as_of, "load_customers")


def load_products(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One incremental product load; an id staged with two names fails the
    load and leaves the dimension as given."""
    return _load(spark, folder, PRODUCTS, as_of, "load_products")


def load_sales(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One incremental sales load; returns the fact afterwards."""
    return _load(spark, folder, SALES, as_of, "load_sales")


def daily_load(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The three loads in order from one entry point; returns the marks."""
    wh = open_warehouse(spark, folder, "daily_load")
    src = SourceFolder(spark, folder)
    for result in loading.daily_load(wh, {e.source: src.raw(e.source) for e in ENTITIES.values()}, as_of=as_of):
        result.check()
    return wh.read("high_water_mark")


LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("failed_step", T.StringType()),
    T.StructField("mark_before", T.DateType()),
    T.StructField("mark_after", T.DateType()),
    T.StructField("extracted_rows", T.LongType()),
    T.StructField("staged_rows", T.LongType()),
])


def daily_load_report(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Run the daily load and report per entity: whether it succeeded, the
    step that failed, the mark before and after, and the rows extracted and
    staged.  The figures are the ones the load observed while writing."""
    wh = open_warehouse(spark, folder, "daily_load_report")
    before = {r["table_name"]: r["last_update"] for r in wh.read("high_water_mark").collect()}
    src = SourceFolder(spark, folder)
    results = loading.daily_load(wh, {e.source: src.raw(e.source) for e in ENTITIES.values()},
                                 as_of=as_of)
    after = {r["table_name"]: r["last_update"] for r in wh.read("high_water_mark").collect()}
    rows = [(r.entity, r.succeeded, r.failed_step, before.get(r.entity), after.get(r.entity),
             r.extracted_rows, r.staged_rows if r.succeeded else None) for r in results]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def initialize_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing tables and seed absent marks; returns the marks."""
    wh = open_warehouse(spark, folder, "initialize_warehouse", ("high_water_mark",))
    return loading.initialize(wh)


def _initial_load(spark: SparkSession, folder: str, entity: Entity, as_of: date,
                  label: str) -> DataFrame:
    wh = Warehouse.scratch(spark, label)
    loading.initialize(wh)
    loading.run_load(wh, entity, SourceFolder(spark, folder).raw(entity.source), as_of=as_of).check()
    return wh.read(entity.target)


def initial_load_customers(spark: SparkSession, folder: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """First customer load into a new, empty warehouse."""
    return _initial_load(spark, folder, CUSTOMERS, as_of, "initial_load_customers")


def initial_load_sales(spark: SparkSession, folder: str,
                       as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """First sales load into a new, empty warehouse."""
    return _initial_load(spark, folder, SALES, as_of, "initial_load_sales")


def rerun_customers_load(spark: SparkSession, folder: str,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The customer load twice in a row; the second run reads the mark the
    first wrote and must leave the dimension unchanged."""
    wh = open_warehouse(spark, folder, "rerun_customers_load",
                        ("high_water_mark", CUSTOMERS.target))
    source = SourceFolder(spark, folder).raw(CUSTOMERS.source)
    loading.run_load(wh, CUSTOMERS, source, as_of=as_of).check()
    loading.run_load(wh, CUSTOMERS, source, as_of=as_of).check()
    return wh.read(CUSTOMERS.target)


class SimulatedStop(RuntimeError):
    """Raised on purpose to stop a load in a chosen step."""


def resume_sales_load_after_failure(spark: SparkSession, folder: str,
                                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Restart drill: a sales load is stopped in its warehouse step, after
    mirror and staging were written, and then rerun in full.  The result
    must equal one clean load."""
    wh = open_warehouse(spark, folder, "resume_sales_load", ("high_water_mark", SALES.target))
    source = SourceFolder(spark, folder).raw(SALES.source)

    def stop_in_warehouse_step(step: str) -> None:
        if step == "load_to_warehouse":
            raise SimulatedStop("load stopped before writing the warehouse")

    first = loading.run_load(wh, SALES, source, as_of=as_of, interrupt=stop_in_warehouse_step)
    if first.succeeded:
        raise RuntimeError("the stopped attempt was expected to fail")
    second = loading.run_load(wh, SALES, source, as_of=as_of)
    if not second.succeeded:
        raise RuntimeError(f"rerun failed in {second.failed_step}: {second.error}")
    return wh.read(SALES.target)


def backfill_sales_since(spark: SparkSession, folder: str, since: date = date(2026, 2, 1),
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Reset the sales mark to ``since`` and load again."""
    wh = open_warehouse(spark, folder, "backfill_sales", ("high_water_mark", SALES.target))
    loading.backfill(wh, SALES, SourceFolder(spark, folder).raw(SALES.source), since, as_of=as_of).check()
    return wh.read(SALES.target)


def log_load_steps(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF,
                   run_id: str = "manual__log-check") -> DataFrame:
    """The step-log rows that one sales load appends."""
    wh = open_warehouse(spark, folder, "log_load_steps",
                        ("high_water_mark", SALES.target, "task_log"))
    loading.run_load(wh, SALES, SourceFolder(spark, folder).raw(SALES.source), as_of=as_of,
                     run_id=run_id)
    cols = [f.name for f in TASK_LOG_SCHEMA.fields if f.name != "created_at"]
    return wh.read("task_log").where(F.col("run_id") == run_id).select(*cols)


def _replay(spark: SparkSession, folder: str, entity: Entity, as_of: date,
            label: str) -> DataFrame:
    wh = open_warehouse(spark, folder, label, ("high_water_mark", entity.target))
    loading.replay_daily(wh, entity, SourceFolder(spark, folder).raw(entity.source), as_of=as_of)
    return wh.read(entity.target)


def replay_daily_customer_loads(spark: SparkSession, folder: str,
                                as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily customer loads from the stored mark up to ``as_of``."""
    return _replay(spark, folder, CUSTOMERS, as_of, "replay_customers")


def replay_daily_sales_loads(spark: SparkSession, folder: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily sales loads from the stored mark up to ``as_of``."""
    return _replay(spark, folder, SALES, as_of, "replay_sales")


def advance_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the three marks from the warehouse tables and store them."""
    wh = open_warehouse(spark, folder, "advance_marks")
    marks = advance_all(wh.read("high_water_mark"), wh.read("dwh_dim_customers"),
                        wh.read("dwh_dim_products"), wh.read("dwh_fact_sales"))
    wh.replace("high_water_mark", marks)
    return wh.read("high_water_mark")


def seed_marks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the seed marks where absent; writes only if a row was added."""
    wh = open_warehouse(spark, folder, "seed_marks", ("high_water_mark",))
    marks = wh.read("high_water_mark")
    seeded = seed_marks(marks)
    if seeded.exceptAll(marks).limit(1).count():
        wh.replace("high_water_mark", seeded)
    return wh.read("high_water_mark")


def _extract(spark: SparkSession, folder: str, entity: Entity, as_of: date) -> DataFrame:
    wh = open_warehouse(spark, folder, f"extract_{entity.name}", ("high_water_mark",))
    wh.create(entity.mirror)
    mark = read_mark(wh.read("high_water_mark"), entity.name, as_of)
    batch = extract(entity, SourceFolder(spark, folder)[entity.source], mark)
    written = wh.replace(entity.mirror, batch, only_if_rows=True)
    if not written.swapped:
        return batch.limit(0)
    return wh.read(entity.mirror)


def extract_customers_increment(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Extract step: customer rows after the mark, written to the mirror."""
    return _extract(spark, folder, CUSTOMERS, as_of)


def extract_products_increment(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Extract step: product rows after the mark, written to the mirror."""
    return _extract(spark, folder, PRODUCTS, as_of)


def extract_sales_increment(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Extract step: sales lines after the mark, written to the mirror."""
    return _extract(spark, folder, SALES, as_of)


def _stage(spark: SparkSession, folder: str, entity: Entity, as_of: date) -> DataFrame:
    """Transform step on the current batch.  The staging write is attempted
    (and refused when the staged key repeats); the staged rows are returned
    either way, so a conflicting batch can be inspected."""
    wh = open_warehouse(spark, folder, f"stage_{entity.name}", ("high_water_mark",))
    wh.create(entity.staging)
    mark = read_mark(wh.read("high_water_mark"), entity.name, as_of)
    staged = stage(entity, extract(entity, SourceFolder(spark, folder)[entity.source], mark))
    try:
        written = wh.replace(entity.staging, staged, only_if_rows=True,
                             unique_key=entity.staged_unique)
    except ConstraintViolation:
        return staged
    return wh.read(entity.staging) if written.swapped else staged


def stage_customers(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Transform step for customers: clean, latest per id."""
    return _stage(spark, folder, CUSTOMERS, as_of)


def stage_products(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Transform step for products: clean, latest per (id, name)."""
    return _stage(spark, folder, PRODUCTS, as_of)


def stage_sales(spark, folder, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Transform step for sales: clean, latest per pair, renamed."""
    return _stage(spark, folder, SALES, as_of)


def _merge(spark: SparkSession, folder: str, entity: Entity, dedup_key) -> DataFrame:
    """Upsert the whole source, cleaned and reduced to one row per
    ``dedup_key``, into the entity's warehouse table."""
    wh = open_warehouse(spark, folder, f"merge_{entity.name}", (entity.target,))
    loading.merge_source(wh, entity, SourceFolder(spark, folder)[entity.source], dedup_key)
    return wh.read(entity.target)


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Whole customer source, latest row per id, into the dimension."""
    return _merge(spark, folder, CUSTOMERS, ("id",))


def merge_products(spark: SparkSession, folder: str) -> DataFrame:
    """Whole product source, one row per id, into the dimension; existing
    products keep their stored date."""
    return _merge(spark, folder, PRODUCTS, ("id",))


def merge_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Whole sales source, latest line per pair, into the fact."""
    return _merge(spark, folder, SALES, ("customerid", "productid"))


# Reference SQL (DuckDB dialect, default dates) for the jobs whose result
# one statement can state.  A batch is the source after the mark, cleaned
# and reduced to the newest row per key with the same tie-breaks as the
# loads.

CUSTOMER_ORDER_SQL = "updated_at DESC NULLS FIRST, name DESC NULLS LAST, country DESC NULLS LAST"
PRODUCT_ORDER_SQL = "updated_at DESC NULLS FIRST, groupname DESC NULLS LAST"
PRODUCT_BY_ID_ORDER_SQL = ("updated_at DESC NULLS FIRST, name DESC NULLS LAST, "
                           "groupname DESC NULLS LAST")
SALES_ORDER_SQL = "updated_at DESC NULLS FIRST, qty DESC NULLS LAST"
CUSTOMER_VALID_SQL = "id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL"
PRODUCT_VALID_SQL = "id IS NOT NULL AND name IS NOT NULL"
SALES_VALID_SQL = "customerid IS NOT NULL AND productid IS NOT NULL"
SALES_RENAMED_SQL = ("customerid AS customer_id, productid AS product_id, qty, updated_at")

STAGED_CUSTOMERS_SQL = latest_sql(
    "opr_customers", f"updated_at > {mark_sql('customers')} AND {CUSTOMER_VALID_SQL}", "id",
    CUSTOMER_ORDER_SQL, "id, name, country, updated_at")
STAGED_PRODUCTS_SQL = latest_sql(
    "opr_products", f"updated_at > {mark_sql('products')} AND {PRODUCT_VALID_SQL}", "id, name",
    PRODUCT_ORDER_SQL, "id, name, groupname, updated_at")
STAGED_SALES_SQL = latest_sql(
    "opr_sales", f"updated_at > {mark_sql('sales')} AND {SALES_VALID_SQL}",
    "customerid, productid", SALES_ORDER_SQL, SALES_RENAMED_SQL)


def _customer_upsert_sql(batch: str) -> str:
    return f"""
WITH b AS ({batch})
SELECT id, name, country, updated_at FROM dwh_dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.id = d.id)
UNION ALL SELECT id, name, country, updated_at FROM b
"""


def product_upsert_sql(batch: str, fail_on_two_names: bool) -> str:
    guard = ("(SELECT count(*) FROM (SELECT id FROM b GROUP BY id HAVING count(*) > 1) x) = 0"
             if fail_on_two_names else "TRUE")
    return f"""
WITH b AS ({batch}), ok AS (SELECT {guard} AS ok)
SELECT d.id, CASE WHEN b.id IS NOT NULL THEN b.name ELSE d.name END AS name,
       CASE WHEN b.id IS NOT NULL THEN b.groupname ELSE d.groupname END AS groupname,
       d.updated_at
FROM dwh_dim_products d LEFT JOIN b ON d.id = b.id WHERE (SELECT ok FROM ok)
UNION ALL
SELECT id, name, groupname, updated_at FROM b
WHERE (SELECT ok FROM ok) AND NOT EXISTS (SELECT 1 FROM dwh_dim_products d WHERE d.id = b.id)
UNION ALL
SELECT id, name, groupname, updated_at FROM dwh_dim_products WHERE NOT (SELECT ok FROM ok)
"""


def _sales_upsert_sql(batch: str) -> str:
    return f"""
WITH b AS ({batch})
SELECT d.customer_id, d.product_id,
       CASE WHEN b.customer_id IS NOT NULL THEN b.qty ELSE d.qty END AS qty, d.updated_at
FROM dwh_fact_sales d LEFT JOIN b
  ON d.customer_id = b.customer_id AND d.product_id = b.product_id
UNION ALL
SELECT customer_id, product_id, qty, updated_at FROM b
WHERE NOT EXISTS (SELECT 1 FROM dwh_fact_sales d
                  WHERE d.customer_id = b.customer_id AND d.product_id = b.product_id)
"""


LOAD_CUSTOMERS_SQL = _customer_upsert_sql(STAGED_CUSTOMERS_SQL)
LOAD_PRODUCTS_SQL = product_upsert_sql(STAGED_PRODUCTS_SQL, fail_on_two_names=True)
LOAD_SALES_SQL = _sales_upsert_sql(STAGED_SALES_SQL)
BACKFILL_SALES_SINCE_SQL = _sales_upsert_sql(latest_sql(
    "opr_sales", f"updated_at > DATE '2026-02-01' AND {SALES_VALID_SQL}",
    "customerid, productid", SALES_ORDER_SQL, SALES_RENAMED_SQL))
INITIAL_LOAD_CUSTOMERS_SQL = latest_sql(
    "opr_customers", f"updated_at > DATE '1900-01-01' AND {CUSTOMER_VALID_SQL}", "id",
    CUSTOMER_ORDER_SQL, "id, name, country, updated_at")
INITIAL_LOAD_SALES_SQL = latest_sql(
    "opr_sales", f"updated_at > DATE '1900-01-01' AND {SALES_VALID_SQL}",
    "customerid, productid", SALES_ORDER_SQL, SALES_RENAMED_SQL)
MERGE_CUSTOMERS_SQL = _customer_upsert_sql(latest_sql(
    "opr_customers", CUSTOMER_VALID_SQL, "id", CUSTOMER_ORDER_SQL,
    "id, name, country, updated_at"))
MERGE_PRODUCTS_SQL = product_upsert_sql(latest_sql(
    "opr_products", PRODUCT_VALID_SQL, "id", PRODUCT_BY_ID_ORDER_SQL,
    "id, name, groupname, updated_at"), fail_on_two_names=False)
MERGE_SALES_SQL = _sales_upsert_sql(latest_sql(
    "opr_sales", SALES_VALID_SQL, "customerid, productid", SALES_ORDER_SQL, SALES_RENAMED_SQL))
EXTRACT_CUSTOMERS_INCREMENT_SQL = (
    f"SELECT id, name, country, updated_at FROM opr_customers "
    f"WHERE updated_at > {mark_sql('customers')}")
EXTRACT_PRODUCTS_INCREMENT_SQL = (
    f"SELECT id, name, groupname, updated_at FROM opr_products "
    f"WHERE updated_at > {mark_sql('products')}")
EXTRACT_SALES_INCREMENT_SQL = (
    f"SELECT customerid, productid, qty, updated_at FROM opr_sales "
    f"WHERE updated_at > {mark_sql('sales')}")
ADVANCE_MARKS_SQL = """
WITH n AS (
  SELECT 'customers' AS table_name, COALESCE(max(updated_at), DATE '2000-01-01') AS last_update
  FROM dwh_dim_customers
  UNION ALL SELECT 'products', COALESCE(max(updated_at), DATE '2000-01-01') FROM dwh_dim_products
  UNION ALL SELECT 'sales', COALESCE(max(updated_at), DATE '2000-01-01') FROM dwh_fact_sales)
SELECT table_name, last_update FROM high_water_mark
WHERE table_name NOT IN ('customers', 'products', 'sales') OR table_name IS NULL
UNION ALL SELECT * FROM n
"""
SEED_MARKS_SQL = """
SELECT table_name, last_update FROM high_water_mark
UNION ALL
SELECT s.table_name, DATE '1900-01-01' FROM
  (SELECT unnest(['customers', 'products', 'sales']) AS table_name) s
WHERE NOT EXISTS (SELECT 1 FROM high_water_mark m WHERE m.table_name = s.table_name)
"""
