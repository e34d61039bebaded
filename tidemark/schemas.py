"""Table schemas and the per-entity load rules.

The three loads share one implementation; everything that differs between
customers, products and sales (required columns, dedup key, renames, upsert
key, columns updated on a match) lives in one :class:`Entity` each.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.DateType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("groupname", T.StringType()),
    T.StructField("updated_at", T.DateType()),
])

SOURCE_SALES_SCHEMA = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("productid", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("updated_at", T.DateType()),
])

FACT_SALES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("updated_at", T.DateType()),
])

MARK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_update", T.DateType()),
])

TASK_LOG_SCHEMA = T.StructType([
    T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("status", T.BooleanType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DecimalType(12, 3)),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Row counts that a load keeps in its step log, each in the row of the step
# that found it.  Log rows written before these columns existed have none.
COUNT_COLUMNS = ("extracted_rows", "staged_rows", "inserted_rows", "updated_rows")
STEP_LOG_SCHEMA = T.StructType(
    TASK_LOG_SCHEMA.fields + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS])

ACTION_LOG_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DecimalType(12, 3)),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("key1", T.LongType()),
    T.StructField("key2", T.LongType()),
    T.StructField("updated_at", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Every table of the warehouse with its declared columns: the operational
# source, the mirror (raw last increment), staging (cleaned increment), the
# star schema, the mark table and the logs.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "opr_customers": CUSTOMER_SCHEMA,
    "opr_products": PRODUCT_SCHEMA,
    "opr_sales": SOURCE_SALES_SCHEMA,
    "mrr_dim_customers": CUSTOMER_SCHEMA,
    "mrr_dim_products": PRODUCT_SCHEMA,
    "mrr_fact_sales": SOURCE_SALES_SCHEMA,
    "stg_dim_customers": CUSTOMER_SCHEMA,
    "stg_dim_products": PRODUCT_SCHEMA,
    "stg_fact_sales": FACT_SALES_SCHEMA,
    "dwh_dim_customers": CUSTOMER_SCHEMA,
    "dwh_dim_products": PRODUCT_SCHEMA,
    "dwh_fact_sales": FACT_SALES_SCHEMA,
    "high_water_mark": MARK_SCHEMA,
    "task_log": TASK_LOG_SCHEMA,
    "action_log": ACTION_LOG_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}

# The same tables as a warehouse stores them.
STORED_SCHEMAS = TABLE_SCHEMAS | {"task_log": STEP_LOG_SCHEMA}

SOURCE_TABLES = ("opr_customers", "opr_products", "opr_sales")
WAREHOUSE_TABLES = ("dwh_dim_customers", "dwh_dim_products", "dwh_fact_sales")
MONITORED_TABLES = SOURCE_TABLES + WAREHOUSE_TABLES + ("high_water_mark", "task_log")

# Columns that must never be null, enforced on every write of the table.  The
# fact may keep rows with a null id that it already holds, but gains no others.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "task_log": ("dag_id", "task_id", "run_id", "status", "start_time", "end_time",
                 "duration_seconds"),
    "dwh_dim_customers": ("id",),
    "dwh_dim_products": ("id",),
    "dwh_fact_sales": ("customer_id", "product_id"),
    "high_water_mark": ("table_name",),
    "stg_dim_customers": ("id",),
    "stg_dim_products": ("id",),
    "stg_fact_sales": ("customer_id", "product_id"),
}
KEEPS_NULL_ROWS = ("dwh_fact_sales",)

# Declared keys: repeated values are violations (for the fact, only among
# rows whose key parts are all present, since the source may carry nulls).
KEYS: dict[str, tuple[str, ...]] = {
    "dwh_dim_customers": ("id",),
    "dwh_dim_products": ("id",),
    "dwh_fact_sales": ("customer_id", "product_id"),
    "high_water_mark": ("table_name",),
    "stg_dim_customers": ("id",),
    "stg_dim_products": ("id",),
}

# Default marks: the seed value of a new mark, and the value a mark takes
# when its warehouse table holds no dated row.
SEED_MARK = date(1900, 1, 1)
EMPTY_TABLE_MARK = date(2000, 1, 1)
# The day the given data were taken; the default "today" of every job.
DEFAULT_AS_OF = date(2026, 3, 1)
LOAD_STEPS = ("get_mark", "extract_to_mirror", "transform_to_staging", "load_to_warehouse",
              "update_mark")


@dataclass(frozen=True)
class Entity:
    """What one incremental load does with its entity."""

    name: str                     # mark row name: customers, products, sales
    dag_id: str                   # job name in the step log
    source: str
    mirror: str
    staging: str
    target: str
    required: tuple[str, ...]     # source columns that must be present
    dedup_key: tuple[str, ...]    # source columns; one row survives per key
    renames: tuple[tuple[str, str], ...]  # source name -> staging name
    upsert_key: tuple[str, ...]   # staging/target columns
    update_cols: tuple[str, ...]  # target columns replaced on a match
    staged_unique: tuple[str, ...]  # staging key that must hold before writing

    @property
    def source_schema(self) -> T.StructType:
        return TABLE_SCHEMAS[self.source]

    def renamed(self, column: str) -> str:
        return dict(self.renames).get(column, column)


CUSTOMERS = Entity(
    name="customers", dag_id="customers_etl", source="opr_customers",
    mirror="mrr_dim_customers", staging="stg_dim_customers", target="dwh_dim_customers",
    required=("id", "name", "country"), dedup_key=("id",), renames=(),
    upsert_key=("id",), update_cols=("name", "country", "updated_at"),
    staged_unique=("id",),
)

# Products deduplicate per (id, name) but stage under a key on id alone, so
# an id that arrives with two names fails the load.  Updates keep the stored
# date.
PRODUCTS = Entity(
    name="products", dag_id="products_etl", source="opr_products",
    mirror="mrr_dim_products", staging="stg_dim_products", target="dwh_dim_products",
    required=("id", "name"), dedup_key=("id", "name"), renames=(),
    upsert_key=("id",), update_cols=("name", "groupname"),
    staged_unique=("id",),
)

# Sales keep the latest line per pair; a match replaces the quantity and
# keeps the date stored at first load.
SALES = Entity(
    name="sales", dag_id="sales_etl", source="opr_sales",
    mirror="mrr_fact_sales", staging="stg_fact_sales", target="dwh_fact_sales",
    required=("customerid", "productid"), dedup_key=("customerid", "productid"),
    renames=(("customerid", "customer_id"), ("productid", "product_id")),
    upsert_key=("customer_id", "product_id"), update_cols=("qty",),
    staged_unique=("customer_id", "product_id"),
)

ENTITIES = {e.name: e for e in (CUSTOMERS, PRODUCTS, SALES)}


def ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
