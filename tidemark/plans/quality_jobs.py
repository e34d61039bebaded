"""Data-quality, constraint and load-monitoring jobs over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import checks, monitoring, quality
from tidemark.operators.increment import effective_marks as effective_mark_rows
from tidemark.schemas import (DEFAULT_AS_OF, KEYS, MONITORED_TABLES, NOT_NULL, SOURCE_TABLES,
                              TABLE_SCHEMAS, WAREHOUSE_TABLES)
from tidemark.session import utc_now
from tidemark.sources.files import SourceFolder
from tidemark.plans.load_jobs import open_warehouse


def _sources(t: SourceFolder) -> dict[str, DataFrame]:
    return {name: t[name] for name in SOURCE_TABLES}


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the source, warehouse, mark and log tables."""
    t = SourceFolder(spark, folder)
    return monitoring.table_row_counts({n: t.raw(n) for n in MONITORED_TABLES})


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty and blank counts for every column of those tables."""
    t = SourceFolder(spark, folder)
    return monitoring.column_null_profile({n: t.raw(n) for n in MONITORED_TABLES})


def max_updated_per_table(spark: SparkSession, folder: str,
                          as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Latest date, null dates and future dates of every dated table."""
    t = SourceFolder(spark, folder)
    return monitoring.max_updated_per_table(
        {n: t[n] for n in SOURCE_TABLES + WAREHOUSE_TABLES}, as_of)


def future_dated_rows(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Source rows per table and date for dates after ``as_of``."""
    return monitoring.future_dated_rows(_sources(SourceFolder(spark, folder)), as_of)


def rows_behind_mark(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per source table: rows the next load never sees, and rows it extracts."""
    t = SourceFolder(spark, folder)
    return monitoring.rows_behind_mark(t["high_water_mark"], _sources(t), as_of)


def mark_staleness(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How far each mark lags ``as_of`` and how many source rows wait beyond it."""
    t = SourceFolder(spark, folder)
    return monitoring.mark_staleness(t["high_water_mark"], _sources(t), as_of)


def effective_marks(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The date each load would use: the stored mark, or ``as_of`` when null."""
    return effective_mark_rows(SourceFolder(spark, folder)["high_water_mark"], as_of)


def batch_size_preview(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Rows the next load of each entity extracts, keeps and stages."""
    t = SourceFolder(spark, folder)
    return monitoring.batch_size_preview(t["high_water_mark"], _sources(t), as_of)


def rejected_rows_by_reason(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                            ) -> DataFrame:
    """How every row of the next batches fares: kept, superseded or dropped."""
    t = SourceFolder(spark, folder)
    return monitoring.rejected_rows_by_reason(t["high_water_mark"], _sources(t), as_of)


def quarantine_rejected_rows(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                             ) -> DataFrame:
    """Keep the rows the loads drop for missing values, with the reason,
    appended to a quarantine table with the load time."""
    t = SourceFolder(spark, folder)
    rejected = monitoring.rejected_rows(t["high_water_mark"], _sources(t), utc_now(), as_of)
    wh = open_warehouse(spark, folder, "quarantine", ())
    wh.append("quarantine", rejected)
    return wh.read("quarantine").drop("loaded_at")


def upsert_change_summary(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                          ) -> DataFrame:
    """Inserts, updates and unchanged rows the next customer and sales loads make."""
    t = SourceFolder(spark, folder)
    return monitoring.upsert_change_summary(
        t["high_water_mark"], _sources(t),
        {n: t[n] for n in ("dwh_dim_customers", "dwh_fact_sales")}, as_of)


def sales_upsert_diff(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                      ) -> DataFrame:
    """Quantity changes the next sales load makes to existing fact rows."""
    t = SourceFolder(spark, folder)
    return monitoring.sales_upsert_diff(t["high_water_mark"], t["opr_sales"],
                                        t["dwh_fact_sales"], as_of)


def same_day_conflicts(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Pairs whose latest batch date carries conflicting quantities."""
    t = SourceFolder(spark, folder)
    return monitoring.same_day_conflicts(t["high_water_mark"], t["opr_sales"], as_of)


def product_name_conflicts(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
                           ) -> DataFrame:
    """Ids the next product load would stage with more than one name."""
    t = SourceFolder(spark, folder)
    return monitoring.product_name_conflicts(t["high_water_mark"], t["opr_products"], as_of)


def product_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Source products that carry more than one name across their states."""
    return quality.name_variants(SourceFolder(spark, folder)["opr_products"])


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of every distinct dated state of each customer."""
    return quality.customer_change_history(SourceFolder(spark, folder)["opr_customers"])


def customer_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose stored name or country differs from the newest source state."""
    t = SourceFolder(spark, folder)
    return quality.customer_drift(t["dwh_dim_customers"], t["opr_customers"])


def dim_rows_without_source_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers whose name and country match no source state."""
    t = SourceFolder(spark, folder)
    return quality.dim_rows_without_source_state(t["dwh_dim_customers"], t["opr_customers"])


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats per source table: repeated rows and their extra copies."""
    t = SourceFolder(spark, folder)
    parts = [quality.duplicate_rows(n, t.raw(n)) for n in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Countries spelled differently only by case or surrounding blanks."""
    t = SourceFolder(spark, folder)
    return quality.country_spelling_variants(t["opr_customers"], t["dwh_dim_customers"])


def deleted_in_source(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows whose id the source no longer carries."""
    t = SourceFolder(spark, folder)
    return quality.deleted_in_source(t["dwh_dim_customers"], t["dwh_dim_products"],
                                     t["opr_customers"], t["opr_products"])


def audit_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Log every customer with a null country to the action log; the
    dimension is left as it is.  Returns the rows of this run."""
    rows = quality.audit_customers(SourceFolder(spark, folder)["dwh_dim_customers"], utc_now())
    wh = open_warehouse(spark, folder, "audit_customers", ())
    wh.append("action_log", rows)
    return wh.read("action_log")


def warehouse_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or null key values of the warehouse and mark tables."""
    t = SourceFolder(spark, folder)
    names = ("dwh_dim_customers", "dwh_dim_products", "dwh_fact_sales", "high_water_mark")
    parts = [checks.key_violations(n, t[n], KEYS[n]) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the columns that must never be null."""
    t = SourceFolder(spark, folder)
    names = ("task_log", "dwh_dim_customers", "dwh_dim_products", "dwh_fact_sales",
             "high_water_mark")
    parts = [checks.null_counts(n, t[n], NOT_NULL[n]) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_source_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual columns and types of each source table."""
    t = SourceFolder(spark, folder)
    return checks.validate_schemas(spark, {n: (t.raw(n), TABLE_SCHEMAS[n])
                                           for n in SOURCE_TABLES})
