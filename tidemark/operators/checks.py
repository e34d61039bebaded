"""Constraint checks: declared schemas, keys and required columns.

Parquet enforces neither keys nor NOT NULL, so the warehouse checks them
explicitly, as aggregates that run on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import key_text
from tidemark.operators.increment import all_present


class SchemaMismatch(Exception):
    """A source table does not have its declared columns and types."""


def schema_rows(table_name: str, actual: T.StructType, declared: T.StructType
                ) -> list[tuple]:
    """(table, column, expected type, actual type, ok) per declared column,
    plus one failing row per undeclared column.  Names compare without case."""
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower() for f in declared.fields}
    rows = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        actual_type = got.dataType.simpleString() if got is not None else None
        expected = f.dataType.simpleString()
        rows.append((table_name, f.name, expected, actual_type, actual_type == expected))
    for f in actual.fields:
        if f.name.lower() not in want:
            rows.append((table_name, f.name, None, f.dataType.simpleString(), False))
    return rows


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def schema_problems(df: DataFrame, declared: T.StructType) -> list[str]:
    """Human-readable list of schema deviations; empty when the table fits."""
    return [f"{col}: expected {exp}, found {act}"
            for _, col, exp, act, ok in schema_rows("", df.schema, declared) if not ok]


def validate_schemas(spark: SparkSession, tables: dict[str, tuple[DataFrame, T.StructType]]
                     ) -> DataFrame:
    """Schema check rows for several tables at once."""
    rows = [r for name, (df, declared) in tables.items()
            for r in schema_rows(name, df.schema, declared)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def key_violations(table_name: str, df: DataFrame, keys) -> DataFrame:
    """Key values that repeat, or have a null part, with their row counts.

    Nulls group as equal values.  Partial aggregation happens before the
    shuffle, so a hot key travels as one row per task.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where((F.col("row_count") > 1) | ~all_present(keys))
    return bad.select(F.lit(table_name).alias("table_name"),
                      key_text(*[F.col(k) for k in keys]).alias("key_value"),
                      "row_count")


def null_counts(table_name: str, df: DataFrame, columns) -> DataFrame:
    """One row per required column with its number of nulls (zero included)."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)"))



# Reference SQL (DuckDB dialect).

WAREHOUSE_KEY_VIOLATIONS_SQL = """
SELECT 'dwh_dim_customers' AS table_name, COALESCE(CAST(id AS VARCHAR), 'null') AS key_value,
       count(*) AS row_count
FROM dwh_dim_customers GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'dwh_dim_products', COALESCE(CAST(id AS VARCHAR), 'null'), count(*)
FROM dwh_dim_products GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'dwh_fact_sales', COALESCE(CAST(customer_id AS VARCHAR), 'null') || '|'
       || COALESCE(CAST(product_id AS VARCHAR), 'null'), count(*)
FROM dwh_fact_sales GROUP BY customer_id, product_id
HAVING count(*) > 1 OR customer_id IS NULL OR product_id IS NULL
UNION ALL
SELECT 'high_water_mark', COALESCE(table_name, 'null'), count(*)
FROM high_water_mark GROUP BY table_name HAVING count(*) > 1 OR table_name IS NULL
"""

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_count FROM {t}"
    for t, cols in (("task_log", ("dag_id", "task_id", "run_id", "status", "start_time",
                                  "end_time", "duration_seconds")),
                    ("dwh_dim_customers", ("id",)), ("dwh_dim_products", ("id",)),
                    ("dwh_fact_sales", ("customer_id", "product_id")),
                    ("high_water_mark", ("table_name",)))
    for c in cols)
