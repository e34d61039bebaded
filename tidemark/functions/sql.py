"""SQL-callable functions over warehouse tables.

The product count is a stored function in the original warehouse; here it
is a SQL function of the session, so reports written in SQL can call
``count_products()``.  It is one aggregate, not a row loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_count_products(spark: SparkSession, products_table: str) -> None:
    """Define ``count_products()``: the row count of ``products_table`` as
    an int, 0 for an empty table."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION count_products() RETURNS INT "
        f"RETURN SELECT CAST(count(*) AS INT) FROM {products_table}")
