"""Demonstration rows for empty source tables.

A small shop, dated relative to the day of seeding.  Each table has rows
from the past, of the day itself, from the future and without a date, so a
first load shows every rule of the incremental extract.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SOURCE_SALES_SCHEMA


def demo_rows(today: date) -> dict[str, list[tuple]]:
    """The demonstration rows, dated relative to ``today``."""
    def day(offset: int) -> date:
        return today + timedelta(days=offset)

    # id, name, country, updated_at
    customers = [
        (1, "Alder Books", "Norway", day(-3)),
        (2, "Birch Tools", "Norway", day(-1)),
        (3, "Cedar Foods", "Kenya", day(0)),
        (4, "Dune Travel", "Peru", day(1)),
        (5, "Elm Textiles", "Kenya", None),
    ]
    # id, name, groupname, updated_at
    products = [
        (101, "Desk lamp", "home", day(-2)),
        (102, "Hand drill", "tools", day(0)),
        (103, "Rain coat", "outdoor", day(1)),
        (104, "Tea pot", "home", None),
    ]
    # customerid, productid, qty, updated_at; the last sale's product has no date and is never loaded
    sales = [
        (1, 101, 4, day(-2)),
        (2, 101, 2, day(-1)),
        (2, 102, 6, day(0)),
        (3, 102, 5, day(0)),
        (4, 103, 1, day(1)),
        (5, 101, 3, None),
        (3, 104, 8, day(0)),
    ]
    return {"opr_customers": customers, "opr_products": products, "opr_sales": sales}


DEMO_SCHEMAS = {"opr_customers": CUSTOMER_SCHEMA, "opr_products": PRODUCT_SCHEMA,
                "opr_sales": SOURCE_SALES_SCHEMA}


def demo_frames(spark: SparkSession, today: date) -> dict[str, DataFrame]:
    """The demonstration rows as DataFrames, one per source table."""
    return {name: spark.createDataFrame(rows, DEMO_SCHEMAS[name])
            for name, rows in demo_rows(today).items()}
