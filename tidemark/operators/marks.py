"""High-water marks: the latest loaded date per entity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import insert_if_absent, upsert
from tidemark.schemas import EMPTY_TABLE_MARK, MARK_SCHEMA, SEED_MARK


def max_updated(column: str | Column = "updated_at") -> Column:
    """Latest non-null date, 2000-01-01 when there is none (an aggregate)."""
    return F.coalesce(F.max(column), F.lit(EMPTY_TABLE_MARK))


def mark_rows(spark: SparkSession, values: dict[str, date | None]) -> DataFrame:
    """A mark table holding the given (name, date) pairs."""
    return spark.createDataFrame(list(values.items()), MARK_SCHEMA)


def seed_marks(marks: DataFrame, names=("customers", "products", "sales"),
               seed: date = SEED_MARK) -> DataFrame:
    """Add a seed mark for every absent name; existing rows win, even null."""
    new = mark_rows(marks.sparkSession, {n: seed for n in names})
    return insert_if_absent(marks, new, ["table_name"])


def recomputed_marks(customers: DataFrame, products: DataFrame, fact: DataFrame
                     ) -> DataFrame:
    """The three marks as the warehouse tables imply them, in one job."""
    parts = [t.agg(F.lit(name).alias("table_name"), max_updated().alias("last_update"))
             for name, t in (("customers", customers), ("products", products),
                             ("sales", fact))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def advance_all(marks: DataFrame, customers: DataFrame, products: DataFrame,
                fact: DataFrame) -> DataFrame:
    """Mark table with the three marks recomputed from the warehouse."""
    new = recomputed_marks(customers, products, fact)
    return upsert(marks, new, ["table_name"], ["last_update"], broadcast_batch=True)
