"""Incremental extraction and staging: mark lookup, batch, cleaning, dedup.

The mark is always turned into a literal before it reaches the source scan,
so the date filter is pushed into Parquet (or into the database for JDBC
sources) instead of becoming a join.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import DEFAULT_AS_OF, Entity


class MissingMark(LookupError):
    """The mark table has no row for the requested load."""


def read_mark(marks: DataFrame, entity: str, as_of: date = DEFAULT_AS_OF) -> date:
    """The stored mark of ``entity``; a null value means ``as_of``.

    The table name is matched exactly.  A missing row raises, because a
    load without a mark would silently reload everything.
    """
    rows = (marks.where(F.col("table_name") == F.lit(entity))
            .select("table_name", "last_update").limit(2).collect())
    return mark_from_rows([(r["table_name"], r["last_update"]) for r in rows], entity, as_of)


def mark_from_rows(rows: list[tuple], entity: str, as_of: date = DEFAULT_AS_OF) -> date:
    """The mark of ``entity`` among (table_name, last_update) rows already
    read from the mark table; same rules as :func:`read_mark`."""
    found = [value for name, value in rows if name == entity]
    if not found:
        raise MissingMark(f"high_water_mark has no row for {entity!r}")
    if len(found) > 1:
        raise MissingMark(f"high_water_mark has several rows for {entity!r}")
    return found[0] if found[0] is not None else as_of


def effective_marks(marks: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each mark row with the date a load would use: stored, or ``as_of``."""
    return marks.select("table_name",
                        F.coalesce("last_update", F.lit(as_of)).alias("mark"))


def after_mark(df: DataFrame, mark: date, column: str = "updated_at") -> DataFrame:
    """Rows dated strictly after the mark; null dates never qualify."""
    return df.where(F.col(column) > F.lit(mark))


def all_present(columns) -> Column:
    """True when every listed column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def first_missing(columns) -> Column:
    """``'null_<column>'`` for the first null column in order, else null."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        expr = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(expr)
    return expr


def clean(df: DataFrame, required) -> DataFrame:
    """Drop rows missing a required value.  Empty strings are values."""
    return df.where(all_present(required))


def latest_order(df: DataFrame, keys, date_col: str = "updated_at") -> list[Column]:
    """Ranking that picks one row per key.

    The newest date wins and a null date ranks as newest (as in a
    descending sort with nulls first).  Ties go to the greater remaining
    columns in column order, compared in binary order with nulls last, so
    the choice never depends on input order and exact repeats collapse.
    """
    rest = [c for c in df.columns if c not in keys and c != date_col]
    return [F.col(date_col).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in rest]


def latest_per_key(df: DataFrame, keys, date_col: str = "updated_at") -> DataFrame:
    """One row per key: the newest, by :func:`latest_order`.

    Written as ``row_number() ... = 1`` so Spark plans a WindowGroupLimit
    that keeps one row per key inside each map task before the shuffle;
    a key with millions of rows costs one row per task on the wire.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*latest_order(df, keys, date_col))
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def extract(entity: Entity, source: DataFrame, mark: date) -> DataFrame:
    """The raw batch: source rows dated after the mark, unchanged."""
    cols = [f.name for f in entity.source_schema.fields]
    return after_mark(source.select(*cols), mark)


def stage(entity: Entity, batch: DataFrame) -> DataFrame:
    """Clean, keep the latest row per dedup key, rename to staging names."""
    latest = latest_per_key(clean(batch, entity.required), entity.dedup_key)
    return latest.select(*[F.col(c).alias(entity.renamed(c)) for c in batch.columns])



# SQL text of the same steps, for reference queries in DuckDB dialect.

def mark_sql(entity: str, as_of: str = "2026-03-01") -> str:
    """SQL text of the mark a load of ``entity`` uses (null means ``as_of``)."""
    return (f"(SELECT COALESCE(last_update, DATE '{as_of}') FROM high_water_mark "
            f"WHERE table_name = '{entity}')")


def latest_sql(source: str, where: str, keys: str, order: str, cols: str) -> str:
    """SQL text keeping the first row per ``keys`` in ``order``."""
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {order}) AS rn FROM {source} WHERE {where}) t WHERE rn = 1")
