"""Relational databases over JDBC: incremental extract and table replace.

The extract pushes the mark filter into the database and splits the read
into parallel key ranges.  Ranges are given as explicit predicates, one per
partition, plus one for rows whose key is null, so every row is read
exactly once whatever the key distribution.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, partitions: int,
                     extra: str | None = None) -> list[str]:
    """WHERE clauses that split ``column`` into ``partitions`` ranges.

    The first range is open below and the last open above, and a final
    clause takes the null keys, so the clauses cover every row exactly once.
    """
    partitions = max(1, partitions)
    step = -(-max(upper - lower + 1, 1) // partitions)
    edges = [None] + [lower + i * step for i in range(1, partitions)] + [None]
    clauses = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        parts = ([f"{column} >= {lo}"] if lo is not None else []) + \
                ([f"{column} < {hi}"] if hi is not None else [])
        clauses.append(" AND ".join(parts) or f"{column} IS NOT NULL")
    clauses.append(f"{column} IS NULL")
    if extra:
        clauses = [f"({c}) AND ({extra})" for c in clauses]
    return clauses


def read_increment(spark: SparkSession, url: str, table: str, mark: date,
                   key: str, lower: int, upper: int, partitions: int,
                   properties: dict[str, str] | None = None,
                   date_column: str = "updated_at") -> DataFrame:
    """Rows of ``table`` dated after ``mark``, read in parallel key ranges.

    The mark is a literal in every predicate, so the database applies it.
    ``lower`` and ``upper`` only shape the ranges; keys outside them still
    land in the open first or last range.
    """
    preds = range_predicates(key, lower, upper, partitions,
                             extra=f"{date_column} > DATE '{mark.isoformat()}'")
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def replace_rows(df: DataFrame, url: str, table: str,
                 properties: dict[str, str] | None = None) -> None:
    """Replace the rows of an existing table, keeping its definition.

    ``truncate`` makes Spark empty the table instead of dropping and
    recreating it, so columns, types, indexes and grants stay.
    """
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))
