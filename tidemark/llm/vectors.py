"""Vectors prepared for searches, and a stream of them through bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are present and finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < infinite)), F.lit(False))


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row for each ``vec_id``: repeated rows count once, and of different ones the smallest stays."""
    rest = [c for c in rows.columns if c != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("row")).select("vec_id", "row.*")


def padded(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Vectors of ``width`` components; shorter ones end in zeros."""
    zeros = F.array_repeat(F.lit(0), F.lit(width) - F.size(column)).cast(rows.schema[column].dataType)
    return rows.withColumn(column, F.concat(column, zeros))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(len(column), -1)


def through_groups(members: DataFrame, askers: DataFrame, groups: int, order: list[str],
                   answer: Callable[[pa.Table], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]],
                   schema: str) -> DataFrame:
    """Send all ``askers`` through each group of ``members``.

    Both have the same columns; ``members`` also have the column ``group``,
    from 0 to ``groups`` - 1.  A group is gathered in one task, so it must be
    of bounded size.  ``answer`` prepares it once and returns a function that
    gets the askers in batches, in the given ``order``.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    both = (members.withColumn("asks", F.lit(False))
            .unionByName(askers.withColumn("group", every).withColumn("asks", F.lit(True))))
    dealt = both.repartitionById(groups, F.col("group").cast("int")).sortWithinPartitions("asks", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, ask = [], None
        for batch in batches:
            first = batch.num_rows - int(np.count_nonzero(batch.column("asks").to_numpy(zero_copy_only=False)))
            if first:
                gathered.append(batch.slice(0, first))
            if first < batch.num_rows and gathered:   # an empty group has no answers
                ask = ask or answer(pa.Table.from_batches(gathered, batch.schema))
                yield from ask(batch.slice(first))

    return dealt.mapInArrow(run, schema)
