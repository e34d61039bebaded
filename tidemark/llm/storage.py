"""Intermediate tables below the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


_made: ContextVar[list[Scratch] | None] = ContextVar("made", default=None)


class Scratch:
    """A folder for the intermediate tables of one run.

    Writing a table cuts its lineage and survives lost executors, because
    the folder lies below ``spark.checkpoint.dir``, which all of them share.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self.written = 0
        made = _made.get()
        if made is not None:
            made.append(self)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once and read back."""
        self.written += 1
        path = f"{self.folder}/{self.written:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        """Remove the tables; nothing may read them afterwards."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete at the end of the block what operators kept in it.

    Results that leave the block must have been written elsewhere by then.
    """
    made: list[Scratch] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for scratch in made:
            scratch.delete()
