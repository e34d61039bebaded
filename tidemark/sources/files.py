"""Read tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table, keeping its declared columns in declared order.

    Only a projection is added, so Catalyst still prunes columns and pushes
    filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(*[present.get(f.name, f.name) for f in schema.fields])


class SourceFolder:
    """Lazy access to the tables of one folder: ``folder["opr_sales"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, without the declared projection."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
