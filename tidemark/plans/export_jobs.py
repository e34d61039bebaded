"""Backup and demonstration-data jobs over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import DEFAULT_AS_OF, MONITORED_TABLES, SOURCE_TABLES
from tidemark.session import run_folder, utc_now
from tidemark.sources import seed, snapshot
from tidemark.sources.files import SourceFolder
from tidemark.plans.load_jobs import open_warehouse


def snapshot_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Gzip-compressed copies of the eight tables under ``out_dir/STAMP``.

    Without ``out_dir`` the snapshot goes to a new folder below the shared
    working folder.
    """
    t = SourceFolder(spark, folder)
    out_dir = out_dir or run_folder(spark, "snapshots")
    return snapshot.snapshot_export(spark, {n: t.raw(n) for n in MONITORED_TABLES}, out_dir,
                                    utc_now())


SEED_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("seeded_rows", T.LongType()),
])


def seed_demo_source(spark: SparkSession, folder: str, today: date = DEFAULT_AS_OF
                     ) -> DataFrame:
    """Fill each empty source table with the demonstration rows.

    Tables that already hold rows are left alone.  Returns per source table
    the rows it had, the rows added and the rows it has now.
    """
    wh = open_warehouse(spark, folder, "seed_demo_source", SOURCE_TABLES)
    demo = seed.demo_frames(spark, today)
    summary = []
    for name in SOURCE_TABLES:
        added = wh.replace(name, demo[name]).rows if wh.read(name).isEmpty() else 0
        summary.append((name, added))
    counts = [wh.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_after"))
              for n in SOURCE_TABLES]
    after = counts[0].unionByName(counts[1]).unionByName(counts[2])
    seeded = spark.createDataFrame(summary, SEED_SUMMARY_SCHEMA)
    return seeded.join(after, "table_name").select(
        "table_name", (F.col("rows_after") - F.col("seeded_rows")).alias("rows_before"),
        "seeded_rows", "rows_after")
