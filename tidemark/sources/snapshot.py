"""Compressed, time-stamped snapshots of whole tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("row_count", T.LongType())])


def snapshot_stamp(started: datetime) -> str:
    """Folder name of a snapshot: its start time as YYYY-MM-DD_HH-MM-SS."""
    return started.strftime("%Y-%m-%d_%H-%M-%S")


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                    started: datetime, compression: str = "gzip") -> DataFrame:
    """Write every table in full under ``out_dir/STAMP/TABLE`` and return a
    manifest of (table_name, row_count).

    Rows are counted while they are written (one pass per table).  A
    snapshot folder that already exists is never written into, so earlier
    snapshots stay as they were.
    """
    base = f"{out_dir.rstrip('/')}/{snapshot_stamp(started)}"
    counts = []
    for name, df in tables.items():
        obs = Observation(f"snapshot_{name}_{uuid.uuid4().hex[:8]}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").option("compression", compression)
         .parquet(f"{base}/{name}"))
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)
