"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every tidemark job relies on: UTC wall clock for step logs and
# timestamps, adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()



def work_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else ``spark.sql.warehouse.dir``.

    Job warehouses, stream checkpoints and lineage cuts all live below it,
    so on a cluster every executor must reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def utc_now() -> datetime:
    """Naive UTC wall-clock time, the form stored in timestamp_ntz columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def unique_suffix() -> str:
    """A sortable, collision-free name part: UTC time plus a random tag."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one job run below the shared working folder."""
    return f"{work_root(spark)}/tidemark/{label}-{unique_suffix()}"


def checkpointed(df):
    """``df`` materialised in the shared working folder, with its lineage cut.

    Uses Spark's reliable checkpoint; the checkpoint folder is placed below
    ``spark.checkpoint.dir`` when the context has none yet.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/tidemark/rdd-checkpoints")
    return df.checkpoint(eager=True)
