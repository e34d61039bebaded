"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places within a shard are dealt out in so many parts, so no task orders a whole shard.
SLOT_PARTS = 1024


def _arrival(key: Column, shard: int, weight: float) -> Column:
    """When ``shard`` would claim ``key``: exponential times whose rate is the shard's weight."""
    top = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return -F.log((top + 0.5) / float(1 << 53)) / F.lit(float(weight))


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard that claims ``key`` first.

    The choice depends on the key and the weights alone.  A shard added at
    the end takes keys only for itself, in proportion to its weight.
    """
    claims = [F.struct(_arrival(key, k, w).alias("at"), F.lit(k).alias("shard")) for k, w in enumerate(weights)]
    return (F.least(*claims) if len(claims) > 1 else claims[0])["shard"]


def sharded_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Every row of ``docs`` with its shard, and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` (``key``: the id and the shards decide),
    ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard`` (the shard if one more of mean weight were added).

    A null text has no bytes.  Rows without ``doc_id`` share one shard, and
    so do rows that repeat an id; each has a slot of its own.
    """
    key = F.col("doc_id")
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS))
    data = F.coalesce("text", F.lit("")).cast("binary")
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        shard_of(key, weights).alias("shard"), shard_of(key, grown).alias("grown_shard"), part.alias("part"))
    counts = docs.select(shard_of(key, weights).alias("shard"), part.alias("part")) \
        .groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    return placed.withColumn("rank", F.row_number().over(within)).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("rank") - 1).cast("long").alias("slot"), "grown_shard")
