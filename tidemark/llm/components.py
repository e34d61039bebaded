"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest one around each node.

    ``large`` moves the greater neighbours of every node, otherwise the
    smaller ones.  Minima are pre-aggregated, so a node with very many
    links costs each task one row.
    """
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")) \
        .select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``links`` has the columns ``a`` and ``b``.  Nodes that are their own
    root are left out.  Each round is written to the shared folder, and the
    rounds end when a round leaves the links as they were.
    """
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    links = scratch.keep(links.where("a <> b").distinct(), "links")
    seen = None
    while (now := tuple(links.agg(*digest).first())) != seen:
        seen = now
        if not now[0]:
            break
        links = scratch.keep(_stars(_stars(links, True), False), "stars")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
