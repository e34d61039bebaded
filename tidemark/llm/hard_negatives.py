"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are joined by short edges into spanning trees.  Only a tree's root is
scored against every candidate.  A step along an edge changes the score of a
candidate by at most the edge's length times the candidate's norm, so each
child inherits bounds from its parent.  It rescores only the candidates whose
bounds overlap the scores it looks for.  The closer the anchors are to each
other, the fewer these are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch
from tidemark.llm.vectors import finite, matrix, one_per_id, padded, through_groups

#: Candidates in a block, on average.  A block is one task.
BLOCK_ROWS = 8192
#: Anchors in a spanning tree.
TREE = 256
#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties exact.
SCALE = 256


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Node, parent and edge length of a shortest spanning tree, parents first; the root's parent is -1."""
    far = np.full(len(points), np.inf)
    parent = np.full(len(points), -1)
    left = np.ones(len(points), bool)
    tree = []
    for _ in range(len(points)):
        node = int(np.where(left, far, np.inf).argmin()) if tree else 0
        tree.append((node, int(parent[node]), float(far[node])))
        left[node] = False
        gaps = np.sqrt(((points - points[node]) ** 2).sum(1))
        nearer = left & (gaps < far)
        far[nearer], parent[nearer] = gaps[nearer], node
    return tree


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties in order of place."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")[:count]]


class Block:
    """The candidates of one task, in order of their ids."""

    def __init__(self, members: pa.Table):
        ids = members.column("vec_id").to_numpy()
        order = np.argsort(ids)
        self.ids = ids[order]
        self.labels = members.column("label").to_numpy()[order]
        self.points = np.floor(SCALE * matrix(members.column("vector").combine_chunks()))[order]
        self.norms = np.sqrt((self.points ** 2).sum(1))

    def positives(self, anchor: int, label: int, point: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
        """Id and score of the best other rows with the anchor's label."""
        same = np.flatnonzero((self.labels == label) & (self.ids != anchor))
        scores = self.points[same] @ point
        for k in _highest(scores, count):
            yield int(self.ids[same[k]]), int(scores[k])

    def negatives(self, points: np.ndarray, labels: np.ndarray, positives: list[list[dict]], count: int, low: int,
                  high: int) -> Iterator[tuple[int, int, int, int]]:
        """For the anchors of one tree: anchor's place, positive's place, and id and score of a negative."""
        bounds = {}
        for node, parent, length in spanning_tree(points):
            wanted = [p["score"] for p in positives[node]]
            if parent < 0:
                least = most = self.points @ points[node]
                near = np.ones(len(self.ids), bool)
            else:
                # A little more than the edge allows, against rounding.
                slack = length * (1 + 1e-9) * self.norms + 1e-3
                least, most = bounds[parent][0] - slack, bounds[parent][1] + slack
                near = (100 * most >= low * min(wanted)) & (100 * least <= high * max(wanted))
                least[near] = most[near] = self.points[near] @ points[node]
            bounds[node] = least, most
            at = np.flatnonzero(near & (self.labels != labels[node]))
            scores = least[at].astype(np.int64)
            order = np.argsort(-scores, kind="stable")
            at, scores = at[order], scores[order]
            for k, score in enumerate(wanted):
                for n in np.flatnonzero((low * score <= 100 * scores) & (100 * scores <= high * score))[:count]:
                    yield node, k, int(self.ids[at[n]]), int(scores[n])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _find_positives(count: int) -> Callable:
    def prepare(members: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        block = Block(members)

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            points = np.floor(SCALE * matrix(batch.column("vector")))
            anchors = zip(batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), points)
            yield _batch([(anchor, *found) for anchor, label, point in anchors
                          for found in block.positives(anchor, label, point, count)],
                         ["anchor_id", "vec_id", "score"])

        return answer

    return prepare


def _find_negatives(count: int, low: int, high: int) -> Callable:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def prepare(members: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        block = Block(members)

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, batch.num_rows, TREE):
                part = batch.slice(start, TREE)
                ids, positives = part.column("vec_id").to_pylist(), part.column("positives").to_pylist()
                found = block.negatives(np.floor(SCALE * matrix(part.column("vector"))),
                                        part.column("label").to_numpy(), positives, count, low, high)
                yield _batch([(ids[a], positives[a][p]["vec_id"], positives[a][p]["score"], negative, score)
                              for a, p, negative, score in found], names)

        return answer

    return prepare


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score less by a margin.

    Both tables have ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  The positives of an anchor are the ``positives`` other rows
    of its label with the highest inner products.  Its negatives score from
    ``low`` to ``high`` percent of the positive, highest first.  Ties go to
    the smaller id.  Scores are exact while they stay below 2**53.

    Rows without an id or label, or with a null vector or a null or
    non-finite component, take no part.  Repeated rows count once, and a
    shorter vector counts as if it ended in zeros.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"),
                             F.col("label").cast("long"))
        return one_per_id(table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))))

    scratch = Scratch(rows.sparkSession, "hard-negatives")
    rows, anchors = scratch.keep(usable(rows), "rows"), scratch.keep(usable(anchors), "anchors")
    sizes = [t.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first() for t in (rows, anchors)]
    width = max(s["width"] or 1 for s in sizes)
    blocks = -(-sizes[0]["n"] // block_rows) or 1
    dealt = padded(rows, "vector", width).withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = padded(anchors, "vector", width)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = through_groups(dealt, anchors, blocks, ["vec_id"], _find_positives(positives),
                           "anchor_id long, vec_id long, score long")
    chosen = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    with_positives = scratch.keep(anchors.join(chosen, "vec_id"), "positives")

    # Anchors with the same signs in their first components are near each other, and so share a tree.
    asking = with_positives.withColumn("signs", F.transform(F.slice("vector", 1, 16), lambda x: x > 0))
    none = {c: F.lit(None).cast(asking.schema[c].dataType) for c in ("positives", "signs")}
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (through_groups(dealt.withColumns(none), asking, blocks, ["signs", "vec_id"],
                           _find_negatives(negatives, low, high),
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
