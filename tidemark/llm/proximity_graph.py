"""Nearest neighbours by walking a graph of diverse near neighbours.

Vectors are dealt to shards.  In each shard every vector gets a few directed
edges: a greedy walk through the graph so far proposes neighbours, and
pruning drops a proposal if a nearer kept one leads towards it.  With the
relaxed rule (``RELAXED``), some long edges stay, so walks cross the shard in
few steps.  A query walks the graph of every shard with a beam of the best
vectors seen, and the best of all shards are its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import Scratch
from tidemark.llm.vectors import finite, matrix, one_per_id, padded, through_groups

#: Vectors in a shard, on average.  A shard is one task, of about 20 MB for 64 components.
SHARD_ROWS = 8192
#: Edges a vector has after pruning, edges at which it is pruned again, and the beam that proposes them.
DEGREE, MOST_EDGES, BUILD_BEAM = 32, 48, 48
#: Vectors a query keeps in sight.
SEARCH_BEAM = 128
#: A proposal is dropped if a kept neighbour is so many times nearer to it than the vector itself.
RELAXED = 1.2
#: Vectors handled at once, and beam entries whose edges they follow in a step.
BATCH, STEP = 256, 4


class Graph:
    """A directed graph over the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.edges = np.full((len(points), MOST_EDGES), -1, np.int32)
        self.entries = np.arange(min(len(points), 8))
        done = min(len(points), DEGREE + 1)
        for k in range(done):
            self.edges[k, :done - 1] = np.delete(np.arange(done), k)
        # Each round adds at most as many vectors as the graph has, since those of a round can't see each other.
        while done < len(points):
            more = min(len(points) - done, done, BATCH)
            self._connect(np.arange(done, done + more))
            done += more

    def _far(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own row of nodes; infinite for missing ones."""
        far = np.full(nodes.shape, np.inf, np.float32)
        row, column = np.nonzero(nodes >= 0)
        there = nodes[row, column]
        gaps = self.points[there]
        gaps -= queries[row]
        far[row, column] = np.einsum("ij,ij->i", gaps, gaps)
        return far

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes that a walk meets, nearest first, and their squared distances (-1: no more)."""
        count, width = len(queries), max(width, 2 * len(self.entries), 2 * STEP)
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.points) + 1), bool)   # the last column stands for missing nodes
        seen[:, -1] = True
        beam = np.full((count, width), -1, np.int64)
        far = np.full((count, width), np.inf, np.float32)
        beam[:, :len(self.entries)] = self.entries
        far[:, :len(self.entries)] = self._far(queries, beam[:, :len(self.entries)])
        seen[:, self.entries] = True
        walked = beam < 0
        active = np.arange(count)
        while len(active):
            open_far = np.where(walked[active], np.inf, far[active])
            picks = np.argpartition(open_far, STEP, 1)[:, :STEP]
            fresh = np.take_along_axis(open_far, picks, 1) < np.inf
            some = fresh.any(1)
            active, picks, fresh = active[some], picks[some], fresh[some]
            if not len(active):
                break
            at = active[:, None]
            walked[at, picks] = True
            new = np.where(fresh[:, :, None], self.edges[beam[at, picks]], -1).reshape(len(active), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[at, new]] = -1
            seen[at, new] = True
            both = np.concatenate([beam[active], new], 1)
            distances = np.concatenate([far[active], self._far(queries[active], new)], 1)
            done = np.concatenate([walked[active], new < 0], 1)
            best = np.argpartition(distances, width - 1, 1)[:, :width]
            beam[active] = np.take_along_axis(both, best, 1)
            far[active] = np.take_along_axis(distances, best, 1)
            walked[active] = np.take_along_axis(done, best, 1)
        order = np.argsort(far, 1, kind="stable")
        return beam[rows, order], far[rows, order]

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """At most ``DEGREE`` diverse neighbours for each node out of its proposals (-1: none)."""
        proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), 1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        far = self._far(self.points[nodes], proposed)
        order = np.argsort(far, 1, kind="stable")
        proposed, far = np.take_along_axis(proposed, order, 1), np.take_along_axis(far, order, 1)
        vectors, squares = self.points[proposed], self.squares[proposed]
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        alive = proposed >= 0
        kept = np.full((len(nodes), MOST_EDGES), -1, np.int32)
        rows = np.arange(len(nodes))
        for k in range(DEGREE):
            first = alive.argmax(1)
            has = alive[rows, first]
            if not has.any():
                break
            kept[has, k] = proposed[rows, first][has]
            covered = RELAXED ** 2 * between[rows, first] <= far
            alive &= ~(covered & has[:, None])
            alive[rows, first] = False
        return kept

    def _connect(self, nodes: np.ndarray) -> None:
        """Give ``nodes`` new edges, and their neighbours edges back."""
        near, _ = self.search(self.points[nodes], BUILD_BEAM)
        self.edges[nodes] = self._prune(nodes, np.concatenate([near, self.edges[nodes]], 1))
        ends = self.edges[nodes].ravel()
        starts = np.repeat(nodes, MOST_EDGES)
        new = (ends >= 0) & ~(self.edges[ends] == starts[:, None]).any(1)
        order = np.argsort(ends[new], kind="stable")
        starts, ends = starts[new][order], ends[new][order]
        targets, first, counts = np.unique(ends, return_index=True, return_counts=True)
        have = (self.edges[targets] >= 0).sum(1)
        fits = have + counts <= MOST_EDGES
        place = np.arange(len(ends)) - np.repeat(first - have, counts)
        free = np.repeat(fits, counts)
        self.edges[ends[free], place[free]] = starts[free]
        targets, first, counts = targets[~fits], first[~fits], counts[~fits]
        for k in range(0, len(targets), BATCH):
            some, more = targets[k:k + BATCH], counts[k:k + BATCH, None]
            column = np.arange(more.max())
            back = np.where(column < more, starts[np.minimum(first[k:k + BATCH, None] + column, len(starts) - 1)], -1)
            self.edges[some] = self._prune(some, np.concatenate([self.edges[some], back], 1))

def _shard_answers(k: int, beam: int) -> Callable:
    """Searches one shard: builds its graph, then answers queries in batches."""

    def build(members: pa.Table) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        members = members.combine_chunks()
        ids = members.column("vec_id").to_numpy()
        vectors = matrix(members.column("vector").combine_chunks())
        # Copies of a vector are one node.
        order = np.lexsort([ids, *vectors.T[::-1]])
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(1)
        first = np.append(np.flatnonzero(new), len(ids))
        # Nodes enter the graph in random order, so that early edges reach everywhere.
        shuffled = np.random.default_rng(0).permutation(len(first) - 1)
        nodes = vectors[first[:-1]][shuffled]
        graph = Graph(nodes)

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            askers = batch.column("vec_id").to_numpy()
            queries = matrix(batch.column("vector"))
            for at in range(0, len(askers), BATCH):
                near, _ = graph.search(queries[at:at + BATCH].astype(np.float32), beam)
                out = []
                for asker, query, found in zip(askers[at:at + BATCH], queries[at:at + BATCH], near):
                    found = found[found >= 0]
                    score = np.sqrt(((nodes[found] - query) ** 2).sum(1))
                    copies = [ids[first[n]:first[n + 1]] for n in shuffled[found]]
                    near_ids = np.concatenate(copies)
                    scores = np.repeat(score, [len(c) for c in copies])
                    scores, near_ids = scores[near_ids != asker], near_ids[near_ids != asker]
                    best = np.lexsort([near_ids, scores])[:k]
                    out.append((np.full(len(best), asker), near_ids[best], scores[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

        return answer

    return build


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
            beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest rows to each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    A query's own id is never its neighbour, and equal distances go to the
    smaller id.  Vectors that are null, zero or hold a null or non-finite
    component take no part, repeated rows count once, and a vector shorter
    than others counts as if it ended in zeros.  Nearly all true neighbours
    are found; a wider ``beam`` finds more.  Scores are exact.

    Of equal vectors only the ``k`` + 1 smallest ids are indexed, since no
    other can be among the ``k`` nearest of any query.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        nonzero = F.exists("vector", lambda x: x != 0)
        return one_per_id(table.where(F.col("vec_id").isNotNull() & finite(F.col("vector")) & nonzero))

    scratch = Scratch(rows.sparkSession, "neighbours")
    rows = scratch.keep(usable(rows), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = scratch.keep(usable(queries), "queries")
    width = max(size["width"] or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    shards = -(-size["n"] // shard_rows) or 1
    copies = Window.partitionBy("vector").orderBy("vec_id")
    members = (padded(rows, "vector", width).withColumn("copy", F.row_number().over(copies))
               .where(F.col("copy") <= k + 1).drop("copy")
               .withColumn("group", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")))
    found = through_groups(members, padded(asked, "vector", width), shards, ["vec_id"], _shard_answers(k, beam),
                           "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
