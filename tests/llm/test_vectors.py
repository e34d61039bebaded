"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import hard_negatives, proximity_graph

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def table(spark, vectors, labels=None):
    return spark.createDataFrame(
        [(k, None if v is None else [None if x is None else float(x) for x in v],
          None if labels is None else labels[k], "x") for k, v in enumerate(vectors)], SCHEMA)


def brute_force(vectors: np.ndarray, queries: range, k: int) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for q in queries:
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [n for n in np.lexsort([np.arange(len(far)), far]) if n != q][:k]
        found[q] = [(int(n), float(far[n])) for n in order]
    return found


@pytest.mark.parametrize("kind", ["even", "clusters", "copies"])
def test_neighbours_are_nearly_those_of_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24))
    if kind == "clusters":
        vectors = rng.normal(size=(12, 24))[rng.integers(12, size=1500)] * 9 + vectors / 20
    if kind == "copies":
        vectors[rng.permutation(1500)[:700]] = vectors[0]
        vectors[1::90] = vectors[1]
    vectors = vectors.astype(np.float32).astype(float)
    rows = table(spark, vectors)
    got = {}
    for r in proximity_graph.nearest(rows.union(rows.limit(40)), rows.where("vec_id % 20 = 0"), shard_rows=500).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    expected = brute_force(vectors, range(0, 1500, 20), 10)
    assert set(got) == set(expected)
    hits = 0
    for q, near in expected.items():
        mine = [got[q][k] for k in range(1, 11)]
        assert mine == sorted(mine, key=lambda x: (x[1], x[0])) and len({n for n, _ in mine}) == 10
        for n, score in mine:
            assert n != q and score == pytest.approx(np.sqrt(((vectors[n] - vectors[q]) ** 2).sum()), abs=1e-12)
        hits += len(set(mine[k][0] for k in range(10)) & {n for n, _ in near})
    assert hits >= 0.95 * 10 * len(expected)


def test_unusable_vectors_take_no_part_and_few_rows_are_all_found(spark):
    odd = [[1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [], [1, 0], [3], [0, 1, 2]]
    rows = table(spark, odd)
    got = [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in proximity_graph.nearest(rows, rows).collect()]
    use = {0: (1, 0, 0), 7: (1, 0, 0), 8: (3, 0, 0), 9: (0, 1, 2)}
    expected = []
    for q, a in use.items():
        near = sorted((float(np.linalg.norm(np.subtract(a, b))), n) for n, b in use.items() if n != q)
        expected += [(q, k + 1, n, pytest.approx(far)) for k, (far, n) in enumerate(near)]
    assert sorted(got) == sorted(expected, key=lambda r: r[:2])
    assert proximity_graph.nearest(rows.limit(0), rows).count() == 0
    assert proximity_graph.nearest(rows, rows.limit(0)).count() == 0


def mined(vectors, labels, anchors) -> list[tuple]:
    points = np.floor(256 * np.array(vectors, np.float32).astype(float))
    out = []
    for a in anchors:
        scores = (points @ points[a]).astype(int)
        order = sorted((n for n in range(len(labels)) if n != a), key=lambda n: (-scores[n], n))
        for p in [n for n in order if labels[n] == labels[a]][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out += [(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_hard_negatives_equal_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    vectors = np.round(centres[rng.integers(6, size=900)] + spread * rng.normal(size=(900, 16)), 2)
    vectors[100:300] = vectors[100]
    labels = [int(x) for x in rng.integers(4, size=900)]
    labels[5], labels[6] = 9, 8
    rows = table(spark, vectors, labels)
    got = hard_negatives.hard_negatives(rows.union(rows.limit(30)), rows.where("vec_id % 5 = 0"), block_rows=250)
    assert sorted(tuple(r) for r in got.collect()) == mined(vectors, labels, range(0, 900, 5))


def test_bounds_spare_most_scores_of_close_anchors():
    rng = np.random.default_rng(8)
    points = np.floor(256 * rng.normal(size=(3000, 16)))
    near = points[0] + rng.integers(-2, 3, size=(50, 16))
    tree = hard_negatives.spanning_tree(near)
    assert sorted(n for n, *_ in tree) == list(range(50)) and tree[0][1] == -1
    scores = points @ near.T
    norms = np.sqrt((points ** 2).sum(1))
    for node, parent, length in tree[1:]:
        assert (np.abs(scores[:, node] - scores[:, parent]) <= length * norms + 1e-6).all()
        assert (2 * length * norms).mean() < np.ptp(scores[:, node]) / 10


def test_hard_negatives_of_odd_rows(spark):
    odd = [[1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [], [1, 0], [0.7], [0.6, 1, 2], [-1, 0]]
    labels = [1, 1, 1, 1, 1, 2, 1, 2, None, 2]
    rows = table(spark, odd, labels)
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(rows, rows).collect())
    use = [k for k in range(10) if k not in (1, 3, 4, 8)]
    dense = [(odd[k] + [0, 0])[:2] for k in use]
    expected = [(use[a], use[p], k, use[n], s, t) for a, p, k, n, s, t in mined(dense, [labels[k] for k in use], range(len(use)))]
    assert got == sorted(expected) and got
    assert hard_negatives.hard_negatives(rows.limit(0), rows).count() == 0
