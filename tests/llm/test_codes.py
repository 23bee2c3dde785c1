"""Vector codes against Lloyd's algorithm with every distance computed. Vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from supplyweave.llm import codes


def plain(points: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks, each part compared with each entry."""
    cut = points.reshape(len(points), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((cut[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1) for p in range(parts)], axis=1)

    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for e in set(found[:, p].tolist()):
                mine = cut[found[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    found = nearest()
    error = sum(((cut[:, p] - books[p][found[:, p]]) ** 2).sum(1) for p in range(parts))
    return found, error, books


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_codes_equal_those_of_full_comparison(spark, spread):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(12, 24))
    vectors = centres[pick.integers(12, size=1500)] + spread * pick.normal(size=(1500, 24))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [None] * 24, 1), (-4, [float("nan")] * 24, 1), (-5, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = codes.compress(table, parts=6, entries=20, rounds=3)
    want, error, books = plain(np.floor(vectors * 256).astype(np.int64), 6, 20, 3)
    got = sorted(found.codes.collect())
    assert (found.books == books).all()
    assert [r.vec_id for r in got] == list(range(1500))
    assert (np.array([r.codes for r in got]) == want).all()
    assert [r.error for r in got] == error.tolist()


def test_trees_cover_their_points_and_settle_most_of_them():
    pick = np.random.default_rng(6)
    centres = pick.integers(-3000, 3000, size=(20, 4))
    points = centres[pick.integers(20, size=3000)] + pick.integers(-20, 20, size=(3000, 4))
    tree = codes.build_tree(points)
    assert sorted(tree.order) == list(range(3000))
    for start, end, radius in zip(tree.start, tree.end, tree.radius):
        ball = points[tree.order[start:end]]
        assert (((ball - ball[0]) ** 2).sum(1) <= radius**2 * (1 + 1e-9)).all()
    start, end, _ = codes.assign(tree, points, centres)
    assert len(start) < 300 and (end - start).sum() == 3000


def test_few_repeated_and_no_vectors(spark):
    rows = [(None, [1e300, -1e300], None), (3, [0.5, 0.25], None), (3, [0.5, 0.25], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert sorted(map(tuple, (r.codes for r in codes.compress(table, parts=2).codes.collect()))) == [(0, 0), (1, 1), (1, 1)]
    assert codes.compress(table.limit(0), parts=2).codes.count() == 0
