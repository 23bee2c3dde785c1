"""Compress vectors to short codes: one byte per part of the vector, from a codebook for each part.

Every vector is cut into equal parts.  A part's code is the number of the nearest
entry of its codebook, and the codebooks are fitted by Lloyd's algorithm: assign
all parts, move every entry to the mean of its parts, repeat.

Comparing every part with every entry is the costly step.  So each block of
vectors gets one cover tree per part: a node stands for a ball of parts around a
centre, and its children lie in balls of half the size.  Where one entry is nearer to the
centre than all others by more than the ball's diameter, it is the nearest to
everything in the ball, and the whole subtree is assigned at once; running sums over the
tree's order give the subtree's sum.  Only balls between two entries are opened,
and only parts that no ball settles are compared one by one.  Trees are built
once and used for every assignment.

Components are whole numbers, so sums and distances are exact and results do not
depend on how vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import map_batches, stash

#: Whole steps per unit of a component, and the largest component in steps (beyond it, components are cut off).
STEPS, LARGEST = 256, 1 << 28
#: Vectors that share a set of trees, members of a ball that is not divided further, and levels of a tree.
BLOCK, LEAF, LEVELS = 4096, 16, 16


@dataclass
class Tree:
    """A cover tree: members in an order in which every ball is one run; the first member of a ball is its centre."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    #: Number of balls on each level, largest balls first.
    level: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows that stand side by side (or broadcast), as whole numbers."""
    total = 0
    for i in range(a.shape[-1]):
        total = total + (a[..., i] - b[..., i]) ** 2
    return total


def build_tree(points: np.ndarray) -> Tree:
    """Cover the points by one ball, then each ball by balls of half the size with centres further apart than that."""
    n = len(points)
    order, start, end = np.arange(n), np.zeros(1, np.int64), np.array([n])
    squared = _squared(points, points[0])
    radius = np.sqrt(squared.max())
    found, reach = [(start, end, np.array([radius]))], radius
    while len(found) < LEVELS:
        size, reach = end - start, reach / 2
        wide = (size > LEAF) & (found[-1][2] > 0)
        if not wide.any():
            break
        ball = np.repeat(np.arange(wide.sum()), size[wide])
        place = np.concatenate([np.arange(a, b) for a, b in zip(start[wide], end[wide])])
        child, open_, turn = np.zeros(len(place), np.int64), np.arange(len(place)), 0
        away = np.zeros(len(place), np.int64)
        while len(open_):  # the first open member of every ball becomes a centre and takes what lies within reach
            _, first, which = np.unique(ball[open_], return_index=True, return_inverse=True)
            squared = _squared(points[order[place[open_]]], points[order[place[open_[first]]]][which])
            near = squared <= reach * reach
            child[open_[near]], away[open_[near]] = turn, squared[near]
            open_, turn = open_[~near], turn + 1
        moved = np.lexsort((child, ball))
        order[place] = order[place[moved]]
        ball, child, away = ball[moved], child[moved], away[moved]
        new = np.flatnonzero(np.r_[True, (ball[1:] != ball[:-1]) | (child[1:] != child[:-1])])
        start = place[new]
        end = start + np.diff(np.r_[new, len(place)])
        found.append((start, end, np.sqrt(np.maximum.reduceat(away, new))))
    starts, ends, radii = (np.concatenate(x) for x in zip(*found))
    return Tree(order, starts, ends, radii, np.array([len(f[0]) for f in found]))


def assign(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for all points of a tree; ties go to the first.

    Returns runs of the tree's order that share an entry, as ``(start, end, entry)``.
    """
    _, first = np.unique(book, axis=0, return_index=True)
    first.sort()
    entries = book[first]  # of equal entries, only the first can win
    starts, ends, picks = [], [], []
    bounds = np.r_[0, np.cumsum(tree.level)]
    ball, alone = np.arange(tree.level[0]), []
    for level in range(len(tree.level)):
        start, end, radius = tree.start[ball], tree.end[ball], tree.radius[ball]
        squared = _squared(points[tree.order[start]][:, None], entries[None])
        pick = squared.argmin(axis=1)
        nearest = np.sqrt(squared[np.arange(len(ball)), pick])
        squared[np.arange(len(ball)), pick] = np.iinfo(np.int64).max
        settled = (radius == 0) | ((nearest + 2 * radius) * (1 + 1e-9) < np.sqrt(squared.min(axis=1)))
        starts.append(start[settled]), ends.append(end[settled]), picks.append(pick[settled])
        start, end = start[~settled], end[~settled]
        if level + 1 == len(tree.level):
            below = np.zeros(0, np.int64)
            leaf = np.ones(len(start), bool)
        else:
            next_start = tree.start[bounds[level + 1] : bounds[level + 2]]
            low, high = np.searchsorted(next_start, start), np.searchsorted(next_start, end)
            leaf = low == high
            below = bounds[level + 1] + np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b in zip(low, high))])
        alone += [np.arange(a, b) for a, b in zip(start[leaf], end[leaf])]
        ball = below
        if not len(ball):
            break
    single = np.concatenate([np.zeros(0, np.int64), *alone])
    pick = _squared(points[tree.order[single]][:, None], entries[None]).argmin(axis=1)
    return np.concatenate([*starts, single]), np.concatenate([*ends, single + 1]), first[np.concatenate([*picks, pick])]


BLOCKS = "ids array<bigint>, labels array<string>, width int, points array<int>, order array<int>, start array<int>, end array<int>, radius array<double>, level array<int>"


def _build_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per block of ``vectors(vec_id, label, vector)``, with its whole-number vectors and a tree per part."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
        points = np.clip(np.floor(flat * STEPS), -LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, parts, -1)
        trees = [build_tree(points[:, part]) for part in range(parts)]
        level = np.zeros((parts, LEVELS), dtype=np.int64)
        for row, tree in zip(level, trees):
            row[: len(tree.level)] = tree.level
        numbers = [points.ravel(), *(np.concatenate([getattr(t, name) for t in trees]) for name in ("order", "start", "end"))]
        whole = pa.array([0, len(points)], pa.int32())
        columns = [*(pa.ListArray.from_arrays(whole, batch.column(i)) for i in (0, 1)), pa.array([points.shape[2]], pa.int32())]
        columns += [pa.array([x], pa.list_(pa.int32())) for x in numbers]
        columns += [pa.array([np.concatenate([t.radius for t in trees])], pa.list_(pa.float64())), pa.array([level.ravel()], pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in BLOCKS.split(", ")])

    return map_batches(vectors.select("vec_id", "label", "vector"), run, BLOCKS, rows=BLOCK)


def _read_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, int, Tree, np.ndarray]]:
    """Every tree of every block: its row, its part, the tree and the part's points."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            points, order, start, end, radius, level = (row.column(i).flatten().to_numpy() for i in range(3, 9))
            width = row.column(2)[0].as_py()
            points, level = points.astype(np.int64).reshape(-1, parts, width), level.reshape(parts, LEVELS)
            order = order.reshape(parts, -1)
            bounds = np.r_[0, np.cumsum(level.sum(axis=1))]
            for part in range(parts):
                mine = slice(bounds[part], bounds[part + 1])
                yield row, part, Tree(order[part], start[mine], end[mine], radius[mine], level[part][level[part] > 0]), points[:, part]


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round of Lloyd's algorithm; entries without parts stay.

    Each task adds up its own blocks, so one row per entry and component leaves it.
    """
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, part, tree, points in _read_blocks(batches, parts):
            start, end, entry = assign(tree, points, books[part])
            upto = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points[tree.order], axis=0)])
            np.add.at(sums[part], entry, upto[end] - upto[start])
            np.add.at(counts[part], entry, end - start)
        cell = np.flatnonzero(np.repeat(counts.ravel() > 0, width))
        columns = [cell, sums.ravel()[cell], np.repeat(counts.ravel(), width)[cell]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "total", "parts"])

    added = blocks.mapInArrow(run, "cell long, total long, parts long").groupBy("cell").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts"))
    out = books.ravel().copy()
    for cell, total, count in added.collect():  # at most one row per number in the codebooks
        out[cell] = total // count
    return out.reshape(books.shape)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


@dataclass
class Compressed:
    #: ``vec_id``, ``label``, ``codes`` (one number per part) and ``error`` (squared distance to the entries).
    codes: DataFrame
    #: ``books[part, entry]`` holds the components of an entry, in steps.
    books: np.ndarray


def compress(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Compressed:
    """Fit codebooks to all vectors of ``table(vec_id, embedding, label)`` and encode each one.

    Components are floored to steps of ``1 / STEPS``.  The codebooks start from
    the vectors with the smallest ids.  Vectors that are null, empty or hold null
    or non-finite components take no part; neither do vectors of another length
    than the longest.  Fewer vectors than ``entries`` make smaller codebooks.
    Repeated ids are vectors of their own, null ids the smallest.  The length
    must be a multiple of ``parts``.
    """
    vectors = table.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = vectors.where(_usable(F.col("vector")))
    width = finite.agg(F.max(F.size("vector"))).first()[0] or parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    kept = finite.where(F.size("vector") == width)
    first = np.array([r.vector for r in kept.orderBy("vec_id", "vector").limit(entries).collect()], dtype=float).reshape(-1, parts, width // parts)
    books = np.clip(np.floor(first * STEPS), -LARGEST, LARGEST).astype(np.int64).transpose(1, 0, 2)
    blocks = stash(_build_blocks(kept, parts), "cover-trees")
    for _ in range(rounds):
        books = _moved(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, part, tree, points in _read_blocks(batches, parts):
            if part == 0:
                codes, error = np.zeros((len(points), parts), np.int32), np.zeros(len(points), np.int64)
            start, end, entry = assign(tree, points, books[part])
            line = np.argsort(start, kind="stable")
            codes[tree.order, part] = np.repeat(entry[line], (end - start)[line])
            error += _squared(points, books[part][codes[:, part]])
            if part + 1 == parts:
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([row.column(0).flatten(), row.column(1).flatten(), lists, pa.array(error)], ["vec_id", "label", "codes", "error"])

    return Compressed(blocks.mapInArrow(run, "vec_id long, label string, codes array<int>, error long"), books)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
