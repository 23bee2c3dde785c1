"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained with FTRL-proximal: every weight has
its own learning rate, and an L1 penalty keeps weights at exactly zero until
their feature has earned one.  What is left is small enough to travel with the
tasks that score all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import map_batches, stash

WORD = re.compile(r"\w+")
#: Features are hashed to this many bits, which also bounds the model.
BITS = 22
#: Odd multipliers that tell the places of a word in a pair apart.
FIRST, SECOND, SKIPPED = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: At most this many labelled rows are used for training, those with the smallest id hashes.
TRAINING_ROWS = 16_384
PASSES, RATE, SMOOTH, L1, L2 = 6, 2.0, 1.0, 6.0, 0.1


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, one after the other, and the text that each belongs to.

    A text's features are its words, pairs of neighbouring words, and pairs with
    one word skipped, in lower case.
    """
    words = [WORD.findall((t or "").lower()) for t in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(sizes.sum(), dtype=object)
    flat[:] = [w for row in words for w in row]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    found, owners = [hashes * FIRST], [owner]
    for step, factor in ((1, SECOND), (2, SKIPPED)):
        same = owner[step:] == owner[:-step]
        found.append((hashes[:-step] * FIRST + hashes[step:] * factor)[same])
        owners.append(owner[step:][same])
    mixed = np.concatenate(found)
    mixed ^= mixed >> np.uint64(29)
    mixed *= SECOND
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """FTRL-proximal weights for rows of distinct feature numbers; the last weight is the bias."""
    z = np.zeros((1 << BITS) + 1)
    n = np.zeros((1 << BITS) + 1)
    bias = np.array([1 << BITS])
    rows = [np.append(r, bias) for r in rows]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = ns + slope * slope
            z[at] = zs + slope - (np.sqrt(grown) - np.sqrt(ns)) / RATE * w
            n[at] = grown
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Fit the model on labelled documents; return its non-zero weights as ``(feature, weight)``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored
    and an id with several labels takes the highest.  At most ``max_rows`` ids
    are used.  Features are made in parallel; one task then learns from them.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, owner = features(batch.column(2).to_pylist())
        both = np.unique(owner << BITS | found)
        offsets = np.searchsorted(both >> BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array((both & ((1 << BITS) - 1)).astype(np.int32)))
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.int32()), lists], ["doc_id", "toxic", "features"])

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, truth = [], []
        for batch in batches:
            flat = batch.column(2).flatten().to_numpy()
            rows += [x.copy() for x in np.split(flat, np.cumsum(batch.column(2).value_lengths().to_numpy())[:-1])]
            truth.append(batch.column(1).to_numpy())
        if rows:
            weights = fit(rows, np.concatenate(truth))
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    rows = map_batches(known, hashed, "doc_id long, toxic int, features array<int>")
    return rows.repartition(1).sortWithinPartitions("doc_id", F.size("features")).mapInArrow(learned, "feature long, weight double")


def score(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``, from 0 to 1; higher is likelier toxic.

    ``weights`` has at most ``2 ** BITS + 1`` rows, whatever it was trained on.
    A text without words gets the score of the bias alone.
    """
    model = weights.toPandas()
    at, weight = model["feature"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << BITS) + 1)
        table[at] = weight
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                found, owner = features(batch.column(1).to_pylist())
                heavy = table[found] != 0
                both = np.unique(owner[heavy] << BITS | found[heavy])
                total = np.bincount(both >> BITS, table[both & ((1 << BITS) - 1)], minlength=batch.num_rows) + table[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Train on a fifth left out, then score every document.

    Ids whose CRC-32 (as decimal text) is divisible by five are held out of
    training, so their scores can be judged.  Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of one half on).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = stash(train(docs, labels.where(~held_out), max_rows), "toxicity-weights")
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
