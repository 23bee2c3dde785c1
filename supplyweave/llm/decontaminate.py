"""Find training documents that hold passages of benchmark items, also edited ones.

Rare word sequences of the items are seeds.  Spark joins them to the passages of
the documents that hold them, and each passage is aligned with its items
(Smith-Waterman), which tolerates words that were replaced, added or left out.

A sequence is rare if few items share it and if it stands between few different
pairs of words in the documents.  Copies of an item repeat its words together
with their neighbours, so an item stays rare however often it was copied, while
"one of the" does not.  Every place of an item takes the shortest sequence from
there on that is rare, so each part of it has seeds and partial copies are found.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyweave.llm.common import Filter, map_batches, row_key, stash

WORD = re.compile(r"\w+")
#: Words of a seed: the shortest first, each twice as long as the one before.
SEED_WORDS = (3, 6, 12)
#: More items than this share a common sequence, such as an instruction.
COMMON_ITEMS = 100
#: A common sequence stands between more different pairs of words than this, and than this share of all documents.
COMMON_PLACES, COMMON_SHARE = 100, 0.001
#: Share of an item's words that must align, less half a word for every edit.
MIN_SHARE = 0.5
#: As many aligned words are a leak however long the item is: an excerpt of this length is hardly ever chance.
MIN_WORDS = 13
MISMATCH = GAP = 0.5
#: Windows start at multiples of this many words.
GRID = 8
#: Words of windows aligned at a time.
CELLS = 1_000_000


def read(text: str | None) -> np.ndarray:
    """A number from 1 for every word, the same on all machines."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, words)), dtype=np.uint32, count=len(words))
    return (hashes % (2**31 - 1) + 1).astype(np.int32)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _code(threes: np.ndarray, level: int, at: np.ndarray) -> np.ndarray:
    """Numbers of the sequences of one length that start at the places ``at``, from those of three words."""
    if level == 0:
        return threes[at]
    return _mix(_code(threes, level - 1, at), _code(threes, level - 1, at + SEED_WORDS[level - 1]))


def sequences(words: np.ndarray, known: Filter | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and numbers of the word sequences of every length in ``SEED_WORDS``.

    With ``known``, a filter of all sequences of the items, only those in it: a
    longer one can only start where a shorter one was found.
    """
    w = words.astype(np.uint64)
    threes = _mix(_mix(w[:-2], w[1:-1]), w[2:])
    at, found = np.arange(len(threes)), []
    for level, size in enumerate(SEED_WORDS):
        at = at[at + size <= len(words)]
        codes = _code(threes, level, at)
        if known:
            there = known.places(codes)
            at, codes = at[there], codes[there]
        found.append((at, codes))
    return found


def _item_sequences(items: DataFrame) -> DataFrame:
    """``(item, at, level, code)``: every sequence of every item, by its place and the index of its length."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [np.zeros((0, 4), dtype=np.int64)]
        for item, words in zip(batch.column(0).to_pylist(), batch.column(1)):
            for level, (at, codes) in enumerate(sequences(np.array(words.as_py(), dtype=np.int32))):
                parts.append(np.stack([np.full(len(at), item), at, np.full(len(at), level), codes.view(np.int64)], axis=1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts).T], ["item", "at", "level", "code"])

    return map_batches(items, run, "item long, at long, level long, code long")


def _number(docs: DataFrame, known: Filter) -> DataFrame:
    """The documents that hold known sequences, as numbers, with those sequences.

    ``codes`` has the sequences, ``places`` where they start, and ``around`` a
    number for the pair of words around each.  Texts are split only here: all
    later steps read this table.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        source, lists = [], ([], [], [], [])
        for row, text in enumerate(batch.column(2).to_pylist()):
            words = read(text)
            found = sequences(words, known)
            if not any(len(at) for at, _ in found):
                continue
            padded = np.r_[0, words, 0].astype(np.uint64)
            around = [_mix(padded[at], padded[at + size + 1]) for size, (at, _) in zip(SEED_WORDS, found)]
            places, codes = (np.concatenate(part) for part in zip(*found))
            source.append(row)
            for column, values in zip(lists, (words, places.astype(np.int32), codes.view(np.int64), np.concatenate(around).view(np.int64))):
                column.append(values)
        rows = pa.array(source, pa.int64())
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
        columns = [pa.array(column, pa.list_(kind)) for column, kind in zip(lists, types)]
        names = ["doc_id", "row", "words", "places", "codes", "around"]
        return pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *columns], names)

    schema = "doc_id long, row struct<a:bigint,b:bigint>, words array<int>, places array<int>, codes array<bigint>, around array<bigint>"
    return map_batches(docs, run, schema)


def choose_seeds(every: DataFrame, numbered: DataFrame, n_docs: int) -> DataFrame:
    """``(code, item, at)``: for each place of an item the shortest rare sequence, if any document has it.

    ``every`` has all sequences of the items, ``numbered`` those that occur in
    any of ``n_docs`` documents.  An item without any rare sequence keeps its
    longest ones.
    """
    limit = max(COMMON_PLACES, COMMON_SHARE * n_docs)
    there = numbered.select(F.inline(F.arrays_zip(F.col("codes").alias("code"), "around")))
    places = there.groupBy("code").agg(F.approx_count_distinct("around", 0.1).alias("places"))
    shared = every.groupBy("code").agg(F.count_distinct("item").alias("items"))
    rare = (F.col("items") <= COMMON_ITEMS) & (F.coalesce("places", F.lit(0)) <= limit)
    rated = every.join(shared, "code").join(places, "code", "left").withColumn("rare", rare)
    item = Window.partitionBy("item")
    rated = rated.withColumn("any_rare", F.max("rare").over(item)).withColumn("longest", F.max("level").over(item))
    usable = rated.where(F.col("rare") | (~F.col("any_rare") & (F.col("level") == F.col("longest"))))
    chosen = usable.groupBy("item", "at").agg(F.min(F.struct("level", "code", "places")).alias("seed"))
    return stash(chosen.where("seed.places > 0").select("seed.code", "item", "at"), "seeds")


def _passages(numbered: DataFrame, seeds: Filter, reach: int) -> DataFrame:
    """The parts of documents within ``reach`` words of a seed, as numbers, with the seeds in them and their places."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        source, first, words_in, codes_in, places_in = [], [], [], [], []
        for row in range(batch.num_rows):
            words, at, code = (batch.column(name)[row].values.to_numpy() for name in ("words", "places", "codes"))
            there = seeds.places(code.view(np.uint64))
            if not len(there):
                continue
            at, code = at[there], code[there]
            order = np.argsort(at, kind="stable")
            at, code = at[order], code[order]
            cuts = np.flatnonzero(np.diff(at) > 2 * reach) + 1
            for places, codes in zip(np.split(at, cuts), np.split(code, cuts)):
                start = max(int(places[0]) - reach, 0)
                source.append(row)
                first.append(start)
                words_in.append(words[start : places[-1] + reach])
                codes_in.append(codes)
                places_in.append(places)
        rows = pa.array(source, pa.int64())
        columns = [
            batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first, pa.int64()),
            pa.array(words_in, pa.list_(pa.int32())), pa.array(codes_in, pa.list_(pa.int64())), pa.array(places_in, pa.list_(pa.int32())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "first", "passage", "codes", "places"])

    schema = "doc_id long, row struct<a:bigint,b:bigint>, first long, passage array<int>, codes array<bigint>, places array<int>"
    return map_batches(numbered.select("doc_id", "row", "words", "places", "codes"), run, schema)


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of each item (a row, padded with -1) with its window (padded with 0).

    A shared word counts 1; a replaced, added or missing one costs one half.
    """
    columns = np.arange(windows.shape[1]) * GAP
    above = np.zeros((len(items), windows.shape[1] + 1), dtype=np.float32)
    best = np.zeros(len(items), dtype=np.float32)
    for i in range(items.shape[1]):
        same = windows == items[:, i, None]
        row = np.maximum(above[:, :-1] + np.where(same, 1, -MISMATCH), above[:, 1:] - GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + columns, axis=1) - columns  # gaps along the row
        row[items[:, i] < 0] = 0
        above[:, 1:] = row
        best = np.maximum(best, row.max(axis=1))
    return best


def _matrix(lists: pa.ListArray, pad: int) -> np.ndarray:
    """Lists of numbers as rows of equal length."""
    size = lists.value_lengths().to_numpy()
    rows = np.full((len(lists), size.max()), pad, dtype=np.int64)
    rows[np.arange(size.max()) < size[:, None]] = lists.flatten().to_numpy()
    return rows


def _shared_words(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words of each item occur in its window: no alignment can score more."""
    row = np.arange(len(items))[:, None] * (max(items.max(), windows.max()) + 2)
    there = np.sort(windows + row, axis=1).ravel()
    wanted = items + row
    found = there[np.minimum(np.searchsorted(there, wanted), len(there) - 1)] == wanted
    return (found & (items > 0)).sum(axis=1)


def _aligned(pairs: DataFrame, min_share: float, min_words: float) -> DataFrame:
    """The pairs whose ``words`` align well enough with ``near``, with the share that does."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        size = batch.column("words").value_lengths().to_numpy()
        width = batch.column("near").value_lengths().to_numpy()
        order = np.argsort(-width, kind="stable")
        score = np.zeros(len(size))
        at = 0
        while at < len(order):
            part = order[at : at + max(1, CELLS // int(width[order[at]]))]
            at += len(part)
            item, window = _matrix(batch.column("words").take(pa.array(part)), -1), _matrix(batch.column("near").take(pa.array(part)), 0)
            most = _shared_words(item, window)
            able = (most / size[part] >= min_share) | (most >= min_words)
            if able.any():
                score[part[able]] = align(item[able], window[able])
        kept = pa.array(np.flatnonzero((score / size >= min_share) | (score >= min_words)))
        columns = [batch.column(name).take(kept) for name in ("doc_id", "row", "item")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(score / size).take(kept)], ["doc_id", "row", "item", "share"])

    return map_batches(pairs, run, "doc_id long, row struct<a:bigint,b:bigint>, item long, share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_words: float = MIN_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the share of the item that aligns.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``row``, a key of
    the document's row, ``item_id`` and ``share``; equal rows count once.  A
    document holds an item if ``min_share`` of the item aligns, or ``min_words``
    words of it.  Case and punctuation do not matter.  Items of fewer than three
    words cannot be told from chance and match nothing; neither do null and empty
    texts, nor copies that kept only common sequences of an item.
    """
    source = docs.select(F.col("doc_id").cast("long"), row_key("doc_id", "text").alias("row"), "text")
    named = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.xxhash64("text").alias("item"), "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pa.array([read(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column(0), words], ["item", "words"])

    texts = map_batches(named.select("item", "text").dropDuplicates(["item"]), run, "item long, words array<int>")
    items = stash(texts.where(F.size("words") >= SEED_WORDS[0]), "benchmark-items")
    every = stash(_item_sequences(items), "item-sequences")
    known = Filter(every)
    numbered = stash(_number(source, known), "numbered-documents")
    seeds = choose_seeds(every, numbered, docs.count())
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = stash(_passages(numbered, Filter(seeds), 2 * longest + GRID), "passages")

    hits = passages.select("row", "first", F.explode(F.arrays_zip("codes", "places")).alias("hit"))
    start = F.floor((F.col("places") - F.col("at")) / GRID) * GRID
    pairs = hits.select("row", "first", "hit.*").withColumnRenamed("codes", "code").join(seeds, "code")
    pairs = pairs.select("row", "first", "item", start.alias("start")).distinct()
    # a window leaves room for as many added words as the item has, on both sides of the seed
    size = F.size("words")
    near = F.slice("passage", F.greatest(F.col("start") - size - F.col("first"), F.lit(0)).cast("int") + 1, 3 * size + GRID)
    held = passages.select("doc_id", "row", "first", "passage").distinct()
    pairs = pairs.join(held, ["row", "first"]).join(items, "item").select("doc_id", "row", "item", "words", near.alias("near"))
    found = _aligned(pairs, min_share, min_words).join(named.select("item", "item_id").distinct(), "item")
    return stash(found.groupBy("doc_id", "row", "item_id").agg(F.max("share").alias("share")), "leaks")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_words: float = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, min_share, min_words).select(F.col("row").alias("_row")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text").alias("_row"))
    return keyed.join(leaks, "_row", "left_anti").select("doc.*")
