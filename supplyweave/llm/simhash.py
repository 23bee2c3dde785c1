"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's 64-bit fingerprint is the bitwise majority of its shingle hashes,
so similar documents have fingerprints that differ in few bits.  Two
fingerprints are linked when they differ in at most four bits.

Comparing all pairs is out of the question.  Instead, each fingerprint is cut
into three segments, and each segment is decoded with the perfect binary Golay
code of length 23.  Every 23-bit word lies within three bits of one codeword, so
two words that differ in one bit always have a codeword that is nearest to one
of them and within four bits of the other.  Four differing bits fall on three
segments in one of two ways:

- two segments differ in at most one bit each: the pair of their codeword
  indices (24 bits) is a key that both fingerprints have;
- two segments differ in two bits each: the third is equal and is itself the key.

So no link is missed.  Keys collect fingerprints into small groups, whose
members are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import map_batches, row_key, stash
from supplyweave.llm.components import connected_components

MAX_BITS = 4
#: First bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23, and its length.
GOLAY_POLYNOMIAL, GOLAY_BITS = 0xAE3, 23
#: Groups above this size are compared one member against all others, smaller ones side by side.
WIDE_GROUP = 32
#: A key shared by more fingerprints than this is dealt out in pairs of blocks.
BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text; zero if it has no words.

    ASCII letters are lower-cased, words are split at ASCII white space, and a
    text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, row, fingerprint)`` per row of ``docs``: ``row`` is a key of the row, the fingerprint's bits are a signed long."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
        signed = np.array(values, dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(signed)], ["doc_id", "row", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long"), "text", row_key("doc_id", "text").alias("row"))
    return map_batches(source, run, "doc_id long, row struct<a:bigint,b:bigint>, fingerprint long")


@cache
def _nearest_codeword() -> np.ndarray:
    """For every 23-bit word, the index of the one Golay codeword within three bits of it."""
    index = np.arange(4096, dtype=np.int64)
    words = np.zeros(4096, dtype=np.int64)
    for bit in range(12):
        words ^= np.where(index >> bit & 1, GOLAY_POLYNOMIAL << bit, 0)
    table = np.empty(1 << GOLAY_BITS, dtype=np.int16)
    for weight in range(4):
        for bits in combinations(range(GOLAY_BITS), weight):
            table[words ^ sum(1 << b for b in bits)] = index
    return table


def _nearby_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each word or to a word one bit away; a row has one or six, else -1."""
    flips = np.array([0] + [1 << b for b in range(GOLAY_BITS)])
    found = np.sort(_nearest_codeword()[segment[:, None] ^ flips], axis=1)
    fresh = np.ones(found.shape, dtype=bool)
    fresh[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.full((len(segment), 6), -1, dtype=np.int64)
    out[np.nonzero(fresh)[0], (np.cumsum(fresh, axis=1) - 1)[fresh]] = found[fresh]
    return out


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    bits = prints.view(np.uint64)
    return [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]


def nearest_keys(prints: np.ndarray) -> np.ndarray:
    """The keys of signed 64-bit fingerprints without any differing bit, six each, one after the other."""
    segments = _segments(prints)
    nearest = [_nearest_codeword()[s].astype(np.int64) for s in segments]
    pairs = [tag << 24 | nearest[i] << 12 | nearest[j] for tag, (i, j) in enumerate(combinations(range(3), 2))]
    return np.concatenate(pairs + [tag << 24 | s for tag, s in enumerate(segments, 3)])


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of signed 64-bit fingerprints: ``(key, position of the fingerprint, is it one of its nearest keys)``.

    Two fingerprints within four bits share a key that is a nearest one of at
    least one of them.
    """
    segments = _segments(prints)
    nearby = [_nearby_codewords(s) for s in segments]
    nearest = [_nearest_codeword()[s].astype(np.int64) for s in segments]
    keys, rows, own = [], [], []
    for tag, (i, j) in enumerate(combinations(range(3), 2)):
        a, b = nearby[i][:, :, None], nearby[j][:, None, :]
        there = (a >= 0) & (b >= 0)
        value = (a << 12 | b)[there]
        row = np.nonzero(there)[0]
        keys.append(tag << 24 | value)
        rows.append(row)
        own.append(value == (nearest[i] << 12 | nearest[j])[row])
    for tag, segment in enumerate(segments, 3):
        keys.append(tag << 24 | segment)
        rows.append(np.arange(len(prints)))
        own.append(np.ones(len(prints), dtype=bool))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(own)


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the bits of the absolute value


def _spanning(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever of ``prints`` is connected, without listing every pair of a dense group."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = _differing(rest, at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _links_in_groups(group: np.ndarray, prints: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group`` values (rows are sorted by it)."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    useful = (sizes > 1) & np.logical_or.reduceat(own, starts)
    u, v = [], []
    for start, size in zip(starts[useful & (sizes > WIDE_GROUP)], sizes[useful & (sizes > WIDE_GROUP)]):
        for a, b in _spanning(prints[start : start + size], max_bits):
            u.append(a)
            v.append(b)
    keep = np.repeat(useful & (sizes <= WIDE_GROUP), sizes)
    group, prints = group[keep], prints[keep]
    for step in range(1, WIDE_GROUP):
        same = np.flatnonzero(group[step:] == group[:-step])
        if not len(same):
            break
        a, b = prints[same], prints[same + step]
        near = _differing(a, b) <= max_bits
        u.append(a[near])
        v.append(b[near])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *u]), np.concatenate([none, *v])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    Groups of more than :data:`WIDE_GROUP` members give a spanning set of links
    instead of all pairs.  A key with more than :data:`BLOCK` fingerprints is
    split into blocks, and every pair of blocks is compared in its own group, so
    that no task holds the whole group and no link is lost.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        keys, rows, own = segment_keys(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.astype(np.int32)), pa.array(values[rows]), pa.array(own)], ["key", "fingerprint", "own"]
        )

    def nearest(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = nearest_keys(batch.column(0).to_numpy(zero_copy_only=False))
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32))], ["key"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            part = _group_columns(batch)
            held = part if held is None else tuple(np.concatenate(x) for x in zip(held, part))
            last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            if last:  # the last group may go on in the next batch
                yield _link_batch(*(x[:last] for x in held), max_bits)
                held = tuple(x[last:] for x in held)
        if held is not None and len(held[0]):
            yield _link_batch(*held, max_bits)

    keys = map_batches(prints.select("fingerprint"), keyed, "key int, fingerprint long, own boolean", rows=4096)
    crowded = (
        map_batches(prints.select("fingerprint"), nearest, "key int", rows=4096)
        .groupBy("key").count().where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other) + 1,
    )
    dealt = (
        keys.join(crowded, "key", "left")
        .select("key", "fingerprint", "own", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(cells)).alias("cell"))
        .select((F.col("key").cast("long") * (1 << 32) + F.col("cell")).alias("group"), "fingerprint", "own")
    )
    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(linked, "u long, v long")


def _group_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)


def _link_batch(group: np.ndarray, prints: np.ndarray, own: np.ndarray, max_bits: int) -> pa.RecordBatch:
    u, v = _links_in_groups(group, prints, own, max_bits)
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` per distinct fingerprint; ``root`` names its group, also where no row has an id."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = stash(distinct, "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` (the bits as a signed
    long) and ``component_id``, the smallest ``doc_id`` of the group.  Null and
    empty texts have fingerprint zero and are linked like any other.  Rows
    without a ``doc_id`` take part but never name a group; a group of only such
    rows has a null ``component_id``.
    """
    prints = stash(fingerprints(docs, shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(_groups(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when one document of every group of near copies is kept.

    The document with the smallest ``doc_id`` stays, with all its columns.  Of
    several texts of a group with that id, or in a group without any id, the one
    with the smallest hash stays.  Different groups never share a row, whatever
    their ids.
    """
    prints = stash(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("lone"), "doc_id", "row")).alias("first")
    keep = prints.join(_groups(prints, max_bits), "fingerprint").groupBy("root").agg(first).select(F.col("first.row").alias("_row"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text").alias("_row"))
    return rows.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select("doc.*")
