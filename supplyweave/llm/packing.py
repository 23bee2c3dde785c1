"""Pack token sequences of documents into as few training sequences of fixed length as possible.

Which documents share a sequence depends on their lengths only.  So Spark counts
the pieces of each length, and one plan is made for these counts: *fill this many
sequences with one piece of 700 tokens, one of 300 and one of 24*.  It has a few
entries per length, however many documents there are.  Every piece then finds its place from its length and
its number among the pieces of that length.

The plan starts as the best fit: long pieces first, each into the fullest
sequence that still has room.  If that takes more sequences than a lower bound,
bin completion looks for a better one: it takes the longest piece left,
enumerates the ways to fill up its sequence that no other way dominates, fullest
first, and goes back as soon as the space wasted so far rules out any gain.
Where the search cannot be exhausted, it is repeated with the most plentiful
pieces first: they are hard to place if they are left to the end.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyweave.llm.bpe import byte_symbols
from supplyweave.llm.common import map_batches, numbered, stash

#: How a byte-level vocabulary splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Fillings that the search for a better plan tries before it keeps the best one so far.
EFFORT = 2_000

#: One kind of sequence: (length, pieces of that length) from the longest on, and how many sequences are filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Long pieces first, each into the fullest sequence with room for it; equal sequences are handled together."""
    open_: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            filling, there = open_[room].pop() if room else ((), left)
            if room and not open_[room]:
                del open_[room]
            room = room or capacity
            each = room // length
            full = min(there, left // each)
            left -= full * each
            rest = [(each, full)]
            if full < there:  # the last pieces do not fill a sequence up
                rest += [(left, min(left, 1))]
                if filling:
                    rest += [(0, there - full - min(left, 1))]
                left = 0
            for pieces, times in rest:
                if times:
                    filled = (*filling, (length, pieces)) if pieces else filling
                    open_.setdefault(room - pieces * length, []).append((filled, times))
    return [f for group in open_.values() for f in group]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half a sequence never share one, and short pieces need the room that is left."""
    size = np.arange(capacity + 1)
    n = np.zeros(capacity + 1, dtype=np.int64)
    n[list(counts)] = list(counts.values())
    number, total = np.cumsum(n), np.cumsum(n * size)
    best = -(-int(total[-1]) // capacity)
    half = capacity // 2
    for short in range(1, half + 1):
        long = int(number[capacity] - number[half])
        room = int((number[capacity - short] - number[half]) * capacity - (total[capacity - short] - total[half]))
        best = max(best, long + max(0, -(-(int(total[half] - total[short - 1]) - room) // capacity)))
    return best


def _exactly(lengths: list[int], counts: Counter, reach: list[int], target: int, at: int = 0) -> Iterator[tuple[tuple[int, int], ...]]:
    """All ways to make up ``target`` from ``lengths[at:]``, long ones first; ``reach`` keeps it from dead ends."""
    if not target:
        yield ()
        return
    for i in range(at, len(lengths)):
        if not reach[i] >> target & 1:
            return
        length = lengths[i]
        for n in range(min(counts[length], target // length), 0, -1):
            if reach[i + 1] >> (target - n * length) & 1:
                for rest in _exactly(lengths, counts, reach, target - n * length, i + 1):
                    yield ((length, n), *rest)


def _dominated(filling: tuple[tuple[int, int], ...], unused: int, waste: int) -> bool:
    """Whether a longer unused piece could stand in for some of the filling's pieces; ``unused`` has a bit per length."""
    one = several = 0
    for length, n in filling:
        for _ in range(n):
            several |= (several | one) << length
            one |= 1 << length
    if several & unused:
        return True
    return any((several | one) << more & unused for more in range(1, waste + 1))


def _fillings(counts: Counter, capacity: int, spare: int, plentiful: bool) -> Iterator[tuple[Filling, int]]:
    """Ways to complete the sequence of the longest piece left, with the space each wastes, least waste first.

    With ``plentiful``, lengths that hold the most tokens are tried first, and
    then a dominated filling may be the better step, so all are listed.
    """
    longest = max(counts)
    room = capacity - longest
    others = counts - Counter([longest])
    if others[room] and not plentiful:  # one piece that fills the sequence up dominates every other filling
        parts = ((longest, 2),) if room == longest else ((longest, 1), (room, 1))
        times = min(counts[length] // n for length, n in parts)
        yield (parts, times), 0
        return
    lengths = sorted((x for x in others if x <= room), key=lambda x: (others[x] if plentiful else 1) * x, reverse=True)
    reach, mask = [1], (1 << (room + 1)) - 1
    for length in reversed(lengths):
        sums, left, step = reach[-1], min(others[length], room // length), 1
        while left and sums != mask:  # once every sum can be made up, more lengths add none
            sums |= sums << min(step, left) * length & mask
            left, step = left - min(step, left), step * 2
        reach.append(sums)
    reach.reverse()
    there = sum(1 << x for x in lengths)
    for waste in range(min(room, spare) + 1):
        if not reach[0] >> (room - waste) & 1:
            continue
        for filling in _exactly(lengths, others, reach, room - waste):
            used_up = sum(1 << x for x, n in filling if others[x] == n)
            if not plentiful and _dominated(filling, there & ~used_up, waste):
                continue
            whole = Counter(dict(filling))
            whole[longest] += 1
            times = min(counts[x] // n for x, n in whole.items())
            if waste:
                times = min(times, spare // waste)
            parts = tuple(sorted(whole.items(), reverse=True))
            yield (parts, times), waste
            if times > 1:
                yield (parts, 1), waste


def complete(counts: dict[int, int], capacity: int, sequences: int, effort: int = EFFORT, plentiful: bool = False) -> list[Filling] | None:
    """A plan with at most so many ``sequences``, by depth-first search; None if there is none or the effort is spent."""
    left = Counter(counts)
    spare = sequences * capacity - sum(length * n for length, n in counts.items())
    if spare < 0:
        return None
    chosen, open_ = [], [_fillings(left, capacity, spare, plentiful)]
    for _ in range(effort):
        found = next(open_[-1], None)
        if found is None:  # go back
            open_.pop()
            if not chosen:
                return None
            (parts, times), waste = chosen.pop()
            spare += waste * times
            left.update({length: n * times for length, n in parts})
            continue
        (parts, times), waste = found
        chosen.append(found)
        spare -= waste * times
        for length, n in parts:
            left[length] -= n * times
            if not left[length]:
                del left[length]
        if not left:
            return [filling for filling, _ in chosen]
        open_.append(_fillings(left, capacity, spare, plentiful))
    return None


def plan(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> list[Filling]:
    """How to fill sequences of ``capacity`` tokens with so many pieces of each length."""
    best, least = best_fit(counts, capacity), least_sequences(counts, capacity)
    used = sum(times for _, times in best)
    goal = used - 1  # if not even one sequence can be saved, no more can
    while least <= goal:
        better = complete(counts, capacity, goal, effort) or complete(counts, capacity, goal, effort, plentiful=True)
        if better:
            best, used = better, sum(times for _, times in better)
        else:
            least = goal + 1
            if least == used:
                break
        goal = (least + used - 1) // 2
    return best


def _places(fillings: list[Filling], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of first piece, pieces per sequence, first sequence, offset, sorted by first piece.

    A piece is its length and number in one: ``length << 40 | number``.
    """
    rows, used, first = [], Counter(), 0
    for parts, times in fillings:
        offset = 0
        for length, n in parts:
            rows.append((length << 40 | used[length], n, first, offset))
            used[length] += n * times
            offset += n * length
        first += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 1024, effort: int = EFFORT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to all rows of ``pieces``, which take ``length`` tokens each.

    The pieces of a sequence lie side by side from offset 0.  Lengths must be
    from 1 to ``capacity``.  Other columns are kept; of the names that are
    added, existing ones are replaced.  What reaches the caller's process is one
    count per length.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stash(pieces.select(F.col("length").cast("int").alias("size"), F.struct(*kept).alias("row")), "pieces")
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    places = _places(plan(counts, capacity, effort), capacity)
    order = F.xxhash64("row").alias("order")
    ranked = numbered(rows.select("size", "row", order), "size", "order").select("size", "index", "row")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, index = batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()
        piece = size << 40 | index
        first, each, sequence, offset = places[np.searchsorted(places[:, 0], piece, side="right") - 1].T
        turn = piece - first
        columns = [batch.column(2), pa.array(sequence + turn // each), pa.array(offset + turn % each * size)]
        return pa.RecordBatch.from_arrays(columns, ["row", "sequence_id", "offset"])

    schema = StructType([ranked.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    return map_batches(ranked, run, schema, rows=8192).select("row.*", "sequence_id", "offset")


@cache
def _encoding(source: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from the text of its JSON file, in which a token's number is also its merge rank."""
    spec = json.loads(source)
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """The token ids of every row of ``docs(doc_id, text)``, in pieces of at most ``capacity``.

    A document is its text's tokens and ``end_id``; null and empty texts are only
    that.  Longer ones are cut from the end, so only their first piece can be
    short.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (unsigned 32-bit numbers, little-endian).  The
    vocabulary file is read by the caller's process and travels with the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        source = file.read()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, end = _encoding(source), np.array([end_id], dtype="<u4")
        ids, bounds, rows, pieces = [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            ids += [encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4"), end]
            size = len(ids[-2]) + 1
            stops = np.arange((size - 1) % capacity + 1, size + 1, capacity)
            bounds.append(np.stack([np.r_[0, stops[:-1]], stops]))
            rows.append(np.full(len(stops), row))
            pieces.append(np.arange(len(stops), dtype=np.int32))
        start, stop = np.concatenate(bounds, axis=1)
        offsets = np.r_[0, np.cumsum(stop - start)].astype(np.int32) * 4
        stored = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))])
        columns = [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(pieces)), pa.array(start), pa.array(stop - start), stored]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    source_rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(source_rows, run, "doc_id long, piece int, start long, length long, ids binary", rows=256)
