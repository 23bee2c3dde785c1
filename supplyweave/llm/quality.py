"""Tell clean prose from junk by how well a language model of trusted text predicts it.

The model is an interpolated modified Kneser-Ney model over words: how likely is
a word after the one before it?  The most frequent words of the trusted text are
its vocabulary.  Other words are spelled by a second such model over bytes, which
needs no alphabet or word list, so the model reads any language in the trusted text.

Pairs of words are counted over all trusted documents.  Their count table grows
with the text, so it is split into parts, and Spark brings each part together
with the pairs of all documents that belong to it.  Only what is known of single
words and of three bytes in a row travels with the tasks; both are bounded.  A
document is junk if it is harder to predict than nearly all trusted documents of
its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from supplyweave.llm.common import having, map_batches, map_in_arrow, release_memory, slices, stash

#: Every text is read as if it followed this byte, twice.
BEFORE = ord("\n")
#: The share of trusted documents per language that lies under the threshold.
QUANTILE = 0.999
#: Short texts vary more: each is scored as if this many bytes of typical text came with it.
PRIOR_BYTES = 200
#: Words with a number of their own, which fits 16 bits.  Number 0 stands before a text, 1 for all other words.
VOCABULARY = (1 << 16) - 2
#: A word that the trusted text has less often is spelled.
MIN_SEEN = 3
#: Bytes of text whose pairs of words one task compares with its part of the count table, and the fewest parts.
PART_BYTES, MIN_PARTS = 1 << 29, 12
#: Texts whose pairs of words are packed together, and those of which a task has every byte at hand.
BLOCK, READ = 256, 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: An odd factor and its inverse, for hashes of all words of a column at once.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a column with the two bytes before each, and where each text ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    now = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    ends = offsets[1:] - offsets[0]
    starts = np.r_[0, ends[:-1]][np.diff(offsets) > 0]
    last, older = np.roll(now, 1), np.roll(now, 2)
    last[starts] = older[starts] = BEFORE
    second = starts + 1
    older[second[second < len(now)]] = BEFORE
    return older, last, now, ends


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``(a, b, c, n)``: how often byte ``c`` follows ``a`` and ``b`` in the column ``text``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        older, last, now, _ = _bytes(batch.column(0))
        code = older.astype(np.int32) << 16 | last.astype(np.int32) << 8 | now
        found, n = np.unique(code, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["code", "n"])

    counts = map_batches(docs.select("text"), run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))

    def byte(shift: int):
        return F.shiftright("code", shift).bitwiseAND(255)

    return counts.select(byte(16).alias("a"), byte(8).alias("b"), byte(0).alias("c"), "n")


def _discounted(counts: DataFrame, context: list[str]) -> DataFrame:
    """Modified Kneser-Ney for one order: adds ``seen`` (discounted probability) and ``rest`` (weight of the lower order).

    Discounts for counts of one, two, and three or more follow from how many
    n-grams have a count of one to four.
    """
    of = counts.agg(*(F.count(F.when(F.col("n") == i, 1)).cast("double").alias(f"n{i}") for i in range(1, 5)))
    base = F.coalesce(F.try_divide("n1", F.col("n1") + 2 * F.col("n2")), F.lit(0.5))

    def discount(i: int):
        full = F.coalesce(i - (i + 1) * base * F.col(f"n{i + 1}") / F.nullif(F.col(f"n{i}"), F.lit(0.0)), F.lit(0.5 * i))
        return F.least(F.greatest(full, F.lit(0.1 * i)), F.lit(0.9 * i))

    discounts = of.select(*(discount(i).alias(f"d{i}") for i in (1, 2, 3)))
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    less = counts.join(F.broadcast(discounts)).withColumn("cut", cut)  # the right side is one row
    totals = less.groupBy(*context).agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
    joined = less.join(totals, context) if context else less.join(F.broadcast(totals))
    return joined.withColumn("seen", (F.col("n") - F.col("cut")) / F.col("total")).withColumn("rest", F.col("spare") / F.col("total"))


def train_spelling(trusted: DataFrame) -> DataFrame:
    """The byte model of ``trusted.text`` as ``(a, b, c, seen, rest)``; lower orders have null ``a``, or null ``a`` and ``b``."""
    three = stash(count_trigrams(trusted), "trigram-counts")
    two = three.groupBy("b", "c").agg(F.count("*").alias("n"))
    one = two.groupBy("c").agg(F.count("*").alias("n"))
    none = F.lit(None).cast("int")
    return (
        _discounted(three, ["a", "b"]).select("a", "b", "c", "seen", "rest")
        .unionByName(_discounted(two, ["b"]).select(none.alias("a"), "b", "c", "seen", "rest"))
        .unionByName(_discounted(one, []).select(none.alias("a"), none.alias("b"), "c", "seen", "rest"))
    )


class Spelling:
    """Bits that each byte costs after two others, as one table over the bytes that occur."""

    def __init__(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, seen: np.ndarray, rest: np.ndarray) -> None:
        known = np.unique(np.r_[c[c >= 0], BEFORE]).astype(np.int64)
        size = len(known) + 1  # the last place is for all other bytes
        self.place = np.full(256, size - 1, dtype=np.int64)
        self.place[known] = np.arange(len(known))
        self.size = size
        one, two, three = (b < 0), (a < 0) & (b >= 0), a >= 0
        p = np.full(size, (rest[one][0] if one.any() else 1.0) / 256)
        p[self.place[c[one]]] += seen[one]
        weight = np.ones(size)
        weight[self.place[b[two]]] = rest[two]
        p = weight[:, None] * p[None, :]
        p[self.place[b[two]], self.place[c[two]]] += seen[two]
        weight = np.ones((size, size))
        weight[self.place[a[three]], self.place[b[three]]] = rest[three]
        p = (weight[:, :, None] * p[None, :, :]).astype(np.float32)
        p[self.place[a[three]], self.place[b[three]], self.place[c[three]]] += seen[three].astype(np.float32)
        self.bits = -np.log2(p).ravel()

    def cost(self, older: np.ndarray, last: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Bits of all bytes before each place, the end included."""
        place = self.place
        bits = self.bits[(place[older] * self.size + place[last]) * self.size + place[now]]
        return np.r_[0.0, np.cumsum(bits, dtype=np.float64)]


def _find_words(last: np.ndarray, now: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word of a column: the text that holds it, where it starts and ends, and its hash."""
    space = SPACE[now]
    final = np.r_[space[1:], np.ones(min(len(now), 1), bool)]
    final[ends[ends > 0] - 1] = True
    starts, stops = np.flatnonzero(~space & SPACE[last]), np.flatnonzero(~space & final) + 1
    powers = np.cumprod(np.full(len(now), FACTOR, np.uint64))
    upto = np.r_[np.uint64(0), np.cumsum((now + np.uint64(1)) * powers, dtype=np.uint64)]
    back = np.cumprod(np.full(len(now), INVERSE, np.uint64))
    return np.searchsorted(ends, starts, side="right"), starts, stops, (upto[stops] - upto[starts]) * back[starts]


def _number(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Numbers of words: from 2 for those in the sorted ``vocabulary``, 1 for others."""
    if not len(vocabulary):
        return np.ones(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 2, 1)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: bytes of the same weight stand together, so that zeros and repeats shrink."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def learn_vocabulary(trusted: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words of ``trusted.text``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = (_bytes(part.column(0)) for part in slices([batch], READ))
        found, n = np.unique(np.concatenate([_find_words(*some[1:])[3] for some in read]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = map_batches(trusted.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= MIN_SEEN).orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


@dataclass(frozen=True)
class Pairs:
    """How pairs of word numbers are split into parts; within its part each pair has a ``place``."""

    parts: int

    @property
    def width(self) -> int:
        return -(-(VOCABULARY + 2) // self.parts)

    def place(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (before + word) % self.parts, before * self.width + word // self.parts

    def words(self, part: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, row = np.divmod(place, self.width)
        return before, row * self.parts + (part - before) % self.parts


def _collect_pairs(docs: DataFrame, split: Pairs, vocabulary: np.ndarray, spelling: tuple[np.ndarray, ...]) -> DataFrame:
    """The pairs of words of all texts, by part and block of texts.

    ``pairs`` packs every pair's place and the text's number in its block.  The
    first part's row also has the block's ``keys``, sizes in ``bytes`` and the
    ``spelled`` bits of what the vocabulary lacks.  A block is known by its place
    in the input, which is the same when a task runs again.
    """

    def read(texts: pa.Array, table: Spelling) -> tuple[np.ndarray, ...]:
        older, last, now, ends = _bytes(texts)
        owner, starts, stops, hashes = _find_words(last, now, ends)
        word = _number(hashes, vocabulary)
        before = np.r_[0, word[:-1]][: len(word)]
        before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
        upto, begins = table.cost(older, last, now), np.r_[0, ends[:-1]]
        # A word of the vocabulary is not spelled, nor is the space after it.
        known = word > 1
        saved = upto[np.minimum(stops[known] + 1, ends[owner[known]])] - upto[starts[known]]
        return owner, before, word, ends - begins, upto[ends] - upto[begins] - np.bincount(owner[known], saved, len(ends))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, block = Spelling(*spelling), TaskContext.get().partitionId() << 32
        for batch in slices(batches, BLOCK):
            some = [read(part.column(1), table) for part in slices([batch], READ)]
            owner = np.concatenate([found[0] + i * READ for i, found in enumerate(some)])
            before, word, size, spelled = (np.concatenate(found) for found in list(zip(*some))[1:])
            part, place = split.place(before, word)
            code = place * BLOCK + owner
            order = np.lexsort((code, part))
            code, cuts = code[order], np.searchsorted(part[order], np.arange(split.parts + 1))
            packed = [_pack(np.diff(code[a:b], prepend=0)) for a, b in zip(cuts, cuts[1:])]
            rest = [None] * (split.parts - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * split.parts), pa.array(range(split.parts), pa.int32()), pa.array([len(size)] * split.parts, pa.int32()),
                pa.array(packed, pa.binary()), pa.array([batch.column(0).to_numpy(), *rest], pa.list_(pa.int64())),
                pa.array([size, *rest], pa.list_(pa.int64())), pa.array([spelled, *rest], pa.list_(pa.float64())),
            ], ["block", "part", "texts", "pairs", "keys", "bytes", "spelled"])
            block += 1

    schema = "block long, part int, texts int, pairs binary, keys array<long>, bytes array<long>, spelled array<double>"
    return map_in_arrow(docs.select(text_key(), "text"), run, schema)


def text_key() -> Column:
    """A hash of ``text``: equal texts share it, and so their score; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key")


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``(part, places, counts)``: how often each pair of words occurs, as one packed row per part."""

    def run(table: pa.Table) -> pa.Table:
        found, n = np.array([np.iinfo(np.int64).max]), np.array([0])  # no pair has the last place
        waiting, size = [], 0
        for i, packed in enumerate(table["pairs"], 1):
            waiting.append(np.cumsum(_unpack(packed.as_py())) // BLOCK)
            size += len(waiting[-1])
            if size > max(1 << 20, len(found)) or i == table.num_rows:
                places, more = np.unique(np.concatenate(waiting), return_counts=True)
                at, waiting, size = np.searchsorted(found, places), [], 0
                known = found[at] == places
                n[at[known]] += more[known]
                found, n = (np.insert(old, at[~known], new[~known]) for old, new in ((found, places), (n, more)))
        packed = [pa.array([_pack(x)], pa.binary()) for x in (np.diff(found[:-1], prepend=0), n[:-1])]
        release_memory()
        return pa.table([table["part"][:1], *packed], ["part", "places", "counts"])

    return pairs.select("part", "pairs").groupBy("part").applyInArrow(run, "part int, places binary, counts binary")


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of one, two, and three or more; ``seen`` has how many n-grams occur one to four times."""
    base = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    full = [i - (i + 1) * base * seen[i] / seen[i - 1] if seen[i - 1] else 0.5 * i for i in (1, 2, 3)]
    return np.clip(full, [0.1, 0.2, 0.3], [0.9, 1.8, 2.7])


@dataclass(frozen=True)
class Model:
    """The word model: what tasks carry of single words, and the count table of pairs."""

    vocabulary: np.ndarray
    spelling: tuple[np.ndarray, ...]
    split: Pairs
    counts: DataFrame
    #: How often each word has another after it, what is left for unseen pairs, and each word's own probability.
    total: np.ndarray
    rest: np.ndarray
    alone: np.ndarray
    cut: np.ndarray


def train(trusted: DataFrame, text_bytes: int) -> Model:
    """Learn from ``trusted.text``, to score documents of ``text_bytes`` in all."""
    rows = stash(train_spelling(trusted), "spelling-model").fillna(-1, ["a", "b", "c"]).toPandas()
    spelling = tuple(rows[x].to_numpy(t) for x, t in (("a", np.int16), ("b", np.int16), ("c", np.int16), ("seen", float), ("rest", float)))
    vocabulary, split = learn_vocabulary(trusted), Pairs(max(MIN_PARTS, -(-text_bytes // PART_BYTES)))
    counts = stash(count_pairs(_collect_pairs(trusted, split, vocabulary, spelling)), "pair-counts")
    columns = ["total", "types", "one", "two", "three", "four", "befores"]

    def of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, places, packed in zip(*(c.to_pylist() for c in batch.columns)):
                before, word = split.words(part, np.cumsum(_unpack(places)))
                n, size = _unpack(packed), VOCABULARY + 2
                sums = [np.bincount(before, n, size), np.bincount(before, minlength=size)]
                sums += [np.bincount(before[n == i], minlength=size) for i in (1, 2, 3, 4)] + [np.bincount(word, minlength=size)]
                used = np.flatnonzero(sums[1] + sums[6])
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used].astype(np.int64)) for x in sums)], ["word", *columns])

    sums = map_in_arrow(counts, of_words, "word long, " + ", ".join(f"{c} long" for c in columns))
    found = sums.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().astype(np.int64)
    table = np.zeros((len(columns), VOCABULARY + 2))
    table[:, found["word"]] = found[columns].to_numpy().T
    total, types, one, two, _, _, befores = table
    cut = _discounts(table[2:6].sum(1))
    rest = np.where(total > 0, (cut[0] * one + cut[1] * two + cut[2] * (types - one - two)) / np.maximum(total, 1), 1.0)
    # A word alone counts by how many different words it follows.
    less = _discounts(np.array([(befores == i).sum() for i in (1, 2, 3, 4)]))
    taken = np.where(befores > 0, less[np.clip(befores, 1, 3).astype(int) - 1], 0.0)
    alone = (befores - taken + taken.sum() / (VOCABULARY + 1)) / befores.sum() if befores.any() else np.full(len(befores), 1 / (VOCABULARY + 1))
    return Model(vocabulary, spelling, split, counts, total, rest, alone, cut)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(_key, bytes, bits, apart)``: what each different ``text`` of ``docs`` costs, by its :func:`text_key`.

    ``apart`` has the bits that a trusted text would cost had the model not
    counted the pairs of this very text.
    """
    split, total, rest, alone, cut = model.split, model.total, model.rest, model.alone, model.cut

    def compare(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        """Bits of all pairs of one part, summed for every text of each block."""
        places, n = (np.cumsum(_unpack(counts["places"][0].as_py())), _unpack(counts["counts"][0].as_py())) if counts.num_rows else (np.zeros(0, np.int64),) * 2
        places, n, sums = np.r_[places, np.iinfo(np.int64).max], np.r_[n, 0], ([], [])
        for part, texts, packed in zip(blocks["part"].to_pylist(), blocks["texts"].to_pylist(), blocks["pairs"]):
            code, own = np.unique(np.cumsum(_unpack(packed.as_py())), return_counts=True)
            place, text = np.divmod(code, BLOCK)
            at = np.searchsorted(places, place)
            count = np.where(places[at] == place, n[at], 0)
            before, word = split.words(part, place)
            lower = rest[before] * alone[word]
            for found, less in zip(sums, (0, own)):
                left = np.maximum(count - less, 0)
                seen = np.where(left > 0, left - cut[np.clip(left, 1, 3) - 1], 0.0) / np.maximum(total[before] - less, 1)
                found.append(np.bincount(text, -np.log2(seen + lower) * own, texts).astype(np.float32))
        kept = blocks.select(["block", "part", "keys", "bytes", "spelled"])
        return kept.append_column("bits", pa.array(sums[0], pa.list_(pa.float32()))).append_column("apart", pa.array(sums[1], pa.list_(pa.float32())))

    def compare_and_release(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        compared = compare(blocks, counts)
        release_memory()
        return compared

    def add(block: pa.Table) -> pa.Table:
        block = block.sort_by("part")
        first = block.slice(0, 1).to_pydict()
        bits = {c: np.sum([b.values.to_numpy() for b in block[c]], axis=0, dtype=np.float64) + first["spelled"][0] for c in ("bits", "apart")}
        return pa.table({"_key": pa.array(first["keys"][0], pa.int64()), "bytes": pa.array(first["bytes"][0], pa.int64()), **bits})

    pairs = _collect_pairs(docs, split, model.vocabulary, model.spelling)
    summed = pairs.groupBy("part").cogroup(model.counts.groupBy("part")).applyInArrow(
        compare_and_release, "block long, part int, keys array<long>, bytes array<long>, spelled array<double>, bits array<float>, apart array<float>"
    )
    scored = summed.groupBy("block").applyInArrow(add, "_key long, bytes long, bits double, apart double")
    return scored.groupBy("_key").agg(*(F.max(c).alias(c) for c in ("bytes", "bits", "apart")))


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The rows of ``docs`` with ``bits_per_byte``, ``threshold`` and ``accepted``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` says with
    ``quality = 1`` which documents are trusted.  Perplexity is two to the power
    of ``bits_per_byte``.  Null and empty texts score as typical text and are
    accepted.  A language without trusted documents, and a null language, are
    held to the threshold of all trusted documents together.  Without any
    trusted document everything is accepted; with only tens of them, some clean
    documents outside the trusted ones lie over the threshold.  Columns of ``docs`` with the names
    of added ones are replaced.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = train(having(docs.select("doc_id", "text"), trusted, "doc_id"), text_bytes)
    scores = stash(score(docs, model), "text-scores")
    known = docs.select("doc_id", "lang", text_key()).join(trusted, "doc_id", "left_semi").join(scores, "_key").where("bytes > 0")
    known = stash(known.select("lang", "bytes", F.col("apart").alias("bits")), "trusted-scores")
    typical = F.percentile_approx(F.col("bits") / F.col("bytes"), F.lit(0.5), F.lit(10_000))
    per_language = known.groupBy("lang").agg(typical.alias("typical"))
    overall = known.agg(typical.alias("typical"))
    smooth = (F.col("bits") + PRIOR_BYTES * F.col("typical")) / (F.col("bytes") + PRIOR_BYTES)
    limit = F.percentile_approx(smooth, F.lit(quantile), F.lit(10_000)).alias("threshold")
    limits = known.join(F.broadcast(per_language), "lang").groupBy("lang").agg(F.first("typical").alias("typical"), limit)
    rest = known.join(F.broadcast(overall)).agg(F.first("typical").alias("typical"), limit).first()

    added = ("bits_per_byte", "threshold", "accepted", "typical", "bytes", "bits", "apart", "_key")
    names = [c for c in docs.columns if c not in added]
    marked = docs.select(*names, text_key()).join(scores, "_key").join(F.broadcast(limits), "lang", "left")
    marked = marked.withColumn("typical", F.coalesce("typical", F.lit(rest.typical), F.lit(8.0)))
    marked = marked.withColumn("threshold", F.coalesce("threshold", F.lit(rest.threshold), F.lit(float("inf"))))
    marked = marked.withColumn("bits_per_byte", smooth).withColumn("accepted", F.col("bits_per_byte") <= F.col("threshold"))
    return marked.select(*names, "bits_per_byte", "threshold", "accepted")


def keep_accepted(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` accepts; their texts stay where they are."""
    verdict = F.xxhash64("lang", F.coalesce("text", F.lit(""))).alias("_verdict")
    judged = classify(docs.select("doc_id", "lang", "text"), labels, quantile).where("accepted")
    accepted = stash(judged.select(verdict).distinct(), "accepted-texts")
    return having(docs.select("*", verdict), accepted, "_verdict").drop("_verdict")
