"""Packing against brute force and the public tokenizer. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from supplyweave.llm import packing


def fewest(sizes: list[int], capacity: int) -> int:
    """The least number of sequences, from all ways to fill them."""

    @cache
    def bins(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        best = len(left)
        for mask in range(1 << (len(left) - 1)):
            taken = left[0] + sum(x for i, x in enumerate(left[1:]) if mask >> i & 1)
            if taken <= capacity:
                best = min(best, 1 + bins(tuple(x for i, x in enumerate(left[1:]) if not mask >> i & 1)))
        return best

    return bins(tuple(sorted(sizes, reverse=True)))


def check(fillings, counts, capacity):
    packed = Counter()
    for parts, times in fillings:
        assert times > 0 and sum(length * n for length, n in parts) <= capacity
        packed.update({length: n * times for length, n in parts})
    assert packed == Counter(counts)
    return sum(times for _, times in fillings)


def test_plans_are_the_best_there_are():
    pick, better = random.Random(1), 0
    for _ in range(150):
        capacity = pick.choice([20, 33, 60])
        counts = Counter(pick.randint(3, capacity * 2 // 3) for _ in range(9))
        first, best = (check(make(counts, capacity), counts, capacity) for make in (packing.best_fit, packing.plan))
        assert best == fewest(list(counts.elements()), capacity)
        assert packing.least_sequences(counts, capacity) <= best <= first
        better += best < first
    assert better  # the search found what the best fit had missed


def test_plans_for_many_pieces_stay_small():
    pick = random.Random(2)
    counts = {length: pick.randint(1, 10**9) for length in range(1, 1025)}
    fillings = packing.plan(counts, 1024)
    assert check(fillings, counts, 1024) <= packing.least_sequences(counts, 1024) * 1.001
    assert len(fillings) < 5000


def test_documents_are_cut_and_packed_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["river", "été", "<|endoftext|>", "x1", "\n\n", "漢字"]) for _ in range(pick.randint(0, 90))) for _ in range(300)]
    texts += [None, "", "same", "same", "word " * 5000, "z" * 20_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int")
    found = packing.pack(packing.cut_documents(docs, path, end_id=2, capacity=64), capacity=64).collect()

    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in rows:
        mine = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine[:-1])]).tolist()
        assert all(r.length == 64 for r in mine[1:])
    for together in sequences.values():
        at = 0
        for r in sorted(together, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) <= packing.least_sequences(Counter(r.length for r in found), 64) * 1.002
    assert packing.pack(packing.cut_documents(docs.limit(0), path, end_id=2)).count() == 0
