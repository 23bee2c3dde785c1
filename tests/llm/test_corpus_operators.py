"""Corpus operators against brute force, exact round trips and held-out rows, with odd rows among the input.

All texts, addresses and conversations here are made up for the tests.
"""

from __future__ import annotations

import gc
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from supplyweave.llm import bpe, chat, decontaminate, lines, neighbours, pii, quality, shards, simhash, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti") for b in ("ba", "del", "fin", "gor", "hu", "jan")]
DOCS = "doc_id long, text string, lang string, source string, size string"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def table(spark, texts, first=0):
    """Documents with an extra column whose name the operators also use."""
    return spark.createDataFrame([(first + i, t, "xx", None, "extra") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   ", "word", "x" * 50_000, "a b " * 3_000, "same", "same"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("rows", [ODD, []])
def test_every_operator_takes_odd_and_empty_tables(spark, vocabulary, rows):
    docs = table(spark, rows)
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, prose(1)), (2, None), (3, "two words")], "item_id long, text string")
    n = len(rows)
    assert pii.find_personal_data(docs).count() == n
    assert toxicity.toxicity(docs, labels).where("score between 0 and 1").count() == n
    assert decontaminate.find_leaks(docs, items).count() == 0
    assert decontaminate.drop_leaks(docs, items).columns == docs.columns
    assert simhash.near_duplicates(docs).count() == n
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).count() == n
    assert shards.shard_documents(docs, shards=3).where("shard between 0 and 2").count() == n
    assert quality.classify(docs, labels).where("accepted is not null").count() == n
    assert lines.drop_shared_lines(docs, min_docs=2).count() == n
    talk = docs.selectExpr("if(doc_id > 4, null, doc_id) conv_id", "int(null) turn", "lang role", "text", "size block")
    assert chat.format_conversations(talk).count() == n
    vectors = docs.selectExpr("doc_id vec_id", "if(text = 'same', array(1D, 2D), array(double(null))) embedding", "size vector")
    assert neighbours.nearest_neighbours(vectors, vectors.vec_id > 0, k=5).count() == (2 if n else 0)


def test_personal_data_by_form_and_by_context(spark):
    seeds = [f"please write to reader{i}@mail.example.com today" for i in range(8)]
    docs = table(spark, [*seeds, "please write to reader9(at)mail today", "é 10.0.0.256 10.0.0.1.2 +46 70 123 45 67", "a@b@c.de_f@g.hi"])
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[8].learned] == [(16, 0, 31)]
    assert [(s.kind, s.start, s.end) for s in found[9].base] == [(1, 13, 21), (3, 24, 40)]
    assert [(s.start, s.end) for s in found[10].base] == [(2, 8), (8, 15)]


def test_contexts_are_learned_although_a_third_of_their_identifiers_is_unseen(spark):
    known = [f"{prose(i, 3)} my account is reader{i}@mail.example.com thanks {prose(50 + i, 3)}" for i in range(8)]
    unseen = [f"{prose(i, 3)} my account is {'long' * 30}x{i}(at)mail thanks {prose(80 + i, 3)}" for i in range(4)]
    years = [f"{prose(100 + i, 2)} in 2024 {prose(200 + i, 2)}" for i in range(20)]
    found = {r.doc_id: r.learned for r in pii.find_personal_data(table(spark, [*known, *unseen, *years, "they say my account is 2024 thanks"])).collect()}
    assert all(len(found[i]) == 1 and found[i][0].kind == 0 for i in range(8, 12))
    assert not any(found[i] for i in range(12, 32))


def test_cheapest_role_repair_matches_all_repairs():
    def cost(roles, target):  # target: (role, merged) per turn
        total, before = 0, chat.START
        for was, (role, merged) in zip(roles, target):
            total += 0 if was == role else chat.RELABEL if was else chat.NAME
            if merged:
                if role != before:
                    return chat.FAR
                total += chat.MERGE
            elif (before, role) not in chat.WAYS:
                return chat.FAR
            else:
                total += chat.INSERT * len(chat.WAYS[before, role])
            before = role
        return total + int(chat.FINISH[before])

    options = list(itertools.product((1, 2, 3), (False, True)))
    for roles in itertools.product(range(4), repeat=3):
        best = min(cost(roles, target) for target in itertools.product(options, repeat=3))
        plan = chat.repair(list(roles))
        assert cost(roles, [(role, merged) for role, merged, _ in plan]) == best


def test_long_conversations_are_repaired_in_blocks(spark):
    rows = [(1, t, random.Random(t).choice(["user", "Assistant ", "system", None]), f"t{t}") for t in range(25)]
    rows += [(None, None, None, None), (2, 0, "user", "hi"), (2, 0, "user", "hi")]
    talk = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")

    def cost(parts):
        price = {"merge": chat.MERGE, "insert": chat.INSERT}
        return sum(chat.NAME if "unknown" in e else price.get(e.split()[0], chat.RELABEL) for p in parts for e in p.edits)

    whole = [r for r in chat.format_conversations(talk).collect()]
    parts = [r for r in chat.format_conversations(talk, block_turns=4).collect()]
    assert cost(r for r in whole if r.conv_id == 1) == cost(r for r in parts if r.conv_id == 1)
    assert next(r for r in whole if r.conv_id == 2).rendered == "<|user|>\nhi<|end|>\n"


def test_turns_without_a_number_all_count(spark):
    rows = [(1, None, "user", "hi"), (1, None, "assistant", "ok"), (1, None, "user", "more"), (1, None, "assistant", "ok"),
            (None, None, "user", "alone"), (None, None, "user", "alone"), (2, 999, "user", "hi"), (2, 1000, "assistant", "yes"), (2, 1000, "assistant", "yes")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((str(r.conv_id), r.part, r.turns) for r in found) == [("1", 0, 4), ("2", 0, 2), ("None", 0, 1), ("None", 0, 1)]
    assert next(r for r in found if r.conv_id == 1).rendered.count("ok") == 2
    assert next(r for r in found if r.conv_id == 2).rendered == "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n"


def test_nearest_of_very_large_and_very_small_vectors(spark):
    vectors = [[1e200, 0.0], [1e200, 1e199], [1.0, 0.1], [1e-200, 5e-201], [-1.0, 0.0], [3e-320, 0.0]]
    made = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(made, made.vec_id == 0, k=5).orderBy("rank").collect()
    ids = [r.vec_id for r in found]  # the second and third are equally near but for rounding
    assert [ids[0], sorted(ids[1:3]), *ids[3:]] == [5, [1, 2], 3, 4]
    assert np.allclose([r.score for r in found], [1, 0.99503719, 0.99503719, 0.89442719, -1])


def test_nearest_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (950, [None] * 16)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(made, made.vec_id % 10 == 0, k=5, shard_vectors=200).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for q in range(0, 600, 10):
        near = unit @ unit[q]
        near[q] = -2
        best = set(np.lexsort((np.arange(600), -near.round(12)))[:5].tolist())
        right += len(best & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and right >= 0.9 * 300
    assert sorted(r.vec_id for r in found if r.query_id == 50) == [40, 41, 42, 43, 44]


def test_toxicity_on_held_out_rows(spark):
    bad = [i % 3 == 0 for i in range(900)]
    docs = table(spark, [prose(i, 30) + (" vile brute" if b else "") for i, b in enumerate(bad)])
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int")
    held = toxicity.toxicity(docs, labels).where("held_out").collect()
    assert len(held) > 100 and np.mean([r.predicted == bad[r.doc_id] for r in held]) > 0.95


def test_leaks_are_found_exact_and_edited(spark):
    item = prose(5, 30).split()
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    docs = table(spark, [prose(8) + " " + " ".join(item).upper() + "! " + prose(9), prose(10) + " " + " ".join(edited), prose(11, 500)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 7), (1, 7)}
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()] == [2]


def test_leaks_are_found_in_heavily_edited_and_partial_copies(spark):
    texts, items = [], []
    for i, size in enumerate(range(40, 61, 4)):
        item = prose(100 + i, size).split()
        items.append((i, " ".join(item)))
        copies = [[w if n % every else "changed" for n, w in enumerate(item, 1)] for every in (4, 5)]
        texts += [f"{prose(200 + i)} {' '.join(c)} {prose(300 + i)}" for c in [*copies, item[-(size * 11 // 20) :]]]
    found = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, d // 3) for d in range(len(texts))}


def test_excerpts_of_long_items_are_leaks(spark):
    item = prose(12, 300)
    docs = table(spark, [f"{prose(13)} {' '.join(item.split()[a:b])} {prose(14)}" for a, b in ((100, 240), (270, 290), (0, 6))])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()} == {0, 1}


def test_items_with_shared_phrases_are_told_apart(spark):
    """20,000 items begin and end alike; the documents use the same phrases without holding an item."""
    opening, closing = "which of the following sentences is true", "choose the best answer from the list below"
    items = [f"{opening} {' '.join(f'w{random.Random(20 * i + n).randrange(5_000)}' for n in range(20))} {closing}" for i in range(20_000)]
    copies = {i: items[i * 100].split() for i in range(20)}
    texts = [f"{prose(i)} {' '.join(w if n % 5 else 'changed' for n, w in enumerate(c))} {prose(i + 30)}" for i, c in copies.items()]
    texts += [f"{prose(i, 20)} {opening} {prose(i + 1, 20)} {closing}" for i in range(1000, 1300)]
    found = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame(enumerate(items), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i * 100) for i in copies}


def test_long_insertions_do_not_hide_a_leak(spark):
    item = prose(15, 40).split()
    text = " ".join([*item[:20], *prose(16, 14).upper().replace("A", "Q").split(), *item[20:]])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontaminate.find_leaks(table(spark, [f"{prose(17)} {text}"]), items).first().share >= 0.8


def test_fingerprint_links_miss_nothing(spark):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(300)}
    for p in list(prints):
        for bits in range(1, 6):
            q = p
            for b in pick.sample(range(64), bits):
                q ^= 1 << b
            prints.add(q)
    values = np.array(sorted(prints), dtype=np.uint64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).collect()
    root = {int(v): int(v) for v in values.view(np.int64)}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for u, v in links:
        assert ((u ^ v) & (1 << 64) - 1).bit_count() <= 4
        root[top(u)] = top(v)
    signed = values.view(np.int64)
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 4):
            assert top(int(signed[i])) == top(int(signed[j]))


def test_one_row_of_every_group_stays_whatever_its_id(spark):
    ids = [None, None, None, 5, 5, 7, 6, 6]
    texts = [prose(20), prose(21), prose(21), prose(22), prose(23), prose(24), prose(24), prose(24)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id int, text string")
    found = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, [docs.collect()[i] for i in (0, 1, 3, 4, 6)]))


def test_encoding_equals_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    encoder = bpe.Encoder(bpe.Vocabulary(open(vocabulary, encoding="utf-8").read()))
    pick = random.Random(6)
    texts = ["".join(pick.choice("aabeinorst'.é ßΣ漢1\n\x1c") for _ in range(60)) for _ in range(500)]
    for text in [*texts, "", "a" * 3000, "x<|endoftext|>y <|EndOfText|>", "it's WE'LL"]:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_numbered(spark):
    found = shards.shard_documents(table(spark, [prose(i, 5 + i % 40) for i in range(2000)]), shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 3 * found["size"].max()
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_junk_is_harder_to_predict(spark):
    junk = [prose(i).upper().replace(" ", "!! ") for i in range(2000, 2020)]
    docs = table(spark, [*(prose(i) for i in range(300)), *junk])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    judged = {r.doc_id: r.accepted for r in quality.classify(docs, labels).collect()}
    assert not any(judged[i] for i in range(300, 320)) and sum(judged[i] for i in range(300)) >= 295


def test_known_words_in_random_order_are_junk(spark):
    """All words begin and end alike, so that only their order tells these texts apart."""
    words = [f"s{a}{b}t" for a in "aeiou" for b in "klmnpr"]
    pick = random.Random(5)
    texts = []
    for _ in range(300):
        at = [pick.randrange(len(words))]
        while len(at) < 60:
            at.append((at[-1] * 7 + pick.randrange(1, 4)) % len(words))
        texts.append([words[i] for i in at])
    mixed = [pick.sample(t, len(t)) for t in texts[:30]]
    docs = table(spark, [" ".join(t) for t in texts + mixed])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    judged = {r.doc_id: r.accepted for r in quality.classify(docs, labels).collect()}
    assert not any(judged[i] for i in range(300, 330)) and sum(judged[i] for i in range(300)) >= 295


def test_shared_lines_go_and_the_rest_keeps_its_order(spark):
    docs = table(spark, [f"first {i}\n  MENU \n\nmenu\nlast {i}" for i in range(3)] + ["menu", None])
    found = {r.doc_id: r for r in lines.drop_shared_lines(docs, min_docs=4).collect()}
    assert found[1].text == "first 1\n\nlast 1" and (found[1].n_lines, found[1].n_dropped) == (5, 2)
    assert (found[3].text, found[4].text, found[4].n_lines) == ("", "", 1)


def test_idle_workers_keep_no_encoder(spark, vocabulary):
    assert bpe.encode(table(spark, [prose(1)] * 8), vocabulary).count() == 8

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(type(x).__name__ == "Encoder" for x in gc.get_objects())])], ["n"])

    assert {r.n for r in spark.range(0, 8, numPartitions=8).mapInArrow(kept, "n long").collect()} == {0}
