"""The Merkle manifest against a tree that is hashed in plain Python. All documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from supplyweave.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars int, text string, root string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = [row[name] for name in merkle.FIELDS]
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and the digests beside each leaf's path."""
    beside, level, above = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, at in zip(beside, above):
            run = at // 16 * 16
            path += [d for i, d in enumerate(level[run : run + 16], run) if i != at]
        level = [hashed(*level[i : i + 16]) for i in range(0, len(level), 16)]
        above = [at // 16 for at in above]
    return level[0], beside


def expected(rows: list) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        made.append((ordered, *tree([leaf(r) for r in ordered])))
    root, upper = tree([subroot for _, subroot, _ in made])
    return sorted(
        (str(row.doc_id), leaf(row), subroot, root, hashed(*path, *above))
        for (ordered, subroot, paths), above in zip(made, upper)
        for row, path in zip(ordered, paths)
    )


def manifest(docs):
    return merkle.build_manifest(docs, keep={"changed": merkle.leaf_digest(*(F.upper(n) if n == "text" else F.col(n) for n in merkle.FIELDS))})


@pytest.mark.parametrize("sources", [["a"], [None, "", "a", "é", "Z", *(f"s{i}" for i in range(30))]])
def test_digests_and_proofs_equal_a_plain_tree(spark, sources):
    rows = [(i, sources[0], "xx", i, f"text {i}", "clash") for i in range(600)]
    rows += [(1000 + i, s, None, None, None if i % 2 else "é\n", "clash") for i, s in enumerate(sources)]
    rows += [(None, sources[0], None, None, "TEXT", None)] * 2 + [(7, sources[-1], "xx", 1, "TEXT", None)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    found = manifest(docs).withColumn("path", merkle.proof_digest(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.path) for r in found) == expected(docs.collect())


def test_only_unchanged_documents_pass(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "xx", 1, "TEXT" if i % 2 else "text", None) for i in range(100)], DOCS)
    found = manifest(docs).select("doc_id", (merkle.folded(F.col("proof"), F.col("changed")) == F.col("root")).alias("same")).collect()
    assert len(found) == 100 and all(r.same == (r.doc_id % 2 == 1) for r in found)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None)], DOCS)
    only = merkle.build_manifest(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert merkle.build_manifest(docs.limit(0)).count() == 0
