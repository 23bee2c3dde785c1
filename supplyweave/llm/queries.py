"""Ready-made corpus queries: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyweave.llm import bpe, chat, codes, decontaminate, lines, merkle, neighbours, packing, pii, quality, shards, simhash, toxicity
from supplyweave.llm.common import stash


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other: one row per document with its group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data: counts per kind and all spans."""
    found = pii.find_personal_data(_table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(pii.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.spans_text(F.col("base")), 256).alias("base_sha256"),
        pii.spans_text(F.concat("base", "learned")).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )


def without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once lines found in ten or more documents are gone."""
    found = lines.drop_shared_lines(_table(spark, root, "documents"), min_docs=10, min_chars=1)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode each document with a public vocabulary and decode it again; digests of both.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.decode(bpe.encode(_table(spark, root, "documents"), path), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents out to 40 shards of nearly equal bytes."""
    found = shards.shard_documents(_table(spark, root, "documents"), shards=40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on four fifths of the labels."""
    return toxicity.toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document reads like the trusted text of its language."""
    docs = _table(spark, root, "documents").select("doc_id", "lang", "text")
    return quality.classify(docs, _table(spark, root, "labels")).drop("text").withColumn("perplexity", F.pow(F.lit(2.0), "bits_per_byte"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold a passage of a benchmark item, also an edited one."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("row")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with legal turns, rendered as training text."""
    return chat.format_conversations(_table(spark, root, "conversations"))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, and a check of it on a copy whose case was changed in a fifth of the texts."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate("text", upper, lower)).otherwise(F.col("text"))
    received = merkle.leaf_digest(*(changed if name == "text" else F.col(name) for name in merkle.FIELDS))
    found = merkle.build_manifest(_table(spark, root, "documents"), keep={"received": received})
    folded = found.withColumn("folded_root", merkle.folded(F.col("proof"), F.col("received")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error of each and of all vectors that share its label."""
    found = codes.compress(_table(spark, root, "embeddings"))
    coded = stash(found.codes, "vector-codes")
    label = F.coalesce(F.concat(F.lit("="), "label"), F.lit("-")).alias("name")
    sums = coded.groupBy(label).agg(F.sum("error").alias("label_error"))
    return coded.withColumn("name", label).join(sums, "name").select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(codes.books_digest(found.books)).alias("codebooks_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(_table(spark, root, "documents"), path, end_id=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
