"""Deal documents out to shards of equal size that hold similar documents.

A k-d tree over the documents' metadata: a node is cut along its widest
dimension, at the weighted median of the documents' bytes, until every leaf is
one shard.  Where a leaf count is odd, the cut is at the matching quantile.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyweave.llm.common import stash

#: Bytes that a document takes in a shard besides its text.
OVERHEAD = 16
#: A cut is found by histograms of this many bins, each inside one bin of the last.
BINS = 4096
#: Positions on an axis have this many bits; as many below them tell documents apart that share a position.
AXIS_BITS = 31
#: Numbers within a shard are dealt out in this many separate runs.
RUNS = 64


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that the caller has in hand, as a literal of the plan."""
    names = [column.split(" ")[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def _positions(values: dict[str, Column], docs: DataFrame) -> list[Column]:
    """Each dimension as one long per document: its place between minimum and maximum, then hash bits."""
    top = (1 << AXIS_BITS) - 1
    ends = docs.select(*(f(v).cast("double") for v in values.values() for f in (F.min, F.max))).first()
    out = []
    for i, value in enumerate(values.values()):
        low, high = ends[2 * i], ends[2 * i + 1]
        place = F.lit(0.0) if low is None or high == low else (value.cast("double") - low) / (high - low)
        hashed = F.xxhash64(F.lit(i), "doc_id", "text_crc32").bitwiseAND(top)
        out.append(F.shiftleft(F.coalesce((place * top).cast("long"), F.lit(0).cast("long")), AXIS_BITS) + hashed)
    return out


def _cuts(nodes: DataFrame, searches: list[tuple[int, int, int, float]]) -> dict[int, int]:
    """The weighted quantile of each node: keys up to it go left.

    ``nodes`` has ``node, key, size``; ``searches`` has node, lowest and highest
    key, and the bytes that should go left.
    """
    spark = nodes.sparkSession
    schema = "node int, low bigint, high bigint, below bigint, goal double"
    open_rows = [(node, low, high, 0, goal) for node, low, high, goal in searches]
    done = []
    while open_rows:
        ranges = F.broadcast(_small_table(spark, open_rows, schema))
        width = F.floor((F.col("high") - F.col("low")) / BINS) + 1
        bins = (
            nodes.join(ranges, "node").where("key between low and high")
            .groupBy("node", "below", "goal", F.floor((F.col("key") - F.col("low")) / width).alias("bin"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        )
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        found = (
            bins.withColumn("upto", upto)
            .groupBy("node", "goal")
            .agg(F.min_by(F.struct("low", "high", "size", "upto"), F.when(F.col("upto") >= F.col("goal"), F.col("bin"))).alias("b"))
            .collect()
        )
        open_rows = []
        for r in found:
            below = r.b.upto - r.b["size"]
            if r.b.low < r.b.high:
                open_rows.append((r.node, r.b.low, r.b.high, below, r.goal))
            else:  # one key is left: it goes to the side that is then nearer to its goal
                done.append((r.node, r.b.low - (r.goal - below < r.b["size"] / 2)))
    return dict(done)


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: dict[str, Column] | None = None,
) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``, metadata) a shard and a place in it.

    Set the number of ``shards``, or ``target_bytes`` for as many as it takes.
    ``dimensions`` are numbers to cut along; by default language and source
    (categories lie at a fixed place of their axis) and the text's length.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    :data:`OVERHEAD`), ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0
    without gaps).  Null texts count as empty and null metadata as the smallest
    value.  Rows equal in id and text cannot be told apart and share a side of
    every cut.  What reaches the caller's process is one row per tree node.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = dimensions or {
        "lang": F.crc32(F.col("lang").cast("binary")),
        "source": F.crc32(F.col("source").cast("binary")),
        "length": F.log2(F.octet_length(text) + F.lit(OVERHEAD)),
    }
    names = [f"axis{i}" for i in range(len(dimensions))]
    sized = stash(
        docs.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *(v.cast("double").alias(n) for n, v in zip(names, dimensions.values())),
        ),
        "document-sizes",
    )
    keys = _positions({n: F.col(n) for n in names}, sized)
    placed = sized.select("doc_id", "size", "text_crc32", *(k.alias(n) for k, n in zip(keys, names)), F.lit(0).alias("node"))
    if shards is None:
        if not target_bytes:
            raise ValueError("set shards or target_bytes")
        shards = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // target_bytes))

    # A node is the number of its first shard; how many shards it has follows from the cuts above it.
    spark, leaves = docs.sparkSession, {0: shards}
    while any(n > 1 for n in leaves.values()):
        wide = [
            F.struct((F.shiftright(F.max(n), AXIS_BITS) - F.shiftright(F.min(n), AXIS_BITS)).alias("width"), F.lit(-i).alias("axis"), F.min(n).alias("low"), F.max(n).alias("high"))
            for i, n in enumerate(names)
        ]
        widest = F.greatest(*wide) if len(wide) > 1 else wide[0]
        halves = _small_table(spark, [(k, n // 2 / n, k + n // 2) for k, n in leaves.items() if n > 1], "node int, share double, right int")
        nodes = placed.groupBy("node").agg(widest.alias("w"), F.sum("size").alias("bytes")).join(F.broadcast(halves), "node")
        chosen = [(r.node, -r.w.axis, r.w.low, r.w.high, r.bytes * r.share, r.right) for r in nodes.collect()]
        cut = _small_table(spark, [row[:2] for row in chosen], "node int, axis int")
        key = F.element_at(F.array(*names), F.col("axis") + 1)
        ahead = placed.join(F.broadcast(cut), "node").select("node", key.alias("key"), "size")
        at = _cuts(ahead, [(node, low, high, goal) for node, _, low, high, goal, _ in chosen])
        sides = _small_table(spark, [(n, axis, at[n], right) for n, axis, *_, right in chosen], "node int, axis int, at bigint, right int")
        placed = placed.join(F.broadcast(sides), "node", "left").select(
            "doc_id", "size", "text_crc32", *names, F.when(key > F.col("at"), F.col("right")).otherwise(F.col("node")).alias("node")
        )
        leaves = {k: v for node, n in leaves.items() for k, v in ([(node, n // 2), (node + n // 2, n - n // 2)] if n > 1 else [(node, n)])}

    placed = placed.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).alias("run"))
    runs = placed.groupBy("shard", "run").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("place", place)
        .join(runs.select("shard", "run", before.alias("before")), ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )
