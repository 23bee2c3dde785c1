"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import stash


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node that it knows.

    The minimum is a plain aggregate, so a node with very many neighbours is
    reduced before the shuffle, and the join that brings it back has one row
    per node on that side.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger_only:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return out.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links(u, v)``; ``root`` is the component's smallest node.

    Alternates two star operations (link neighbours to the smallest known node,
    once for larger and once for smaller neighbours) until every component is a
    star around its root.  That takes about log(n) rounds even for long chains.
    Each round is written to the shared lineage folder.  Nodes without a link
    do not appear.  Self-links and repeated links are allowed.
    """
    links = stash(links.select("u", "v").where("u != v").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        links = stash(_stars(_stars(links, True), False), "links")
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
