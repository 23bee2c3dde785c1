"""A Merkle manifest of a dataset: one digest that commits to every document, and a proof for each.

Documents are the leaves of one tree per group (such as a source).  Every run of
sixteen nodes is hashed to its parent, up to one digest per group; these digests
are the leaves of a last tree, whose top is the digest of the whole dataset.
Whoever knows that digest can check any single document with its proof: the
digests beside its path to the top.

Proofs come from pointer jumping.  Each node first knows the digests beside it
and points to its parent.  Then the table of nodes is joined with itself: a node
takes over the steps of the node it points to, and that node's pointer, which
doubles the distance.  Trees of any height take a few joins.  Documents take
part only as runs of sixteen, so the self-joins move a fifteenth of the nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import numbered, stash

FAN_OUT = 16
#: The fields of a document that its leaf commits to.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STEP = "struct<before:string,after:string>"


def digest(*inputs: Column) -> Column:
    """SHA-256 of the inputs one after the other, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*inputs), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row.  Each field is framed by its length, so no two different rows read the same; nulls are a dash."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def folded(proof: Column, leaf: Column) -> Column:
    """The digest of the dataset that follows from a leaf and its proof; a leaf that was changed gives another one."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _beside(digests: Column, at: Column) -> Column:
    """What a node at place ``at`` of its run needs to compute its parent."""
    before, after = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _node(tree: Column, height: int, index: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"), index.cast("long").alias("index"))


def _parents(total: str) -> Column:
    return F.ceil(F.col(total) / FAN_OUT).cast("long")


def _climb(nodes: DataFrame, height: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of all trees upwards.

    ``nodes`` has ``tree``, ``index``, ``total`` (nodes of the tree at this
    height), ``digest``, ``id`` and ``top``; ``most`` is the largest ``total``.
    Returns a pointer from each node to its parent, and the last node of every
    tree.
    """
    pointers, tops = [], []
    while most > 1:
        tops.append(nodes.where("total = 1"))
        member = F.struct("index", "digest", "id", "top")
        runs = stash(
            nodes.where("total > 1").groupBy("tree", F.floor(F.col("index") / FAN_OUT).alias("run"), "total")
            .agg(F.sort_array(F.collect_list(member)).alias("members")),
            "manifest-level",
        )
        height += 1
        parent = _node(F.col("tree"), height, F.col("run"))
        digests = F.col("members.digest")
        pointers.append(
            runs.select(parent.alias("next"), digests.alias("digests"), F.posexplode("members").alias("at", "m"))
            .select("m.id", "next", F.array(_beside(F.col("digests"), F.col("at"))).alias("steps"), "m.top")
        )
        nodes = runs.select(
            "tree", F.col("run").alias("index"), _parents("total").alias("total"),
            F.sha2(F.array_join(digests, ""), 256).alias("digest"), parent.alias("id"), F.lit(None).cast("string").alias("top"),
        )
        most = -(-most // FAN_OUT)
    for more in tops:
        nodes = nodes.unionByName(more)
    return pointers, nodes


def _jump(pointers: DataFrame, height: int) -> DataFrame:
    """Join pointers with themselves until all reach the root: ``(id, steps, top)``."""
    distance = 1
    while distance < height:
        # Only a node this high can lie so far above another one, so this side shrinks fast.
        above = pointers.where(F.col("id.height") > distance).select(
            F.col("id").alias("next"), F.col("steps").alias("more"), F.col("next").alias("far"), F.col("top").alias("above")
        )
        moved = pointers.where("next is not null").join(above, "next").select(
            "id", F.col("far").alias("next"), F.concat("steps", "more").alias("steps"), F.coalesce("top", "above").alias("top")
        )
        pointers = stash(moved.unionByName(pointers.where("next is null")), "pointers")
        distance *= 2
    return pointers.select("id", "steps", "top")


def build_manifest(docs: DataFrame, group: str = "source", fields: tuple[str, ...] = FIELDS, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs`` with its place in the manifest.

    Returns ``doc_id``, ``leaf``, ``subroot`` (digest of the row's group),
    ``root`` (digest of the dataset) and ``proof``: per level, the joined digests
    before and after the node, from the leaf upwards.  ``keep`` adds columns
    computed from ``docs``, under other names than these.

    Leaves are ordered by ``doc_id`` within each group, nulls first; rows with
    the same id follow in the order of their digests.  A null group is a group
    of its own and the first.  Repeated rows are leaves of their own.  Without
    rows there is no root and the result is empty.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # nulls sort before all others
    kept = F.struct(F.lit(0).alias("_"), *(column.alias(alias) for alias, column in (keep or {}).items()))
    leaves = stash(docs.select(name.alias("tree"), "doc_id", leaf_digest(*map(F.col, fields)).alias("leaf"), kept.alias("kept")), "leaves")
    member = F.struct("index", "leaf", "doc_id", "kept")
    runs = stash(
        numbered(leaves, "tree", "doc_id", "leaf")
        .groupBy("tree", F.floor(F.col("index") / FAN_OUT).alias("run"), "total")
        .agg(F.sort_array(F.collect_list(member)).alias("members")),
        "leaf-runs",
    )
    most = runs.agg(F.max("total")).first()[0] or 0

    digests, node = F.col("members.leaf"), _node(F.col("tree"), 1, F.col("run"))
    lowest = runs.select(
        "tree", F.col("run").alias("index"), _parents("total").alias("total"),
        F.when(F.col("total") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        node.alias("id"), F.lit(None).cast("string").alias("top"),
    )
    pointers, tops = _climb(lowest, 1, -(-most // FAN_OUT))
    groups = stash(tops.select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest", "id"), "subroots")
    ranked = numbered(groups, "all", "name").select(F.col("all").alias("tree"), "index", "total", "digest", "id", F.col("digest").alias("top"))
    # The last tree stands on the highest of the others.
    lower = len(pointers) + 1
    upper, roots = _climb(ranked, lower, groups.count())
    last = stash(roots.select("id", F.lit(None).cast(roots.schema["id"].dataType).alias("next"), F.array().cast(f"array<{STEP}>").alias("steps"), "top", "digest"), "root")
    root = last.first()
    everything = last.drop("digest")
    for more in [*pointers, *upper]:
        everything = everything.unionByName(more)
    proofs = _jump(stash(everything, "pointers"), lower + len(upper))

    joined = runs.withColumn("id", node).join(proofs, "id").select("total", "steps", "top", digests.alias("digests"), F.posexplode("members").alias("at", "m"))
    proof = F.when(F.col("total") == 1, F.col("steps")).otherwise(F.concat(F.array(_beside(F.col("digests"), F.col("at"))), "steps"))
    return joined.select(
        "m.doc_id", "m.leaf", F.col("top").alias("subroot"), F.lit(root.digest if root else None).cast("string").alias("root"), proof.alias("proof"),
        *(F.col(f"m.kept.{alias}") for alias in keep or {}),
    )
