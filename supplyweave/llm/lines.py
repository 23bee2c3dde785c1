"""Drop lines that many documents share, such as menus, licences and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import row_key

#: White space that is ignored at both ends of a line.
BLANKS = " \t\n\x0b\f\r"
#: A line in very many documents is matched in this many separate groups.
SALTS = 16


def _line_keys(text: Column) -> Column:
    """The normalised lines of a text: ASCII letters lower-cased, white space cut at both ends."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose normalised form occurs in at least ``min_docs`` documents.

    Returns the rows and columns of ``docs`` with the remaining lines as
    ``text``, plus ``n_lines`` (before dropping) and ``n_dropped``; columns of
    these names in ``docs`` are replaced.  Lines whose normalised form is
    shorter than ``min_chars`` stay.  A null or empty text is one empty line.
    Every row counts as one document, also one that repeats another row.

    Only hashes and positions of lines are exploded and counted; the texts move
    once, to meet the positions that they lose.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        row_key("doc_id", "text").alias("row"),
        F.transform(
            _line_keys(text),
            lambda k: F.when(
                F.char_length(k) >= min_chars,
                F.struct(F.xxhash64(F.lit(1), k).alias("a"), F.xxhash64(F.lit(2), k).alias("b")),
            ),
        ).alias("lines"),
    )
    shared = (
        keyed.select(F.explode(F.array_distinct("lines")).alias("line"))
        .where("line is not null")
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_docs)
        .select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    losses = (
        keyed.select("row", F.posexplode("lines").alias("at", "line"))
        .where("line is not null")
        .withColumn("salt", F.pmod(F.col("row.a"), F.lit(SALTS)).cast("int"))
        .join(shared, ["line", "salt"], "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("at")).alias("lost"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key("doc_id", "text").alias("row"))
    joined = rows.join(losses, "row", "left").select(
        "doc",
        F.split(F.coalesce("doc.text", F.lit("")), "\n").alias("all"),
        F.coalesce("lost", F.array().cast("array<int>")).alias("lost"),
    )
    # What stays are the stretches between lost lines.
    edges = joined.select("doc", "all", "lost", F.concat(F.array(F.lit(-1)), "lost", F.array(F.size("all"))).alias("edge"))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("edge") - 1),
            lambda i: F.slice("all", F.element_at("edge", i) + 2, F.element_at("edge", i + 1) - F.element_at("edge", i) - 1),
        )
    )
    added = {"text": F.array_join(kept, "\n"), "n_lines": F.size("all").cast("long"), "n_dropped": F.size("lost").cast("long")}
    names = [*docs.columns, *(n for n in added if n not in docs.columns)]
    return edges.select(*(added[n].alias(n) if n in added else F.col("doc")[n].alias(n) for n in names))
