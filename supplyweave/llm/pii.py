"""Find personal data in texts: by form, and by contexts that such data keeps turning up in.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised
by their form.  These finds are the *seeds* of a bootstrapping step for
identifiers whose form is not enough: the words around seeds are patterns such
as ``card no. _``; a pattern that surrounds known identifiers, and hardly any
token known to be something else, is trusted.  What else it surrounds becomes
known, and so on for a few rounds.  Patterns and instances form a graph that
Spark scores with joins and aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import map_batches, row_key, stash

KINDS = ("email", "ip", "card", "phone")

MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: The look-behind keeps the search from starting again at every digit of a long number.
DOTTED = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Runs that can be an identifier: no white space, at least one digit or an at sign.
TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++")
EDGES = "\"'`.,;:!?()[]{}<>|*#$%&="
#: Longer tokens and patterns are known by a hash, so that a text of one huge word takes little room.
KEY_CHARS = 64

SPAN = "struct<start:int,kind:int,end:int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_USER:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_by_form(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all identifiers with a known form, in order; kinds index :data:`KINDS`."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in DOTTED.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 2 * 19 and 12 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _key(text: str) -> str:
    text = text.lower()
    return text if len(text) <= KEY_CHARS else sha256(text.encode()).hexdigest()


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the two words before it, and one word on either side."""
    reach, before, after = 32, [], []
    while len(before) < 3 and reach < 4 * start:  # a third word shows that the other two are whole
        before, reach = text[max(0, start - reach) : start].split(), reach * 4
    reach = 32
    while len(after) < 2 and reach < 4 * (len(text) - end):
        after, reach = text[end : end + reach].split(), reach * 4
    out = [_key(f"{before[-2]} {before[-1]} _")] if len(before) > 1 else []
    return out + ([_key(f"{before[-1]} _ {after[0]}")] if before and after else [])


def _mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds, and tokens that might be identifiers, with the patterns around them."""
    out = [dict(start=a, kind=k, end=b, instance=_key(text[a:b]), patterns=_patterns(text, a, b)) for a, k, b in known]
    at = 0
    for m in TOKEN.finditer(text):
        start, end = m.span()
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        while at < len(known) and known[at][2] <= start:
            at += 1
        if start == end or any(a < end for a, _, b in known[at : at + 4] if b > start):
            continue
        out.append(dict(start=start, kind=None, end=end, instance=_key(text[start:end]), patterns=_patterns(text, start, end)))
    return out


MENTION = "struct<start:int,kind:int,end:int,instance:string,patterns:array<string>>"


def _scan(docs: DataFrame) -> DataFrame:
    mention = pa.struct(
        [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]
    )
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, mentions = [], []
        for text in batch.column(2).to_pylist():
            found = find_by_form(text or "")
            spans.append([dict(start=a, kind=k, end=b) for a, k, b in found])
            mentions.append(_mentions(text or "", found))
        columns = [batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "base", "mentions"])

    source = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, run, f"doc_id {kind}, row struct<a:bigint,b:bigint>, base array<{SPAN}>, mentions array<{MENTION}>", 256)


def learn_patterns(mentions: DataFrame, rounds: int = 3, min_instances: int = 5, min_trust: float = 0.8) -> DataFrame:
    """Score the graph of patterns and instances; return trusted patterns as ``(pattern, kind, trust)``.

    ``mentions`` has ``instance``, ``patterns`` and ``kind`` (null where
    unknown).  An instance of a known form is believed fully.  An unknown one that
    mostly stands in patterns without any such instance is known to be something
    else, like a year or a price.  A pattern's trust in a kind is the belief in
    that kind over the different instances it surrounds, divided by itself plus
    the instances known to be something else; unknown ones count neither way.  It
    counts once at least ``min_instances`` are believed.  Other instances
    take the highest trust of the patterns around them.  Copies of a text add
    nothing, as each instance of a pattern counts once.
    """
    edges = stash(
        mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance").agg(F.max("kind").alias("seed")),
        "pattern-graph",
    )
    belief = edges.where("seed is not null").groupBy("instance").agg(F.max("seed").alias("kind")).withColumn("belief", F.lit(1.0))
    seeded = edges.where("seed is not null").select("pattern").distinct().withColumn("near", F.lit(1))
    others = (
        edges.join(seeded, "pattern", "left").groupBy("instance")
        .agg(F.max("seed").alias("known"), F.count("near").alias("near"), F.count("*").alias("all"))
        .where("known is null and 2 * near < all").select("instance")
    )
    against = stash(edges.join(others, "instance", "left_semi").groupBy("pattern").agg(F.count("*").alias("against")), "counter-evidence")
    trusted = None
    for turn in range(rounds):
        trusted = stash(
            edges.join(belief, "instance")
            .groupBy("pattern", "kind").agg(F.sum("belief").alias("mass"))
            .join(against, "pattern", "left")
            .select("pattern", "kind", "mass", (F.col("mass") / (F.col("mass") + F.coalesce("against", F.lit(0)))).alias("trust"))
            .where((F.col("mass") >= min_instances) & (F.col("trust") >= min_trust))
            .groupBy("pattern").agg(F.max(F.struct("trust", "kind")).alias("best"))
            .select("pattern", "best.kind", "best.trust"),
            "trusted-patterns",
        )
        if turn + 1 < rounds:
            belief = (
                edges.join(trusted, "pattern")
                .select("instance", F.coalesce("seed", "kind").alias("kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("trust")).alias("belief"))
                .unionByName(edges.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("belief")))
                .groupBy("instance").agg(F.max(F.struct("belief", "kind")).alias("best"))
                .select("instance", "best.kind", "best.belief")
            )
    return trusted


def find_personal_data(docs: DataFrame, rounds: int = 3, min_instances: int = 5, min_trust: float = 0.8) -> DataFrame:
    """Find personal data in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns per row ``doc_id``, ``base`` (spans found by form) and ``learned``
    (spans found by context only), both arrays of ``(start, kind, end)`` in code
    points, end exclusive, kinds indexing :data:`KINDS`.  Null and empty texts
    have none.  Rows equal in both columns get equal spans.
    """
    scanned = stash(_scan(docs), "mentions")
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = learn_patterns(mentions, rounds, min_instances, min_trust)
    learned = (
        mentions.where("kind is null")
        .select("row", "start", "end", F.explode("patterns").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("row", "start", "end").agg(F.max(F.struct("trust", "kind")).alias("best"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "best.kind", "end"))).alias("learned"))
    )
    none = F.array().cast(f"array<{SPAN}>")
    return scanned.join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", none).alias("learned"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.sort_array(spans),
            lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
