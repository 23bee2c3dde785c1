"""Repair the roles of conversations at the lowest cost, then render them for training.

A legal conversation may open with a system turn and then alternates between user
and assistant, starting with the user.  Real logs break this.  Dynamic programming
over the legal turns finds the cheapest repair of a whole conversation from three
kinds of edit: merge a turn into the one before, give it another role, or insert
an empty turn.

A step of the program is a small matrix of costs, and matrices can be multiplied
in any grouping.  So a very long conversation is cut into blocks: each block is
reduced to one matrix, the matrices tell which role each block starts and ends
with, and the blocks are then repaired independently, at the same total cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyweave.llm.common import numbered

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Roles that may follow each role, and the roles that may end a conversation.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (USER, ASSISTANT)
#: Costs of the edits. An unknown role costs less to replace than a known one.
MERGE, RELABEL, NAME, INSERT = 2, 3, 1, 4
#: Turns per block of a conversation.
BLOCK_TURNS = 1000
FAR = 1 << 40


def _ways() -> dict[tuple[int, int], tuple[int, ...]]:
    """For each pair of roles, the shortest run of roles to insert between them."""
    found = {}
    for start in NEXT:
        paths = [(start,)]
        while paths:
            path = paths.pop(0)
            for role in NEXT[path[-1]]:
                if (start, role) not in found:
                    found[start, role] = path[1:]
                    paths.append((*path, role))
    return found


WAYS = _ways()


def _role(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else START


def _step(role: int) -> np.ndarray:
    """Cost of a turn of the given role (0: unknown) by the role before it and the role it gets."""
    cost = np.full((4, 4), FAR)
    for to in (SYSTEM, USER, ASSISTANT):
        label = 0 if role == to else RELABEL if role else NAME
        for before in range(4):
            if (before, to) in WAYS:
                cost[before, to] = label + INSERT * len(WAYS[before, to])
        cost[to, to] = min(cost[to, to], label + MERGE)
    return cost


STEPS = [_step(r) for r in range(4)]
#: What it takes to end after each role: a lone system turn gets an empty user turn.
FINISH = np.array([0 if r in ENDS or r == START else INSERT for r in range(4)])


def repair(roles: list[int], enter: int = START, leave: int | None = None) -> list[tuple[int, bool, tuple[int, ...]]]:
    """The cheapest repair: per turn its role, whether it is merged, and the roles inserted before it.

    ``enter`` is the role before the first turn; ``leave`` fixes the role of the
    last.  Among equally cheap repairs, the one with the earlier role in
    :data:`ROLES` wins, from the last turn backwards.
    """
    cost = np.where(np.arange(4) == enter, 0, FAR)
    came = []
    for role in roles:
        ways = cost[:, None] + STEPS[role]
        came.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    at = int((cost + FINISH).argmin()) if leave is None else leave
    out = []
    for role, back in zip(reversed(roles), reversed(came)):
        before = int(back[at])
        label = 0 if role == at else RELABEL if role else NAME
        merged = before == at and STEPS[role][before, at] == label + MERGE
        out.append((at, merged, () if merged else WAYS[before, at]))
        at = before
    return out[::-1]


def _summary(roles: list[int]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        total = np.minimum((total[:, :, None] + STEPS[role][None]).min(axis=1), FAR)
    return total


def render(turns: list[tuple[str | None, str | None]], enter: int = START, leave: int | None = None, last: bool = True) -> tuple[str, int, list[str]]:
    """Text of a repaired conversation (or of one block of it), its number of messages, and the edits made."""
    roles = [_role(r) for r, _ in turns]
    parts, edits, messages, opened = [], [], 0, enter != START

    def message(role: int) -> None:
        nonlocal messages, opened
        parts.append(("<|end|>\n" if opened else "") + f"<|{ROLES[role]}|>\n")
        messages, opened = messages + 1, True

    plan = repair(roles, enter, leave)
    for (role, merged, inserted), was, (_, text) in zip(plan, roles, turns):
        for extra in inserted:
            message(extra)
            edits.append(f"insert {ROLES[extra]}")
        if was != role:
            edits.append(f"relabel {ROLES[was] or 'unknown'} {ROLES[role]}")
        if merged:
            parts.append("\n")
            edits.append("merge")
        else:
            message(role)
        parts.append(text or "")
    if last and plan:
        if FINISH[plan[-1][0]]:
            message(USER)
            edits.append("insert user")
        parts.append("<|end|>\n")
    return "".join(parts), messages, edits


def _by_block(rows: DataFrame, names: list[str], schema: str, function: Callable[[dict, list[tuple]], dict]) -> DataFrame:
    """Apply ``function(first row, [(role, text)])`` to each block of a conversation, as a stream over sorted rows.

    Turns that are equal in number, role and text were delivered twice and count once.
    """
    order = ["conv_id", "lone", "block", "turn", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for start in range(0, batch.num_rows, 1024) for row in batch.slice(start, 1024).to_pylist())
        found = []
        for _, block in groupby(stream, key=lambda r: (r["conv_id"], r["lone"], r["block"])):
            first, turns = None, []
            for _, same in groupby(block, key=lambda r: (r["turn"], r["role"], r["text"])):
                row = next(same)
                first = first or row
                turns.append((row["role"], row["text"]))
            found.append(function(first, turns))
            if len(found) == 256:
                yield pa.RecordBatch.from_pylist(found, arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, arrow)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (x.split(" ", 1) for x in schema.split(", "))])
    return rows.select(*names).repartition("conv_id", "lone", "block").sortWithinPartitions(*order).mapInArrow(run, schema)


def _placed(conversations: DataFrame, block_turns: int) -> DataFrame:
    """Every turn with its conversation, its number and its block of at most ``block_turns`` turns.

    Most conversations are one block as they stand.  Only those that reach over
    a block by their numbers, and turns without a number or a conversation, are
    counted through.
    """
    last = F.lit((1 << 63) - 1)
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), last).alias("turn"), "role", "text",
        F.coalesce(F.col("conv_id").cast("string"), F.lit("-")).alias("key"),
    )
    block = F.floor(F.col("turn") / block_turns)
    odd = turns.groupBy("key").agg(F.min(block).alias("low"), F.max(block).alias("high"), F.max("turn").alias("top"))
    odd = odd.where((F.col("low") < F.col("high")) | (F.col("top") == last) | (F.col("key") == "-")).select("key")
    plain = turns.join(odd, "key", "left_anti").select("conv_id", F.lit(0).cast("long").alias("lone"), F.lit(0).cast("long").alias("block"), "turn", "role", "text")
    named = (F.col("turn") < last) & F.col("conv_id").isNotNull()
    rest = turns.join(odd, "key", "left_semi")
    rest = rest.where(named).dropDuplicates(["key", "turn", "role", "text"]).unionByName(rest.where(~named))
    place = F.col("index")
    alone = F.col("conv_id").isNull()
    counted = numbered(rest, "key", "turn", "role", "text").select(
        "conv_id", F.when(alone, place + 1).otherwise(0).alias("lone"), F.when(alone, 0).otherwise(F.floor(place / block_turns)).alias("block"),
        place.alias("turn"), "role", "text",
    )
    return plain.unionByName(counted)


def format_conversations(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Render every conversation of ``conversations(conv_id, turn, role, text)``; other columns are ignored.

    Returns ``conv_id``, ``part`` (0, and further parts only for conversations of
    more than ``block_turns`` turns; their texts follow each other), ``turns``,
    ``messages``, ``edits`` and ``rendered``.  Roles are read without regard to
    case and white space at the ends; null and other roles are unknown.  Null
    texts are empty.  Turns are taken by number, then role and text; turns
    without a number come last.  Turns equal in number, role and text were
    delivered twice and count once; turns without a number all count.  Turns
    without a ``conv_id`` are conversations of their own.
    """
    rows = _placed(conversations, block_turns)
    # Only conversations with several blocks need their matrices.
    several = rows.groupBy("conv_id", "lone").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("conv_id is not null and low < high")
    cut = rows.join(several.select("conv_id", "lone"), ["conv_id", "lone"], "left_semi")

    def reduced(first: dict, turns: list[tuple]) -> dict:
        return dict(conv_id=first["conv_id"], block=first["block"], cost=_summary([_role(r) for r, _ in turns]).ravel().tolist())

    def borders(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        costs = [np.array(c).reshape(4, 4) for c in table["cost"].to_pylist()]
        total, came = np.where(np.arange(4) == START, 0, FAR), []
        for cost in costs:
            ways = total[:, None] + cost
            came.append(ways.argmin(axis=0))
            total = ways.min(axis=0)
        leave = [int((total + FINISH).argmin())]
        for back in reversed(came):
            leave.append(int(back[leave[-1]]))
        leave.reverse()
        columns = [table["conv_id"], table["block"], pa.array(range(len(costs)), pa.int32()), pa.array(leave[:-1], pa.int32()), pa.array(leave[1:], pa.int32()), pa.array([i + 1 == len(costs) for i in range(len(costs))])]
        return pa.table(columns, names=["conv_id", "block", "part", "enter", "leave", "last"])

    names = ["conv_id", "lone", "block", "turn", "role", "text"]
    matrices = _by_block(cut, names, "conv_id long, block long, cost array<long>", reduced)
    known = matrices.groupBy("conv_id").applyInArrow(borders, "conv_id long, block long, part int, enter int, leave int, last boolean")

    def rendered(first: dict, turns: list[tuple]) -> dict:
        whole = first["part"] is None
        text, messages, edits = render(turns) if whole else render(turns, first["enter"], first["leave"], first["last"])
        return dict(conv_id=first["conv_id"], part=first["part"] or 0, turns=len(turns), messages=messages, edits=edits, rendered=text)

    return _by_block(
        rows.join(known, ["conv_id", "block"], "left"),
        [*names, "part", "enter", "leave", "last"],
        "conv_id long, part int, turns int, messages int, edits array<string>, rendered string",
        rendered,
    )
