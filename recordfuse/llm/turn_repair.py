"""Repairing the structure of conversations by the cheapest edits.

A conversation should be an optional system turn and then user and assistant turns in alternation, ending with
the assistant, without turns that are blank, repeated or cut off. Turns may be kept, deleted or given another
role, and empty turns may be inserted.

What the best edits are depends only on the sequence of roles and faults, the signature, and from any turn on
only on the rest of it and on what the grammar allows next. Signatures are therefore read from the end: all of
them share one last node, and those with a common ending share its nodes. Costs and edits are worked out once
for every node and grammar state, however many conversations pass through it. Sorted by their reversed text,
signatures with a common ending follow each other, so a task holds the nodes of one signature at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfuse.session import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_SPACE = " \t\n\v\f\r"
# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [_USER, _USER, _ASSISTANT, _USER]  # what an inserted turn or one with a new role becomes
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_ROLES = "suao"  # system, user, assistant, any other
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "o": {}}
# A signature has a letter for each turn: its role, as a capital if the turn is cut off, or x if it must go.
_SIGNS = np.frombuffer(b"suaoSUAOxxxxxxxx", dtype=np.uint8)
_LEGAL = np.zeros((4, 4), dtype=bool)
_LEGAL[[0, 1, 2], [1, 2, 1]] = True


class Node(NamedTuple):
    """What is best from one turn on, for each grammar state: the cost, the edit (empty at a good end) and the
    state after it. An insertion stays at the node, other edits lead to `rest`."""

    costs: tuple[int, ...]
    edits: tuple[str, ...]
    states: tuple[int, ...]
    rest: "Node | None"


def _node(options: list[list[tuple[int, str, int]]], rest: Node | None) -> Node:
    """The cheapest option of each state or an insertion; of equal ones the edit that comes first in ASCII."""
    costs = [min((o[0] for o in own), default=1 << 60) for own in options]
    for _ in _NEXT:  # insertions can follow each other
        costs = [min(cost, INSERT + costs[_NEXT[q]]) for q, cost in enumerate(costs)]
    best = [min(o[1:] for o in [*own, (INSERT + costs[_NEXT[q]], "I", _NEXT[q])] if o[0] == costs[q]) for q, own in enumerate(options)]
    return Node(tuple(costs), tuple(b[0] for b in best), tuple(b[1] for b in best), rest)


END = _node([[(0, "", _START)], [], [], [(0, "", _ASSISTANT)]], None)


def before(sign: str, rest: Node) -> Node:
    """The node of a turn with this sign, followed by `rest`."""
    options = []
    for q in range(4):
        own = [(DELETE + rest.costs[q], "D", q)]
        if sign != "x":
            extra = TRUNCATED if sign.isupper() else 0
            own.append((REROLE + extra + rest.costs[_NEXT[q]], "R", _NEXT[q]))
            if q in _AFTER[sign.lower()]:
                after = _AFTER[sign.lower()][q]
                own.append((KEEP + extra + rest.costs[after], "K", after))
        options.append(own)
    return _node(options, rest)


def audit(node: Node | None) -> str:
    """The initials of the best edits from a node on, for a conversation that begins there."""
    state, edits = _START, []
    while node.edits[state]:
        edits.append(node.edits[state])
        state, node = node.states[state], node if edits[-1] == "I" else node.rest
    return "".join(edits)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that come sorted by their reversed text."""
    nodes, last = [END], ""
    for batch in batches:
        costs, audits = [], []
        for value in batch.column(0):
            signs, shared = value.as_py(), 0
            while shared < min(len(signs), len(last)) and signs[shared] == last[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for sign in signs[shared:]:
                nodes.append(before(sign, nodes[-1]))
            last = signs
            costs.append(nodes[-1].costs[_START])
            audits.append(audit(nodes[-1]))
        yield pa.record_batch([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["reversed", "cost", "audit"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order, with (conv_id, place, turn, kind)."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "reversed"]
    done: list[tuple] = []
    conv_id, signs, faults, illegal, role, turns = None, None, None, 0, None, []

    def finished() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return conv_id, gaps, *faults[[2, 3, 1]].tolist(), illegal, signs[::-1].decode()

    def table() -> pa.RecordBatch:
        kinds = [id_type, *[pa.int64()] * 5, pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        id_type = batch.column("conv_id").type
        kind, known = batch.column("kind").to_numpy(), batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        turn = batch.column("turn").fill_null(0).to_numpy()
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1).tolist()
        for i, (start, end) in enumerate(zip([0, *starts], [*starts, batch.num_rows], strict=True)):
            if i:  # the first part goes on with the conversation of the batch before
                if signs is not None:
                    done.append(finished())
                conv_id, signs, faults, illegal, role, turns = batch.column("conv_id")[start].as_py(), bytearray(), np.zeros(4, dtype=np.int64), 0, None, []
            if start == end:
                continue
            part, own = kind[start:end], turn[start:end][known[start:end]]
            signs += _SIGNS[part].tobytes()
            faults += np.bincount(part // 4, minlength=4)
            roles = part % 4 if role is None else np.append(role, part % 4)
            illegal, role = illegal + int((~_LEGAL[roles[:-1], roles[1:]]).sum()), roles[-1]
            if len(own):
                new = int((own[1:] != own[:-1]).sum()) + (not turns or turns[1] != own[0])
                turns = [turns[0] if turns else int(own[0]), int(own[-1]), new + (turns[2] if turns else 0)]
        if done:
            yield table()
            done.clear()
    if signs is not None:
        done.append(finished())
        yield table()


def _turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    return turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), *filled)


def _kind(copy: Column) -> Column:
    """A turn's role and first fault as one number, the place of its sign in _SIGNS."""
    initial = F.coalesce(F.nullif(F.instr(F.lit(_ROLES[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    seen = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(seen == "", 2).when(copy > 1, 3).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    return (initial + 4 * fault).cast("int")


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation: turn numbers missing
    between the first and last, turns by their first fault, neighbouring roles that may not follow each other, and
    the cheapest edits with their cost. `audit` has K for keep, R for a new role, D for delete and I for insert; of
    equally cheap edits it is the least in ASCII.

    Turns are ordered by number (null first), role and text. A null role or text is one space, which is another
    role and a blank text. Rows with a null conv_id are one conversation. A duplicate has the role and text
    of an earlier turn. Other columns are not read.
    """
    rows = _turns(turns, conv_id, turn, role, text).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    placed = rows.withColumn("kind", _kind(copy)).select("conv_id", place.alias("place"), "turn", "kind").sortWithinPartitions("conv_id", "place")
    id_type = turns.schema[conv_id].dataType.simpleString()
    found = materialize(
        placed.mapInArrow(_signatures, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, reversed string")
    )
    ordered = found.select("reversed").distinct().repartitionByRange("reversed").sortWithinPartitions("reversed")
    repairs = materialize(ordered.mapInArrow(_repairs, "reversed string, cost long, audit string"))
    return found.join(repairs, "reversed").drop("reversed")


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of `plan_repairs`, numbered from 1 in each
    conversation. Rows of a conversation follow each other in that order."""
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _turns(turns, conv_id, turn, role, text).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    ordered = edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, todo, at, place, state = None, "", 0, 0, _START
        out: list[tuple] = []

        def inserted() -> None:
            nonlocal at, place, state
            while at < len(todo) and todo[at] == "I":
                at, place, state = at + 1, place + 1, _NEXT[state]
                out.append((conversation, place, _ROLE[state], ""))

        for batch in batches:
            id_type = batch.column("conv_id").type
            for own, kind, name, value in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text")), strict=True):
                if not kind:
                    conversation, todo, at, place, state = own, value, 0, 0, _START
                elif todo[at] == "D":
                    at += 1
                else:
                    state = _NEXT[state] if todo[at] == "R" else _AFTER[name[0]][state]
                    place += 1
                    out.append((own, place, _ROLE[state] if todo[at] == "R" else name, value))
                    at += 1
                inserted()
            if out:
                kinds = [id_type, pa.int64(), pa.string(), pa.string()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["conv_id", "place", "role", "text"])
                out.clear()

    return ordered.mapInArrow(run, f"conv_id {turns.schema[conv_id].dataType.simpleString()}, place long, role string, text string")


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) from the rows of `repaired_turns`: the digest of each conversation's lines
    `role:text`, joined by newlines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        done: list[tuple] = []
        for batch in batches:
            id_type = batch.column("conv_id").type
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                line = f"{role}:{text}".encode("utf-8", "replace")
                if place == 1:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = own, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield table(done, id_type)
            done.clear()
        if digest:
            yield table([(conversation, digest.hexdigest())], id_type)

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"])

    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What `plan_repairs` finds for `turns`, with the digest of each repaired conversation, for every conv_id of
    `conversations`. Those without turns have zeros, no edits and the digest of an empty text."""
    repairs = materialize(plan_repairs(turns))
    digests = text_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "_conv_id")
    every = conversations.select(F.col("conv_id").alias("_every")).distinct()
    found = every.join(repairs, F.col("_every").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("_every").eqNullSafe(F.col("_conv_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    texts = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return found.select(F.col("_every").alias("conv_id"), *counts, *texts)
