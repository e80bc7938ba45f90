"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation is empty, or an optional system turn followed by turns of user and
assistant in pairs. The cheapest edits come from a dynamic programme over its turns. Going
backward, the costs of what remains are kept only at every √n-th turn; going forward, each
block between two of these works its costs out again and emits the edits. So a task holds
a few bytes for each turn of a conversation, and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free

# What a conversation has so far: nothing, a system turn, a user's turn without an answer, or whole pairs.
START, SYSTEM, ASKED, ANSWERED = range(4)
STATES = (START, SYSTEM, ASKED, ANSWERED)
ROLES = ("system", "user", "assistant")
STEPS = ({START: SYSTEM}, {START: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, {ASKED: ANSWERED}, {})  # by role; the last is any other
# Kinds of turns: twice the role, and one more if it is truncated; blank and repeated ones must go.
MUST_GO = 8


def chat_step(state: int) -> int:
    """The state after the only chat turn that fits: an answer to a question, else a question."""
    return ANSWERED if state == ASKED else ASKED


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in STATES:
        costs = [min(costs[q], INSERT + costs[chat_step(q)]) for q in STATES]
    return tuple(costs)


AT_END = _with_inserts([0, inf, inf, 0])


@lru_cache(maxsize=None)
def costs_before(after: tuple[float, ...], kind: int) -> tuple[float, ...]:
    """The least cost of a turn and all after it from each state, given that after the turn."""
    costs = [DELETE + after[q] for q in STATES]
    if kind != MUST_GO:
        for q in STATES:
            costs[q] = min(costs[q], REROLE + kind % 2 * TRUNCATED + after[chat_step(q)])
            if q in STEPS[kind // 2]:
                costs[q] = min(costs[q], kind % 2 * TRUNCATED + after[STEPS[kind // 2][q]])
    return _with_inserts(costs)


def _level(costs: tuple[float, ...]) -> tuple[tuple[float, ...], float]:
    """Costs above the least one, of which there are few different ones, and the least."""
    return tuple(x - min(costs) for x in costs), min(costs)


@lru_cache(maxsize=None)
def tight_edits(after: tuple[float, ...], kind: int, state: int) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with a turn, as initials, and the state after it."""
    costs, edits, extra = costs_before(after, kind), "", kind % 2 * TRUNCATED
    while True:
        if costs[state] == DELETE + after[state]:
            return edits + "D", state
        if costs[state] == INSERT + costs[chat_step(state)]:
            edits, state = edits + "I", chat_step(state)
            continue
        kept = STEPS[kind // 2].get(state) if kind != MUST_GO else None
        if kept is not None and costs[state] == extra + after[kept]:
            return edits + "K", kept
        return edits + "R", chat_step(state)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make turns of these kinds sound:
    Delete, Insert, Keep or Rerole; of several, the ASCII-least."""
    n, step = len(kinds), isqrt(len(kinds)) + 1
    costs, total = AT_END, 0.0
    checkpoints = {n: AT_END}
    for k in range(n - 1, -1, -1):
        costs, least = _level(costs_before(costs, kinds[k]))
        total += least
        if k % step == 0:
            checkpoints[k] = costs
    total += costs[START]
    edits, state = [], START
    for start in range(0, n, step):
        end = min(start + step, n)
        after = [checkpoints[end]]
        for k in range(end - 1, start, -1):
            after.append(_level(costs_before(after[-1], kinds[k]))[0])
        for k in range(start, end):
            done, state = tight_edits(after.pop(), kinds[k], state)
            edits.append(done)
    while AT_END[state]:
        edits.append("I")
        state = chat_step(state)
    return int(total), "".join(edits)


def _facts(turns: DataFrame) -> DataFrame:
    """What the edits depend on, without the texts, in order of conversation and turn."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (
        turns.select(
            "conv_id",
            F.col("turn").cast("long").alias("turn"),
            role.cast("int").alias("role"),
            F.xxhash64("role", "text").alias("content"),
            (~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).alias("blank"),
            (~F.coalesce(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.lit(False))).alias("truncated"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "content")
    )


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    """The rows of each conversation, which come one after another."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        code = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        cuts = np.flatnonzero(np.diff(code, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            if waiting and waiting[0]["conv_id"][0] != batch["conv_id"][start]:
                yield waiting[0]["conv_id"][0], pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield waiting[0]["conv_id"][0], pa.Table.from_batches(waiting)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _repair(rows: pa.Table) -> tuple[dict, list[tuple]]:
    """The report on a conversation, and (place, content, new role) of what it shall have."""
    turn = rows["turn"].drop_null().to_numpy()
    role, content = rows["role"].to_numpy(), rows["content"].to_numpy()
    again = np.ones(len(role), bool)
    again[np.unique(content, return_index=True)[1]] = False
    blank = rows["blank"].to_numpy()
    duplicate = again & ~blank
    truncated = rows["truncated"].to_numpy() & ~blank & ~again
    kinds = np.where(blank | duplicate, MUST_GO, 2 * role + truncated).astype(np.uint8)
    cost, audit = cheapest_edits(kinds.tobytes())
    legal = [(0, 1), (1, 2), (2, 1)]
    report = {
        "gaps": int(turn[-1] - turn[0] - np.count_nonzero(np.diff(turn))) if len(turn) else 0,
        "blank": int(blank.sum()),
        "duplicate": int(duplicate.sum()),
        "truncated": int(truncated.sum()),
        "illegal": len(role) - 1 - sum(int(((role[:-1] == a) & (role[1:] == b)).sum()) for a, b in legal),
        "cost": cost,
        "audit": audit,
    }
    wanted, row, state = [], 0, START
    for edit in audit:
        if edit in "IR":
            state = chat_step(state)
            new = ROLES[1] if state == ASKED else ROLES[2]
        elif edit == "K":
            state, new = STEPS[role[row]][state], None
        if edit != "D":
            wanted.append((len(wanted), None if edit == "I" else int(content[row]), new))
        row += edit != "I"
    return report, wanted


class RepairedConversations:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by number, nulls first; of one number, system turns come before those of users,
    assistants and others. The first fault of a turn counts:
    blank (no text but white space), duplicate (role and text seen earlier) or truncated
    (its last character is none of ``.!?``). Roles are told by their initials. Keeping a
    turn is free, making it a user's or an assistant's costs 2, deleting it 3, inserting
    an empty one of these 2; a truncated turn that stays costs 1 more. Blank and repeated
    turns must go. Null roles are of no kind, null texts are blank, a null conv_id is a
    conversation of its own.
    """

    def __init__(self, turns: DataFrame):
        self.turns = turns
        key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
        schema = f"{key}, {REPORT}, wanted array<struct<place:long,content:long,role:string>>"
        kind = turns.limit(0).select("conv_id").toArrow().schema.field("conv_id").type
        wanted_type = pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64()), ("role", pa.string())]))

        def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: list[dict] = []

            def table() -> pa.RecordBatch:
                kinds = {"conv_id": kind, "audit": pa.string(), "wanted": wanted_type}
                names = [x.split()[0] for x in (key, *REPORT.split(", "), "wanted")]
                return pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], kinds.get(n, pa.int64())) for n in names], names=names)

            for conversation, rows in _by_conversation(batches):
                report, wanted = _repair(rows)
                for start in range(0, max(1, len(wanted)), 10_000):  # long conversations take several rows
                    part = [dict(zip(("place", "content", "role"), x)) for x in wanted[start : start + 10_000]]
                    found.append({"conv_id": conversation.as_py(), **(report if not start else dict.fromkeys(report)), "wanted": part})
                if len(found) > 1000:
                    yield table()
                    found = []
            if found:
                yield table()

        self._found = stored(_facts(turns).mapInArrow(repair, schema), "repairs")

    def report(self) -> DataFrame:
        """For each conversation: gaps (missing turn numbers), blank, duplicate and truncated
        turns, illegal (neighbours whose roles do not follow each other), cost, and audit,
        the initials of all edits in order: of several cheapest ones, the ASCII-least."""
        return self._found.where("cost is not null").drop("wanted")

    def turns_after(self) -> DataFrame:
        """conv_id, place (from 0), role and text of all turns of the repaired conversations."""
        wanted = self._found.select("conv_id", F.inline("wanted")).withColumnRenamed("role", "new_role")
        texts = self.turns.select(
            F.col("conv_id").alias("of"), "role", "text", F.xxhash64("role", "text").alias("hash")
        ).dropDuplicates(["of", "hash"])
        same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("hash"))
        kept = wanted.where("content is not null").join(texts, same)
        return kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
            wanted.where("content is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 (hexadecimal) of each conversation's ``role:text``, joined by line
    breaks in order of ``place``. Texts pass through one by one, however many there are."""
    kind = turns.limit(0).select("conv_id").toArrow().schema.field("conv_id").type

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], kind), pa.array([x.hexdigest() for _, x in found], pa.string())], names=["conv_id", "sha256"]
            )

        for batch in batches:
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if found and conversation == now:
                    found[-1][1].update(b"\n")
                else:
                    if len(found) > 10_000:
                        yield table()
                        found = []
                    found.append((conversation, hashlib.sha256()))
                    now = conversation
                found[-1][1].update(line.encode())
        if found:
            yield table()

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    key = turns.schema["conv_id"].dataType.simpleString()
    return lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(digest, f"conv_id {key}, sha256 string")
