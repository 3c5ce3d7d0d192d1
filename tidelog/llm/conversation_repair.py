"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, the assistant's last; the first letters of the roles tell. Four
edits lead there: Keep a row, Rerole it to the side whose turn it is, Delete it,
or Insert an empty row. The audit is the string of the edits' initials; of
equally cheap audits the least in ASCII order counts.

A cost DP runs from each conversation's end to its start, over nodes of (rows
read, whose turn it is). The edits on cheapest ways are then ranked by the least
audit of 1, 2, 4, ... letters that begins with them. Each round joins two ranks
of the round before through a pointer that doubles its reach, so the ranks of a
conversation of n rows are ready after log n rounds, and the doubled pointers
read the least audit off at once.

Texts are not gathered: one pass over short facts finds the audits, a second one
applies them to the rows as they stream by in order.

Null roles and texts count as one blank. Rows are taken by turn, nulls first,
and where turns are equal by role and text. Rows with a null ``conv_id`` are one
conversation. An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidelog.llm.common import written
from tidelog.session import ship_package

EDITS = "DIKR"
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

# States by the last role kept: none yet, system, user, assistant. A conversation may end in ENDS.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = NONE, ASSISTANT
# From each state: the state after the role that is due, and those that a kept s, u or a leads to (-1: not allowed).
DUE = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
_FAR = 1 << 40

_FACTS = ["conv_id", "turn", "initial", "blank", "open_ended", "hash", "other_hash"]
_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deal sorted batches anew so that rows with the same first column stay in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        # Nulls come first, so a null at the end means nulls throughout.
        start = pc.index(ids, ids[-1]).as_py() if ids[-1].is_valid else 0
        if held and (start or held[-1].column(0)[0].as_py() != ids[0].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _steps(first: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers one step before each group's end, then two steps, and so on."""
    order = np.argsort(-sizes, kind="stable")
    ends, sizes = (first + sizes)[order], sizes[order]
    for back in range(1, sizes.max(initial=0) + 1):
        yield ends[:np.searchsorted(-sizes, -back, side="right")] - back


def optimal_edits(initial: np.ndarray, must_go: np.ndarray, open_ended: np.ndarray, first: np.ndarray,
                  sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cost DP and the edits on its cheapest ways.

    Rows of all conversations follow one another; ``first`` and ``sizes`` give
    each one's place. A node is four times its place plus its state, and every
    conversation has one place more than rows. Returns each conversation's
    start node and cost, and the edits: node, label and node reached.
    """
    shift = np.repeat(np.arange(len(sizes)), sizes)  # places before a row that are ends of earlier conversations
    place_of = np.arange(len(initial)) + shift
    ends = first + sizes + np.arange(len(sizes))
    places = len(initial) + len(sizes)
    cost = np.full((places, 4), _FAR)
    extra = np.where(open_ended, TRUNCATED, 0)

    def with_inserts(raw: np.ndarray) -> np.ndarray:
        for _ in range(2):  # two inserts lead from any state to any other
            raw = np.minimum(raw, INSERT + raw[:, DUE])
        return raw

    def row_edits(rows: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cost to the end by deleting, keeping and reroling each row, by state, and the state a kept row leads to."""
        to = KEPT[:, initial[rows]].T
        stays = ~must_go[rows][:, None]
        keep = np.where(stays & (to >= 0), np.take_along_axis(after, np.maximum(to, 0), 1) + extra[rows][:, None], _FAR)
        rerole = np.where(stays, after[:, DUE] + REROLE + extra[rows][:, None], _FAR)
        return DELETE + after, keep, rerole, to

    cost[np.ix_(ends, ENDS)] = 0
    cost[ends] = with_inserts(cost[ends])
    for rows in _steps(first, sizes):
        delete, keep, rerole, _ = row_edits(rows, cost[place_of[rows] + 1])
        cost[place_of[rows]] = with_inserts(np.minimum(np.minimum(delete, keep), rerole))

    states = np.arange(4)
    found = []

    def take(best: np.ndarray, at: np.ndarray, label: str, reached: np.ndarray) -> None:
        on_way = best == cost[at]
        found.append(np.stack([(4 * at[:, None] + states)[on_way], np.full(on_way.sum(), EDITS.index(label) + 1),
                               np.broadcast_to(reached, best.shape)[on_way]]))

    everywhere = np.arange(places)
    take(INSERT + cost[:, DUE], everywhere, "I", 4 * everywhere[:, None] + DUE)
    delete, keep, rerole, to = row_edits(np.arange(len(initial)), cost[place_of + 1])
    after = 4 * (place_of[:, None] + 1)
    take(delete, place_of, "D", after + states)
    take(keep, place_of, "K", after + to)
    take(rerole, place_of, "R", after + DUE)
    starts = first + np.arange(len(sizes))
    return 4 * starts + NONE, cost[starts, NONE], *np.concatenate(found, axis=1)


def least_audits(starts: np.ndarray, nodes: np.ndarray, labels: np.ndarray, reached: np.ndarray) -> list[str]:
    """The least string of labels from each start to a node without edits, by prefix doubling.

    Among the edits of one node no two have the same label, so the edits of least
    rank stay on one way however far the ranks look ahead.
    """
    size = int(max(reached.max(initial=0), nodes.max(initial=0), starts.max(initial=0))) + 1
    end = len(nodes)  # stands for "no edit follows"; it ranks before all others
    rank, jump = np.append(labels, 0), np.append(reached, 0)

    def least_ranked() -> np.ndarray:
        best = np.full(size + 1, end)
        order = np.lexsort((rank[:end], nodes))[::-1]
        best[nodes[order]] = order  # of several edits of a node the last written counts: the least
        return best

    best, levels = least_ranked(), []
    while True:
        follows = best[jump]
        follows[end] = end
        levels.append(follows)
        if (follows == end).all():
            break
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[follows], return_inverse=True)[1]
        jump = jump[follows]
        jump[follows == end] = size  # a node without edits
        best = least_ranked()
    owner, way = np.arange(len(starts)), best[starts]
    for follows in reversed(levels):
        way, owner = np.stack([way, follows[way]], 1).ravel(), np.repeat(owner, 2)
        owner, way = owner[way != end], way[way != end]
    letters = np.frombuffer(EDITS.encode(), np.uint8)[labels[way] - 1].tobytes().decode()
    cuts = np.searchsorted(owner, np.arange(len(starts) + 1))
    return [letters[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _reports(facts: pa.Table) -> pa.RecordBatch:
    """Faults, cost and audit of each conversation of a table that holds whole ones."""
    ids = facts.column("conv_id").combine_chunks().dictionary_encode(null_encoding="encode")
    group = ids.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    of = lambda name: facts.column(name).to_numpy()
    first = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(np.append(first, len(group)))
    count = lambda which: np.bincount(group[which], minlength=len(first))

    blank, initial = of("blank"), of("initial")
    again = pd.DataFrame({"g": group, "a": of("hash"), "b": of("other_hash")}).duplicated().to_numpy()
    duplicate = again & ~blank
    truncated = of("open_ended") & ~blank & ~duplicate
    inside = np.diff(group, prepend=-1) == 0
    before = np.roll(initial, 1)
    s, u, a = range(3)
    follows = ((before == s) & (initial == u)) | ((before == u) & (initial == a)) | ((before == a) & (initial == u))

    known = facts.column("turn").is_valid().to_numpy()
    turn, owner = facts.column("turn").drop_null().to_numpy(), group[known]
    new = np.ones(len(turn), bool)
    new[1:] = (np.diff(turn) != 0) | (np.diff(owner) != 0)
    gaps = -np.bincount(owner[new], minlength=len(first))
    edges = np.flatnonzero(np.diff(owner, prepend=-1))
    gaps[owner[edges]] += turn[np.append(edges[1:], len(turn)) - 1] - turn[edges] + 1 if len(turn) else 0

    starts, cost, *edits = optimal_edits(initial, blank | duplicate, truncated, first, sizes)
    columns = [gaps, count(blank), count(duplicate), count(truncated), count(inside & ~follows), cost]
    return pa.RecordBatch.from_arrays(
        [facts.column("conv_id").combine_chunks().take(pa.array(first)), *[pa.array(c, pa.int64()) for c in columns],
         pa.array(least_audits(starts, *edits), pa.string())], ["conv_id", *_REPORT, "audit"])


def _plain(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))


def _in_order(*before: str) -> list[Column]:
    return [F.asc_nulls_first(c) for c in (*before, "turn", "role", "text")]


def audits(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``rows`` has conv_id, turn, role and text. Returns conv_id; gaps (turn numbers
    missing between the first and the last); the rows that are blank, else
    duplicate (role and text seen before), else truncated (no end of sentence);
    illegal (neighbours whose roles may not follow one another); cost; audit.
    ``conversations`` may name ids without rows; they need no edits.
    """
    ship_package(rows.sparkSession)
    kind = rows.schema["conv_id"].dataType.simpleString()
    initial = F.substring("role", 1, 1)
    facts = _plain(rows).repartition("conv_id").sortWithinPartitions(*_in_order("conv_id")).select(
        "conv_id", "turn",
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open_ended"),
        F.xxhash64("role", "text").alias("hash"), F.xxhash64(F.lit(1), "text", "role").alias("other_hash"))
    report = facts.select(*_FACTS).mapInArrow(lambda batches: map(_reports, whole_groups(batches)), ", ".join(
        [f"conv_id {kind}", *[f"{c} long" for c in _REPORT], "audit string"]))
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    return ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _REPORT], F.coalesce("audit", F.lit("")).alias("audit"))


def apply_audits(rows: DataFrame, audited: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 1), role and text.

    Rows of one conversation come in order and in one partition, one batch at a time.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    lines = _plain(rows).withColumn("audit", F.lit(None).cast("string"))
    heads = audited.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    # The audit goes before its conversation's rows.
    stream = heads.unionByName(lines).withColumn("_row", F.col("audit").isNull()).repartition("conv_id") \
        .sortWithinPartitions(*_in_order("conv_id", "_row")).select("conv_id", "role", "text", "audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, due, place = None, "", 0, "user", 0
        for batch in batches:
            out: list[tuple] = []
            for found, role, text, audit in zip(*[c.to_pylist() for c in batch.columns]):
                if audit is not None:
                    conv, edits, at, due, place = found, audit, 0, "user", 0
                else:
                    step, at = edits[at], at + 1
                    if step != "D":
                        place += 1
                        out.append((conv, place, role if step == "K" else due, text))
                        due = "assistant" if out[-1][2][0] == "u" else "user"
                while edits[at:at + 1] == "I":
                    at, place = at + 1, place + 1
                    out.append((conv, place, due, ""))
                    due = "assistant" if due == "user" else "user"
            columns = list(zip(*out)) or [()] * 4
            types = batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])

    return stream.mapInArrow(edit, f"conv_id {kind}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that :func:`apply_audits` returns, as ``role:text`` lines.

    Reads the rows as they come, so ``repaired`` must be in its original order.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha = None, None
        for batch in batches:
            done = []
            for found, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 1:
                    done += [(conv, sha.hexdigest())] if sha else []
                    conv, sha = found, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    sha.update(f"\n{role}:{text}".encode())
            yield result(done)
        if sha:
            yield result([(conv, sha.hexdigest())])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        ids, found = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(id_type)), pa.array(found, pa.string())], ["conv_id", "sha256"])

    id_type = repaired.schema["conv_id"].dataType
    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of :func:`audits` with ``repaired_sha256``, the digest of each repaired conversation."""
    report = written(audits(rows, conversations), "conversation-audits")
    found = digests(apply_audits(rows, report)).withColumnRenamed("conv_id", "_id")
    return report.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
