"""Repairs conversations whose messages are missing, repeated, cut off or under a wrong role.

Messages are sorted over all conversations and cut into blocks, so a conversation of any length is
spread over tasks. The search (``edit_search``) finds each block's cheapest edits from every state
before it to every state after it. A short pass per conversation joins the blocks through the states
that are cheapest together; it holds a few numbers a block, not the messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.edit_search import AFTER, CLOSING, INSERT, START, STATES, cheapest_edits, code, next_spoken
from repo_pulse.llm.shared import materialize

BLOCK_MESSAGES = 64
BLOCK_CHARS = 4_000_000
BATCH_ROWS = 500
WHITE = " \t\n\x0b\x0c\r"
NEVER = 1 << 40

BLOCKS = ("conv_id long, block long, roles array<string>, texts array<string>, blank long, "
          "duplicate long, truncated long, illegal long, costs array<long>, ranks array<int>, "
          "edits array<string>")
CHOICES = "block long, before int, after int, closing string"
REPAIRED = ("conv_id long, block long, edits string, cost long, blank long, duplicate long, "
            "truncated long, illegal long, first string, last string, roles array<string>, "
            "texts array<string>")
REPORT = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _illegal(a: str, b: str) -> bool:
    return a[:1] + b[:1] not in ("su", "ua", "au")


def _cut(messages: Iterator[dict]) -> Iterator[list[dict]]:
    """Blocks of one conversation, bounded in messages and characters."""
    block, chars = [], 0
    for message in messages:
        if block and (len(block) == BLOCK_MESSAGES or chars + len(message["text"]) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(message)
        chars += len(message["text"])
    yield block


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Cut sorted messages into blocks, numbered in their order over all tasks."""
    number = TaskContext.get().partitionId() << 40
    last = None
    for conv_id, messages in groupby(_rows(batches), key=lambda m: m["conv_id"]):
        for block in _cut(messages):
            faults, codes = [], []
            for m in block:
                this = (conv_id, m["place"], m["said"])
                fault = ("blank" if m["blank"] else "duplicate" if m["repeated"] or this == last
                         else "truncated" if m["open"] else "")
                last = this
                faults.append(fault)
                codes.append(code(m["role"], fault in ("blank", "duplicate"), fault == "truncated"))
            roles = [m["role"] for m in block]
            ways = [way or (NEVER, "") for row in cheapest_edits("".join(codes)) for way in row]
            order = {edits: i for i, edits in enumerate(sorted({edits for _, edits in ways}))}
            yield (conv_id, number, roles, [m["text"] for m in block],
                   *map(faults.count, ("blank", "duplicate", "truncated")),
                   sum(map(_illegal, roles, roles[1:])), [cost for cost, _ in ways],
                   [order[edits] for _, edits in ways], [edits for _, edits in ways])
            number += 1


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Choose the states between the blocks of each conversation."""
    for _, blocks in groupby(_rows(batches), key=lambda b: b["conv_id"]):
        blocks = list(blocks)
        ahead = [INSERT * len(CLOSING[state]) for state in STATES]
        exits = []
        for block in reversed(blocks):
            best = [min((block["costs"][4 * a + b] + ahead[b], block["ranks"][4 * a + b], b) for b in STATES)
                    for a in STATES]
            ahead = [cost for cost, _, _ in best]
            exits.append([after for _, _, after in best])
        state = START
        for block, after in zip(blocks, reversed(exits)):
            closing = CLOSING[after[state]] if block is blocks[-1] else ""
            yield block["block"], state, after[state], closing
            state = after[state]


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in _rows(batches):
        state, way = block["before"], 4 * block["before"] + block["after"]
        edits = block["edits"][way] + block["closing"]
        messages, roles, texts = iter(zip(block["roles"], block["texts"])), [], []
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(messages)
            if edit == "D":
                continue
            role = role if edit == "K" else next_spoken(state)
            state = AFTER[state, role[0]]
            roles.append(role)
            texts.append(text)
        yield (block["conv_id"], block["block"], edits, block["costs"][way] + INSERT * len(block["closing"]),
               block["blank"], block["duplicate"], block["truncated"], block["illegal"],
               block["roles"][0], block["roles"][-1], roles, texts)


def _in_arrow(function, frame: DataFrame, schema: str) -> DataFrame:
    """Apply ``function``, from batches to tuples, in every partition."""
    from pyspark.sql.pandas.types import to_arrow_schema

    empty = frame.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)
    return frame.mapInArrow(lambda batches: _batches(function(batches), arrow), schema)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired messages of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are left
    out), in blocks: ``roles`` and ``texts`` after the ``edits``, and what was wrong before.

    Messages go by ``turn``, nulls first, then by role and a hash of both role and text. Blank messages and repeats of
    an earlier one (same role and text) are deleted. A text that doesn't end in a full stop, exclamation or question mark
    is truncated, which counts against keeping it. Null texts and roles count as empty; rows without a
    ``conv_id`` are one conversation. ``block`` orders the blocks of a conversation. Blocks can be empty.
    """
    said = F.xxhash64("role", "text")
    end = F.rtrim("text", F.lit(WHITE))
    rows = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-2 ** 63)).cast("long").alias("place"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", said.alias("said"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("open"))
    repeats = rows.groupBy("conv_id", "said").agg(
        F.min("place").alias("_place"), F.max("place").alias("_last")).where("_last > _place").select(
        F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "_place")
    marked = rows.join(materialize(repeats, "repeated-messages"), F.col("conv_id").eqNullSafe(F.col("_conv"))
                       & (F.col("said") == F.col("_said")), "left").select(
        *rows.columns, F.coalesce(F.col("place") > F.col("_place"), F.lit(False)).alias("repeated"))
    order = ["conv_id", "place", "role", "said"]
    blocks = materialize(_in_arrow(_solve_blocks, marked.repartitionByRange(*order)
                                   .sortWithinPartitions(*order), BLOCKS), "message-blocks")
    choices = _in_arrow(_join_blocks, blocks.select("conv_id", "block", "costs", "ranks").repartition("conv_id")
                        .sortWithinPartitions("conv_id", "block"), CHOICES)
    return _in_arrow(_apply_edits, blocks.join(materialize(choices, "block-states"), "block"), REPAIRED)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, block, position, role, text``: one row per message of the repaired conversations."""
    return repaired.select("conv_id", "block", F.posexplode(F.arrays_zip("roles", "texts"))).select(
        "conv_id", "block", F.col("pos").alias("position"), "col.roles", "col.texts").toDF(
        "conv_id", "block", "position", "role", "text")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation; its text passes by block after block and isn't held."""
    for conv_id, blocks in groupby(_rows(batches), key=lambda b: b["conv_id"]):
        counts, audit, digest, started, last = [0] * 5, [], hashlib.sha256(), False, None
        for block in blocks:
            for i, name in enumerate(("blank", "duplicate", "truncated", "illegal", "cost")):
                counts[i] += block[name]
            counts[3] += last is not None and _illegal(last, block["first"])
            last = block["last"]
            audit.append(block["edits"])
            for role, text in zip(block["roles"], block["texts"]):
                digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
                started = True
        yield conv_id, *counts, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation: its faults, the pairs of neighbours whose roles were illegal, the cost and the
    edits of the repair, and a digest of the repaired ``role:text`` lines."""
    return _in_arrow(_reports, repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block"), REPORT)


def missing_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps``: the turn numbers missing between the first and the last of a conversation."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
