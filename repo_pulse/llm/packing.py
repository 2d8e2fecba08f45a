"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Only the histogram of piece lengths (one count per length up to the capacity) reaches the
driver, where ``packing_plan`` decides which lengths share a sequence. Every piece then finds
its place from its rank among the pieces of its length, so no task sees a whole sequence list
and nothing but the pieces themselves is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.llm.packing_plan import plan_sequences
from repo_pulse.llm.shared import byte_slices, materialize, open_store, output_dir
from repo_pulse.llm.tokens import encoder

SLICE_BYTES = 4 << 20
PARTS_A_FOLDER = 256
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: bytes, capacity: int,
         end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts in batches of ``doc_id, text``."""
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE_BYTES):
            ids, bounds = encoder(vocabulary).encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            first = np.cumsum(pieces) - pieces
            row = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(row)) - first[row]
            start = number * capacity
            length = np.minimum(sizes[row] - start, capacity)
            ends = np.concatenate(([0], np.cumsum(length * 4)))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()),
                pa.array(start), pa.array(length),
                pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row),
                    [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                .cast(pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """Token ids of whole documents, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids``: ids are little-endian unsigned 32-bit
    integers, ``end_id`` follows each document's last one, and ``start`` counts the document's
    ids before the piece. A null or empty text gives one piece that holds only ``end_id``.
    Repeated rows give repeated pieces; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _cut(batches, vocabulary, capacity, end_id), PIECES)


def _numbered(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add ``_part``, the task that writes a piece, and ``_number`` among its pieces of that length."""
    part, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        counts = np.bincount(length, minlength=capacity + 1)
        order = np.argsort(length, kind="stable")
        rank = np.empty(len(length), dtype=np.int64)
        rank[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
        yield (batch.append_column("_part", pa.array(np.full(len(length), part)))
               .append_column("_number", pa.array(rank + used[length])))
        used += counts


def _write_starts(counts: DataFrame) -> str:
    """Store the rank of each task's first piece of every length, in folders of a few hundred tasks."""
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    folder = output_dir(counts.sparkSession, "packing-starts")
    counts.select("_part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                  F.floor(F.col("_part") / PARTS_A_FOLDER).alias("parts")).repartition("parts").write.mode(
        "append").partitionBy("parts").parquet(folder)
    return folder


def _read_starts(folder: str, part: int, capacity: int) -> np.ndarray:
    store, path = open_store(folder)
    rows = pq.read_table(f"{path}/parts={part // PARTS_A_FOLDER}", filesystem=store, partitioning=None,
                         filters=[("_part", "=", part)])
    starts = np.zeros(capacity + 1, dtype=np.int64)
    starts[rows["length"].to_numpy()] = rows["start"].to_numpy()
    return starts


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence each piece goes to and its place there.

    ``pieces`` needs ``length`` (1 to ``capacity``) and may carry any other columns, such as the ids.
    Sequences are filled from offset 0 without gaps and hold at most ``capacity``. Equal rows are
    packed one by one; an empty table stays empty. Columns named ``sequence_id`` or ``offset`` are
    replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _placed(pieces.mapInArrow(lambda batches: _numbered(batches, capacity),
                                     f"{fields}, _part long, _number long"), fields, capacity)


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``pack`` of the documents' ``token_pieces``, made and numbered in one pass over the texts."""
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _numbered(_cut(batches, vocabulary, capacity, end_id), capacity),
        f"{PIECES}, _part long, _number long")
    return _placed(pieces, PIECES, capacity)


def _placed(pieces: DataFrame, fields: str, capacity: int) -> DataFrame:
    """Numbered pieces with their places; ``fields`` are those to return."""
    pieces = materialize(pieces, "packing-pieces")
    parts = materialize(pieces.groupBy("_part", "length").count(), "packing-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row per length
        counts[row["length"]] = row["n"]
    lows, sequences, offsets = _places(plan_sequences(counts, capacity), capacity)
    folder = _write_starts(parts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, starts = None, None
        for batch in batches:
            parts = batch.column("_part").to_numpy()
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            rank = np.empty(batch.num_rows, dtype=np.int64)
            for part in np.unique(parts):
                if part != last:
                    last, starts = part, _read_starts(folder, int(part), capacity)
                own = parts == part
                rank[own] = starts[length[own]] + number[own]
            key = _key(length, rank)
            at = np.searchsorted(lows, key, side="right") - 1
            yield (batch.drop_columns(["_part", "_number"])
                   .append_column("sequence_id", pa.array(sequences[at] + key - lows[at]))
                   .append_column("offset", pa.array(offsets[at])))

    return pieces.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def _key(length, rank):
    """Orders pieces by length, then by rank among that length."""
    return np.int64(length) * (1 << 48) + rank if np.isscalar(length) \
        else length.astype(np.int64) * (1 << 48) + rank


def _places(plan: list[tuple[dict[int, int], int]],
            capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of pieces that go to the same slot of consecutive sequences: the first piece's key,
    its sequence and the offset. Their number depends on the capacity alone."""
    used = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length, count in lengths.items():
            for _ in range(count):
                runs.append((_key(length, int(used[length])), sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
