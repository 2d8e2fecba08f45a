"""Drops lines that many documents share, such as licences, menus and footers.

Lines are known by 128-bit hashes. Those that occur in two documents or more go into an index:
shards of bounded size, each a minimal perfect hash over arrays of fingerprints, document counts
and the last document. Documents look their lines up in these arrays. Only hashes travel to the
shards, sorted and cut into even ranges: a task reads the few shards of its range, and a line that
every other document holds is looked up by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm import perfect_hash
from repo_pulse.llm.shared import byte_slices, materialize, open_store, output_dir

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
SHARD_LINES = 1_000_000
SLICE_BYTES = 8 << 20
WHITE = " \t\n\x0b\x0c\r"

KEYS = "row long, doc_id long, line int, low long, high long, first boolean"
SHARDS = "shard int, levels array<binary>, fingerprints binary, documents binary, last_ids binary"


def _line_keys(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all lines that are long enough; ``first`` marks a line's first place in its text."""
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE_BYTES):
            texts = pc.fill_null(part["text"].cast(pa.large_string()), "")
            lists = pc.split_pattern(texts, "\n")
            keys = pc.ascii_lower(pc.ascii_trim(lists.flatten(), characters=WHITE))
            at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least_length)
                                .to_numpy(zero_copy_only=False))
            digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.take(pa.array(at)).to_pylist())
            low, high = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            text = np.searchsorted(starts, at, side="right") - 1
            order = np.lexsort((at, high, low, text))
            same = (np.diff(text[order]) == 0) & (np.diff(low[order]) == 0) & (np.diff(high[order]) == 0)
            first = np.ones(len(at), dtype=bool)
            first[order[1:][same]] = False
            of = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part["row"].take(of), part["doc_id"].take(of), pa.array(at - starts[text], pa.int32()),
                 pa.array(low), pa.array(high), pa.array(first)],
                ["row", "doc_id", "line", "low", "high", "first"])


def _shard_arrays(lines: pa.Table) -> pa.Table:
    """One row with the perfect hash of a shard and the arrays that it numbers."""
    low, high = (lines[name].to_numpy().view(np.uint64) for name in ("low", "high"))
    levels = perfect_hash.build(low, high)
    order = np.argsort(perfect_hash.PerfectHash(levels).numbers(low, high))
    column = lambda name, kind: lines[name].to_numpy()[order].astype(kind).tobytes()
    return pa.table({
        "shard": pa.array([lines["shard"][0].as_py()], pa.int32()),
        "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary())),
        "fingerprints": [column("high", "<i8")], "documents": [column("documents", "<i8")],
        "last_ids": [column("last_id", "<i8")]})


class _Shard:
    """The arrays of one shard, read from the index."""

    def __init__(self, index: str, number: int):
        store, path = open_store(index)
        row = pq.read_table(f"{path}/shard={number}", filesystem=store, partitioning=None)
        levels = row["levels"][0].as_py() if row.num_rows else []
        self.hash = perfect_hash.PerfectHash([np.frombuffer(level, "<u8") for level in levels])
        self.fingerprints, self.documents, self.last_ids = (
            np.frombuffer(row[name][0].as_py(), "<i8")
            for name in ("fingerprints", "documents", "last_ids"))

    def look_up(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents that hold each line (1 if it isn't in the index) and the last one."""
        at = self.hash.numbers(low.view(np.uint64), high.view(np.uint64))
        known = (at >= 0) & (self.fingerprints[at] == high)
        return np.where(known, self.documents[at], 1), self.last_ids[at]


def _shared_lines(batches: Iterator[pa.RecordBatch], index: str, filled: set[int],
                  least_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop. Batches come sorted by shard, so one shard at a time is in memory."""
    number, shard = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end or shards[start] not in filled:
                continue
            if shards[start] != number:
                number, shard = int(shards[start]), None
                shard = _Shard(index, number)
            part = batch.slice(start, end - start)
            documents, last = shard.look_up(part["low"].to_numpy(), part["high"].to_numpy())
            elsewhere = pc.fill_null(pc.not_equal(part["doc_id"], pa.array(last)), True)
            drop = pc.and_(pa.array(documents >= least_documents), elsewhere)
            yield part.select(["row", "line"]).filter(drop)


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        dropped = batch["_lines"].to_pylist()
        kept = []
        for text, lines in zip(texts.to_pylist(), dropped):
            if lines:
                gone = set(lines)
                text = "\n".join(t for i, t in enumerate(text.split("\n")) if i not in gone)
            kept.append(text)
        at = batch.schema.get_field_index
        yield (batch.set_column(at("text"), "text", pa.array(kept, pa.string()))
               .set_column(at("n_lines"), "n_lines", pc.add(pc.count_substring(texts, "\n"), 1).cast("int64"))
               .set_column(at("n_dropped"), "n_dropped", pa.array([len(d or ()) for d in dropped], pa.int64()))
               .drop_columns(["_lines"]))


def drop_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      least_length: int = LEAST_LENGTH, shard_lines: int = SHARD_LINES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any further columns) without lines that ``least_documents``
    documents or more share; the one with the largest ``doc_id`` keeps them.

    Lines end at a line feed and are compared without white space at their ends and with A-Z in
    lower case; those under ``least_length`` characters always stay. Adds ``n_lines``, the lines a text
    had, and ``n_dropped``; columns of these names are replaced. A null text counts as empty and
    comes back as one empty line. Every row counts as a document, repeated rows too. If several rows
    have the largest ``doc_id``, all of them keep the line; rows without a ``doc_id`` keep it only if no
    other row holds it.
    """
    spark = docs.sparkSession
    row = F.xxhash64("doc_id", "text")
    keys = materialize(docs.select(row.alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _line_keys(batches, least_length), KEYS), "line-keys")
    shared = materialize(
        keys.groupBy("low", "high").agg(F.count_if("first").alias("documents"),
                                        F.max("doc_id").alias("last_id"))
        .where("documents > 1 AND last_id IS NOT NULL"), "shared-lines")
    shards = -(-shared.count() // shard_lines) or 1
    shard = F.pmod("low", F.lit(shards)).cast("int").alias("shard")
    index = output_dir(spark, "line-index")
    shared.select("*", shard).groupBy("shard").applyInArrow(_shard_arrays, SHARDS).write.mode(
        "append").partitionBy("shard").parquet(index)
    filled = {r.shard for r in shared.select(shard).distinct().collect()}
    dropped = (keys.select("row", "doc_id", "line", "low", "high", shard)
               .repartitionByRange("shard", "doc_id", "line").sortWithinPartitions("shard")
               .mapInArrow(lambda batches: _shared_lines(batches, index, filled, least_documents),
                           "row long, line int")
               .groupBy("row").agg(F.collect_set("line").alias("_lines")))
    counted = docs.drop("n_lines", "n_dropped").withColumns(
        {name: F.lit(0).cast("long") for name in ("n_lines", "n_dropped")})
    return (counted.withColumn("_row", row)
            .join(materialize(dropped, "dropped-lines").withColumnRenamed("row", "_row").hint("merge"),
                  "_row", "left")
            .drop("_row").mapInArrow(_cut_lines, counted.schema))
