"""Token files: Parquet files of token-id lists in document order, made for selective reads.

Every file holds ``doc_id``, the document's ``tokens`` and any further columns. Ids are
dictionary-encoded (a vocabulary is far smaller than a row group), document ids and lengths
are delta-encoded, row groups hold about the same number of ids, and page indexes let a reader
fetch single documents or columns. Tasks write the files themselves and report them in a
manifest, which Spark commits: readers follow the manifest, so that files left by a lost or
repeated task attempt are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.llm.shared import (byte_slices, each_row_a_task, materialize, open_store,
                                   output_dir)
from repo_pulse.llm.tokens import SLICE_BYTES, encoder

MANIFEST = "path string, first_doc long, documents long, tokens long"
GROUP_TOKENS = 8 << 20


class _TokenFile:
    """One open token file that gathers rows into full row groups."""

    def __init__(self, uri: str, schema: pa.Schema):
        store, path = open_store(uri)
        self.uri, self.held, self.held_tokens = uri, [], 0
        self.documents = self.tokens = 0
        self.first_doc = None
        plain = [f.name for f in schema if f.name not in ("doc_id", "n_tokens", "tokens")]
        self.writer = pq.ParquetWriter(
            path, schema, filesystem=store, compression="zstd", compression_level=1,
            use_dictionary=["tokens.list.element", *plain], write_page_index=True,
            column_encoding={"doc_id": "DELTA_BINARY_PACKED", "n_tokens": "DELTA_BINARY_PACKED"})

    def add(self, rows: pa.Table, tokens: int) -> None:
        if self.first_doc is None:
            self.first_doc = rows["doc_id"][0].as_py()
        self.held.append(rows)
        self.held_tokens += tokens
        self.documents += rows.num_rows
        self.tokens += tokens
        if self.held_tokens >= GROUP_TOKENS:
            self.flush()

    def flush(self) -> None:
        if self.held:
            rows = pa.concat_tables(self.held)
            self.writer.write_table(rows, row_group_size=rows.num_rows)
        self.held, self.held_tokens = [], 0

    def close(self) -> pa.RecordBatch:
        self.flush()
        self.writer.close()
        return pa.RecordBatch.from_pydict({
            "path": [self.uri], "first_doc": [self.first_doc],
            "documents": [self.documents], "tokens": [self.tokens]})


def write_token_files(docs: DataFrame, vocabulary: bytes, end_id: int = 1,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Write the token ids of whole texts in ascending ``doc_id`` order; return the manifest.

    The manifest has a row per file: ``path, first_doc, documents, tokens`` and ``start``, the
    number of ids in all files before it. ``end_id`` follows each document; a null or empty
    text has that id alone. ``keep`` names further columns to store. Rows that repeat a
    ``doc_id`` are stored one after the other, ordered by text. No rows give no files.
    """
    folder = output_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(vocabulary).encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                ends = bounds + np.arange(len(bounds))
                rows = pa.Table.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     *[part.column(c) for c in keep]], names=["doc_id", "n_tokens", "tokens", *keep])
                out = out or _TokenFile(f"{folder}/{uuid.uuid4().hex}.parquet", rows.schema)
                out.add(rows, len(ids))
        if out:
            yield out.close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", *keep)
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_digests(manifest: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``
    and ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = open_store(file["path"])
                start = file["start"]
                with store.open_input_file(path) as source:
                    stored = pq.ParquetFile(source)
                    for rows in stored.iter_batches(4096, columns=["doc_id", "tokens"]):
                        lists = rows.column("tokens")
                        ends = lists.offsets.to_numpy().astype(np.int64)
                        ids = lists.values.to_numpy().astype("<u4", copy=False)
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("doc_id"), pa.array(start + ends[:-1] - ends[0]),
                             pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(ends[-1] - ends[0])

    return each_row_a_task(manifest.select("path", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
