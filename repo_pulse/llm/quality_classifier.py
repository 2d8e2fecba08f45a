"""Document quality scores: boosted trees over statistics of the whole text.

Statistics come from the text alone (shares of character kinds, word lengths, how often words,
word pairs and lines repeat). The trees are trained on a bounded sample of labelled documents and
then score every document in one pass, without a shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.boosted_trees import BoostedTrees, fit
from repo_pulse.llm.shared import byte_slices

TRAINING_ROWS = 50_000
SLICE_BYTES = 1 << 20
# Byte kinds that are counted: capitals, small letters, digits, symbols, marks, other bytes.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
         b"#*$%&|<>@^~=+_{}[]\\/", b"!?", b".,;:", bytes(range(128, 256))]


def _distinct(owner: np.ndarray, code: np.ndarray, owners: int) -> np.ndarray:
    """Number of distinct codes of each owner."""
    if not len(code):
        return np.zeros(owners)
    key = np.sort(owner * (int(code.max()) + 1) + code)
    first = np.concatenate(([True], key[1:] != key[:-1]))
    return np.bincount(key[first] // (int(code.max()) + 1), minlength=owners).astype(float)


def _parts(texts: pa.Array, separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Owner and code of every non-empty part of the texts between separators."""
    lists = pc.split_pattern(texts, separator)
    parts = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    held = pc.greater(pc.binary_length(parts), 0).to_numpy(zero_copy_only=False)
    return owner[held], parts.dictionary_encode().indices.to_numpy()[held].astype(np.int64)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    size = pc.binary_length(texts).to_numpy().astype(float)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    starts = np.concatenate(([0], np.cumsum(size)))[:-1].astype(np.int64)
    full = size > 0
    columns = [np.log1p(size)]
    for kind in KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        found = np.zeros(n)
        if full.any():
            found[full] = np.add.reduceat(table[data], starts[full], dtype=np.int64)
        columns.append(found / np.maximum(size, 1))
    owner, word = _parts(pc.replace_substring(texts, "\n", " "), " ")
    words = np.bincount(owner, minlength=n).astype(float)
    pairs = owner[1:] == owner[:-1]
    pair = (word[1:] * 1_000_003 + word[:-1])[pairs] % (1 << 31)
    line_owner, line = _parts(texts, "\n")
    lines = np.bincount(line_owner, minlength=n)
    columns += [np.log1p(words), size / np.maximum(words, 1),
                _distinct(owner, word, n) / np.maximum(words, 1),
                _distinct(owner[1:][pairs], pair, n) / np.maximum(words - 1, 1),
                _distinct(line_owner, line, n) / np.maximum(lines, 1), lines / np.maximum(words, 1)]
    return np.stack(columns, axis=1)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on at most ``rows`` labelled documents (``doc_id``, ``quality`` 0 or 1).

    The sample is the same in every run: the labels with the smallest hashes of ``doc_id``.
    Null labels are left out; a document labelled twice counts as good if either label says so.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                x = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), pa.array(list(x), pa.list_(pa.float64()))],
                    names=["quality", "x"])

    # The sample holds at most `rows` pairs of numbers, so broadcasting it is safe.
    table = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("quality").cast("double"), "text")
             .mapInArrow(measure, "quality double, x array<double>").toArrow())
    y = table["quality"].to_numpy()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    order = np.lexsort([*x.T, y])  # tasks may answer in any order
    return fit(x[order], y[order])


def add_quality(docs: DataFrame, model: BoostedTrees, name: str = "quality_score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher is better) as column ``name``; every row stays.

    A null or empty text is scored from its zero statistics. An existing column of that name is
    replaced.
    """
    def rate(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.score(text_statistics(part.column("text")))
                 for part in byte_slices(batch, "text", SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    # Only the texts go to Python and only the scores come back.
    return docs.withColumn(name, F.arrow_udf(rate, "double")("text"))
