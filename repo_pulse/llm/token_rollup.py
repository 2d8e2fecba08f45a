"""Token counts by source, language and tokenizer, kept current by signed changes.

The store has a folder per committed batch. A batch holds one row per changed document: its
count, whether it exists, and the signed difference to what was stored before. Totals are sums of
differences, so a batch costs as much as its documents. A batch is written under its own name and
counts once it is complete: committing it again changes nothing, and a failed one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_pulse.llm.shared import byte_slices, materialize
from repo_pulse.llm.tokens import SLICE_BYTES, encoder

KEYS = ["source", "lang", "tokenizer"]
CHANGES = "doc_id long, source string, lang string, tokenizer string, documents long, " \
          "tokens long, state int, version long"


def count_tokens(docs: DataFrame, vocabulary: bytes, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of whole texts; a null text has 0 tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                _, bounds = encoder(vocabulary).encode(part.column("text"))
                yield part.drop_columns(["text"]).append_column("tokens", pa.array(np.diff(bounds)))

    return docs.select(F.col("doc_id").cast("long"), "source", "lang",
                       F.lit(tokenizer).alias("tokenizer"), "text").mapInArrow(
        count, "doc_id long, source string, lang string, tokenizer string, tokens long")


class TokenRollup:
    """Additive token totals under ``root``, a folder that the first commit creates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _exists(self, path: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _batches(self) -> list[str]:
        """Folders of complete batches; their number is that of commits."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        store = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [str(f.getPath()) for f in store.listStatus(root)] if store.exists(root) else []
        return sorted(f for f in found if self._exists(f"{f}/_SUCCESS"))

    def _changes(self) -> DataFrame:
        batches = self._batches()
        return self.spark.read.schema(CHANGES).parquet(*batches) if batches \
            else self.spark.createDataFrame([], CHANGES)

    def commit(self, version: int, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Apply a batch once: ``counts`` inserts or revises documents (see ``count_tokens``),
        ``deleted`` (``doc_id, tokenizer``) removes them. Returns False if ``version`` is in.

        Versions grow from commit to commit; an older one is refused. Rows without a ``doc_id`` are one document. Of rows that repeat a document and tokenizer the one
        with most tokens counts; a document both counted and deleted stays. Deleting an unknown
        document has no effect.
        """
        folder = f"{self.root}/batch-{version:020d}"
        if self._exists(f"{folder}/_SUCCESS"):
            return False
        if any(batch.rsplit("-", 1)[1] > f"{version:020d}" for batch in self._batches()):
            raise ValueError(f"version {version} is older than the last commit")
        new = counts.groupBy("doc_id", "tokenizer").agg(
            F.max(F.struct("tokens", "source", "lang")).alias("new"))
        if deleted is not None:
            gone = deleted.select("doc_id", "tokenizer").distinct()
            new = new.join(gone, ["doc_id", "tokenizer"], "full")
        old = self._changes().where("state = 1 OR state = 0").groupBy("doc_id", "tokenizer").agg(
            F.max(F.struct("version", "state", "tokens", "source", "lang")).alias("old"))
        old = old.where("old.state = 1").withColumnsRenamed({"doc_id": "_doc", "tokenizer": "_tokenizer"})
        both = new.join(old, F.col("doc_id").eqNullSafe(F.col("_doc"))
                        & F.col("tokenizer").eqNullSafe(F.col("_tokenizer")), "left")
        row = lambda side, sign, state: F.struct(
            F.col(f"{side}.source").alias("source"), F.col(f"{side}.lang").alias("lang"),
            F.lit(sign).cast("long").alias("documents"),
            (F.col(f"{side}.tokens") * sign).alias("tokens"), state.cast("int").alias("state"))
        # State 1: the document's present row; 0: it is gone; null: takes back an older row.
        taken_back = F.when(F.col("old").isNotNull(), row(
            "old", -1, F.when(F.col("new").isNull(), 0)))
        added = F.when(F.col("new").isNotNull(), row("new", 1, F.lit(1)))
        rows = both.select("doc_id", "tokenizer", F.explode(F.array_compact(
            F.array(taken_back, added))).alias("row")).select("doc_id", "tokenizer", "row.*")
        rows.withColumn("version", F.lit(version).cast("long")).select(
            "doc_id", "source", "lang", "tokenizer", "documents", "tokens", "state", "version"
        ).write.mode("overwrite").parquet(folder)
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all commits, without empty groups."""
        return self._changes().groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        ).where("documents > 0")
