"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_pulse.llm import (curve_search, line_dedup, mixing, near_dedup, packing, quality_classifier,
                            secret_scan, token_files, warc, weak_rules)
from repo_pulse.llm.tokens import read_vocabulary
from repo_pulse.sources import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all pages in web archives, read them back and return each record's metadata."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum from them."""
    manifest = token_files.write_token_files(_table(spark, base_dir, "documents"), read_vocabulary())
    return token_files.read_token_digests(manifest)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row per piece."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), read_vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with trees trained on three quarters of the labels; documents whose
    hash falls in the last quarter are held out for validation."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_classifier.train(docs, labels.where(~held_out))
    scored = quality_classifier.add_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind, the spans and a digest of the basic ones."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents"))
    kinds = {rule.name: i for i, rule in enumerate(secret_scan.RULES)}
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == kinds[name])).cast("long")
    basic = F.filter("spans", lambda s: s["kind"] <= kinds["hex"])
    return found.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_text(basic), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics of all documents and whether the weighed rules keep them."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return weak_rules.judge(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), words=2)


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that three documents or more share: counts and a digest of what each keeps."""
    cut = line_dedup.drop_shared_lines(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return curve_search.nearest(_table(spark, base_dir, "embeddings"))
