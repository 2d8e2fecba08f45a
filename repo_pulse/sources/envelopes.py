"""Landed envelopes and the watchlist, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.schemas import ENVELOPES, WATCHLIST
from repo_pulse.sources.tables import table_path


def read_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed envelopes with their explicit schema; bodies stay raw JSON text."""
    return spark.read.schema(ENVELOPES).parquet(table_path(base_dir, "landed_envelopes"))


def read_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(WATCHLIST).parquet(table_path(base_dir, "watchlist"))


def stream_envelopes(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files landing in ``source_dir`` as a stream.

    Each Parquet file matching ``file_glob`` is consumed once; the streaming checkpoint
    remembers which files were read, so a restarted query picks up where it stopped.
    """
    reader = (spark.readStream.schema(ENVELOPES).format("parquet")
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)
