"""Typed readers for the tables a job needs, bound to one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.sources.envelopes import read_envelopes, read_watchlist
from repo_pulse.sources.tables import read_table


class Tables:
    """Lazy access to the stored tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def repositories(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "repositories")

    @property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "repo_snapshots")

    @property
    def releases(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "releases")

    @property
    def contributors(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "contributors")

    @property
    def envelopes(self) -> DataFrame:
        return read_envelopes(self.spark, self.base_dir)

    @property
    def watchlist(self) -> DataFrame:
        return read_watchlist(self.spark, self.base_dir)
