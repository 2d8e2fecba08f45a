"""Stored-table access.

Tables are Parquet, read with their declared schema (never inferred), so that a scan only
reads the columns a plan needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of Parquet files)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from an existing database with Spark's JDBC source.

    With ``partition_column`` and bounds, the scan is split into ``num_partitions`` range
    queries so that a large table is not pulled through one connection.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, name, properties=props)
