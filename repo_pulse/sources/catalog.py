"""The four stored tables as typed tables in Spark's catalog, and the growth view over them.

``create_store_tables`` declares the tables if absent, with the store's column defaults:
counters default to 0, ``is_prerelease`` to false, the collection time to the current time
and a contributor's snapshot date to the current date. A load that omits a column gets its
default, the way the collector's inserts did. Snapshots and contributors are partitioned by
``snapshot_date`` so that date filters prune whole folders.

String lengths and keys are not declared here: the stored tables are lake copies, so those
rules are checked afterwards by the integrity job (``operators.quality``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.operators import growth

# Column declarations of the four tables, with the defaults the store applies to columns an
# insert leaves out.
TABLE_COLUMNS = {
    "repositories": [
        "repo_id BIGINT NOT NULL",
        "name STRING NOT NULL",
        "full_name STRING NOT NULL",
        "description STRING",
        "language STRING",
        "created_at TIMESTAMP_NTZ",
        "collected_at TIMESTAMP_NTZ DEFAULT localtimestamp()",
    ],
    "repo_snapshots": [
        "repo_id BIGINT",
        "stars INT DEFAULT 0",
        "forks INT DEFAULT 0",
        "open_issues INT DEFAULT 0",
        "watchers INT DEFAULT 0",
        "snapshot_date DATE NOT NULL",
    ],
    "releases": [
        "repo_id BIGINT",
        "release_tag STRING",
        "release_name STRING",
        "published_at TIMESTAMP_NTZ",
        "body_length INT",
        "is_prerelease BOOLEAN DEFAULT false",
        "collected_at TIMESTAMP_NTZ DEFAULT localtimestamp()",
    ],
    "contributors": [
        "repo_id BIGINT",
        "username STRING",
        "contributions INT",
        "snapshot_date DATE DEFAULT current_date()",
    ],
}

PARTITIONED_BY = {"repo_snapshots": "snapshot_date", "contributors": "snapshot_date"}


def _name(identifier: str) -> str:
    """An identifier quoted for SQL text."""
    return "`" + identifier.replace("`", "``") + "`"


def create_store_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` (at ``location`` if given) and its four tables, if absent."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)} LOCATION :location",
                  args={"location": location})
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)}")
    for table, columns in TABLE_COLUMNS.items():
        part = f" PARTITIONED BY ({PARTITIONED_BY[table]})" if table in PARTITIONED_BY else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(database)}.{table} "
                  f"({', '.join(columns)}) USING parquet{part}")


def _column_names(table: str) -> list[str]:
    return [c.split()[0] for c in TABLE_COLUMNS[table]]


def insert_rows(spark: SparkSession, database: str, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to ``database.table``; table columns that ``rows`` lacks take their
    defaults. Rows of a partitioned table are rebalanced by date first, so each date is
    written by few tasks (skewed dates are split) instead of one file per task and date."""
    cols = [c for c in _column_names(table) if c in rows.columns]
    view = f"_incoming_{table}_{uuid.uuid4().hex}"
    rows.select(*cols).createOrReplaceTempView(view)
    hint = f"/*+ REBALANCE({PARTITIONED_BY[table]}) */ " if table in PARTITIONED_BY else ""
    col_list = ", ".join(cols)
    try:
        spark.sql(f"INSERT INTO {_name(database)}.{table} ({col_list}) "
                  f"SELECT {hint}{col_list} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def register_growth_view(spark: SparkSession, database: str | None = None,
                         view: str = "weekly_growth") -> DataFrame:
    """Register the growth view over the catalog tables as temporary view ``view``.

    Without a ``database``, the tables are found by the session's own rules, temporary views
    first. The view stays lazy: every query of it reads the tables as they are at that time.
    """
    prefix = f"{_name(database)}." if database else ""
    df = growth.weekly_growth(spark.table(f"{prefix}repo_snapshots"),
                              spark.table(f"{prefix}repositories"))
    df.createOrReplaceTempView(view)
    return spark.table(view)
