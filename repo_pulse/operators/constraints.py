"""Applies the store's constraints to unconstrained rows: what may be stored, and why the rest may not.

A row is rejected for the first reason that fits: a text over its length limit (``too_long``), no
accepted repository (``orphan``), or a key that another accepted row has (``repeated``). Rejected
repositories take their facts along. Keyed rows are counted as distinct rows with their copies
first, so any number of copies of a row costs one row after the partial aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.schemas import MAX_LANGUAGE, MAX_NAME, MAX_RELEASE_NAME, MAX_TAG, MAX_USERNAME

LIMITS = {
    "repositories": {"name": MAX_NAME, "full_name": MAX_NAME, "language": MAX_LANGUAGE},
    "repo_snapshots": {},
    "releases": {"release_tag": MAX_TAG, "release_name": MAX_RELEASE_NAME},
    "contributors": {"username": MAX_USERNAME},
}
# Key columns, and the columns whose greatest values (NULL lowest) decide which row of a key stays.
KEYS = {
    "repositories": (["repo_id"], ["collected_at", "full_name"]),
    "repo_snapshots": (["repo_id", "snapshot_date"], ["stars", "forks", "open_issues", "watchers"]),
    "contributors": (["repo_id", "username", "snapshot_date"], ["contributions"]),
}
REASONS = ["too_long", "orphan", "repeated"]
JUDGED = ["accepted", "rejected", "reason"]


def judge(table: str, rows: DataFrame, repository_ids: DataFrame | None = None) -> DataFrame:
    """``rows`` of ``table`` with the number of its copies that are ``accepted`` and ``rejected``, and the
    ``reason`` for the latter.

    ``repository_ids`` holds the accepted repositories, each once; leave it out for repositories.
    Rows with a NULL in their key never repeat. They, and tables without a key, come row by row.
    """
    long = reduce(or_, [F.char_length(c) > most for c, most in LIMITS[table].items()], F.lit(False))
    reason = F.when(long, "too_long")
    columns = [F.col(c) for c in rows.columns]
    if repository_ids is not None:
        known = repository_ids.select("repo_id", F.lit(True).alias("_known"))
        rows, reason = rows.join(known, "repo_id", "left"), reason.when(F.col("_known").isNull(), "orphan")
    flagged = rows.select(*columns, reason.alias("reason"))
    alone = flagged.select(*columns, F.when(F.col("reason").isNull(), 1).otherwise(0).cast("long").alias("accepted"),
                           F.when(F.col("reason").isNull(), 0).otherwise(1).cast("long").alias("rejected"), "reason")
    if table not in KEYS:
        return alone
    key, best = KEYS[table]
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    distinct = flagged.where(whole).groupBy(*flagged.columns).agg(F.count("*").alias("copies"))
    order = Window.partitionBy(*key, "reason").orderBy(*[F.desc_nulls_last(c) for c in best])
    stays = (F.col("reason").isNull() & (F.row_number().over(order) == 1)).cast("long")
    keyed = distinct.withColumn("accepted", stays).select(
        *columns, "accepted", (F.col("copies") - F.col("accepted")).alias("rejected"),
        F.coalesce("reason", F.when(F.col("copies") > F.col("accepted"), "repeated")).alias("reason"))
    return keyed.union(alone.where(~whole))


def accepted(judged: DataFrame) -> DataFrame:
    """The rows that may be stored."""
    return judged.where("accepted > 0").drop(*JUDGED)


def quarantined(table: str, judged: DataFrame) -> DataFrame:
    """Rejected rows as JSON text with their table, reason and number of copies."""
    row = F.to_json(F.struct(*judged.drop(*JUDGED).columns), {"ignoreNullFields": "false"})
    return judged.where("rejected > 0").select(
        F.lit(table).alias("table_name"), "reason", "repo_id", F.col("rejected").alias("copies"), row.alias("row"))


def load_report(table: str, judged: DataFrame) -> DataFrame:
    """Per repository: rows accepted, and rows rejected for each reason."""
    counts = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("rejected"))), F.lit(0)).alias(r) for r in REASONS]
    return judged.groupBy("repo_id").agg(F.sum("accepted").alias("accepted"), *counts).select(
        F.lit(table).alias("table_name"), "repo_id", "accepted", *REASONS)
