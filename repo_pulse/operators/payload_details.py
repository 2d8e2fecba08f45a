"""Payload values that the stored tables don't keep: account identities and release notes.

Both take envelopes parsed with ``details``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.operators.ingest import evaluated_once, passed

# A line start is the text's start or what follows a line feed, and only that: (?md).
HEADING = r"(?md)^ *#{1,6} "
LIST_ITEM = r"(?md)^ *[-*+] "


def contributor_accounts(parsed: DataFrame) -> DataFrame:
    """One row per account id: its latest login and type, and where and when it was listed.

    Rows are reduced per account, repository and login first, so an account that is in most
    repositories costs one row for each of them, not one for each run.
    """
    rows = (evaluated_once(parsed, "repo_id", "snapshot_date", "collected_at", "failed_stage", "contributors")
            .where(passed("contributors")).select("repo_id", "snapshot_date", "collected_at", F.inline("contributors"))
            .where("account_id IS NOT NULL"))
    latest = F.struct("collected_at", "username", "account_type")
    per_repo = rows.groupBy("account_id", "repo_id", "username").agg(
        F.max(latest).alias("latest"), F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"))
    return per_repo.groupBy("account_id").agg(
        F.max("latest").alias("latest"), F.count_distinct("username").alias("usernames_seen"),
        F.count_distinct("repo_id").alias("repositories"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen")).select(
        "account_id", "latest.username", "latest.account_type", "usernames_seen", "repositories",
        "first_seen", "last_seen")


def _lines(text: Column, start: str) -> Column:
    return F.regexp_count(text, F.lit(start))


def release_note_detail(parsed: DataFrame, snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Length, headings and list items of each release's notes, with the stars of the ``days`` after it.

    A release counts once, as its latest listing shows it; prereleases and those without notes or an id don't.
    """
    rows = (evaluated_once(parsed, "repo_id", "collected_at", "failed_stage", "releases")
            .where(passed("releases")).select("repo_id", "collected_at", F.inline("releases"))
            .where("NOT is_prerelease AND body_length > 0 AND release_id IS NOT NULL"))
    latest = F.max(F.struct("collected_at", "published_at", "release_tag", "notes")).alias("r")
    releases = rows.groupBy("repo_id", "release_id").agg(latest).select(
        "repo_id", "release_id", "r.release_tag", F.to_date("r.published_at").alias("release_date"), "r.notes")
    stars = snapshots.groupBy("repo_id", F.col("snapshot_date").alias("release_date")).agg(F.max("stars").alias("before"))
    later = stars.select("repo_id", F.date_sub("release_date", days).alias("release_date"), F.col("before").alias("after"))
    keys = ["repo_id", "release_date"]
    return releases.join(stars, keys, "left").join(later, keys, "left").select(
        "repo_id", "release_id", "release_tag", "release_date", F.char_length("notes").alias("note_length"),
        _lines(F.col("notes"), HEADING).alias("headings"), _lines(F.col("notes"), LIST_ITEM).alias("list_items"),
        (F.col("after") - F.col("before")).alias("stars_gained"))
