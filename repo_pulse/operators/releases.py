"""Release catalog and cadence over the append-only releases table.

Every successful run re-appends the first page of releases, so one release recurs once per
run. These jobs collapse the repeats with map-side partial aggregation on
(repo_id, release_tag) before anything else touches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def release_catalog(releases: DataFrame) -> DataFrame:
    """One row per (repo_id, release_tag) with how often runs listed it."""
    latest = F.max(F.struct("collected_at", "body_length", "is_prerelease"))
    return (releases.where(F.col("release_tag").isNotNull())
            .groupBy("repo_id", "release_tag").agg(
                F.min("published_at").alias("published_at"),
                F.count("*").alias("times_listed"),
                F.min("collected_at").alias("first_collected_at"),
                F.max("collected_at").alias("last_collected_at"),
                latest.alias("_latest"))
            .select("repo_id", "release_tag", "published_at", "times_listed",
                    "first_collected_at", "last_collected_at",
                    F.col("_latest.body_length").alias("body_length"),
                    F.col("_latest.is_prerelease").alias("is_prerelease")))


def release_cadence(releases: DataFrame) -> DataFrame:
    """Full releases per repository and the mean days between the first and last."""
    full = (releases.where(F.col("is_prerelease") == F.lit(False))
            .select("repo_id", "release_tag", "published_at").distinct())
    agg = full.groupBy("repo_id").agg(
        F.count("*").alias("full_releases"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"))
    seconds = F.timestamp_diff("SECOND", F.col("first_published"), F.col("last_published"))
    return agg.select(
        "repo_id", "full_releases", "first_published", "last_published",
        F.when(F.col("full_releases") > 1,
               seconds / F.lit(86400.0) / (F.col("full_releases") - 1))
        .alias("mean_days_between"))


def latest_release_per_repo(releases: DataFrame) -> DataFrame:
    """Most recently published full release and prerelease of each repository."""
    kind = F.when(F.col("is_prerelease"), "prerelease").otherwise("release")
    best = (releases.where(F.col("is_prerelease").isNotNull())
            .groupBy("repo_id", kind.alias("kind"))
            .agg(F.max(F.struct("published_at", "release_tag", "release_name",
                                "body_length")).alias("r"))
            .select("repo_id", "kind", "r.release_tag", "r.release_name", "r.published_at",
                    "r.body_length"))
    listed = releases.groupBy("repo_id", "release_tag", "published_at").agg(
        F.count("*").alias("times_listed"))
    cond = ((best["repo_id"] == listed["repo_id"])
            & best["release_tag"].eqNullSafe(listed["release_tag"])
            & (best["published_at"] == listed["published_at"]))
    return best.join(listed, cond, "left").select(
        best["repo_id"], "kind", best["release_tag"], "release_name", best["published_at"],
        "body_length", F.coalesce("times_listed", F.lit(0)).alias("times_listed"))


def note_length_trend(catalog: DataFrame) -> DataFrame:
    """Release-note length per repository and calendar month of publication.

    Takes ``release_catalog`` rows (one per release, with the note length of its latest
    listing), so a release that many runs listed counts once. Per month: releases published,
    those with a non-empty note, the exact interpolated median and the mean note length, and
    the median's change since the repository's previous month with releases.

    ``percentile`` keeps a value-to-count map per group and merges it map-side, so a month
    holding a third of all releases costs memory in its distinct note lengths, not its rows.
    The lag runs over one row per month and repository.
    """
    month = F.trunc(F.to_date("published_at"), "month")
    per_month = (catalog.where(F.col("published_at").isNotNull())
                 .groupBy("repo_id", month.alias("month")).agg(
                     F.count("*").alias("releases"),
                     F.count_if(F.col("body_length") > 0).alias("noted_releases"),
                     F.percentile("body_length", F.lit(0.5)).alias("median_body_length"),
                     F.avg("body_length").alias("mean_body_length")))
    previous = F.lag("median_body_length").over(Window.partitionBy("repo_id").orderBy("month"))
    return per_month.withColumn("median_change", F.col("median_body_length") - previous)


def prerelease_share(catalog: DataFrame) -> DataFrame:
    """Share of prereleases per repository and calendar quarter of publication.

    Takes ``release_catalog`` rows, so each release counts once. The share is over releases
    whose kind is known (``is_prerelease`` not NULL) and is NULL where none is.
    """
    quarter = F.trunc(F.to_date("published_at"), "quarter")
    per_quarter = (catalog.where(F.col("published_at").isNotNull())
                   .groupBy("repo_id", quarter.alias("quarter")).agg(
                       F.count("*").alias("releases"),
                       F.count("is_prerelease").alias("known_kind"),
                       F.count_if(F.col("is_prerelease")).alias("prereleases")))
    return per_quarter.withColumn(
        "prerelease_share",
        F.when(F.col("known_kind") > 0, F.col("prereleases") / F.col("known_kind")))


def note_length_quantiles(releases: DataFrame, repositories: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of note length per language.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a language holding
    a third of all rows is summarised map-side; the rank error is at most rows / accuracy.
    """
    q = F.percentile_approx("body_length", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (releases.join(repositories.select("repo_id", "language"), "repo_id")
            .groupBy("language").agg(F.count("*").alias("rows"), q.alias("q"))
            .select("language", "rows", *[F.col("q")[i].alias(n) for i, n in
                                          enumerate(["q25", "q50", "q75", "q90"])]))


def release_gap_alerts(releases: DataFrame, repositories: DataFrame, times: int = 3) -> DataFrame:
    """Repositories whose days since their last full release exceed ``times`` their median gap.

    Days are counted to the latest run in the whole table; repeated listings and several releases
    on one day count once.
    """
    day = F.to_date("published_at")
    listed = releases.groupBy("repo_id", F.when(~F.col("is_prerelease"), day).alias("day")).agg(
        F.max("collected_at").alias("listed"))
    today = F.to_date(releases.agg(F.max("collected_at")).scalar())
    gap = F.date_diff(F.col("day"), F.lag("day").over(Window.partitionBy("repo_id").orderBy("day")))
    found = listed.withColumn("gap", gap).groupBy("repo_id").agg(
        F.count("day").alias("release_dates"), F.percentile("gap", 0.5).alias("median_gap_days"),
        F.max("day").alias("last_release"), F.to_date(F.max("listed")).alias("last_listed"))
    late = found.where("release_dates >= 2").withColumn(
        "days_since", F.date_diff(today, F.col("last_release"))).where(
        F.col("days_since") > times * F.col("median_gap_days"))
    return late.join(repositories.select("repo_id", "full_name"), "repo_id").select(
        "repo_id", "full_name", "release_dates", "median_gap_days", "last_release", "days_since",
        "last_listed")
