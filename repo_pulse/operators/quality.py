"""Data-quality jobs: integrity rules of the store, orphans, name collisions, bad payloads.

The stored tables are lake copies that enforce no constraint, so the rules the database
enforced become counts: one aggregation per table for the row-level rules (NULLs and
lengths), one per key for duplicates and one anti join per fact table for orphans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.functions import jsonfields as J
from repo_pulse.schemas import (
    MAX_LANGUAGE,
    MAX_NAME,
    MAX_RELEASE_NAME,
    MAX_TAG,
    MAX_USERNAME,
)


def _too_long(col: str, limit: int) -> Column:
    return F.count_if(J.code_points(F.col(col)) > limit)


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key; keys with a NULL part never duplicate."""
    full = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(full).groupBy(*keys).agg(F.count("*").alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_key")))


def _orphans(facts: DataFrame, repositories: DataFrame) -> DataFrame:
    return (facts.where(F.col("repo_id").isNotNull()).select("repo_id")
            .join(repositories.select("repo_id"), "repo_id", "left_anti")
            .agg(F.count("*").alias("orphan_repo_id")))


def _rules(table: str, one_row: DataFrame, rules: list[str]) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                 F.col(r).cast("bigint").alias("violations")) for r in rules])).alias("v")
    ).select("v.*")


def constraint_violations(repositories: DataFrame, snapshots: DataFrame, releases: DataFrame,
                          contributors: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with the number of rows breaking it, zeros included."""
    repo_rows = repositories.agg(
        F.count_if(F.col("repo_id").isNull()).alias("null_repo_id"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("full_name").isNull()).alias("null_full_name"),
        _too_long("name", MAX_NAME).alias("long_name"),
        _too_long("full_name", MAX_NAME).alias("long_full_name"),
        _too_long("language", MAX_LANGUAGE).alias("long_language"))
    snap_rows = snapshots.agg(F.count_if(F.col("snapshot_date").isNull())
                              .alias("null_snapshot_date"))
    rel_rows = releases.agg(_too_long("release_tag", MAX_TAG).alias("long_release_tag"),
                            _too_long("release_name", MAX_RELEASE_NAME).alias("long_release_name"))
    con_rows = contributors.agg(_too_long("username", MAX_USERNAME).alias("long_username"))
    parts = [
        _rules("repositories", repo_rows, ["null_repo_id", "null_name", "null_full_name",
                                           "long_name", "long_full_name", "long_language"]),
        _rules("repositories", _duplicates(repositories, ["repo_id"]), ["duplicate_key"]),
        _rules("repo_snapshots", snap_rows, ["null_snapshot_date"]),
        _rules("repo_snapshots", _duplicates(snapshots, ["repo_id", "snapshot_date"]),
               ["duplicate_key"]),
        _rules("repo_snapshots", _orphans(snapshots, repositories), ["orphan_repo_id"]),
        _rules("releases", _orphans(releases, repositories), ["orphan_repo_id"]),
        _rules("releases", rel_rows, ["long_release_tag", "long_release_name"]),
        _rules("contributors",
               _duplicates(contributors, ["repo_id", "username", "snapshot_date"]),
               ["duplicate_key"]),
        _rules("contributors", _orphans(contributors, repositories), ["orphan_repo_id"]),
        _rules("contributors", con_rows, ["long_username"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_repositories(repositories: DataFrame, snapshots: DataFrame, releases: DataFrame,
                        contributors: DataFrame) -> DataFrame:
    """Repository ids used by facts but missing from repositories, with per-table counts."""
    zero = F.lit(0).cast("bigint")
    no_date = F.lit(None).cast("date")
    s = snapshots.groupBy("repo_id").agg(F.count("*").alias("snapshot_rows"),
                                         F.max("snapshot_date").alias("last_snapshot_date"))
    r = releases.groupBy("repo_id").agg(F.count("*").alias("release_rows"))
    c = contributors.groupBy("repo_id").agg(F.count("*").alias("contributor_rows"))
    counts = (s.select("repo_id", "snapshot_rows", zero.alias("release_rows"),
                       zero.alias("contributor_rows"), "last_snapshot_date")
              .unionByName(r.select("repo_id", zero.alias("snapshot_rows"), "release_rows",
                                    zero.alias("contributor_rows"),
                                    no_date.alias("last_snapshot_date")))
              .unionByName(c.select("repo_id", zero.alias("snapshot_rows"),
                                    zero.alias("release_rows"), "contributor_rows",
                                    no_date.alias("last_snapshot_date"))))
    return (counts.where(F.col("repo_id").isNotNull())
            .join(repositories.select("repo_id"), "repo_id", "left_anti")
            .groupBy("repo_id").agg(
                F.sum("snapshot_rows").cast("bigint").alias("snapshot_rows"),
                F.sum("release_rows").cast("bigint").alias("release_rows"),
                F.sum("contributor_rows").cast("bigint").alias("contributor_rows"),
                F.max("last_snapshot_date").alias("last_snapshot_date")))


def repository_profile(repositories: DataFrame, snapshots: DataFrame, releases: DataFrame,
                       contributors: DataFrame) -> DataFrame:
    """One summary row per stored repository, with or without facts."""
    with_stars = F.when(F.col("stars").isNotNull(), F.struct("snapshot_date", "stars"))
    snaps = snapshots.groupBy("repo_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.max(F.struct("snapshot_date", "stars", "forks")).alias("_latest"),
        F.min(with_stars).alias("_first_stars"),
        F.max(with_stars).alias("_last_stars"))
    rels = (releases.where(F.col("release_tag").isNotNull())
            .select("repo_id", "release_tag").distinct()
            .groupBy("repo_id").agg(F.count("*").alias("releases")))
    cons = (contributors.where(F.col("username").isNotNull())
            .select("repo_id", "username").distinct()
            .groupBy("repo_id").agg(F.count("*").alias("contributors")))
    return (repositories.select("repo_id", "full_name", "language")
            .join(snaps, "repo_id", "left").join(rels, "repo_id", "left")
            .join(cons, "repo_id", "left")
            .select("repo_id", "full_name", "language", "first_snapshot", "last_snapshot",
                    F.col("_latest.stars").alias("latest_stars"),
                    F.col("_latest.forks").alias("latest_forks"),
                    (F.col("_last_stars.stars") - F.col("_first_stars.stars"))
                    .alias("stars_gained"),
                    F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases"),
                    F.coalesce("contributors", F.lit(0)).cast("bigint").alias("contributors")))


def full_name_collisions(repositories: DataFrame) -> DataFrame:
    """Full names held by two or more repository ids, with the ids in ascending order.

    The id list is bounded by how many repositories share one name, not by table size.
    """
    ids = repositories.select("full_name", "repo_id").distinct()
    return (ids.groupBy("full_name").agg(F.count("*").alias("repo_id_count"),
                                         F.sort_array(F.collect_list("repo_id")).alias("repo_ids"))
            .where(F.col("repo_id_count") >= 2))


def payload_quarantine(envelopes: DataFrame) -> DataFrame:
    """Every unusable response of every envelope, with a reason, stage by stage."""
    def response(stage: str, status: str, body: str, shape_ok: Column) -> Column:
        st, b = F.col(status), F.col(body)
        reason = (F.when(st.isNull(), "no_response").when(st >= 400, "http_error")
                  .when(b.isNull() | (b == "") | ~F.coalesce(shape_ok, F.lit(False)),
                        "bad_json"))
        return F.struct(F.lit(stage).alias("stage"), st.alias("status"), reason.alias("reason"))

    responses = F.array(
        response("repository", "repo_status", "repo_json",
                 J.parse_object(F.col("repo_json")).isNotNull()),
        response("releases", "releases_status", "releases_json",
                 J.parse_array(F.col("releases_json")).isNotNull()),
        response("contributors", "contributors_status", "contributors_json",
                 J.parse_array(F.col("contributors_json")).isNotNull()))
    return (envelopes.select("requested_name", "collected_at", F.explode(responses).alias("r"))
            .where(F.col("r.reason").isNotNull())
            .select("requested_name", "collected_at", "r.stage", "r.status", "r.reason"))
