"""Leaderboard over the single latest snapshot date.

"Latest" is one date for the whole table (a scalar subquery), so a repository that was not
collected that day drops off the board. Contributor counts are exact distinct usernames over
all dates; the (repo_id, username) pairs are de-duplicated before they meet the board, so
the contributor table is reduced map-side instead of being joined day by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.functions.scoring import penetration_score, thousands_text
from repo_pulse.operators.ranking import rank_desc

GROUP_COLUMNS = ["full_name", "language", "stars", "forks", "open_issues"]
SUMMARY_COLUMNS = GROUP_COLUMNS + ["contributor_count", "penetration_score"]


def latest_date(snapshots: DataFrame) -> Column:
    """The greatest snapshot_date of the whole table, as a scalar subquery."""
    return snapshots.select(F.max("snapshot_date")).scalar()


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Stored rows dated on the latest snapshot date, repeats and orphans kept."""
    return snapshots.where(F.col("snapshot_date") == latest_date(snapshots))


def contributor_pairs(contributors: DataFrame) -> DataFrame:
    """Distinct (repo_id, username) pairs of named contributors over all dates."""
    return (contributors.where(F.col("username").isNotNull())
            .select("repo_id", "username").distinct())


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _board(repositories: DataFrame, snapshots: DataFrame) -> DataFrame:
    return (latest_snapshots(snapshots)
            .join(repositories.select("repo_id", "full_name", "language"), "repo_id")
            .select("repo_id", *GROUP_COLUMNS).distinct())


def scored_repositories(repositories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The rows of ``top_repos_summary`` without their contributors, which aren't read."""
    return _board(repositories, snapshots).select(*GROUP_COLUMNS).distinct().withColumn(
        "penetration_score", penetration_score(F.col("stars"), F.col("forks")))


def top_repos_summary(repositories: DataFrame, snapshots: DataFrame,
                      contributors: DataFrame, ordered: bool = True) -> DataFrame:
    """Repositories on the latest date with counters, distinct contributors and score.

    Contributor pairs meet the board in an inner join, which adaptive execution can split
    when one repository holds a large share of all pairs; the distinct count then shuffles
    on (group, username), so a hot repository is spread too. Groups without contributors
    come back from the board's own groups with a count of 0.
    """
    board = _board(repositories, snapshots)
    counted = (contributor_pairs(contributors).join(board, "repo_id")
               .groupBy(*GROUP_COLUMNS)
               .agg(F.count_distinct("username").alias("contributor_count")))
    groups = board.select(*GROUP_COLUMNS).distinct()
    summary = groups.join(counted, _null_safe_on(groups, counted, GROUP_COLUMNS), "left").select(
        *[groups[c] for c in GROUP_COLUMNS],
        F.coalesce(counted["contributor_count"], F.lit(0)).cast("bigint")
        .alias("contributor_count"),
        penetration_score(groups["stars"], groups["forks"]).alias("penetration_score"))
    if ordered:
        summary = summary.orderBy(F.desc_nulls_first("penetration_score"), "full_name")
    return summary


def leaderboard_top_flag(summary: DataFrame) -> DataFrame:
    """Adds ``is_top``: the row holds the best non-null score (every tied row is marked)."""
    best = summary.select(F.max("penetration_score")).scalar()
    return summary.withColumn(
        "is_top", F.coalesce(F.col("penetration_score") == best, F.lit(False)))


def headline_figures(summary: DataFrame) -> DataFrame:
    """Row count, most stars and most forks of the leaderboard, with display text."""
    return summary.agg(
        F.count("*").alias("repos_tracked"),
        F.max("stars").alias("top_stars"),
        F.max("forks").alias("top_forks"),
    ).select("repos_tracked", "top_stars", "top_forks",
             thousands_text(F.col("top_stars")).alias("top_stars_text"),
             thousands_text(F.col("top_forks")).alias("top_forks_text"))


def language_summary(summary: DataFrame) -> DataFrame:
    """Leaderboard totals per language (NULL language is its own group)."""
    score = F.col("penetration_score")
    best = F.min(F.when(score.isNotNull(),
                        F.struct((-score).alias("neg_score"), F.col("full_name"))))
    return summary.groupBy("language").agg(
        F.count("*").alias("repos"),
        F.sum("stars").cast("bigint").alias("total_stars"),
        F.sum("forks").cast("bigint").alias("total_forks"),
        F.avg("penetration_score").alias("mean_penetration_score"),
        best["full_name"].alias("best_full_name"),
    )


def stale_repositories(repositories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Repositories with snapshots but none on the latest date, and how far behind they are."""
    latest = latest_date(snapshots)
    last = snapshots.groupBy("repo_id").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    return (last.where(F.col("last_snapshot_date") < latest)
            .join(repositories.select("repo_id", "full_name"), "repo_id")
            .select("repo_id", "full_name", "last_snapshot_date",
                    F.datediff(latest, F.col("last_snapshot_date")).alias("days_behind")))


def daily_leaderboard_ranks(repositories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank of every repository by score on each date (ties share a rank: 1, 1, 3).

    A date holds every tracked repository, so the ranks are computed by ``rank_desc``,
    which splits each date into score ranges instead of sorting the whole date in one task.
    """
    scored = (snapshots.distinct()
              .join(repositories.select("repo_id", "full_name"), "repo_id")
              .select("snapshot_date", "repo_id", "full_name",
                      penetration_score(F.col("stars"), F.col("forks")).alias("penetration_score"))
              .where(F.col("penetration_score").isNotNull()))
    return rank_desc(scored, "snapshot_date", "penetration_score", "score_rank").select(
        "snapshot_date", "repo_id", "full_name", "penetration_score", "score_rank")


def momentum_leaders(trends_with_id: DataFrame, snapshots: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` repositories by star momentum on the latest snapshot date."""
    rows = (trends_with_id.where((F.col("snapshot_date") == latest_date(snapshots))
                                 & F.col("star_momentum").isNotNull())
            .select("repo_id", "full_name", "stars", "star_momentum").distinct())
    order = [F.desc("star_momentum"), F.asc("full_name"), F.asc("repo_id")]
    best = rows.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "repo_id", "full_name", "stars", "star_momentum")
