"""Leaderboard and dashboard jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.operators import dashboard as D
from repo_pulse.operators import growth
from repo_pulse.operators import leaderboard as L
from repo_pulse.plans.inputs import Tables
from repo_pulse.plans.releases import release_notes_test


def top_repos_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.top_repos_summary(t.repositories, t.snapshots, t.contributors)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.scored_repositories(t.repositories, t.snapshots)


def leaderboard_top_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.leaderboard_top_flag(top_repos_summary(spark, base_dir))


def headline_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.headline_figures(_scored(spark, base_dir))


def language_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.language_summary(_scored(spark, base_dir))


def stale_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.stale_repositories(t.repositories, t.snapshots)


def daily_leaderboard_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.daily_leaderboard_ranks(t.repositories, t.snapshots)


def repository_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.repository_names(t.snapshots, t.repositories)


def default_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.default_selection(repository_names(spark, base_dir))


def _trends_of(spark: SparkSession, base_dir: str, names: Iterable[str] | None) -> DataFrame:
    # Trends stay within one name, so the other repositories can go before the windows.
    t = Tables(spark, base_dir)
    selection = default_selection(spark, base_dir) if names is None else names
    return growth.adoption_metrics(t.snapshots, D.select_names(t.repositories, selection),
                                   ordered=False)


def selected_trends(spark: SparkSession, base_dir: str,
                    names: Iterable[str] | None = None) -> DataFrame:
    """Trend rows of ``names``, by default the dashboard's default selection."""
    return _trends_of(spark, base_dir, names).orderBy("full_name", "snapshot_date")


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.chart_series(_scored(spark, base_dir), _trends_of(spark, base_dir, None),
                          release_notes_test(spark, base_dir))


# Reference SQL (DuckDB dialect) over tables registered under their stored names; tests run
# it next to the Spark jobs and compare the results.

_SCORE = "(6 * CAST({s} AS BIGINT) + 4 * CAST({f} AS BIGINT)) / CAST(10 AS DOUBLE)"

TOP_REPOS_SUMMARY_SQL = f"""
WITH latest AS (SELECT * FROM repo_snapshots
                WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM repo_snapshots)),
board AS (SELECT DISTINCT l.repo_id, r.full_name, r.language, l.stars, l.forks, l.open_issues
          FROM latest l JOIN repositories r USING (repo_id)),
pairs AS (SELECT DISTINCT repo_id, username FROM contributors)
SELECT b.full_name, b.language, b.stars, b.forks, b.open_issues,
       COUNT(DISTINCT p.username) AS contributor_count,
       {_SCORE.format(s='b.stars', f='b.forks')} AS penetration_score
FROM board b LEFT JOIN pairs p ON p.repo_id = b.repo_id
GROUP BY b.full_name, b.language, b.stars, b.forks, b.open_issues
ORDER BY penetration_score DESC NULLS FIRST, full_name
"""

LEADERBOARD_TOP_FLAG_SQL = f"""
WITH s AS ({TOP_REPOS_SUMMARY_SQL})
SELECT *, COALESCE(penetration_score = (SELECT MAX(penetration_score) FROM s), FALSE) AS is_top
FROM s
"""

HEADLINE_FIGURES_SQL = f"""
WITH s AS ({TOP_REPOS_SUMMARY_SQL})
SELECT COUNT(*) AS repos_tracked, MAX(stars) AS top_stars, MAX(forks) AS top_forks,
       CASE WHEN MAX(stars) IS NOT NULL THEN format('{{:,}}', MAX(stars)) END AS top_stars_text,
       CASE WHEN MAX(forks) IS NOT NULL THEN format('{{:,}}', MAX(forks)) END AS top_forks_text
FROM s
"""

LANGUAGE_SUMMARY_SQL = f"""
WITH s AS ({TOP_REPOS_SUMMARY_SQL})
SELECT language, COUNT(*) AS repos, CAST(SUM(stars) AS BIGINT) AS total_stars,
       CAST(SUM(forks) AS BIGINT) AS total_forks,
       AVG(penetration_score) AS mean_penetration_score,
       first(full_name ORDER BY penetration_score DESC, full_name ASC)
         FILTER (WHERE penetration_score IS NOT NULL) AS best_full_name
FROM s GROUP BY language
"""

STALE_REPOSITORIES_SQL = """
WITH last AS (SELECT repo_id, MAX(snapshot_date) AS last_snapshot_date FROM repo_snapshots
              GROUP BY repo_id)
SELECT l.repo_id, r.full_name, l.last_snapshot_date,
       CAST((SELECT MAX(snapshot_date) FROM repo_snapshots) - l.last_snapshot_date AS INTEGER)
         AS days_behind
FROM last l JOIN repositories r USING (repo_id)
WHERE l.last_snapshot_date < (SELECT MAX(snapshot_date) FROM repo_snapshots)
"""

DAILY_LEADERBOARD_RANKS_SQL = f"""
WITH d AS (SELECT DISTINCT s.*, r.full_name FROM repo_snapshots s JOIN repositories r
           USING (repo_id)),
sc AS (SELECT snapshot_date, repo_id, full_name,
              {_SCORE.format(s='stars', f='forks')} AS penetration_score FROM d)
SELECT *, CAST(RANK() OVER (PARTITION BY snapshot_date ORDER BY penetration_score DESC)
               AS INTEGER) AS score_rank
FROM sc WHERE penetration_score IS NOT NULL
"""

REPOSITORY_NAMES_SQL = """
SELECT DISTINCT r.full_name FROM repositories r
WHERE r.repo_id IN (SELECT repo_id FROM repo_snapshots)
"""

DEFAULT_SELECTION_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY full_name) AS INTEGER) AS position, full_name
FROM ({REPOSITORY_NAMES_SQL}) ORDER BY full_name LIMIT 3
"""
