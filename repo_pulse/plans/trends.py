"""Trend jobs over the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.operators import growth, leaderboard
from repo_pulse.plans.inputs import Tables
from repo_pulse.sources.catalog import register_growth_view


def weekly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return growth.weekly_growth(t.snapshots, t.repositories)


def catalog_growth_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the stored tables in the session's catalog and read the growth view from them.

    Nothing is copied: ``repositories``, ``repo_snapshots`` and ``weekly_growth`` are temporary
    views over the files of ``base_dir``.
    """
    t = Tables(spark, base_dir)
    t.repositories.createOrReplaceTempView("repositories")
    t.snapshots.createOrReplaceTempView("repo_snapshots")
    return register_growth_view(spark)


def adoption_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return growth.adoption_metrics(t.snapshots, t.repositories)


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard.latest_snapshots(Tables(spark, base_dir).snapshots)


def star_loss_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return growth.star_loss_days(t.snapshots, t.repositories)


def momentum_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    trends = growth.adoption_metrics(t.snapshots, t.repositories, keep_repo_id=True,
                                     ordered=False)
    return leaderboard.momentum_leaders(trends, t.snapshots)


def star_growth_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return growth.star_growth_anomalies(t.snapshots, t.repositories)


def snapshot_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.snapshot_gaps(Tables(spark, base_dir).snapshots)


def calendar_week_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.calendar_week_growth(Tables(spark, base_dir).snapshots)


def language_week_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return growth.language_week_growth(t.snapshots, t.repositories)


def monthly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.monthly_growth(Tables(spark, base_dir).snapshots)


def fork_star_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forks per star on each repository's latest snapshot and 30 days before it."""
    t = Tables(spark, base_dir)
    return growth.fork_star_ratio(t.snapshots, t.repositories)


def star_growth_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.star_growth_forecast(Tables(spark, base_dir).snapshots)


def open_issue_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open issues per 100 stars now and 30 days earlier, to spot maintenance that lags."""
    t = Tables(spark, base_dir)
    return growth.open_issue_load(t.snapshots, t.repositories)


def market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each repository's monthly share of the stars in its language, and how it moves."""
    t = Tables(spark, base_dir)
    return growth.market_share(t.snapshots, t.repositories)


# Reference SQL (DuckDB dialect) over tables registered under their stored names; tests run
# it next to the Spark job and compare the results.
LATEST_SNAPSHOTS_SQL = """
SELECT * FROM repo_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM repo_snapshots)
"""

STAR_LOSS_DAYS_SQL = """
SELECT * FROM (
  SELECT s.repo_id, r.full_name, s.snapshot_date, s.stars,
         s.stars - LAG(s.stars) OVER (PARTITION BY s.repo_id ORDER BY s.snapshot_date)
           AS daily_star_growth
  FROM repo_snapshots s JOIN repositories r ON r.repo_id = s.repo_id)
WHERE daily_star_growth < 0
"""

STAR_GROWTH_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT s.*, r.full_name FROM repo_snapshots s
           JOIN repositories r ON r.repo_id = s.repo_id),
g AS (SELECT repo_id, full_name, snapshot_date, stars,
             stars - LAG(stars) OVER (PARTITION BY repo_id ORDER BY snapshot_date)
               AS daily_star_growth
      FROM d),
b AS (SELECT *,
        COUNT(daily_star_growth) OVER w AS n,
        AVG(daily_star_growth) OVER w AS baseline_mean,
        STDDEV_SAMP(daily_star_growth) OVER w AS baseline_stddev
      FROM g
      WINDOW w AS (PARTITION BY repo_id ORDER BY snapshot_date
                   ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT repo_id, full_name, snapshot_date, stars, daily_star_growth, baseline_mean,
       baseline_stddev, (daily_star_growth - baseline_mean) / baseline_stddev AS z_score
FROM b
WHERE n >= 7 AND baseline_stddev > 0
  AND (daily_star_growth - baseline_mean) / baseline_stddev > 4
"""

SNAPSHOT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT repo_id, snapshot_date FROM repo_snapshots),
g AS (SELECT repo_id, snapshot_date,
             snapshot_date - LAG(snapshot_date) OVER (PARTITION BY repo_id ORDER BY snapshot_date)
               - 1 AS gap
      FROM d)
SELECT repo_id, MIN(snapshot_date) AS first_date, MAX(snapshot_date) AS last_date,
       CAST(COUNT(*) AS INTEGER) AS observed_days,
       CAST((MAX(snapshot_date) - MIN(snapshot_date)) + 1 - COUNT(*) AS INTEGER) AS missing_days,
       CAST(COALESCE(MAX(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY repo_id
"""

CALENDAR_WEEK_GROWTH_SQL = """
WITH w AS (
  SELECT repo_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
         arg_max(stars, snapshot_date) AS last_stars
  FROM repo_snapshots WHERE stars IS NOT NULL GROUP BY 1, 2)
SELECT repo_id, week_start, last_stars,
       last_stars - LAG(last_stars) OVER (PARTITION BY repo_id ORDER BY week_start) AS week_growth
FROM w
"""

LANGUAGE_WEEK_GROWTH_SQL = """
WITH w AS (
  SELECT repo_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
         arg_max(stars, snapshot_date) AS last_stars
  FROM repo_snapshots WHERE stars IS NOT NULL GROUP BY 1, 2),
g AS (SELECT repo_id, week_start,
             last_stars - LAG(last_stars) OVER (PARTITION BY repo_id ORDER BY week_start)
               AS week_growth
      FROM w)
SELECT r.language, g.week_start, COUNT(*) AS repositories,
       CAST(SUM(g.week_growth) AS BIGINT) AS stars_gained
FROM g JOIN repositories r ON r.repo_id = g.repo_id
WHERE g.week_growth IS NOT NULL
GROUP BY r.language, g.week_start
"""

MONTHLY_GROWTH_SQL = """
SELECT repo_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month_start,
       arg_min(stars, snapshot_date) AS first_stars, arg_max(stars, snapshot_date) AS last_stars,
       arg_max(stars, snapshot_date) - arg_min(stars, snapshot_date) AS stars_gained,
       CAST(COUNT(DISTINCT snapshot_date) AS INTEGER) AS snapshot_days
FROM repo_snapshots WHERE stars IS NOT NULL GROUP BY 1, 2
"""

FORK_STAR_RATIO_SQL = """
WITH d AS (SELECT repo_id, snapshot_date, stars, forks,
                  ROW_NUMBER() OVER (PARTITION BY repo_id, snapshot_date
                                     ORDER BY stars DESC NULLS LAST, forks DESC NULLS LAST) AS k
           FROM repo_snapshots WHERE snapshot_date IS NOT NULL),
p AS (SELECT repo_id, snapshot_date, stars, forks,
             MAX(snapshot_date) OVER (PARTITION BY repo_id) AS latest_date
      FROM d WHERE k = 1),
c AS (SELECT *, CASE WHEN stars > 0 THEN forks / stars END AS ratio
      FROM p WHERE snapshot_date = latest_date),
b AS (SELECT *, CASE WHEN stars > 0 THEN forks / stars END AS ratio,
             ROW_NUMBER() OVER (PARTITION BY repo_id ORDER BY snapshot_date DESC) AS k
      FROM p WHERE snapshot_date <= latest_date - 30)
SELECT c.repo_id, r.full_name, r.language, c.snapshot_date AS latest_date, c.stars, c.forks,
       c.ratio AS fork_star_ratio, b.snapshot_date AS base_date, b.stars AS base_stars,
       b.forks AS base_forks, b.ratio AS base_fork_star_ratio, c.ratio - b.ratio AS ratio_change
FROM c JOIN repositories r ON r.repo_id = c.repo_id
LEFT JOIN (SELECT * FROM b WHERE k = 1) b ON b.repo_id = c.repo_id
"""

STAR_GROWTH_FORECAST_SQL = """
WITH d AS (SELECT repo_id, snapshot_date, MAX(stars) AS stars FROM repo_snapshots
           WHERE stars IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_id ORDER BY snapshot_date DESC) AS k,
             CAST(snapshot_date - DATE '1970-01-01' AS DOUBLE) AS x FROM d),
f AS (SELECT repo_id, MAX(snapshot_date) AS last_date, CAST(COUNT(*) AS INTEGER) AS points,
             regr_slope(stars, x) AS b, AVG(x) AS mx, AVG(stars) AS my
      FROM r WHERE k <= 28 GROUP BY repo_id)
SELECT repo_id, last_date, points, b AS slope_per_day,
       my + b * (CAST(last_date - DATE '1970-01-01' AS DOUBLE) + 7 - mx) AS forecast_stars
FROM f WHERE points >= 2
"""
