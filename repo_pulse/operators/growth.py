"""Star and fork trends over the daily snapshot series.

'Previous' always means the previous stored row of the same repository ordered by date:
missing days are not filled, so a change can span a gap, and an exact repeated row follows
its twin with a change of 0.

Partitioning: lags run per repository and momentum per ``full_name``. The trend table is
range-partitioned on ``full_name`` once; that single exchange satisfies the per-repository
window (partitioned by ``full_name, repo_id``), the per-name window and the final ordering
by ``full_name, snapshot_date``, so the plan shuffles the snapshot rows only once. Without the
final ordering, hashing on ``full_name`` serves both windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.functions.scoring import penetration_score

MOMENTUM_ROWS = 7


def with_repository(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Snapshots with their repository's name and language; orphan snapshots drop out."""
    return snapshots.join(repositories.select("repo_id", "full_name", "language"), "repo_id")


def weekly_growth(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """The growth view: each snapshot with the previous row's stars and the change."""
    w = Window.partitionBy("repo_id").orderBy("snapshot_date")
    prev = F.lag("stars").over(w)
    return with_repository(snapshots, repositories).select(
        "full_name", "snapshot_date", "stars", "forks",
        prev.alias("prev_stars"), (F.col("stars") - prev).alias("stars_growth"))


def adoption_metrics(snapshots: DataFrame, repositories: DataFrame,
                     momentum_rows: int = MOMENTUM_ROWS, keep_repo_id: bool = False,
                     ordered: bool = True) -> DataFrame:
    """Trend table: daily growth, penetration score and rolling star momentum.

    ``star_momentum`` is the mean of the non-null daily star growth over this row and the
    ``momentum_rows - 1`` preceding rows of the same ``full_name`` (ordered by date, then
    repo_id), so repositories sharing a name share one series.
    """
    joined = with_repository(snapshots, repositories)
    joined = joined.repartitionByRange("full_name") if ordered else joined.repartition("full_name")
    per_repo = Window.partitionBy("full_name", "repo_id").orderBy("snapshot_date")
    trends = joined.select(
        "repo_id", "full_name", "language", "snapshot_date", "stars", "forks", "open_issues",
        (F.col("stars") - F.lag("stars").over(per_repo)).alias("daily_star_growth"),
        (F.col("forks") - F.lag("forks").over(per_repo)).alias("daily_fork_growth"),
        F.row_number().over(per_repo).alias("_seq"),
    )
    per_name = (Window.partitionBy("full_name").orderBy("snapshot_date", "repo_id", "_seq")
                .rowsBetween(-(momentum_rows - 1), Window.currentRow))
    cols = ["full_name", "language", "snapshot_date", "stars", "forks", "open_issues",
            "daily_star_growth", "daily_fork_growth",
            penetration_score(F.col("stars"), F.col("forks")).alias("penetration_score"),
            F.avg("daily_star_growth").over(per_name).alias("star_momentum")]
    if keep_repo_id:
        cols.insert(0, "repo_id")
    out = trends.select(*cols)
    if ordered:
        out = out.orderBy("full_name", "snapshot_date")
    return out


def star_loss_days(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Snapshots on which a repository has fewer stars than on its previous row."""
    w = Window.partitionBy("repo_id").orderBy("snapshot_date")
    growth = F.col("stars") - F.lag("stars").over(w)
    return (with_repository(snapshots, repositories)
            .select("repo_id", "full_name", "snapshot_date", "stars",
                    growth.alias("daily_star_growth"))
            .where(F.col("daily_star_growth") < 0))


def star_growth_anomalies(snapshots: DataFrame, repositories: DataFrame, baseline_rows: int = 28,
                          min_baseline: int = 7, threshold: float = 4.0) -> DataFrame:
    """Snapshots whose star growth stands far above the repository's usual growth.

    Exact repeated rows count once. Growth is the change since the previous row of the
    repository (gaps not filled). The baseline is the mean and sample standard deviation of
    the non-null growth over the ``baseline_rows`` rows before this one; a row is reported
    when at least ``min_baseline`` such values exist, the deviation is above 0 and the
    growth is more than ``threshold`` deviations above the mean. The windows hold one
    repository's rows, which the calendar bounds.
    """
    w = Window.partitionBy("repo_id").orderBy("snapshot_date")
    before = w.rowsBetween(-baseline_rows, -1)
    grown = (with_repository(snapshots.distinct(), repositories)
             .select("repo_id", "full_name", "snapshot_date", "stars",
                     (F.col("stars") - F.lag("stars").over(w)).alias("daily_star_growth")))
    g = F.col("daily_star_growth")
    scored = grown.select(
        "*",
        F.count(g).over(before).alias("_n"),
        F.avg(g).over(before).alias("baseline_mean"),
        F.stddev_samp(g).over(before).alias("baseline_stddev"))
    z = (g - F.col("baseline_mean")) / F.col("baseline_stddev")
    return (scored.where((F.col("_n") >= min_baseline) & (F.col("baseline_stddev") > 0)
                         & (z > threshold))
            .select("repo_id", "full_name", "snapshot_date", "stars", "daily_star_growth",
                    "baseline_mean", "baseline_stddev", z.alias("z_score")))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Per repository: span, observed days, missing days and the longest run of missing days."""
    days = snapshots.select("repo_id", "snapshot_date").distinct()
    w = Window.partitionBy("repo_id").orderBy("snapshot_date")
    gaps = days.select("repo_id", "snapshot_date",
                       (F.datediff("snapshot_date", F.lag("snapshot_date").over(w)) - 1)
                       .alias("gap"))
    return gaps.groupBy("repo_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("*").cast("int").alias("observed_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    ).select("repo_id", "first_date", "last_date", "observed_days",
             (F.datediff("last_date", "first_date") + 1 - F.col("observed_days"))
             .cast("int").alias("missing_days"),
             "longest_gap_days")


def _period_stars(snapshots: DataFrame, period_start) -> DataFrame:
    """Per repository and period: earliest and latest stars among rows with stars."""
    rows = snapshots.where(F.col("stars").isNotNull()).select(
        "repo_id", period_start.alias("period_start"), "snapshot_date", "stars")
    return rows.groupBy("repo_id", "period_start").agg(
        F.min(F.struct("snapshot_date", "stars"))["stars"].alias("first_stars"),
        F.max(F.struct("snapshot_date", "stars"))["stars"].alias("last_stars"),
        F.count_distinct("snapshot_date").cast("int").alias("snapshot_days"),
    )


def calendar_week_growth(snapshots: DataFrame) -> DataFrame:
    """Stars at the end of each Monday-based week and the change since the previous such week."""
    weeks = _period_stars(snapshots, F.date_trunc("week", "snapshot_date").cast("date"))
    w = Window.partitionBy("repo_id").orderBy("period_start")
    return weeks.select(
        "repo_id", F.col("period_start").alias("week_start"), "last_stars",
        (F.col("last_stars") - F.lag("last_stars").over(w)).alias("week_growth"))


def language_week_growth(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Stars gained per programming language and calendar week.

    Each repository's week growth (as in ``calendar_week_growth``) counts for its language;
    orphan snapshots drop and a NULL language is its own group. ``repositories`` is how many
    repositories had a growth value that week, ``stars_gained`` the sum of those values.
    """
    weeks = calendar_week_growth(snapshots).where(F.col("week_growth").isNotNull())
    return (weeks.join(repositories.select("repo_id", "language"), "repo_id")
            .groupBy("language", "week_start")
            .agg(F.count("*").alias("repositories"),
                 F.sum("week_growth").cast("bigint").alias("stars_gained")))


def monthly_growth(snapshots: DataFrame) -> DataFrame:
    """Stars gained per repository and calendar month, first to last observation."""
    months = _period_stars(snapshots, F.trunc("snapshot_date", "month"))
    return months.select(
        "repo_id", F.col("period_start").alias("month_start"), "first_stars", "last_stars",
        (F.col("last_stars") - F.col("first_stars")).alias("stars_gained"), "snapshot_days")


def star_growth_forecast(snapshots: DataFrame, points: int = 28,
                         horizon_days: int = 7) -> DataFrame:
    """Least-squares line of stars against day over each repository's latest ``points`` dates.

    Returns the slope per day and the stars the line projects ``horizon_days`` after the
    last used date.
    """
    days = (snapshots.where(F.col("stars").isNotNull())
            .groupBy("repo_id", "snapshot_date").agg(F.max("stars").alias("stars")))
    w = Window.partitionBy("repo_id").orderBy(F.desc("snapshot_date"))
    recent = (days.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= points)
              .select("repo_id", "snapshot_date", "stars",
                      F.unix_date("snapshot_date").cast("double").alias("x")))
    fit = recent.groupBy("repo_id").agg(
        F.max("snapshot_date").alias("last_date"),
        F.count("*").cast("int").alias("points"),
        F.covar_pop("x", "stars").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("stars").alias("_my"),
    ).where(F.col("points") >= 2)
    slope = F.col("_cxy") / F.col("_vx")
    last_x = F.unix_date("last_date").cast("double")
    return fit.select(
        "repo_id", "last_date", "points", slope.alias("slope_per_day"),
        (F.col("_my") + slope * (last_x + horizon_days - F.col("_mx"))).alias("forecast_stars"))


def fork_star_ratio(snapshots: DataFrame, repositories: DataFrame,
                    lookback_days: int = 30) -> DataFrame:
    """Forks per star on each repository's latest snapshot and its change since a baseline.

    The baseline is the repository's last snapshot at least ``lookback_days`` before its
    latest, so a missing day moves the baseline back rather than dropping the repository;
    with no snapshot that old the baseline columns are NULL. A ratio is NULL where stars are
    0 or NULL. Forks per star separates repositories people build on from ones they only
    bookmark.

    Repeated rows of a date collapse first (map-side) to the row with most stars, then
    forks, so the per-repository window sees one row per observed date however many times
    a date was stored.
    """
    point = F.struct("stars", "forks")
    days = (snapshots.where(F.col("snapshot_date").isNotNull())
            .groupBy("repo_id", "snapshot_date").agg(F.max(point).alias("_p"))
            .withColumn("_latest", F.max("snapshot_date").over(Window.partitionBy("repo_id"))))
    dated = F.struct("snapshot_date", "_p.stars", "_p.forks")
    both = days.groupBy("repo_id").agg(
        F.max(F.when(F.col("snapshot_date") == F.col("_latest"), dated)).alias("_c"),
        F.max(F.when(F.col("snapshot_date") <= F.date_sub("_latest", lookback_days), dated))
        .alias("_b"))

    def ratio(p: str):
        return F.when(F.col(f"{p}.stars") > 0, F.col(f"{p}.forks") / F.col(f"{p}.stars"))

    return both.join(repositories.select("repo_id", "full_name", "language"), "repo_id").select(
        "repo_id", "full_name", "language",
        F.col("_c.snapshot_date").alias("latest_date"), F.col("_c.stars").alias("stars"),
        F.col("_c.forks").alias("forks"), ratio("_c").alias("fork_star_ratio"),
        F.col("_b.snapshot_date").alias("base_date"), F.col("_b.stars").alias("base_stars"),
        F.col("_b.forks").alias("base_forks"), ratio("_b").alias("base_fork_star_ratio"),
        (ratio("_c") - ratio("_b")).alias("ratio_change"))


def open_issue_load(snapshots: DataFrame, repositories: DataFrame, days: int = 30) -> DataFrame:
    """Open issues per 100 stars on each repository's latest snapshot, and the change since its
    last snapshot at least ``days`` earlier. Ratios without stars or counters are NULL."""
    row = F.struct("snapshot_date", "open_issues", "stars")
    latest = F.max("snapshot_date").over(Window.partitionBy("repo_id"))
    found = (snapshots.select("repo_id", "snapshot_date", "open_issues", "stars")
             .withColumn("latest", latest).groupBy("repo_id").agg(
                 F.max(row).alias("now"),
                 F.max(F.when(F.col("snapshot_date") <= F.date_sub("latest", days), row)).alias("then")))

    def load(at: str) -> Column:
        return F.try_divide(F.col(f"{at}.open_issues") * F.lit(100.0), F.col(f"{at}.stars"))

    return (found.join(repositories.select("repo_id", "full_name"), "repo_id").select(
        "repo_id", "full_name", "now.snapshot_date", "now.open_issues", "now.stars",
        load("now").alias("issues_per_100_stars"), F.col("then.snapshot_date").alias("baseline_date"),
        load("then").alias("baseline_issues_per_100_stars"),
        (load("now") - load("then")).alias("load_change")))


def market_share(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Share of each repository in the month-end stars of its language (NULL is one language),
    with the change since the calendar month before."""
    month = F.trunc("snapshot_date", "month").alias("month_start")
    stars = (snapshots.where("stars IS NOT NULL").groupBy("repo_id", month)
             .agg(F.max_by("stars", "snapshot_date").alias("stars"))
             .join(repositories.select("repo_id", "full_name", "language"), "repo_id"))
    totals = stars.groupBy("month_start", "language").agg(F.sum("stars").alias("language_stars"))
    s, t = stars.alias("s"), totals.alias("t")
    shares = s.join(t, (F.col("s.month_start") == F.col("t.month_start"))
                    & F.col("s.language").eqNullSafe(F.col("t.language"))).select(
        "s.*", "language_stars", F.try_divide(F.col("stars"), F.col("language_stars"))
        .alias("market_share"))
    by_month = Window.partitionBy("repo_id").orderBy("month_start")
    before = F.when(F.lag("month_start").over(by_month) == F.add_months("month_start", -1),
                    F.lag("market_share").over(by_month))
    return shares.select("repo_id", "month_start", "full_name", "language", "stars", "language_stars",
                         "market_share", (F.col("market_share") - before).alias("share_change"))
