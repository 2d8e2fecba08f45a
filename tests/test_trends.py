"""Trend jobs against reference SQL on the sf0.01 and odd tables, plus hand-sized cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute_trends import growth_rows, trend_rows
from comparisons import assert_same_rows, data_dir, norm_rows
from repo_pulse.operators import growth
from repo_pulse.plans import trends

CASES = [
    ("latest_snapshots", trends.LATEST_SNAPSHOTS_SQL),
    ("star_loss_days", trends.STAR_LOSS_DAYS_SQL),
    ("snapshot_gaps", trends.SNAPSHOT_GAPS_SQL),
    ("calendar_week_growth", trends.CALENDAR_WEEK_GROWTH_SQL),
    ("monthly_growth", trends.MONTHLY_GROWTH_SQL),
    ("language_week_growth", trends.LANGUAGE_WEEK_GROWTH_SQL),
    ("star_growth_anomalies", trends.STAR_GROWTH_ANOMALIES_SQL),
    ("star_growth_forecast", trends.STAR_GROWTH_FORECAST_SQL),
    ("fork_star_ratio", trends.FORK_STAR_RATIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    df = getattr(trends, name)(spark, data_dir(folder))
    assert assert_same_rows(df, sql, data_dir(folder)) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_and_trends_equal_a_walk_over_the_rows(spark, folder):
    base = data_dir(folder)
    assert norm_rows(map(tuple, trends.weekly_growth(spark, base).collect())) == \
        norm_rows(growth_rows(base))
    assert norm_rows(map(tuple, trends.adoption_metrics(spark, base).collect())) == \
        norm_rows(trend_rows(base))


def test_open_issue_load_by_hand(spark):
    day = dt.date(2024, 3, 1)
    rows = [(1, day, 10, 200), (1, day - dt.timedelta(31), 3, 100), (1, day - dt.timedelta(29), 9, 9),
            (2, day, 5, 0), (3, day, None, 7), (9, day, 1, 1)]
    snaps = spark.createDataFrame(rows * 2, "repo_id long, snapshot_date date, open_issues int, stars int")
    repos = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "repo_id long, full_name string")
    found = {r.repo_id: tuple(r)[5:] for r in growth.open_issue_load(snaps, repos).collect()}
    assert found == {1: (5.0, day - dt.timedelta(31), 3.0, 2.0), 2: (None,) * 4, 3: (None,) * 4}


def test_market_shares_by_hand(spark):
    d = dt.date
    rows = [(1, d(2024, 1, 3), 5), (1, d(2024, 1, 9), 30), (1, d(2024, 1, 20), None), (2, d(2024, 1, 5), 10),
            (1, d(2024, 2, 1), 30), (2, d(2024, 2, 1), 30), (1, d(2024, 4, 1), 0), (3, d(2024, 1, 1), 4)]
    snaps = spark.createDataFrame(rows * 2, "repo_id long, snapshot_date date, stars int")
    repos = spark.createDataFrame([(1, "a", "Go"), (2, "b", "Go"), (3, "c", None)],
                                  "repo_id long, full_name string, language string")
    found = {(r.repo_id, r.month_start.month): (r.market_share, r.share_change)
             for r in growth.market_share(snaps, repos).collect()}
    assert found == {(1, 1): (0.75, None), (2, 1): (0.25, None), (3, 1): (1.0, None),
                     (1, 2): (0.5, -0.25), (2, 2): (0.5, 0.25), (1, 4): (None, None)}


def test_adoption_metrics_is_sorted(spark):
    rows = trends.adoption_metrics(spark, data_dir("sf0.01")).select(
        "full_name", "snapshot_date").collect()
    keys = [(r.full_name.encode("utf-8"), r.snapshot_date) for r in rows]
    assert keys == sorted(keys)


def test_trend_with_gap(spark):
    # One repository over nine days with a gap on days 4 and 5; forks fixed at 10.
    days = [1, 2, 3, 6, 7, 8, 9, 10, 11]
    stars = [100, 102, 106, 115, 114, 114, 120, 127, 130]
    snaps = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), s, 10, 0, s) for d, s in zip(days, stars)],
        "repo_id long, snapshot_date date, stars int, forks int, open_issues int, watchers int")
    repos = spark.createDataFrame([(1, "a/b", "Go")], "repo_id long, full_name string, language string")
    rows = growth.adoption_metrics(snaps, repos).collect()
    assert [r.daily_star_growth for r in rows] == [None, 2, 4, 9, -1, 0, 6, 7, 3]
    momentum = [None, 2, 3, 5, 3.5, 2.8, 20 / 6, 27 / 7, 4]
    for got, want in zip([r.star_momentum for r in rows], momentum):
        assert (got is None and want is None) or got == pytest.approx(want)
    assert [r.penetration_score for r in rows] == [64, 65.2, 67.6, 73, 72.4, 72.4, 76, 80.2, 82]


def test_repeated_row_carries_zero_growth(spark):
    snaps = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 10, 1, 0, 10), (1, dt.date(2024, 1, 2), 15, 1, 0, 15),
         (1, dt.date(2024, 1, 2), 15, 1, 0, 15)],
        "repo_id long, snapshot_date date, stars int, forks int, open_issues int, watchers int")
    repos = spark.createDataFrame([(1, "a/b", None)], "repo_id long, full_name string, language string")
    rows = growth.adoption_metrics(snaps, repos).collect()
    assert [r.daily_star_growth for r in rows] == [None, 5, 0]
    assert [r.star_momentum for r in rows] == [None, 5.0, 2.5]


def test_flagship_plan_shuffles_once(spark):
    plan = trends.adoption_metrics(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") + plan.count("Exchange hashpartitioning") <= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_momentum_leaders_brute_force(spark, folder):
    from repo_pulse.plans.inputs import Tables
    t = Tables(spark, data_dir(folder))
    latest = max(r.snapshot_date for r in t.snapshots.select("snapshot_date").collect())
    rows = growth.adoption_metrics(t.snapshots, t.repositories, keep_repo_id=True,
                                   ordered=False).collect()
    kept = {(r.repo_id, r.full_name, r.stars, r.star_momentum) for r in rows
            if r.snapshot_date == latest and r.star_momentum is not None}
    best = sorted(kept, key=lambda r: (-r[3], r[1].encode("utf-8"), r[0]))[:10]
    want = [(i + 1, *r) for i, r in enumerate(best)]
    got = [tuple(r) for r in trends.momentum_leaders(spark, data_dir(folder)).collect()]
    assert sorted(got) == want


def test_growth_anomaly_case(spark):
    # Made-up series: repository 1 grows 10, 12, 10, 12, ... then jumps by 200 on day 21;
    # repository 2 grows by exactly 5 every day (no spread, never flagged).
    rows, stars = [], 100
    for d in range(1, 25):
        stars += 200 if d == 21 else (10 if d % 2 else 12)
        rows.append((1, dt.date(2024, 3, d), stars, 0, 0, stars))
        rows.append((2, dt.date(2024, 3, d), 5 * d, 0, 0, 5 * d))
    rows.append(rows[-1])
    snaps = spark.createDataFrame(rows, "repo_id long, snapshot_date date, stars int, forks int, "
                                        "open_issues int, watchers int")
    repos = spark.createDataFrame([(1, "o/a"), (2, "o/b")], "repo_id long, full_name string") \
        .withColumn("language", F.lit(None).cast("string"))
    got = growth.star_growth_anomalies(snaps, repos).collect()
    assert [(r.repo_id, r.snapshot_date, r.daily_star_growth) for r in got] == \
        [(1, dt.date(2024, 3, 21), 200)]
    assert got[0].z_score > 4


def test_fork_star_ratio_baseline_moves_back_over_gaps(spark):
    from repo_pulse.schemas import REPO_SNAPSHOTS, REPOSITORIES

    def day(n):
        return dt.date(2024, 3, 1) + dt.timedelta(days=n)

    repos = spark.createDataFrame(
        [(i, f"r{i}", f"o/r{i}", None, "Go", None, None) for i in (1, 2, 3)], REPOSITORIES)
    snaps = spark.createDataFrame([
        # repository 1: no row exactly 30 days back, so the baseline is the day before that
        (1, day(0), 100, 10, 0, 0), (1, day(28), 150, 30, 0, 0),
        (1, day(40), 200, 40, 0, 0),
        # the latest date stored twice; the row with more stars counts
        (1, day(40), 180, 90, 0, 0),
        # repository 2: nothing 30 days older than its latest, and zero stars
        (2, day(30), 0, 5, 0, 0), (2, day(40), 0, 7, 0, 0),
        # repository 4 has no repository row, so its snapshots drop out
        (4, day(40), 10, 1, 0, 0),
        (3, day(10), 50, 5, 0, 0), (3, day(40), 100, 25, 0, 0),
    ], REPO_SNAPSHOTS)
    got = {r.repo_id: r for r in growth.fork_star_ratio(snaps, repos).collect()}
    assert set(got) == {1, 2, 3}
    one, two, three = got[1], got[2], got[3]
    assert (one.latest_date, one.stars, one.forks, one.base_date) == (day(40), 200, 40, day(0))
    assert one.fork_star_ratio == 0.2 and one.base_fork_star_ratio == 0.1
    assert one.ratio_change == pytest.approx(0.1)
    assert two.fork_star_ratio is None and two.base_date is None and two.ratio_change is None
    assert (three.base_date, three.base_fork_star_ratio, three.ratio_change) == (day(10), 0.1,
                                                                               0.15)
