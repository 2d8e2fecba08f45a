"""Leaderboard and dashboard jobs against reference SQL, and hand-sized cases."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from comparisons import assert_same_rows, data_dir, duck_for, norm_rows
from repo_pulse.operators import leaderboard as L
from repo_pulse.operators.ranking import rank_desc
from repo_pulse.plans import board, releases, trends

CASES = [
    ("top_repos_summary", board.TOP_REPOS_SUMMARY_SQL),
    ("leaderboard_top_flag", board.LEADERBOARD_TOP_FLAG_SQL),
    ("headline_figures", board.HEADLINE_FIGURES_SQL),
    ("language_summary", board.LANGUAGE_SUMMARY_SQL),
    ("stale_repositories", board.STALE_REPOSITORIES_SQL),
    ("daily_leaderboard_ranks", board.DAILY_LEADERBOARD_RANKS_SQL),
    ("repository_names", board.REPOSITORY_NAMES_SQL),
    ("default_selection", board.DEFAULT_SELECTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    df = getattr(board, name)(spark, data_dir(folder))
    assert assert_same_rows(df, sql, data_dir(folder)) > 0


def test_leaderboard_order(spark):
    rows = board.top_repos_summary(spark, data_dir("sf0.01")).collect()
    keys = [(r.penetration_score is not None, -(r.penetration_score or 0),
             r.full_name.encode()) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2]))


def test_selected_trends_are_the_default_names(spark):
    folder = data_dir("sf0.01")
    names = [r.full_name for r in board.default_selection(spark, folder).collect()]
    got = board.selected_trends(spark, folder).collect()
    assert {r.full_name for r in got} == set(names)
    full = [r for r in trends.adoption_metrics(spark, folder).collect() if r.full_name in names]
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, full), key=str)
    assert board.selected_trends(spark, folder, names=[]).count() == 0


def test_chart_series_parts(spark):
    folder = data_dir("sf0.01")
    rows = board.chart_series(spark, folder).collect()
    want = [("score_by_repository", r.language, r.full_name, r.penetration_score)
            for r in board.top_repos_summary(spark, folder).collect()]
    for r in board.selected_trends(spark, folder).collect():
        day = r.snapshot_date.isoformat()
        want += [("stars_over_time", r.full_name, day, r.stars),
                 ("momentum_over_time", r.full_name, day, r.star_momentum)]
    record = releases.release_notes_test(spark, folder).first()
    if record.error is None:
        want += [("arm_means", "A", record.group_a_label, float(record.group_a_mean)),
                 ("arm_means", "B", record.group_b_label, float(record.group_b_mean))]
    as_double = lambda row: (*row[:3], None if row[3] is None else float(row[3]))
    assert norm_rows(map(tuple, rows)) == norm_rows(map(as_double, want))


def test_leaderboard_case(spark):
    # Four made-up repositories: a and b tie on score, c has NULL stars, d is stale.
    latest, older = dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    snaps = spark.createDataFrame(
        [(1, latest, 3, 0, 0, 3), (2, latest, 1, 3, 0, 1), (3, latest, None, 5, 0, None),
         (4, older, 100, 100, 0, 100)],
        "repo_id long, snapshot_date date, stars int, forks int, open_issues int, watchers int")
    repos = spark.createDataFrame(
        [(i, n, n, "Go") for i, n in [(1, "a"), (2, "b"), (3, "c"), (4, "d")]],
        "repo_id long, name string, full_name string, language string")
    contributors = spark.createDataFrame(
        [(1, "x", 1, older), (1, "y", 1, older), (1, "y", 2, latest), (1, None, 1, latest)],
        "repo_id long, username string, contributions int, snapshot_date date")
    summary = L.top_repos_summary(repos, snaps, contributors)
    rows = L.leaderboard_top_flag(summary).collect()
    assert [r.full_name for r in rows] == ["c", "a", "b"]
    assert [r.penetration_score for r in rows] == [None, 1.8, 1.8]
    assert [r.is_top for r in rows] == [False, True, True]
    assert [r.contributor_count for r in rows] == [0, 2, 0]


def test_headline_text(spark):
    folder = data_dir("sf0.01")
    r = board.headline_figures(spark, folder).collect()[0]
    assert r.top_stars_text == f"{r.top_stars:,}"


def test_bucketed_rank_equals_window_rank(spark):
    # Made-up scores: one group dominated by a single tied value, one of distinct values,
    # one singleton, and a NULL score that must get no rank.
    rows = ([("hot", i, 5.0) for i in range(300)]
            + [("hot", 300 + i, float(i % 17)) for i in range(200)]
            + [("spread", i, float(i) / 3) for i in range(400)] + [("one", 0, 1.0)]
            + [("hot", 999, None)])
    df = spark.createDataFrame(rows, "g string, id int, v double")
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    want = {(r.g, r.id): r.rk for r in
            df.where(F.col("v").isNotNull()).withColumn("rk", F.rank().over(w)).collect()}
    want[("hot", 999)] = None
    for buckets in (1, 8):
        got = {(r.g, r.id): r.rk for r in rank_desc(df, "g", "v", "rk", buckets).collect()}
        assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-3, 3).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=300),
       st.integers(1, 16))
def test_bucketed_rank_property(spark, rows, buckets):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)],
                               "g string, id int, v double")
    got = {r.id: r.rk for r in rank_desc(df, "g", "v", "rk", buckets=buckets).collect()}
    want = {}
    for i, (g, v) in enumerate(rows):
        want[i] = None if v is None else 1 + sum(
            1 for h, u in rows if h == g and u is not None and u > v)
    assert got == want
