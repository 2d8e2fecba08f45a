"""Release jobs against reference SQL, and hand-sized experiment cases."""

import datetime as dt

import pytest

from comparisons import assert_same_rows, data_dir
from repo_pulse.operators import experiment as X
from repo_pulse.operators import releases as release_ops
from repo_pulse.plans import releases

CASES = [
    ("release_impact", releases.RELEASE_IMPACT_SQL),
    ("release_arms", releases.RELEASE_ARMS_SQL),
    ("release_notes_test", releases.RELEASE_NOTES_TEST_SQL),
    ("release_notes_test_welch", releases.RELEASE_NOTES_TEST_WELCH_SQL),
    ("release_notes_test_deduped", releases.RELEASE_NOTES_TEST_DEDUPED_SQL),
    ("release_notes_test_per_language", releases.RELEASE_NOTES_TEST_PER_LANGUAGE_SQL),
    ("release_impact_horizons", releases.RELEASE_IMPACT_HORIZONS_SQL),
    ("release_gain_regression", releases.RELEASE_GAIN_REGRESSION_SQL),
    ("release_impact_asof", releases.RELEASE_IMPACT_ASOF_SQL),
    ("release_catalog", releases.RELEASE_CATALOG_SQL),
    ("release_cadence", releases.RELEASE_CADENCE_SQL),
    ("latest_release_per_repo", releases.LATEST_RELEASE_PER_REPO_SQL),
    ("release_note_length_trend", releases.RELEASE_NOTE_LENGTH_TREND_SQL),
    ("prerelease_share", releases.PRERELEASE_SHARE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    df = getattr(releases, name)(spark, data_dir(folder))
    assert assert_same_rows(df, sql, data_dir(folder)) > 0


def _case_sample(spark, lengths, gains, copies=1):
    rows = [(1, dt.date(2024, 1, 1), n, False, 100, None if g is None else 100 + g,
             g, copies) for n, g in zip(lengths, gains)]
    return spark.createDataFrame(
        rows, "repo_id long, release_date date, body_length int, is_prerelease boolean, "
              "stars_before int, stars_after int, stars_gained int, weight long")


LENGTHS = [10, 20, 30, 40, 50, 50, 70, 80, 90, 100]
GAINS = [1, 2, 3, 4, 2, 4, 6, 8, 10, 12]


def test_student_and_welch_disagree(spark):
    stats = X.arm_statistics(_case_sample(spark, LENGTHS, GAINS))
    student = X.test_record(stats).collect()[0]
    assert (student.group_a_n, student.group_b_n) == (4, 6)
    assert (student.group_a_mean, student.group_b_mean) == (2.5, 7.0)
    assert student.t_statistic == -2.2768 and student.p_value == 0.0523
    assert student.significant is False
    assert student.group_a_label == "Short notes (< 50 chars)"
    welch = X.test_record(stats, welch=True).collect()[0]
    assert welch.t_statistic == -2.7136 and welch.p_value == 0.0318
    assert welch.df == pytest.approx(6.5947, abs=1e-4)
    assert welch.significant is True


def test_each_release_stored_eight_times(spark):
    rec = X.test_record(X.arm_statistics(_case_sample(spark, LENGTHS, GAINS, copies=8))).collect()[0]
    assert rec.t_statistic == -7.1094 and rec.p_value == 0.0 and rec.significant


def test_small_sample_gives_error(spark):
    rec = X.test_record(X.arm_statistics(_case_sample(spark, LENGTHS[:9], GAINS[:9]))).collect()[0]
    assert rec.error.startswith("Not enough data")
    assert rec.t_statistic is None and rec.significant is None and rec.hypothesis is None


def test_null_gain_counts_for_guard_not_arms(spark):
    gains = GAINS[:9] + [None]
    rec = X.test_record(X.arm_statistics(_case_sample(spark, LENGTHS, gains))).collect()[0]
    assert rec.error is None and rec.group_a_n + rec.group_b_n == 9


def test_equal_lengths_leave_arm_a_empty(spark):
    rec = X.test_record(X.arm_statistics(_case_sample(spark, [50] * 10, GAINS))).collect()[0]
    assert rec.group_a_n == 0 and rec.t_statistic is None and rec.p_value is None
    assert rec.significant is False


def test_half_medians_round_to_even(spark):
    for lengths, label in (([50, 51] * 5, "50"), ([51, 52] * 5, "52")):
        rec = X.test_record(X.arm_statistics(_case_sample(spark, lengths, GAINS))).collect()[0]
        assert rec.group_a_label == f"Short notes (< {label} chars)"


def test_weighted_sample_expands_to_rows(spark):
    sample = _case_sample(spark, LENGTHS, GAINS, copies=3)
    assert X.expand(sample).count() == 30


def test_note_length_trend_counts_each_release_once(spark):
    from repo_pulse.operators import releases as R
    from repo_pulse.schemas import RELEASES

    def ts(day, hour=0):
        return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)

    rows = [
        # v1 listed by three runs; its note was edited before the last listing (10 -> 40)
        (1, "v1", "one", ts(2), 10, False, ts(2, 6)),
        (1, "v1", "one", ts(2), 10, False, ts(3, 6)),
        (1, "v1", "one", ts(2), 40, False, ts(4, 6)),
        (1, "v2", "two", ts(20), 0, True, ts(21, 6)),
        (1, "v3", "three", ts(40), None, False, ts(41, 6)),
        (1, "v4", "four", ts(45), 30, False, ts(46, 6)),
        (1, None, "untagged", ts(45), 500, False, ts(46, 6)),
        (2, "v1", "other", None, 70, False, ts(46, 6)),
    ]
    trend = R.note_length_trend(R.release_catalog(spark.createDataFrame(rows, RELEASES)))
    got = {(r.repo_id, r.month): r for r in trend.collect()}
    assert set(got) == {(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 2, 1))}
    jan, feb = got[(1, dt.date(2024, 1, 1))], got[(1, dt.date(2024, 2, 1))]
    assert (jan.releases, jan.noted_releases, jan.median_body_length) == (2, 1, 20.0)
    assert jan.median_change is None
    assert (feb.releases, feb.noted_releases, feb.median_body_length) == (2, 1, 30.0)
    assert feb.mean_body_length == 30.0 and feb.median_change == 10.0


def test_prerelease_share_counts_each_release_once(spark):
    from repo_pulse.operators import releases as R
    from repo_pulse.schemas import RELEASES

    def ts(day):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)

    rows = [
        # rc1 listed by two runs still counts once
        (1, "rc1", None, ts(5), 3, True, ts(6)),
        (1, "rc1", None, ts(5), 3, True, ts(7)),
        (1, "v1", None, ts(10), 9, False, ts(11)),
        (1, "v2", None, ts(60), 9, None, ts(61)),
        (1, "v3", None, ts(100), 9, None, ts(101)),
    ]
    got = {r.quarter: r for r in
           R.prerelease_share(R.release_catalog(spark.createDataFrame(rows, RELEASES))).collect()}
    q1, q2 = got[dt.date(2024, 1, 1)], got[dt.date(2024, 4, 1)]
    assert (q1.releases, q1.known_kind, q1.prereleases, q1.prerelease_share) == (3, 2, 1, 0.5)
    assert (q2.releases, q2.known_kind, q2.prereleases, q2.prerelease_share) == (1, 0, 0, None)


def test_release_gap_alerts_by_hand(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, 1, hour) + dt.timedelta(n)
    rows = [(1, day(0), day(40), False), (1, day(2), day(40), False), (1, day(2, 5), day(40), False),
            (1, day(6), day(40), False), (1, day(30), day(41), True), (1, day(31), day(42), None),
            (2, day(0), day(50), False), (2, day(20), day(50), False),
            (3, day(0), day(80), False), (4, day(0), day(5), False), (4, day(20), day(21), False)]
    table = spark.createDataFrame(rows * 2, "repo_id long, published_at timestamp_ntz, "
                                            "collected_at timestamp_ntz, is_prerelease boolean")
    repos = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "repo_id long, full_name string")
    found = [tuple(r) for r in release_ops.release_gap_alerts(table, repos).collect()]
    # Repository 2 is at exactly three times its gap, 3 has one release and 4 isn't stored.
    assert found == [(1, "a", 3, 3.0, day(6).date(), 74, day(42).date())]
