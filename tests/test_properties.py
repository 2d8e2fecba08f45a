"""Properties of the merges, the growth columns and the t-tests, on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from repo_pulse.functions import ttest
from repo_pulse.operators import growth

FEW = settings(max_examples=5, deadline=None,
               suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = dt.date(2024, 1, 1)
RUN0 = dt.datetime(2024, 1, 1, 3, 0, 0)

counters = st.one_of(st.none(), st.integers(0, 500))
snapshot_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), counters, counters),
                         max_size=25)
incoming_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 6), st.integers(0, 3),
                                   counters, counters), max_size=25)

SNAP = "repo_id long, snapshot_date date, stars int, forks int, open_issues int, watchers int"
SNAP_IN = SNAP + ", collected_at timestamp_ntz"


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(r, DAY0 + dt.timedelta(d), s, f, 0, s) for r, d, s, f in rows], SNAP)


def _incoming(spark, rows):
    return spark.createDataFrame(
        [(r, DAY0 + dt.timedelta(d), s, f, 0, s, RUN0 + dt.timedelta(days=d, hours=h))
         for r, d, h, s, f in rows], SNAP_IN)


CONTRIB = "repo_id long, username string, contributions int, snapshot_date date"
users = st.one_of(st.none(), st.sampled_from(["ann", "Ann", "bob", "ci[bot]"]))


REPO = ("repo_id long, name string, full_name string, description string, language string, "
        "created_at timestamp_ntz, collected_at timestamp_ntz")
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "Go", "Rust"]))


@FEW
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=30),
       st.lists(st.integers(0, 60), min_size=30, max_size=30, unique=True))
def test_growth_sums_to_last_minus_first(spark, stars, days):
    # Made-up series of one repository, with gaps between its dates.
    snaps = spark.createDataFrame(
        [(1, DAY0 + dt.timedelta(d), s, 0, 0, s) for d, s in zip(sorted(days), stars)], SNAP)
    repos = spark.createDataFrame([(1, "x", "o/x", None, None, RUN0, RUN0)], REPO)
    got = growth.weekly_growth(snaps, repos).agg(F.sum("stars_growth")).first()[0]
    assert (got or 0) == stars[-1] - stars[0]


arm = st.tuples(st.integers(0, 40), st.floats(-50, 50), st.floats(0, 1e4))


@FEW
@given(arm, arm)
def test_swapping_arms_negates_t_and_keeps_p(spark, a, b):
    df = spark.createDataFrame([(*a, *b)], "na long, ma double, ssa double, "
                                           "nb long, mb double, ssb double")
    cols = [F.col(c) for c in ("na", "ma", "ssa", "nb", "mb", "ssb")]
    swapped = cols[3:] + cols[:3]
    for test in (ttest.student, ttest.welch):
        t1, _, p1 = test(*cols)
        t2, _, p2 = test(*swapped)
        r = df.select(t1.alias("t1"), p1.alias("p1"), t2.alias("t2"), p2.alias("p2")).first()
        if r.t1 is None:
            assert r.t2 is None and r.p1 is None and r.p2 is None
        else:
            assert r.t2 == -r.t1
            assert abs(r.p1 - r.p2) < 1e-12
            assert 0.0 <= r.p1 <= 1.0
