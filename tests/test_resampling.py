"""Approximate quantiles, bootstrap and permutation checks of the experiment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparisons import data_dir, duck_for
from repo_pulse.operators import resampling as RS
from repo_pulse.plans import releases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    got = releases.approx_note_length_quantiles(spark, data_dir(folder)).collect()
    con = duck_for(data_dir(folder))
    lengths = {}
    for lang, n in con.execute("SELECT r.language, x.body_length FROM releases x "
                               "JOIN repositories r USING (repo_id)").fetchall():
        lengths.setdefault(lang, []).append(n)
    assert {r.language for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r.language])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draws = spark.range(200000).select(
        RS._poisson1(RS._uniform(F.col("id"), F.lit(3))).alias("k"))
    m, v = draws.agg(F.avg("k"), F.var_pop("k")).collect()[0]
    assert m == pytest.approx(1.0, abs=0.01) and v == pytest.approx(1.0, abs=0.02)


@pytest.mark.parametrize("n", [1, 32, 33, 10 ** 10])
def test_counts_of_many_releases_have_the_right_moments(spark, n):
    many, share = F.lit(n), F.lit(0.3)
    draws = F.explode(F.sequence(F.lit(1), F.lit(n))) if n <= RS.SINGLE_DRAWS else F.lit(0)
    rows = spark.range(40000).select("id", draws.alias("draw"))
    counts = rows.groupBy("id").agg(F.sum(RS.poisson_count(many, F.col("draw"), F.col("id"))).alias("p"),
                                    F.sum(RS.binomial_count(many, share, F.col("draw"), F.col("id"))).alias("b"))
    third = lambda c, mean: F.avg(F.pow(F.col(c) - mean, 3))
    p, vp, b, vb, skew = counts.agg(F.avg("p"), F.var_pop("p"), F.avg("b"), F.var_pop("b"),
                                    third("p", float(n))).first()
    assert p == pytest.approx(n, abs=5 * (n / 40000) ** 0.5) and vp == pytest.approx(n, rel=0.05)
    assert b == pytest.approx(0.3 * n, abs=5 * (0.21 * n / 40000) ** 0.5) and vb == pytest.approx(0.21 * n, rel=0.05)
    assert skew / n ** 1.5 == pytest.approx(n ** -0.5, abs=0.12)


def test_cost_does_not_follow_the_number_of_releases(spark):
    r = RS.bootstrap_difference(_sample(spark, [1, 2, 3] * 9, [2, 3, 4] * 9, weight=10 ** 9), replicates=200).first()
    assert r.n_short == 27 * 10 ** 9 and r.difference == pytest.approx(1)
    assert 0.999 < r.ci_low < 1 < r.ci_high < 1.001


def _sample(spark, short_gains, long_gains, weight=1):
    # Made-up impact rows: short notes (length 10..) and long notes (length 1000..).
    rows = [(i, dt.date(2024, 1, 1), 10 + i, 100, 100 + g, g, weight)
            for i, g in enumerate(short_gains)]
    rows += [(1000 + i, dt.date(2024, 1, 1), 1000 + i, 100, 100 + g, g, weight)
             for i, g in enumerate(long_gains)]
    return spark.createDataFrame(
        rows, "repo_id long, release_date date, body_length int, stars_before int, "
              "stars_after int, stars_gained int, weight long")


def test_bootstrap_interval_covers_true_shift(spark):
    short = [(i * 7) % 11 for i in range(200)]
    long = [g + 5 for g in short]
    r = RS.bootstrap_difference(_sample(spark, short, long), replicates=300).collect()[0]
    assert r.difference == pytest.approx(5.0)
    assert r.ci_low < 5.0 < r.ci_high and r.ci_low > 3.0 and r.ci_high < 7.0


def test_bootstrap_of_constant_gains_is_a_point(spark):
    r = RS.bootstrap_difference(_sample(spark, [3] * 50, [3] * 50), replicates=50).collect()[0]
    assert r.ci_low == 0.0 and r.ci_high == 0.0


def test_weights_stand_for_repeated_rows(spark):
    short = [(i * 7) % 11 for i in range(40)]
    long = [g + 2 for g in short]
    r = RS.bootstrap_difference(_sample(spark, short, long, weight=4),
                                replicates=200).collect()[0]
    assert (r.n_short, r.n_long) == (160, 160)
    assert r.ci_low < 2.0 < r.ci_high


def test_permutation_separates_and_accepts(spark):
    short = [(i * 7) % 11 for i in range(100)]
    far = RS.permutation_test(_sample(spark, short, [g + 6 for g in short]),
                              permutations=200).collect()[0]
    assert far.p_value == pytest.approx(1 / 201)
    same = RS.permutation_test(_sample(spark, short, list(reversed(short))),
                               permutations=200).collect()[0]
    assert same.p_value > 0.5


def test_permutation_agrees_with_t_test_at_scale(spark):
    folder = data_dir("sf0.01")
    perm = releases.permutation_test_release_notes(spark, folder).collect()[0]
    t = releases.release_notes_test(spark, folder).collect()[0]
    assert (perm.p_value < 0.05) == t.significant
