"""The release-note experiment: do longer release notes bring more stars within a week?

The sample pairs each eligible stored release (a full release with non-empty notes) with
the repository's stars on the release day and exactly ``horizon`` days later. Stored
releases repeat once per collection run and snapshot rows can repeat too, and every repeat
counts as a sample row. Rather than joining every repeat, both inputs are first collapsed to
distinct rows with a ``weight`` (their multiplicity), joined once on
(repo_id, release_date), and the weights multiplied. All statistics are then weighted sums,
which is exact, and the exact median uses ``percentile`` with frequencies.

Sums that feed the variance are accumulated as DECIMAL(38, 0) from integer inputs, so the
sum of squared deviations is exact before its final conversion to double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.functions import ttest
from repo_pulse.functions.scoring import round_half_even, whole_number_text
from repo_pulse.operators.weights import expand_weights

HORIZON_DAYS = 7
MIN_SAMPLE = 10
ALPHA = 0.05

# Result texts of the experiment record.
HYPOTHESIS = "Longer release notes → more stars gained in 7 days"
NOT_ENOUGH_DATA = "Not enough data yet. Run the collector for more days first."
SIGNIFICANT_TEXT = "✅ Statistically significant difference found!"
NOT_SIGNIFICANT_TEXT = ("❌ No statistically significant difference "
                        "(need more data or effect is small)")

_EXACT = "decimal(38,0)"


def eligible_releases(releases: DataFrame) -> DataFrame:
    """Full releases with non-empty notes, by release day, with their repeat count.

    NULL in ``is_prerelease`` or ``body_length`` drops the row.
    """
    return (releases.where((F.col("is_prerelease") == F.lit(False)) & (F.col("body_length") > 0))
            .groupBy("repo_id", F.to_date("published_at").alias("release_date"),
                     "body_length", "is_prerelease")
            .agg(F.count("*").alias("w_release")))


def snapshot_stars(snapshots: DataFrame) -> DataFrame:
    """Distinct (repo_id, snapshot_date, stars) with the number of stored rows carrying it."""
    return snapshots.groupBy("repo_id", "snapshot_date", "stars").agg(F.count("*").alias("w"))


def impact_sample(releases: DataFrame, snapshots: DataFrame, horizon: int = HORIZON_DAYS,
                  distinct_inputs: bool = False) -> DataFrame:
    """Weighted release-impact sample.

    Columns: repo_id, release_date, body_length, is_prerelease, stars_before, stars_after,
    stars_gained, weight. ``weight`` is how many rows of the unweighted sample the row
    stands for. With ``distinct_inputs`` every distinct release and snapshot counts once.
    """
    rel = eligible_releases(releases)
    stars = snapshot_stars(snapshots)
    if distinct_inputs:
        rel = rel.withColumn("w_release", F.lit(1).cast("bigint"))
        stars = stars.withColumn("w", F.lit(1).cast("bigint"))
    before = stars.select("repo_id", F.col("snapshot_date").alias("release_date"),
                          F.col("stars").alias("stars_before"), F.col("w").alias("w_before"))
    after = stars.select("repo_id", F.date_sub("snapshot_date", horizon).alias("release_date"),
                         F.col("stars").alias("stars_after"), F.col("w").alias("w_after"))
    keys = ["repo_id", "release_date"]
    return (rel.join(before, keys).join(after, keys)
            .select("repo_id", "release_date", "body_length", "is_prerelease",
                    "stars_before", "stars_after",
                    (F.col("stars_after") - F.col("stars_before")).alias("stars_gained"),
                    (F.col("w_release") * F.col("w_before") * F.col("w_after")).alias("weight")))


def expand(sample: DataFrame) -> DataFrame:
    """One row per unit of weight: the sample as individual rows."""
    return expand_weights(sample).drop("weight")


def _exact(c: Column) -> Column:
    return c.cast(_EXACT)


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column | None:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def length_histogram(sample: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """The weighted sample reduced to one row per (group, body_length).

    ``rows`` counts all sample rows (the median and the small-sample guard see rows whose
    gain is NULL); ``n``, ``s1`` and ``s2`` are the count, sum and sum of squares of the
    gains that are present, as exact decimals. Note lengths are bounded by the payload, so
    the histogram is small next to the sample and everything after it is cheap.
    """
    g, w = F.col("stars_gained"), F.col("weight")
    has_gain = g.isNotNull()
    return sample.groupBy(*group_cols, "body_length").agg(
        F.sum(w).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(has_gain, w)), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.when(has_gain, _exact(w) * _exact(g))).alias("s1"),
        F.sum(F.when(has_gain, _exact(w) * _exact(g) * _exact(g))).alias("s2"))


def arm_statistics(sample: DataFrame, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Median split and per-arm statistics of a weighted sample, per group.

    ``median_length`` is the exact (interpolated) median note length over all sample rows,
    including those whose gain is NULL. Arm A holds lengths below it, arm B the rest.
    Per arm: ``n`` (rows with a gain), ``mean`` and ``ss`` (sum of squared deviations).
    Without groups the result is one row even for an empty sample.

    The sample is read once, into ``length_histogram``; the median (a weighted exact
    percentile) and the arm sums are both computed from that histogram.
    """
    group_cols = list(group_cols)
    hist = length_histogram(sample, group_cols)
    medians = hist.groupBy(*group_cols).agg(
        F.percentile("body_length", F.lit(0.5), F.col("rows")).alias("median_length"),
        F.sum("rows").cast("bigint").alias("sample_rows"))
    if group_cols:
        split = hist.alias("_h").join(medians.alias("_m"),
                                      _null_safe_on("_h", "_m", group_cols)).select(
            *[F.col(f"_m.{c}").alias(c) for c in group_cols],
            "_h.body_length", "_h.n", "_h.s1", "_h.s2", "_m.median_length", "_m.sample_rows")
    else:
        # One value pair for the whole sample: a scalar subquery over the histogram.
        whole = medians.select(F.struct("median_length", "sample_rows")).scalar()
        split = hist.withColumns({"median_length": whole["median_length"],
                                  "sample_rows": whole["sample_rows"]})
    in_a = F.col("body_length") < F.col("median_length")

    def arm_sums(in_arm: Column, arm: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(in_arm, F.col("n"))), F.lit(0)).cast("bigint")
                .alias(f"n{arm}"),
                F.sum(F.when(in_arm, F.col("s1"))).alias(f"s1{arm}"),
                F.sum(F.when(in_arm, F.col("s2"))).alias(f"s2{arm}")]

    stats = split.groupBy(*group_cols).agg(
        F.max("median_length").alias("median_length"),
        F.coalesce(F.max("sample_rows"), F.lit(0)).cast("bigint").alias("sample_rows"),
        *arm_sums(in_a, "a"), *arm_sums(~in_a, "b"))
    out = []
    for arm in ("a", "b"):
        n, s1, s2 = F.col(f"n{arm}"), F.col(f"s1{arm}"), F.col(f"s2{arm}")
        mean = F.when(n > 0, s1.cast("double") / n)
        ss = F.when(n > 0, (_exact(n) * s2 - s1 * s1).cast("double") / n)
        out += [F.coalesce(n, F.lit(0)).cast("bigint").alias(f"n_{arm}"),
                mean.alias(f"mean_{arm}"), ss.alias(f"ss_{arm}")]
    return stats.select(*group_cols, "sample_rows", "median_length", *out)


def arms_table(stats: DataFrame) -> DataFrame:
    """Two rows, arm A and arm B: median, rows with a gain, and mean gain."""
    return stats.select(F.explode(F.array(
        F.struct(F.lit("A").alias("arm"), F.col("median_length"),
                 F.col("n_a").alias("n"), F.col("mean_a").alias("mean_gain")),
        F.struct(F.lit("B").alias("arm"), F.col("median_length"),
                 F.col("n_b").alias("n"), F.col("mean_b").alias("mean_gain")),
    )).alias("r")).select("r.*")


def _test_columns(welch: bool):
    args = (F.col("n_a"), F.col("mean_a"), F.col("ss_a"),
            F.col("n_b"), F.col("mean_b"), F.col("ss_b"))
    return (ttest.welch if welch else ttest.student)(*args)


def test_record(stats: DataFrame, welch: bool = False, min_sample: int = MIN_SAMPLE,
                alpha: float = ALPHA) -> DataFrame:
    """The experiment's one-row result record (Student by default, Welch on request).

    Under ``min_sample`` sample rows the record carries only ``error``.
    """
    t, df, p = _test_columns(welch)
    ok = F.col("sample_rows") >= min_sample
    significant = F.coalesce(p < alpha, F.lit(False))
    m_text = whole_number_text(F.col("median_length"))
    cols = [
        ("hypothesis", F.lit(HYPOTHESIS)),
        ("group_a_label", F.concat(F.lit("Short notes (< "), m_text, F.lit(" chars)"))),
        ("group_b_label", F.concat(F.lit("Long notes (>= "), m_text, F.lit(" chars)"))),
        ("group_a_mean", round_half_even(F.col("mean_a"), 2)),
        ("group_b_mean", round_half_even(F.col("mean_b"), 2)),
        ("group_a_n", F.col("n_a")),
        ("group_b_n", F.col("n_b")),
        ("t_statistic", round_half_even(t, 4)),
    ]
    if welch:
        cols.append(("df", df))
    cols += [
        ("p_value", round_half_even(p, 4)),
        ("significant", significant),
        ("conclusion", F.when(significant, F.lit(SIGNIFICANT_TEXT))
         .otherwise(F.lit(NOT_SIGNIFICANT_TEXT))),
    ]
    return stats.select(*[F.when(ok, c).alias(name) for name, c in cols],
                        F.when(~ok, F.lit(NOT_ENOUGH_DATA)).alias("error"))


def per_language_record(stats: DataFrame, min_sample: int = MIN_SAMPLE,
                        alpha: float = ALPHA) -> DataFrame:
    """Per-language experiment rows; small groups get the error and NULL statistics."""
    t, _, p = _test_columns(False)
    ok = F.col("sample_rows") >= min_sample
    return stats.select(
        "language", "sample_rows",
        F.when(ok, F.col("n_a")).alias("group_a_n"),
        F.when(ok, F.col("n_b")).alias("group_b_n"),
        F.when(ok, round_half_even(F.col("mean_a"), 2)).alias("group_a_mean"),
        F.when(ok, round_half_even(F.col("mean_b"), 2)).alias("group_b_mean"),
        F.when(ok, round_half_even(t, 4)).alias("t_statistic"),
        F.when(ok, round_half_even(p, 4)).alias("p_value"),
        (ok & F.coalesce(p < alpha, F.lit(False))).alias("significant"),
        F.when(~ok, F.lit(NOT_ENOUGH_DATA)).alias("error"))


def horizon_gains(releases: DataFrame, snapshots: DataFrame,
                  horizons: tuple[int, ...] = (1, 7, 14, 30)) -> DataFrame:
    """Sample size, mean and exact median stars gained after each horizon in days."""
    rel = eligible_releases(releases)
    stars = snapshot_stars(snapshots)
    before = stars.select("repo_id", F.col("snapshot_date").alias("release_date"),
                          F.col("stars").alias("stars_before"), F.col("w").alias("w_before"))
    probes = (rel.join(before, ["repo_id", "release_date"])
              .withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons]))))
    after = stars.select("repo_id", F.col("snapshot_date").alias("after_date"),
                         F.col("stars").alias("stars_after"), F.col("w").alias("w_after"))
    joined = probes.join(
        after, (probes["repo_id"] == after["repo_id"])
        & (after["after_date"] == F.date_add(probes["release_date"], probes["horizon"])))
    gain = F.col("stars_after") - F.col("stars_before")
    weight = F.col("w_release") * F.col("w_before") * F.col("w_after")
    sample = joined.select("horizon", gain.alias("g"), weight.alias("w"))
    has_gain = F.col("g").isNotNull()
    agg = sample.groupBy("horizon").agg(
        F.sum("w").cast("bigint").alias("sample_rows"),
        F.coalesce(F.sum(F.when(has_gain, F.col("w"))), F.lit(0)).cast("bigint")
        .alias("gained_rows"),
        F.sum(F.when(has_gain, _exact(F.col("w")) * _exact(F.col("g")))).alias("_s1"),
        F.percentile(F.col("g"), F.lit(0.5), F.when(has_gain, F.col("w")).otherwise(F.lit(0)))
        .alias("median_gain"))
    spark = releases.sparkSession
    wanted = spark.createDataFrame([(h,) for h in horizons], "horizon int")
    return wanted.join(agg, "horizon", "left").select(
        "horizon",
        F.coalesce("sample_rows", F.lit(0)).cast("bigint").alias("sample_rows"),
        F.coalesce("gained_rows", F.lit(0)).cast("bigint").alias("gained_rows"),
        F.when(F.col("gained_rows") > 0, F.col("_s1").cast("double") / F.col("gained_rows"))
        .alias("mean_gain"),
        F.when(F.col("gained_rows") > 0, F.col("median_gain")).alias("median_gain"))


def gain_regression(sample: DataFrame) -> DataFrame:
    """Ordinary least squares of stars gained on note length, exact sums, one row."""
    rows = sample.where(F.col("stars_gained").isNotNull())
    w, x, y = _exact(F.col("weight")), _exact(F.col("body_length")), _exact(F.col("stars_gained"))
    s = rows.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * y * y).alias("syy"),
        F.sum(w * x * y).alias("sxy"))
    n = _exact(F.col("n"))
    cxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    cxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    cyy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    fit = (F.col("n") >= 2) & (cxx > 0)
    slope = cxy / cxx
    return s.select(
        "n",
        F.when(fit, slope).alias("slope"),
        F.when(fit, (F.col("sy").cast("double") - slope * F.col("sx").cast("double"))
               / F.col("n")).alias("intercept"),
        F.when(fit & (cyy > 0), cxy * cxy / (cxx * cyy)).alias("r_squared"))


def impact_sample_asof(releases: DataFrame, snapshots: DataFrame,
                       horizon: int = HORIZON_DAYS) -> DataFrame:
    """Release impact with as-of look-ups: the last snapshot on or before each date.

    Spark has no as-of join, so each repository's distinct snapshot days and the dates to
    look up (release day and release day + ``horizon``) are put in one per-repository
    sequence; ``last(..., ignorenulls)`` over it carries the latest snapshot forward. The
    window holds one repository's days and probes, which is bounded by the calendar, not by
    how often releases repeat: the look-ups run on distinct (repo_id, release_date) pairs and
    the repeats are joined back afterwards.
    """
    rel = eligible_releases(releases)
    probes = rel.select("repo_id", "release_date").distinct()
    days = (snapshots.groupBy("repo_id", "snapshot_date").agg(F.max("stars").alias("stars"))
            .select("repo_id", F.col("snapshot_date").alias("d"), F.lit(0).alias("kind"),
                    F.struct("snapshot_date", "stars").alias("snap"),
                    F.lit(None).cast("date").alias("release_date"),
                    F.lit(None).cast("string").alias("role")))
    none = F.lit(None).cast("struct<snapshot_date:date,stars:int>")
    looks = (probes.select("repo_id", F.col("release_date").alias("d"), F.lit(1).alias("kind"),
                           none.alias("snap"), "release_date", F.lit("before").alias("role"))
             .unionByName(probes.select(
                 "repo_id", F.date_add("release_date", horizon).alias("d"), F.lit(1).alias("kind"),
                 none.alias("snap"), "release_date", F.lit("after").alias("role"))))
    w = (Window.partitionBy("repo_id").orderBy("d", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (days.unionByName(looks)
             .select("repo_id", "release_date", "role", "kind",
                     F.last("snap", ignorenulls=True).over(w).alias("asof"))
             .where(F.col("kind") == 1))
    pairs = found.groupBy("repo_id", "release_date").agg(
        F.max(F.when(F.col("role") == "before", F.col("asof"))).alias("b"),
        F.max(F.when(F.col("role") == "after", F.col("asof"))).alias("a"))
    pairs = pairs.where(F.col("b").isNotNull()
                        & (F.col("a.snapshot_date") != F.col("b.snapshot_date")))
    joined = rel.join(pairs, ["repo_id", "release_date"])
    return (expand_weights(joined, "w_release")
            .select("repo_id", "release_date", "body_length",
                    F.col("b.snapshot_date").alias("before_date"),
                    F.col("a.snapshot_date").alias("after_date"),
                    F.col("b.stars").alias("stars_before"), F.col("a.stars").alias("stars_after"),
                    (F.col("a.stars") - F.col("b.stars")).alias("stars_gained")))
