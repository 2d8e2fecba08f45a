"""Resampling checks of the release-note experiment: bootstrap and permutation.

Both statistics depend on the sample only through how often each gain occurs in each arm, so the
sample is first reduced to that histogram. What a replicate costs follows the distinct gains, not
the releases:

- The bootstrap is the Poisson bootstrap: every release is drawn Poisson(1) times, so n releases
  with equal gains are drawn Poisson(n) times together.
- The permutation test relabels releases at random with the observed share of short notes, so of n
  releases with equal gains, Binomial(n, share) become short.

Up to ``SINGLE_DRAWS`` releases are drawn one by one; more take one draw from the normal distribution,
corrected for skewness, which is then within rounding of the exact one. Random numbers are
hashes of (seed, arm, gain, replicate, draw), so a retried task reproduces the same draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.operators.experiment import arm_statistics

SINGLE_DRAWS = 32

# Cumulative Poisson(1) probabilities P(X <= k), k = 0..15, from the rule e^-1 * sum 1/j!.
POISSON1_CDF = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1))
                for k in range(16)]


def _uniform(*parts: Column) -> Column:
    """A deterministic uniform number in [0, 1) from hashing ``parts``."""
    bits = F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def _poisson1(u: Column) -> Column:
    """Poisson(1) variate by inverting its CDF at the uniform ``u``."""
    k = F.lit(len(POISSON1_CDF))
    for i in reversed(range(len(POISSON1_CDF))):
        k = F.when(u < F.lit(POISSON1_CDF[i]), F.lit(i)).otherwise(k)
    return k


def _rounded_normal(mean: Column, variance: Column, skew: Column, *parts: Column) -> Column:
    """A whole number, 0 or more, of about this mean, variance and third moment by variance."""
    u = F.lit(1.0) - _uniform(F.lit("radius"), *parts)
    z = F.sqrt(F.lit(-2.0) * F.log(u)) * F.cos(F.lit(2 * math.pi) * _uniform(F.lit("angle"), *parts))
    return F.greatest(F.lit(0.0), F.round(mean + F.sqrt(variance) * z + skew * (z * z - 1) / 6))


def poisson_count(n: Column, draw: Column, *parts: Column) -> Column:
    """How often releases are drawn: one of them, or all ``n`` at once where ``draw`` is 0."""
    n = n.cast("double")
    return F.when(draw == 0, _rounded_normal(n, n, F.lit(1.0), *parts)).otherwise(
        _poisson1(_uniform(*parts, draw)))


def binomial_count(n: Column, share: Column, draw: Column, *parts: Column) -> Column:
    """How many releases are picked with chance ``share``: of one, or of all ``n`` where ``draw`` is 0."""
    n = n.cast("double")
    many = _rounded_normal(n * share, n * share * (1 - share), 1 - 2 * share, *parts)
    return F.when(draw == 0, F.least(n, many)).otherwise(F.when(_uniform(*parts, draw) < share, 1).otherwise(0))


def _with_arms(sample: DataFrame) -> DataFrame:
    """Rows with a gain, labelled A (below the median note length) or B."""
    m = arm_statistics(sample).select("median_length").scalar()
    return (sample.where(F.col("stars_gained").isNotNull())
            .withColumn("arm", F.when(F.col("body_length") < m, "A").otherwise("B")))


def _histogram(rows: DataFrame) -> DataFrame:
    """Number ``n`` of releases per arm and gain."""
    return rows.groupBy("arm", "stars_gained").agg(F.sum("weight").cast("long").alias("n"))


def _draws(histogram: DataFrame, replicates: int) -> DataFrame:
    """One row per replicate and draw of each gain; the gains are spread over all cores first."""
    single = F.sequence(F.lit(1), F.col("n").cast("int"))
    draws = F.when(F.col("n") <= SINGLE_DRAWS, single).otherwise(F.array(F.lit(0)))
    return (histogram.repartition(histogram.sparkSession.sparkContext.defaultParallelism)
            .withColumn("draw", F.explode(draws))
            .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))))


def _key(seed: int) -> list[Column]:
    return [F.lit(seed), F.col("arm"), F.col("stars_gained"), F.col("replicate")]


def _in_arm(arm: str, value: Column) -> Column:
    return F.sum(F.when(F.col("arm") == arm, value))


def bootstrap_difference(sample: DataFrame, replicates: int = 500, confidence: float = 0.95,
                         seed: int = 17) -> DataFrame:
    """Bootstrap confidence interval of mean gain, long notes minus short notes.

    One row: n_short, n_long, mean_short, mean_long, difference, ci_low, ci_high,
    replicates, confidence. The interval is the percentile interval of the replicate
    differences (replicates where an arm drew nothing are left out).
    """
    rows = _histogram(_with_arms(sample))
    g, n, c = F.col("stars_gained").cast("double"), F.col("n"), F.col("count")
    observed = rows.groupBy("arm").agg(F.sum(n).alias("n"), (F.sum(g * n) / F.sum(n)).alias("mean"))
    counted = _draws(rows, replicates).withColumn("count", poisson_count(n, F.col("draw"), *_key(seed)))
    per_arm = counted.groupBy("replicate").agg(
        F.try_divide(_in_arm("B", g * c), _in_arm("B", c)).alias("mb"),
        F.try_divide(_in_arm("A", g * c), _in_arm("A", c)).alias("ma"))
    diffs = per_arm.where(F.col("ma").isNotNull() & F.col("mb").isNotNull()) \
        .select((F.col("mb") - F.col("ma")).alias("d"))
    alpha = (1.0 - confidence) / 2.0
    interval = diffs.agg(F.percentile("d", F.array(F.lit(alpha), F.lit(1.0 - alpha)))
                         .alias("ci"))
    summary = observed.agg(
        F.sum(F.when(F.col("arm") == "A", F.col("n"))).cast("bigint").alias("n_short"),
        F.sum(F.when(F.col("arm") == "B", F.col("n"))).cast("bigint").alias("n_long"),
        F.max(F.when(F.col("arm") == "A", F.col("mean"))).alias("mean_short"),
        F.max(F.when(F.col("arm") == "B", F.col("mean"))).alias("mean_long"))
    ci = interval.select("ci").scalar()
    return summary.select(
        "n_short", "n_long", "mean_short", "mean_long",
        (F.col("mean_long") - F.col("mean_short")).alias("difference"),
        ci[0].alias("ci_low"), ci[1].alias("ci_high"),
        F.lit(replicates).alias("replicates"), F.lit(confidence).alias("confidence"))


def permutation_test(sample: DataFrame, permutations: int = 1000, seed: int = 29) -> DataFrame:
    """Two-sided Monte Carlo permutation p-value of the difference in mean gain.

    Each unit of the sample is relabelled short with the observed short share; p is
    (1 + #{|d_perm| >= |d_obs|}) / (1 + permutations). One row: n_short, n_long,
    difference (long minus short), permutations, p_value.
    """
    rows = _histogram(_with_arms(sample))
    g, n, c = F.col("stars_gained").cast("double"), F.col("n"), F.col("count")
    obs = rows.agg(
        _in_arm("A", n).cast("bigint").alias("n_short"), _in_arm("B", n).cast("bigint").alias("n_long"),
        (_in_arm("B", g * n) / _in_arm("B", n) - _in_arm("A", g * n) / _in_arm("A", n)).alias("difference"),
        F.struct(F.sum(n).alias("n"), F.sum(g * n).alias("s"),
                 (_in_arm("A", n) / F.sum(n)).alias("share")).alias("whole"))
    whole = obs.select("whole").scalar()
    relabelled = _draws(rows.withColumn("share", whole["share"]), permutations).withColumn(
        "count", binomial_count(n, F.col("share"), F.col("draw"), *_key(seed)))
    per_perm = relabelled.groupBy("replicate").agg(F.sum(g * c).alias("sa"), F.sum(c).alias("na")).select(
        "sa", "na", whole["s"].alias("s"), whole["n"].alias("n"))
    d = ((F.col("s") - F.col("sa")) / (F.col("n") - F.col("na"))
         - F.col("sa") / F.col("na"))
    observed = obs.select("difference").scalar()
    extreme = per_perm.where((F.col("na") > 0) & (F.col("na") < F.col("n"))) \
        .agg(F.count_if(F.abs(d) >= F.abs(observed) - F.lit(1e-12)).alias("k"))
    k = extreme.select("k").scalar()
    return obs.select("n_short", "n_long", "difference",
                      F.lit(permutations).alias("permutations"),
                      ((k + 1) / F.lit(permutations + 1.0)).alias("p_value"))
