"""Release jobs: the impact sample, the release-note experiment and release catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.operators import experiment as X
from repo_pulse.operators import releases as R
from repo_pulse.operators import ingest, payload_details, resampling
from repo_pulse.plans.inputs import Tables


def _sample(t: Tables, horizon: int = X.HORIZON_DAYS) -> DataFrame:
    return X.impact_sample(t.releases, t.snapshots, horizon)


def release_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.expand(_sample(Tables(spark, base_dir)))


def release_note_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """How detailed the notes of each landed release are, beside the stars of the week after it."""
    t = Tables(spark, base_dir)
    return payload_details.release_note_detail(ingest.parse_envelopes(t.envelopes, details=True), t.snapshots)


def release_arms(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.arms_table(X.arm_statistics(_sample(Tables(spark, base_dir))))


def release_notes_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.test_record(X.arm_statistics(_sample(Tables(spark, base_dir))))


def release_notes_test_welch(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.test_record(X.arm_statistics(_sample(Tables(spark, base_dir))), welch=True)


def release_notes_test_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    distinct_releases = t.releases.select(
        "repo_id", "release_tag", "published_at", "body_length", "is_prerelease").distinct()
    sample = X.impact_sample(distinct_releases, t.snapshots.distinct())
    return X.test_record(X.arm_statistics(sample))


def release_notes_test_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    sample = _sample(t).join(t.repositories.select("repo_id", "language"), "repo_id")
    return X.per_language_record(X.arm_statistics(sample, ["language"]))


def release_impact_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.horizon_gains(t.releases, t.snapshots)


def release_gain_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.gain_regression(_sample(Tables(spark, base_dir)))


def release_impact_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return X.impact_sample_asof(t.releases, t.snapshots)


def release_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.release_catalog(Tables(spark, base_dir).releases)


def release_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.release_cadence(Tables(spark, base_dir).releases)


def release_gap_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories whose release rhythm has stopped."""
    t = Tables(spark, base_dir)
    return R.release_gap_alerts(t.releases, t.repositories)


def latest_release_per_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latest_release_per_repo(Tables(spark, base_dir).releases)


def release_note_length_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median release-note length per repository and month, over distinct releases."""
    return R.note_length_trend(R.release_catalog(Tables(spark, base_dir).releases))


def prerelease_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of distinct releases published as prereleases, per repository and quarter."""
    return R.prerelease_share(R.release_catalog(Tables(spark, base_dir).releases))


def approx_note_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.note_length_quantiles(t.releases, t.repositories)


def bootstrap_release_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap interval of mean stars gained, long-note minus short-note releases."""
    return resampling.bootstrap_difference(_sample(Tables(spark, base_dir)))


def permutation_test_release_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permutation p-value of the long-minus-short difference in mean stars gained."""
    return resampling.permutation_test(_sample(Tables(spark, base_dir)))


# Reference SQL (DuckDB dialect) over tables registered under their stored names; tests run
# it next to the Spark jobs and compare the results.

def _impact_sql(releases: str = "releases", snapshots: str = "repo_snapshots",
                horizon: int = 7) -> str:
    return f"""
SELECT e.repo_id, e.release_date, e.body_length, e.is_prerelease,
       b.stars AS stars_before, a.stars AS stars_after, a.stars - b.stars AS stars_gained
FROM (SELECT repo_id, CAST(published_at AS DATE) AS release_date, body_length, is_prerelease
      FROM {releases} WHERE is_prerelease = FALSE AND body_length > 0) e
JOIN {snapshots} b ON b.repo_id = e.repo_id AND b.snapshot_date = e.release_date
JOIN {snapshots} a ON a.repo_id = e.repo_id AND a.snapshot_date = e.release_date + {horizon}
"""


def _experiment_sql(sample: str, welch: bool = False, group: str | None = None) -> str:
    """t-test record over ``sample`` with the p-value by Simpson's rule on the t density."""
    if group:
        g, by = f"{group}, ", f"GROUP BY {group}"
        arms_key, arms_by = f"s.{group}, ", f"GROUP BY s.{group}"
        join_med = f"JOIN med ON s.{group} IS NOT DISTINCT FROM med.{group}"
        join_half = f"LEFT JOIN half ON tt.{group} IS NOT DISTINCT FROM half.{group}"
    else:
        g = by = arms_key = arms_by = ""
        join_med, join_half = "CROSS JOIN med", "LEFT JOIN half ON TRUE"
    infinite = ("WHEN ma > mb THEN CAST('inf' AS DOUBLE) "
                "WHEN ma < mb THEN CAST('-inf' AS DOUBLE)")
    if welch:
        stat = f"""
  CASE WHEN na >= 2 AND nb >= 2 THEN CASE WHEN va / na + vb / nb > 0 THEN
    (ma - mb) / sqrt(va / na + vb / nb) {infinite} END END AS t,
  CASE WHEN na >= 2 AND nb >= 2 AND va / na + vb / nb > 0 THEN
    pow(va / na + vb / nb, 2) / (pow(va / na, 2) / (na - 1) + pow(vb / nb, 2) / (nb - 1)) END
    AS dfv"""
    else:
        stat = f"""
  CASE WHEN na > 0 AND nb > 0 AND na + nb - 2 >= 1 THEN CASE WHEN ssa + ssb > 0 THEN
    (ma - mb) / sqrt((ssa + ssb) / (na + nb - 2) * (1.0 / na + 1.0 / nb)) {infinite} END END
    AS t,
  CASE WHEN na > 0 AND nb > 0 AND na + nb - 2 >= 1 THEN CAST(na + nb - 2 AS DOUBLE) END AS dfv"""
    return f"""
WITH s AS ({sample}),
med AS (SELECT {g} quantile_cont(body_length, 0.5) AS m, COUNT(*) AS sample_rows FROM s {by}),
arms AS (
  SELECT {arms_key} any_value(med.m) AS m, any_value(med.sample_rows) AS sample_rows,
    COUNT(stars_gained) FILTER (WHERE body_length < med.m) AS na,
    COUNT(stars_gained) FILTER (WHERE body_length >= med.m) AS nb,
    AVG(stars_gained) FILTER (WHERE body_length < med.m) AS ma,
    AVG(stars_gained) FILTER (WHERE body_length >= med.m) AS mb,
    var_pop(stars_gained) FILTER (WHERE body_length < med.m)
      * COUNT(stars_gained) FILTER (WHERE body_length < med.m) AS ssa,
    var_pop(stars_gained) FILTER (WHERE body_length >= med.m)
      * COUNT(stars_gained) FILTER (WHERE body_length >= med.m) AS ssb,
    var_samp(stars_gained) FILTER (WHERE body_length < med.m) AS va,
    var_samp(stars_gained) FILTER (WHERE body_length >= med.m) AS vb
  FROM s {join_med} {arms_by}),
tt AS (SELECT *, {stat} FROM arms),
grid AS (SELECT i FROM range(0, 2001) r(i)),
half AS (
  SELECT {g} SUM(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
      * exp(lgamma((dfv + 1) / 2) - lgamma(dfv / 2) - 0.5 * ln(dfv * pi())
            - (dfv + 1) / 2 * ln(1 + pow(abs(t) * i / 2000.0, 2) / dfv))
      * abs(t) / 2000.0 / 3) AS h
  FROM tt, grid WHERE t IS NOT NULL AND NOT isinf(t) AND dfv IS NOT NULL {by}),
res AS (
  SELECT tt.*, CASE WHEN isinf(t) THEN 0.0 ELSE 1 - 2 * half.h END AS p
  FROM tt {join_half})
"""


def _record_select(welch: bool) -> str:
    ok = "sample_rows >= 10"
    label = "CAST(CAST(round_even(m, 0) AS BIGINT) AS VARCHAR)"
    df_col = f"CASE WHEN {ok} THEN dfv END AS df," if welch else ""
    return f"""
SELECT
  CASE WHEN {ok} THEN 'Longer release notes → more stars gained in 7 days' END AS hypothesis,
  CASE WHEN {ok} THEN 'Short notes (< ' || {label} || ' chars)' END AS group_a_label,
  CASE WHEN {ok} THEN 'Long notes (>= ' || {label} || ' chars)' END AS group_b_label,
  CASE WHEN {ok} THEN round_even(ma * 100, 0) / 100 END AS group_a_mean,
  CASE WHEN {ok} THEN round_even(mb * 100, 0) / 100 END AS group_b_mean,
  CASE WHEN {ok} THEN na END AS group_a_n,
  CASE WHEN {ok} THEN nb END AS group_b_n,
  CASE WHEN {ok} THEN round_even(t * 10000, 0) / 10000 END AS t_statistic,
  {df_col}
  CASE WHEN {ok} THEN round_even(p * 10000, 0) / 10000 END AS p_value,
  CASE WHEN {ok} THEN COALESCE(p < 0.05, FALSE) END AS significant,
  CASE WHEN {ok} THEN CASE WHEN COALESCE(p < 0.05, FALSE)
    THEN '✅ Statistically significant difference found!'
    ELSE '❌ No statistically significant difference (need more data or effect is small)'
    END END AS conclusion,
  CASE WHEN NOT {ok} THEN 'Not enough data yet. Run the collector for more days first.' END
    AS error
FROM res
"""


RELEASE_IMPACT_SQL = _impact_sql()

RELEASE_ARMS_SQL = f"""
WITH s AS ({RELEASE_IMPACT_SQL}),
med AS (SELECT quantile_cont(body_length, 0.5) AS m FROM s),
arm_names AS (SELECT * FROM (VALUES ('A'), ('B')) v(arm))
SELECT arm_names.arm, med.m AS median_length,
       COUNT(x.stars_gained) AS n, AVG(x.stars_gained) AS mean_gain
FROM arm_names CROSS JOIN med
LEFT JOIN (SELECT CASE WHEN body_length < (SELECT m FROM med) THEN 'A' ELSE 'B' END AS arm,
                  stars_gained FROM s) x ON x.arm = arm_names.arm
GROUP BY arm_names.arm, med.m
"""

RELEASE_NOTES_TEST_SQL = _experiment_sql(RELEASE_IMPACT_SQL) + _record_select(False)

RELEASE_NOTES_TEST_WELCH_SQL = _experiment_sql(RELEASE_IMPACT_SQL, welch=True) + \
    _record_select(True)

RELEASE_NOTES_TEST_DEDUPED_SQL = _experiment_sql(_impact_sql(
    "(SELECT DISTINCT repo_id, release_tag, published_at, body_length, is_prerelease "
    "FROM releases)",
    "(SELECT DISTINCT * FROM repo_snapshots)")) + _record_select(False)

RELEASE_NOTES_TEST_PER_LANGUAGE_SQL = _experiment_sql(
    f"SELECT x.*, r.language FROM ({RELEASE_IMPACT_SQL}) x "
    "JOIN repositories r ON r.repo_id = x.repo_id", group="language") + """
SELECT language, sample_rows,
  CASE WHEN sample_rows >= 10 THEN na END AS group_a_n,
  CASE WHEN sample_rows >= 10 THEN nb END AS group_b_n,
  CASE WHEN sample_rows >= 10 THEN round_even(ma * 100, 0) / 100 END AS group_a_mean,
  CASE WHEN sample_rows >= 10 THEN round_even(mb * 100, 0) / 100 END AS group_b_mean,
  CASE WHEN sample_rows >= 10 THEN round_even(t * 10000, 0) / 10000 END AS t_statistic,
  CASE WHEN sample_rows >= 10 THEN round_even(p * 10000, 0) / 10000 END AS p_value,
  sample_rows >= 10 AND COALESCE(p < 0.05, FALSE) AS significant,
  CASE WHEN sample_rows < 10 THEN
    'Not enough data yet. Run the collector for more days first.' END AS error
FROM res
"""

RELEASE_IMPACT_HORIZONS_SQL = """
WITH h AS (SELECT * FROM (VALUES (1), (7), (14), (30)) v(horizon)),
e AS (SELECT repo_id, CAST(published_at AS DATE) AS release_date FROM releases
      WHERE is_prerelease = FALSE AND body_length > 0),
s AS (SELECT h.horizon, a.stars - b.stars AS g
      FROM e JOIN repo_snapshots b ON b.repo_id = e.repo_id AND b.snapshot_date = e.release_date
      CROSS JOIN h
      JOIN repo_snapshots a ON a.repo_id = e.repo_id
                            AND a.snapshot_date = e.release_date + h.horizon)
SELECT CAST(h.horizon AS INTEGER) AS horizon, COUNT(s.horizon) AS sample_rows,
       COUNT(s.g) AS gained_rows, AVG(s.g) AS mean_gain, quantile_cont(s.g, 0.5) AS median_gain
FROM h LEFT JOIN s ON s.horizon = h.horizon GROUP BY h.horizon
"""

RELEASE_GAIN_REGRESSION_SQL = f"""
WITH s AS ({RELEASE_IMPACT_SQL}), d AS (SELECT * FROM s WHERE stars_gained IS NOT NULL)
SELECT COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_pop(body_length) > 0
       THEN regr_slope(stars_gained, body_length) END AS slope,
  CASE WHEN COUNT(*) >= 2 AND var_pop(body_length) > 0
       THEN regr_intercept(stars_gained, body_length) END AS intercept,
  CASE WHEN COUNT(*) >= 2 AND var_pop(body_length) > 0 AND var_pop(stars_gained) > 0
       THEN pow(corr(stars_gained, body_length), 2) END AS r_squared
FROM d
"""

RELEASE_IMPACT_ASOF_SQL = """
WITH e AS (SELECT repo_id, CAST(published_at AS DATE) AS release_date, body_length FROM releases
           WHERE is_prerelease = FALSE AND body_length > 0),
sn AS (SELECT repo_id, snapshot_date, MAX(stars) AS stars FROM repo_snapshots GROUP BY 1, 2),
b AS (SELECT e.*, (SELECT MAX(snapshot_date) FROM sn WHERE sn.repo_id = e.repo_id
                   AND sn.snapshot_date <= e.release_date) AS before_date,
                  (SELECT MAX(snapshot_date) FROM sn WHERE sn.repo_id = e.repo_id
                   AND sn.snapshot_date <= e.release_date + 7) AS after_date
      FROM e)
SELECT b.repo_id, b.release_date, b.body_length, b.before_date, b.after_date,
       x.stars AS stars_before, y.stars AS stars_after, y.stars - x.stars AS stars_gained
FROM b JOIN sn x ON x.repo_id = b.repo_id AND x.snapshot_date = b.before_date
JOIN sn y ON y.repo_id = b.repo_id AND y.snapshot_date = b.after_date
WHERE b.after_date <> b.before_date
"""

RELEASE_CATALOG_SQL = """
SELECT repo_id, release_tag, MIN(published_at) AS published_at, COUNT(*) AS times_listed,
       MIN(collected_at) AS first_collected_at, MAX(collected_at) AS last_collected_at,
       arg_max_null(body_length, (collected_at, body_length,
               CASE WHEN is_prerelease THEN 2 WHEN NOT is_prerelease THEN 1 ELSE 0 END))
         AS body_length,
       arg_max_null(is_prerelease, (collected_at, body_length,
               CASE WHEN is_prerelease THEN 2 WHEN NOT is_prerelease THEN 1 ELSE 0 END))
         AS is_prerelease
FROM releases WHERE release_tag IS NOT NULL GROUP BY repo_id, release_tag
"""

RELEASE_NOTE_LENGTH_TREND_SQL = f"""
WITH c AS ({RELEASE_CATALOG_SQL}),
m AS (SELECT repo_id, CAST(date_trunc('month', published_at) AS DATE) AS month,
             COUNT(*) AS releases, COUNT(*) FILTER (WHERE body_length > 0) AS noted_releases,
             quantile_cont(body_length, 0.5) AS median_body_length,
             AVG(body_length) AS mean_body_length
      FROM c WHERE published_at IS NOT NULL GROUP BY 1, 2)
SELECT *, median_body_length - LAG(median_body_length) OVER (PARTITION BY repo_id ORDER BY month)
         AS median_change
FROM m
"""

PRERELEASE_SHARE_SQL = f"""
WITH c AS ({RELEASE_CATALOG_SQL})
SELECT repo_id, CAST(date_trunc('quarter', published_at) AS DATE) AS quarter,
       COUNT(*) AS releases, COUNT(is_prerelease) AS known_kind,
       COUNT(*) FILTER (WHERE is_prerelease) AS prereleases,
       CASE WHEN COUNT(is_prerelease) > 0
            THEN COUNT(*) FILTER (WHERE is_prerelease) / COUNT(is_prerelease) END
         AS prerelease_share
FROM c WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

RELEASE_CADENCE_SQL = """
WITH f AS (SELECT DISTINCT repo_id, release_tag, published_at FROM releases
           WHERE is_prerelease = FALSE)
SELECT repo_id, COUNT(*) AS full_releases, MIN(published_at) AS first_published,
       MAX(published_at) AS last_published,
       CASE WHEN COUNT(*) > 1 THEN
         date_diff('second', MIN(published_at), MAX(published_at)) / 86400.0 / (COUNT(*) - 1)
       END AS mean_days_between
FROM f GROUP BY repo_id
"""

LATEST_RELEASE_PER_REPO_SQL = """
WITH k AS (SELECT *, CASE WHEN is_prerelease THEN 'prerelease' ELSE 'release' END AS kind
           FROM releases WHERE is_prerelease IS NOT NULL),
best AS (SELECT repo_id, kind,
           arg_max((release_tag, release_name, published_at, body_length),
                   (published_at, COALESCE(release_tag IS NOT NULL, FALSE), release_tag,
                    release_name IS NOT NULL, release_name, body_length)) AS r
         FROM k GROUP BY repo_id, kind),
listed AS (SELECT repo_id, release_tag, published_at, COUNT(*) AS times_listed FROM releases
           GROUP BY ALL)
SELECT b.repo_id, b.kind, b.r[1] AS release_tag, b.r[2] AS release_name, b.r[3] AS published_at,
       b.r[4] AS body_length, l.times_listed
FROM best b JOIN listed l ON l.repo_id = b.repo_id AND l.release_tag IS NOT DISTINCT FROM b.r[1]
  AND l.published_at = b.r[3]
"""
