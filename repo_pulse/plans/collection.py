"""Collection jobs: landed envelopes -> stored tables, and the checks around them.

``run_collection`` is the daily job. It takes watchlisted envelopes whose bodies were parsed once
into a written log, upserts repositories, merges the dates of the batch into snapshots and
contributors, adds releases and the run report, and publishes all of it at once. Its cost follows
the batch, not the history.

The functions taking ``(spark, base_dir)`` leave the tables under ``base_dir`` as they are: they
open a store on top of them under the session's shared work folder, which holds only what the run
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_pulse.operators import activity, growth, ingest, leaderboard, merge, quality, runs
from repo_pulse.operators import experiment as X
from repo_pulse.plans import trend_table
from repo_pulse.plans.inputs import Tables
from repo_pulse.schemas import CONTRIBUTOR_PAGE, RELEASE_PAGE
from repo_pulse.sources.store import TableStore
from repo_pulse.sources.workspace import job_dir

SKETCHES = "contributor_sketches"


def parse_watchlisted(envelopes: DataFrame, watchlist: DataFrame,
                      release_page: int = RELEASE_PAGE,
                      contributor_page: int = CONTRIBUTOR_PAGE) -> DataFrame:
    return ingest.parse_envelopes(ingest.watchlisted(envelopes, watchlist),
                                  release_page, contributor_page)


def write_parsed_log(parsed: DataFrame, path: str) -> DataFrame:
    """Persist parsed envelopes so each body is parsed once however many tables use it."""
    parsed.write.parquet(path)
    return parsed.sparkSession.read.parquet(path)


def incoming_releases(parsed: DataFrame) -> DataFrame:
    return ingest.release_rows(parsed).drop("position")


def store_over(spark: SparkSession, t: Tables, root: str) -> TableStore:
    """A store under ``root`` on top of the tables of ``t`` (snapshot and named contributor
    repeats collapsed, as the store's keys require)."""
    return TableStore(spark, root, base={
        "repositories": t.repositories,
        "repo_snapshots": merge.merge_snapshots(t.snapshots),
        "releases": t.releases,
        "contributors": merge.merge_contributors(t.contributors)})


def publish_sketches(store: TableStore) -> None:
    """Sketch the contributors of every repository once; runs then add theirs without reading earlier
    ones, and ``activity.sketched_counts`` tells how many there are."""
    store.publish(store.write_whole(SKETCHES, activity.repository_sketches(store.contributors())))


def run_collection(parsed: DataFrame, store: TableStore, run: str) -> DataFrame:
    """Apply one batch of parsed envelopes to ``store`` and return the run report.

    Stages that succeeded before an envelope's first failure are stored; later ones are not.
    All tables change at once, and with them the trend table and the contributor sketches if the
    store has them. A ``run`` that the store has already published isn't applied again,
    so a job that died at any point can simply be repeated.
    """
    if f"run={run}" not in store.parts("run_reports"):
        repositories = store.write_whole("repositories", merge.merge_repositories(
            store.repositories(), ingest.repository_rows(parsed)))
        snapshots = store.write_merged("repo_snapshots", ingest.snapshot_rows(parsed),
                                       merge.merge_snapshots)
        trends = (trend_table.refresh_trends(store, run, repositories, snapshots)
                  if store.parts(trend_table.TRENDS) else [])
        people = ingest.contributor_rows(parsed)
        sketches = ([store.write_whole(SKETCHES, activity.merge_sketches(
            store.read(SKETCHES), activity.repository_sketches(people)))] if store.parts(SKETCHES) else [])
        store.publish(
            repositories, snapshots, *trends, *sketches,
            store.write_run("releases", incoming_releases(parsed), run),
            store.write_merged("contributors", people, merge.merge_contributors),
            store.write_run("run_reports", ingest.run_report(parsed), run))
    return store.read_run("run_reports", run)


def _opened(spark: SparkSession, base_dir: str, job: str) -> tuple[str, DataFrame, TableStore]:
    """A new folder for ``job`` with the parsed log of the landed envelopes and a store."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, job)
    parsed = write_parsed_log(parse_watchlisted(t.envelopes, t.watchlist), f"{out}/parsed")
    return out, parsed, store_over(spark, t, f"{out}/store")


def collection_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect the landed envelopes of ``base_dir`` into a store on top of its tables and return
    the run report."""
    _, parsed, store = _opened(spark, base_dir, "collection_run")
    return run_collection(parsed, store, "landed")


def trend_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the trend table of ``base_dir``, collect its landed envelopes and return the trend rows
    that the run has added or changed."""
    out, parsed, store = _opened(spark, base_dir, "trend_refresh")
    trend_table.publish_trends(store)
    run_collection(parsed, store, "landed")
    return store.read_run(trend_table.CHANGES, "landed").select(
        *trend_table.KEY, "change", *trend_table.VALUES)


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect, then publish the trend table, the experiment result and the leaderboard."""
    out, parsed, store = _opened(spark, base_dir, "daily_refresh")
    run_collection(parsed, store, "landed")
    return publish_results(store, out)


def publish_results(store: TableStore, out: str) -> DataFrame:
    """Write the trend table, the experiment result and the leaderboard of ``store`` under
    ``out`` and return the leaderboard."""
    repos, snaps = store.repositories(), store.snapshots()
    growth.adoption_metrics(snaps, repos).write.parquet(f"{out}/adoption_metrics")
    X.test_record(X.arm_statistics(X.impact_sample(store.releases(), snaps))) \
        .write.parquet(f"{out}/release_notes_test")
    leaderboard.top_repos_summary(repos, snaps, store.contributors(), ordered=False) \
        .write.parquet(f"{out}/leaderboard")
    board = store.spark.read.parquet(f"{out}/leaderboard")
    return board.orderBy(F.desc_nulls_first("penetration_score"), "full_name")


def watchlist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ingest.watchlisted(t.envelopes, t.watchlist)


def _parsed_all(t: Tables) -> DataFrame:
    return ingest.parse_envelopes(t.envelopes)


def parse_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.repository_rows(_parsed_all(Tables(spark, base_dir)))


def parse_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.snapshot_rows(_parsed_all(Tables(spark, base_dir)))


def parse_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.release_rows(_parsed_all(Tables(spark, base_dir)))


def parse_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.contributor_rows(_parsed_all(Tables(spark, base_dir)))


def stage_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return runs.stage_failure_summary(parse_watchlisted(t.envelopes, t.watchlist))


def watchlist_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return runs.watchlist_coverage(t.watchlist, parse_watchlisted(t.envelopes, t.watchlist))


def collection_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return runs.collection_freshness(t.watchlist, parse_watchlisted(t.envelopes, t.watchlist))


def renamed_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.renamed_repositories(_parsed_all(Tables(spark, base_dir)))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every unusable response to its own quarantine table and return it."""
    out = job_dir(spark, "payload_quarantine")
    quality.payload_quarantine(Tables(spark, base_dir).envelopes).write.parquet(out)
    return spark.read.parquet(out)


def repository_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the versioned repository history table and return it."""
    out = job_dir(spark, "repository_history")
    runs.repository_history(_parsed_all(Tables(spark, base_dir))).write.parquet(out)
    return spark.read.parquet(out)


def upsert_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    _, parsed, store = _opened(spark, base_dir, "upsert_repositories")
    store.publish(store.write_whole("repositories", merge.merge_repositories(
        store.repositories(), ingest.repository_rows(parsed))))
    return store.repositories()


def upsert_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    _, parsed, store = _opened(spark, base_dir, "upsert_snapshots")
    store.publish(store.write_merged("repo_snapshots", ingest.snapshot_rows(parsed),
                                     merge.merge_snapshots))
    return store.snapshots()


def append_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    _, parsed, store = _opened(spark, base_dir, "append_releases")
    store.publish(store.write_run("releases", incoming_releases(parsed), "landed"))
    return store.releases()


def append_releases_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    _, parsed, store = _opened(spark, base_dir, "append_releases_deduped")
    new = merge.new_releases(store.releases(), incoming_releases(parsed))
    store.publish(store.write_run("releases", new, "landed"))
    return store.releases()


def upsert_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    _, parsed, store = _opened(spark, base_dir, "upsert_contributors")
    store.publish(store.write_merged("contributors", ingest.contributor_rows(parsed),
                                     merge.merge_contributors))
    return store.contributors()


def upsert_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    incoming = ingest.snapshot_rows(parse_watchlisted(t.envelopes, t.watchlist))
    merged = merge.merge_snapshots(t.snapshots, incoming)
    return merge.snapshot_changes(t.snapshots, merged)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the violation report of the stored tables and return it."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "constraint_violations")
    quality.constraint_violations(t.repositories, t.snapshots, t.releases, t.contributors) \
        .write.parquet(out)
    return spark.read.parquet(out)


def orphan_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.orphan_repositories(t.repositories, t.snapshots, t.releases, t.contributors)


def repository_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.repository_profile(t.repositories, t.snapshots, t.releases, t.contributors)


def full_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.full_name_collisions(Tables(spark, base_dir).repositories)


# Reference SQL (DuckDB dialect) over tables registered under their stored names; tests run
# it next to the Spark jobs and compare the results.

WATCHLIST_FILTER_SQL = """
SELECT * FROM landed_envelopes e
WHERE e.requested_name IN (SELECT requested_name FROM watchlist)
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH r AS (SELECT * FROM repositories), s AS (SELECT * FROM repo_snapshots),
rel AS (SELECT * FROM releases), c AS (SELECT * FROM contributors),
dup_r AS (SELECT COALESCE(SUM(n - 1), 0) AS v FROM (SELECT COUNT(*) AS n FROM r
          WHERE repo_id IS NOT NULL GROUP BY repo_id)),
dup_s AS (SELECT COALESCE(SUM(n - 1), 0) AS v FROM (SELECT COUNT(*) AS n FROM s
          WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY repo_id, snapshot_date)),
dup_c AS (SELECT COALESCE(SUM(n - 1), 0) AS v FROM (SELECT COUNT(*) AS n FROM c
          WHERE repo_id IS NOT NULL AND username IS NOT NULL AND snapshot_date IS NOT NULL
          GROUP BY repo_id, username, snapshot_date))
SELECT * FROM (VALUES
  ('repositories', 'null_repo_id', (SELECT COUNT(*) FROM r WHERE repo_id IS NULL)),
  ('repositories', 'duplicate_key', (SELECT v FROM dup_r)),
  ('repositories', 'null_name', (SELECT COUNT(*) FROM r WHERE name IS NULL)),
  ('repositories', 'null_full_name', (SELECT COUNT(*) FROM r WHERE full_name IS NULL)),
  ('repositories', 'long_name', (SELECT COUNT(*) FROM r WHERE length(name) > 255)),
  ('repositories', 'long_full_name', (SELECT COUNT(*) FROM r WHERE length(full_name) > 255)),
  ('repositories', 'long_language', (SELECT COUNT(*) FROM r WHERE length(language) > 100)),
  ('repo_snapshots', 'null_snapshot_date', (SELECT COUNT(*) FROM s WHERE snapshot_date IS NULL)),
  ('repo_snapshots', 'duplicate_key', (SELECT v FROM dup_s)),
  ('repo_snapshots', 'orphan_repo_id', (SELECT COUNT(*) FROM s WHERE repo_id IS NOT NULL
     AND repo_id NOT IN (SELECT repo_id FROM r WHERE repo_id IS NOT NULL))),
  ('releases', 'orphan_repo_id', (SELECT COUNT(*) FROM rel WHERE repo_id IS NOT NULL
     AND repo_id NOT IN (SELECT repo_id FROM r WHERE repo_id IS NOT NULL))),
  ('releases', 'long_release_tag', (SELECT COUNT(*) FROM rel WHERE length(release_tag) > 100)),
  ('releases', 'long_release_name', (SELECT COUNT(*) FROM rel WHERE length(release_name) > 255)),
  ('contributors', 'duplicate_key', (SELECT v FROM dup_c)),
  ('contributors', 'orphan_repo_id', (SELECT COUNT(*) FROM c WHERE repo_id IS NOT NULL
     AND repo_id NOT IN (SELECT repo_id FROM r WHERE repo_id IS NOT NULL))),
  ('contributors', 'long_username', (SELECT COUNT(*) FROM c WHERE length(username) > 255))
) v(table_name, rule, violations)
"""

ORPHAN_REPOSITORIES_SQL = """
WITH ids AS (SELECT repo_id FROM repo_snapshots UNION SELECT repo_id FROM releases
             UNION SELECT repo_id FROM contributors),
o AS (SELECT repo_id FROM ids WHERE repo_id IS NOT NULL
      AND repo_id NOT IN (SELECT repo_id FROM repositories WHERE repo_id IS NOT NULL))
SELECT o.repo_id,
  (SELECT COUNT(*) FROM repo_snapshots s WHERE s.repo_id = o.repo_id) AS snapshot_rows,
  (SELECT COUNT(*) FROM releases r WHERE r.repo_id = o.repo_id) AS release_rows,
  (SELECT COUNT(*) FROM contributors c WHERE c.repo_id = o.repo_id) AS contributor_rows,
  (SELECT MAX(snapshot_date) FROM repo_snapshots s WHERE s.repo_id = o.repo_id)
    AS last_snapshot_date
FROM o
"""

REPOSITORY_PROFILE_SQL = """
WITH s AS (SELECT repo_id, MIN(snapshot_date) AS first_snapshot,
                  MAX(snapshot_date) AS last_snapshot,
                  arg_max_null(stars, (snapshot_date, stars IS NOT NULL, stars,
                                       forks IS NOT NULL, forks)) AS latest_stars,
                  arg_max_null(forks, (snapshot_date, stars IS NOT NULL, stars,
                                       forks IS NOT NULL, forks)) AS latest_forks,
                  arg_max(stars, snapshot_date) FILTER (WHERE stars IS NOT NULL)
                    - arg_min(stars, snapshot_date) FILTER (WHERE stars IS NOT NULL)
                    AS stars_gained
           FROM repo_snapshots GROUP BY repo_id),
rel AS (SELECT repo_id, COUNT(DISTINCT release_tag) AS releases FROM releases GROUP BY repo_id),
c AS (SELECT repo_id, COUNT(DISTINCT username) AS contributors FROM contributors
      GROUP BY repo_id)
SELECT r.repo_id, r.full_name, r.language, s.first_snapshot, s.last_snapshot, s.latest_stars,
       s.latest_forks, s.stars_gained, COALESCE(rel.releases, 0) AS releases,
       COALESCE(c.contributors, 0) AS contributors
FROM repositories r LEFT JOIN s USING (repo_id) LEFT JOIN rel USING (repo_id)
LEFT JOIN c USING (repo_id)
"""

FULL_NAME_COLLISIONS_SQL = """
SELECT full_name, COUNT(DISTINCT repo_id) AS repo_id_count,
       list_sort(list(DISTINCT repo_id)) AS repo_ids
FROM repositories GROUP BY full_name HAVING COUNT(DISTINCT repo_id) >= 2
"""
