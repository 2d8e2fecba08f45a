"""Collection jobs against a row-at-a-time Python model of parsing and of the merges."""

import glob
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_ingest as B
from comparisons import assert_same_rows, data_dir, norm_rows
from repo_pulse.functions import jsonfields as J
from repo_pulse.operators import ingest, quality
from repo_pulse.plans import collection as C
from repo_pulse.plans.inputs import Tables
from repo_pulse.schemas import ENVELOPES
from repo_pulse.sources.envelopes import read_envelopes, read_watchlist
from repo_pulse.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _load(spark, folder):
    envs = [tuple(r) for r in read_envelopes(spark, folder).collect()]
    watch = {r.requested_name for r in read_watchlist(spark, folder).collect()}
    return envs, watch


def _outcomes(envs, watch=None):
    return [B.parse(e) for e in envs if watch is None or e[0] in watch]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_queries_match_model(spark, folder):
    folder = data_dir(folder)
    envs, _ = _load(spark, folder)
    outs = _outcomes(envs)
    assert norm_rows(map(tuple, C.parse_repositories(spark, folder).collect())) == \
        norm_rows(o["repo"] for o in outs if o["repo"])
    snaps = [(o["repo_id"], o["collected_at"].date(), *o["counters"], o["collected_at"])
             for o in outs if o["counters"]]
    assert norm_rows(map(tuple, C.parse_snapshots(spark, folder).collect())) == norm_rows(snaps)
    assert norm_rows(map(tuple, C.parse_releases(spark, folder).collect())) == \
        norm_rows(r for o in outs for r in o["releases"])
    assert norm_rows(map(tuple, C.parse_contributors(spark, folder).collect())) == \
        norm_rows(r for o in outs for r in o["contributors"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_collection_run_report(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    want = [(o["requested_name"], o["collected_at"], o["repo_id"], o["failed_stage"],
             len(o["releases"]), len(o["contributors"])) for o in _outcomes(envs, watch)]
    got = C.collection_run(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_failure_summary(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    want = Counter((o["collected_at"].date(), o["failed_stage"] or "none")
                   for o in _outcomes(envs, watch))
    got = {(r.collect_date, r.failed_stage): r.envelopes
           for r in C.stage_failure_summary(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_snapshots(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    stored = [tuple(r) for r in read_table(spark, folder, "repo_snapshots").collect()]
    want = B.merged_snapshots(stored, _outcomes(envs, watch))
    got = {(r.repo_id, r.snapshot_date): (r.stars, r.forks, r.open_issues, r.watchers)
           for r in C.upsert_snapshots(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_repositories(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    stored = [tuple(r) for r in read_table(spark, folder, "repositories").collect()]
    want = B.merged_repositories(stored, _outcomes(envs, watch))
    got = {r.repo_id: tuple(r) for r in C.upsert_repositories(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_contributors(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    stored = [tuple(r) for r in read_table(spark, folder, "contributors").collect()]
    want = B.merged_contributors(stored, _outcomes(envs, watch))
    got = C.upsert_contributors(spark, folder).select(
        "repo_id", "username", "contributions", "snapshot_date").collect()
    assert norm_rows(map(tuple, got)) == norm_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_releases(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    stored = [tuple(r) for r in read_table(spark, folder, "releases").collect()]
    incoming = [(r[0], *r[2:]) for o in _outcomes(envs, watch) for r in o["releases"]]
    got = C.append_releases(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(stored + incoming)
    got = C.append_releases_deduped(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(
        stored + B.new_releases(stored, _outcomes(envs, watch)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_quarantine(spark, folder):
    folder = data_dir(folder)
    envs, _ = _load(spark, folder)
    want = [q for e in envs for q in B.quarantine(e)]
    got = C.payload_quarantine(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_watchlist_filter(spark, folder):
    assert assert_same_rows(C.watchlist_filter(spark, data_dir(folder)),
                            C.WATCHLIST_FILTER_SQL, data_dir(folder)) > 0


SQL_CASES = [
    ("constraint_violations", C.CONSTRAINT_VIOLATIONS_SQL),
    ("orphan_repositories", C.ORPHAN_REPOSITORIES_SQL),
    ("repository_profile", C.REPOSITORY_PROFILE_SQL),
    ("full_name_collisions", C.FULL_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_quality_matches_reference_sql(spark, folder, name, sql):
    df = getattr(C, name)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_watchlist_coverage(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    names = [r.requested_name for r in read_watchlist(spark, folder).collect()]
    want = B.coverage(names, _outcomes(envs, watch))
    got = {r.requested_name: tuple(r) for r in C.watchlist_coverage(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_collection_freshness(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    names = [r.requested_name for r in read_watchlist(spark, folder).collect()]
    want = B.freshness(names, _outcomes(envs, watch))
    got = {r.requested_name: tuple(r) for r in C.collection_freshness(spark, folder).collect()}
    assert got == want
    assert any(r[3] is not None and r[3] > 0 for r in got.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_renamed_repositories(spark, folder):
    folder = data_dir(folder)
    envs, _ = _load(spark, folder)
    got = C.renamed_repositories(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(B.renamed(_outcomes(envs)))
    assert any(r.case_only for r in got) or folder.endswith("sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
def test_repository_history(spark, folder):
    folder = data_dir(folder)
    envs, _ = _load(spark, folder)
    got = C.repository_history(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(B.history(_outcomes(envs)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_audit(spark, folder):
    folder = data_dir(folder)
    envs, watch = _load(spark, folder)
    stored = [tuple(r) for r in read_table(spark, folder, "repo_snapshots").collect()]
    before = B.merged_snapshots(stored, [])
    after = B.merged_snapshots(stored, _outcomes(envs, watch))
    want = []
    for k, v in after.items():
        if k not in before:
            want.append((*k, "insert", None, v[0], None, v[1]))
        elif before[k] != v:
            want.append((*k, "update", before[k][0], v[0], before[k][1], v[1]))
    got = C.upsert_audit(spark, folder).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(want)
    assert {r.change for r in got} == {"insert", "update"}


def test_daily_refresh_is_leaderboard_of_merged_tables(spark):
    from repo_pulse.operators import leaderboard as L
    folder = data_dir("sf0.01")
    got = C.daily_refresh(spark, folder).collect()
    want = L.top_repos_summary(C.upsert_repositories(spark, folder),
                               C.upsert_snapshots(spark, folder),
                               C.upsert_contributors(spark, folder)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


@pytest.fixture(scope="module")
def parsed_log(spark):
    t = Tables(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="run-parsed-")
    return C.write_parsed_log(C.parse_watchlisted(t.envelopes, t.watchlist), f"{root}/parsed")


@pytest.fixture()
def collected(spark, parsed_log):
    root = tempfile.mkdtemp(prefix="run-stores-")
    return parsed_log, C.store_over(spark, Tables(spark, data_dir("odd")), f"{root}/store")


def _contents(store):
    return {name: norm_rows(map(tuple, getattr(store, name)().collect()))
            for name in ("repositories", "snapshots", "releases", "contributors")}


def test_a_run_writes_only_the_dates_of_its_batch(spark, collected):
    parsed, store = collected
    C.run_collection(parsed, store, "day")
    dates = {str(r[0]) for r in ingest.snapshot_rows(parsed).select("snapshot_date").distinct().collect()}
    assert {p.removeprefix("snapshot_date=") for p in store.parts("repo_snapshots")} == dates
    written = glob.glob(f"{store.root}/repo_snapshots/*/snapshot_date=*")
    assert len(written) == len(dates)
    assert len(dates) < store.snapshots().select("snapshot_date").distinct().count()


def test_a_repeated_run_changes_nothing(spark, collected):
    parsed, store = collected
    first = C.run_collection(parsed, store, "day").collect()
    before = _contents(store)
    assert norm_rows(C.run_collection(parsed, store, "day").collect()) == norm_rows(first)
    assert _contents(store) == before


def test_a_run_that_dies_before_publishing_leaves_the_store_intact(spark, collected, monkeypatch):
    parsed, store = collected
    before = _contents(store)

    def stop(*changes):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            C.run_collection(parsed, store, "day")
    assert _contents(store) == before
    C.run_collection(parsed, store, "day")
    other = C.store_over(spark, Tables(spark, data_dir("odd")), f"{store.root}-clean")
    C.run_collection(parsed, other, "day")
    assert _contents(store) == _contents(other) != before


def test_published_results_follow_the_collected_tables(spark, collected, tmp_path):
    parsed, store = collected
    C.run_collection(parsed, store, "day")
    C.publish_results(store, str(tmp_path))
    names = {r.repo_id: r.full_name for r in store.repositories().collect()}
    want = Counter((names[r.repo_id], r.snapshot_date, r.stars)
                   for r in store.snapshots().collect() if r.repo_id in names)
    trend = spark.read.parquet(f"{tmp_path}/adoption_metrics")
    assert Counter((r.full_name, r.snapshot_date, r.stars) for r in trend.collect()) == want
    assert spark.read.parquet(f"{tmp_path}/release_notes_test").count() == 1


def test_only_whole_json_counts_and_only_up_to_the_page(spark):
    # Made-up bodies, most of them damaged on purpose.
    texts = {"good": '[{"a":1},{"a":{"b":[2]}},7]', "trailing": '[{"a":1}] oops', "two": '[{"a":1}],[{"a":2}]',
             "quotes": "[{'a':1}]", "closed": '[{"a":1}]] x', "number": '[{"a":NaN}]', "null": '[null,{"a":1}]', "object": '{"a":1}', "empty": "[]"}
    rows = spark.createDataFrame(list(texts.items()), "name string, body string").select(
        "name", J.parse_array_of_objects(F.col("body"), 2).alias("items"),
        J.parse_object(F.col("body")).alias("one")).collect()
    assert {r.name: r["items"] for r in rows if r["items"] is not None} == {
        "good": [{"a": "1"}, {"a": '{"b":[2]}'}], "empty": []}
    assert {r.name for r in rows if r.one is not None} == {"object"}
    bad = ['{"a":1} <html>', '{"a":1}] oops', '{"a":NaN}', '{"a":1},{"a":2}', "{'a':1}", "null", "", None, '{"a":']
    frame = spark.createDataFrame([(b,) for b in bad], "body string")
    assert frame.where(J.parse_object(F.col("body")).isNotNull()).count() == 0


def test_stray_brackets_fail_the_stage_and_are_quarantined(spark):
    # Made-up bodies, damaged on purpose.
    repo = ('{"id":1,"name":"a","full_name":"a/a","created_at":"2024-01-01T00:00:00Z","stargazers_count":1,'
            '"forks_count":1,"open_issues_count":1,"watchers_count":1}')
    at = "2024-06-25T03:00:00Z"
    rows = [("good", at, 200, repo, 200, "[]", 200, "[]"), ("repo", at, 200, repo + "] x", 200, "[]", 200, "[]"),
            ("nan", at, 200, repo.replace(":1,", ":NaN,", 1), 200, "[]", 200, "[]"),
            ("month", at, 200, repo.replace("2024-01-01T00:00:00Z", "2024-01"), 200, "[]", 200, "[]"),
            ("releases", at, 200, repo, 200, "[]] x", 200, "[]"), ("people", at, 200, repo, 200, "[]", 200, "[]]")]
    frame = spark.createDataFrame(rows, ENVELOPES)
    failed = {r.requested_name: r.failed_stage for r in ingest.run_report(ingest.parse_envelopes(frame)).collect()}
    assert failed == {"good": None, "repo": "repository", "nan": "repository", "month": "repository",
                      "releases": "releases", "people": "contributors"}
    bad = {(r.requested_name, r.stage, r.reason) for r in quality.payload_quarantine(frame).collect()}
    assert bad == {("repo", "repository", "bad_json"), ("nan", "repository", "bad_json"),
                   ("releases", "releases", "bad_json"), ("people", "contributors", "bad_json")}
