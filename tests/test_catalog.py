"""Catalog tables: creation with defaults, an exact load round trip and the growth view."""

import datetime as dt
import os
import tempfile

from brute_trends import growth_rows
from comparisons import data_dir, norm_rows
from repo_pulse.plans import trends
from repo_pulse.plans.inputs import Tables
from repo_pulse.sources.catalog import create_store_tables, insert_rows, register_growth_view


def _fresh_database(spark, tag):
    location = os.path.join(tempfile.mkdtemp(prefix="run-catalog-"), tag)
    create_store_tables(spark, tag, location)
    return tag


def test_load_is_an_exact_round_trip(spark):
    t = Tables(spark, data_dir("odd"))
    db = _fresh_database(spark, "rp_round_trip")
    sources = {"repositories": t.repositories, "repo_snapshots": t.snapshots,
               "releases": t.releases, "contributors": t.contributors}
    for table, rows in sources.items():
        insert_rows(spark, db, table, rows)
    for table, rows in sources.items():
        back = spark.table(f"{db}.{table}").select(*rows.columns)
        assert norm_rows(back.collect()) == norm_rows(rows.collect()), table


def test_creating_twice_keeps_rows(spark):
    t = Tables(spark, data_dir("sf0.001"))
    db = _fresh_database(spark, "rp_twice")
    insert_rows(spark, db, "repositories", t.repositories)
    create_store_tables(spark, db)
    assert spark.table(f"{db}.repositories").count() == t.repositories.count()


def test_omitted_columns_take_defaults(spark):
    db = _fresh_database(spark, "rp_defaults")
    # Two made-up rows that leave out the defaulted columns.
    snaps = spark.createDataFrame([(1, dt.date(2024, 1, 2))], "repo_id bigint, snapshot_date date")
    rels = spark.createDataFrame([(1, "v1.0", 12)],
                                 "repo_id bigint, release_tag string, body_length int")
    insert_rows(spark, db, "repo_snapshots", snaps)
    insert_rows(spark, db, "releases", rels)
    s = spark.table(f"{db}.repo_snapshots").collect()[0]
    assert (s.stars, s.forks, s.open_issues, s.watchers) == (0, 0, 0, 0)
    r = spark.table(f"{db}.releases").collect()[0]
    assert r.is_prerelease is False and r.collected_at is not None
    assert r.release_name is None


def test_snapshot_table_is_partitioned_by_date(spark):
    db = _fresh_database(spark, "rp_partitions")
    insert_rows(spark, db, "repo_snapshots", Tables(spark, data_dir("sf0.001")).snapshots)
    parts = spark.sql(f"SHOW PARTITIONS {db}.repo_snapshots").count()
    assert parts == Tables(spark, data_dir("sf0.001")).snapshots \
        .select("snapshot_date").distinct().count()


def test_growth_view_equals_a_walk_over_the_rows(spark):
    df = trends.catalog_growth_view(spark, data_dir("sf0.01"))
    assert norm_rows(map(tuple, df.collect())) == norm_rows(growth_rows(data_dir("sf0.01")))
    assert spark.catalog.tableExists("weekly_growth")


def test_view_reads_tables_as_they_are(spark):
    db = _fresh_database(spark, "rp_lazy_view")
    t = Tables(spark, data_dir("sf0.001"))
    insert_rows(spark, db, "repositories", t.repositories)
    view = register_growth_view(spark, db, "growth_view_lazy")
    assert view.count() == 0
    insert_rows(spark, db, "repo_snapshots", t.snapshots)
    spark.catalog.refreshTable(f"{db}.repo_snapshots")
    assert spark.table("growth_view_lazy").count() > 0
