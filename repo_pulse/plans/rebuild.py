"""Rebuilds the constrained store from table copies that enforce nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.operators import constraints
from repo_pulse.plans.inputs import Tables
from repo_pulse.sources.store import TableStore
from repo_pulse.sources.workspace import job_dir


def load_constrained(store: TableStore, tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """Load ``tables`` (repositories and facts by name) into an empty ``store``.

    Accepted rows of all tables become visible at once, after the rejected ones are written to
    ``quarantine``. Returns the load report, one row per table and repository.
    """
    judged, ids = {}, None
    for name in sorted(tables, key=lambda name: name != "repositories"):
        judged[name] = store.stage(f"judged_{name}", constraints.judge(name, tables[name], ids))
        if name == "repositories":
            ids = constraints.accepted(judged[name])
    reduce(DataFrame.union, [constraints.quarantined(n, rows) for n, rows in judged.items()]) \
        .write.partitionBy("table_name", "reason").parquet(quarantine)
    store.create({name: constraints.accepted(rows) for name, rows in judged.items()})
    return reduce(DataFrame.union, [constraints.load_report(n, rows) for n, rows in judged.items()])


def rebuild_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the stored tables of ``base_dir`` into a new constrained store with a quarantine."""
    t, out = Tables(spark, base_dir), job_dir(spark, "rebuild_store")
    return load_constrained(TableStore(spark, f"{out}/store"), {
        "repositories": t.repositories, "repo_snapshots": t.snapshots, "releases": t.releases,
        "contributors": t.contributors}, f"{out}/quarantine")


REBUILD_STORE_SQL = """
WITH r AS (SELECT *, length(name) > 255 OR length(full_name) > 255
                  OR length(coalesce(language, '')) > 100 AS long FROM repositories),
ok AS (SELECT repo_id FROM r WHERE NOT long),
facts AS (
  SELECT 'repo_snapshots' AS table_name, repo_id, false AS long,
         concat_ws('/', repo_id, snapshot_date) AS key FROM repo_snapshots
  UNION ALL
  SELECT 'releases', repo_id, length(coalesce(release_tag, '')) > 100
         OR length(coalesce(release_name, '')) > 255, NULL FROM releases
  UNION ALL
  SELECT 'contributors', repo_id, length(coalesce(username, '')) > 255,
         CASE WHEN username IS NOT NULL THEN concat_ws('/', repo_id, snapshot_date, username) END
  FROM contributors),
f AS (SELECT *, NOT long AND repo_id NOT IN (SELECT repo_id FROM ok) AS orphan FROM facts),
n AS (SELECT table_name, repo_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE long) AS too_long,
             COUNT(*) FILTER (WHERE orphan) AS orphan,
             COUNT(key) FILTER (WHERE NOT long AND NOT orphan)
               - COUNT(DISTINCT key) FILTER (WHERE NOT long AND NOT orphan) AS repeated
      FROM f GROUP BY ALL)
SELECT 'repositories' AS table_name, repo_id, CAST(NOT long AS BIGINT) AS accepted,
       CAST(long AS BIGINT) AS too_long, 0 AS orphan, 0 AS repeated FROM r
UNION ALL
SELECT table_name, repo_id, rows - too_long - orphan - repeated, too_long, orphan, repeated FROM n
"""
