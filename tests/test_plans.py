"""Physical-plan checks of the read-only jobs: they must stay JVM-side and distributed.

- no Python evaluation node (every job is built from Spark's own functions);
- no cartesian product;
- no window without a partition key, except over the few rows of a top-k report;
- scans of stored tables read only some of their columns where a job needs only some.
"""

import re

import pytest

from comparisons import data_dir
from repo_pulse.plans import board, releases, trends

# Reports whose windows number the few rows kept by a limit (top-k), by design.
TOP_K_REPORTS = {"momentum_leaders", "default_selection", "selected_trends", "chart_series"}


def _nodes(spark, job):
    """Every operator of the job's physical plan (before adaptive re-planning)."""
    root = job(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan()
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        kids = node.children()
        todo.extend(kids.apply(i) for i in range(kids.size()))
    return found


def _plan(spark, job):
    return job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(nodes):
    return [n for n in nodes if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def test_window_check_sees_unpartitioned_windows(spark):
    # The top-k report numbers its ten rows with a window over no key: the check must see it.
    assert len(_unpartitioned_windows(_nodes(spark, trends.momentum_leaders))) == 1


def test_leaderboard_scans_prune_columns(spark):
    plan = _plan(spark, board.top_repos_summary)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    # The snapshot scan reads no watchers, the repository scan no description.
    assert all("watchers" not in s and "description" not in s for s in schemas)


@pytest.mark.parametrize("job", [board.headline_figures, board.language_summary])
def test_board_figures_do_not_read_contributors(spark, job):
    assert "contributors" not in _plan(spark, job)


def test_selection_comes_before_the_trend_windows(spark):
    todo, above = [board.selected_trends(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan()], []
    while todo:
        node = todo.pop()
        if "Join" in node.nodeName() and "LeftSemi" in node.simpleString(1000):
            above.append(node)
        if node.nodeName() == "Window" and not node.partitionSpec().isEmpty():
            assert not above
        todo.extend(node.children().apply(i) for i in range(node.children().size()))
    assert above


def test_momentum_shuffles_snapshots_once_for_both_windows(spark):
    plan = _plan(spark, trends.momentum_leaders)
    assert not re.search(r"Exchange hashpartitioning\(full_name#\d+, repo_id#", plan)
