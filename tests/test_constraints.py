"""The constrained load against reference SQL and a hand-made cascade of rejections."""

import datetime as dt
import json

import pytest

from comparisons import assert_same_rows, data_dir
from repo_pulse.plans import rebuild


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, folder):
    assert assert_same_rows(rebuild.rebuild_store(spark, data_dir(folder)), rebuild.REBUILD_STORE_SQL,
                            data_dir(folder)) > 0
