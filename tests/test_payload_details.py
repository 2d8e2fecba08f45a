"""Accounts and release notes against a walk over the landed payloads."""

import datetime as dt
import json
import re

import pytest

import brute_ingest as B
from comparisons import data_dir, norm_rows
from repo_pulse.operators import ingest, payload_details
from repo_pulse.plans import releases
from repo_pulse.schemas import ENVELOPES, REPO_SNAPSHOTS
from repo_pulse.sources.envelopes import read_envelopes
from repo_pulse.sources.tables import read_table


def _parsed(spark, folder):
    """Outcome and raw bodies of every envelope."""
    for row in read_envelopes(spark, data_dir(folder)).collect():
        yield row, B.parse(tuple(row))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_note_detail(spark, folder):
    stars = {(r.repo_id, r.snapshot_date): r.stars for r in read_table(spark, data_dir(folder), "repo_snapshots").collect()}
    latest = {}
    for row, outcome in _parsed(spark, folder):
        for repo_id, position, tag, _, published, length, prerelease, collected_at in outcome["releases"]:
            element = json.loads(row.releases_json)[position - 1]
            if prerelease is False and length > 0 and element.get("id") is not None:
                listing = (collected_at, published, tag or "", element["body"])
                key = (repo_id, element["id"])
                latest[key] = max(latest.get(key, listing), listing)
    want = []
    for (repo_id, release_id), (_, published, tag, notes) in latest.items():
        date, lines = published.date(), [line.lstrip(" ") for line in notes.split("\n")]
        a, b = stars.get((repo_id, date)), stars.get((repo_id, date + dt.timedelta(days=7)))
        want.append((repo_id, release_id, tag or None, date, len(notes), sum(bool(re.match("#{1,6} ", x)) for x in lines),
                     sum(x[:2] in ("- ", "* ", "+ ") for x in lines), None if a is None or b is None else b - a))
    got = releases.release_note_detail(spark, data_dir(folder)).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(want) and want


def test_lines_end_at_line_feeds_only(spark):
    # Made-up notes.
    notes = "# a\r# no\n  ### b\n####### no\n#no\n- x - no\n * y\n+ z\n-no\n\t- no\n"
    repo = {"id": 1, "name": "a", "full_name": "a/a", "created_at": "2024-01-01", "stargazers_count": 1,
            "forks_count": 1, "open_issues_count": 1, "watchers_count": 1}
    release = {"id": 5, "tag_name": "v1", "published_at": "2024-06-01T00:00:00Z", "body": notes}
    row = ("a/a", "2024-06-25T03:00:00Z", 200, json.dumps(repo), 200, json.dumps([release]), 200, "[]")
    parsed = ingest.parse_envelopes(spark.createDataFrame([row], ENVELOPES), details=True)
    found = payload_details.release_note_detail(parsed, spark.createDataFrame([], REPO_SNAPSHOTS)).first()
    assert (found.headings, found.list_items, found.note_length, found.stars_gained) == (2, 3, len(notes), None)
