"""Shared lines are dropped as a plain walk over all lines says."""

from collections import defaultdict

import numpy as np
import pytest

from repo_pulse.llm import perfect_hash
from repo_pulse.llm.line_dedup import drop_shared_lines

WHITE = " \t\n\x0b\x0c\r"
AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LICENCE = "Licensed under the same terms as ever"


def plain(rows, least=3):
    holders = defaultdict(list)
    keys = [[line.strip(WHITE).translate(AZ) for line in (text or "").split("\n")] for _, text in rows]
    for (doc_id, _), own in zip(rows, keys):
        for key in set(own):
            holders[key].append(doc_id)
    found = []
    for (doc_id, text), own in zip(rows, keys):
        gone = set()
        for key in own:
            ids = [i for i in holders[key] if i is not None]
            if len(key) >= 20 and len(holders[key]) >= least and ids and doc_id != max(ids):
                gone.add(key)
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, own) if key not in gone]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


ROWS = [(5, f"{LICENCE}\nown words\n \t{LICENCE.upper()}\r"), (9, f"a\n{LICENCE}"), (7, LICENCE), (1, None), (2, ""),
        (3, "\n\n"), (4, "short line\n" * 3), (6, "short line"), (8, "short line"),
        (10, "ÀÉ twice as much, not folded"), (11, "àé twice as much, not folded"), (12, "ÀÉ TWICE as much, not folded"),
        (13, "in two documents only, so it stays"), (14, "in two documents only, so it stays"),
        (None, f"{LICENCE}\nthese two rows have no id"), (None, "these two rows have no id"), (None, "these two rows have no id"),
        (20, "a repeated row with its long line"), (20, "a repeated row with its long line"), (20, "a repeated row with its long line"),
        (21, "one id, two texts\nboth hold this long line\n1"), (21, "both hold this long line\n2"), (15, "both hold this long line"),
        (30, "x" * 200_000), (31, "x" * 200_000 + "\nend"), (32, "x" * 200_000)]


@pytest.mark.parametrize("shard_lines", [2, 1000])
def test_shared_lines_are_dropped(spark, shard_lines):
    docs = spark.createDataFrame([(i, t, "clash", 5) for i, t in ROWS],
                                 "doc_id long, text string, line string, n_lines int")
    cut = drop_shared_lines(docs, shard_lines=shard_lines)
    assert cut.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cut.collect()]
    assert sorted(got, key=str) == plain(ROWS)


def test_no_documents_and_no_shared_lines(spark):
    docs = spark.createDataFrame([(1, "a line that nobody else has")], "doc_id long, text string")
    assert [tuple(r) for r in drop_shared_lines(docs).collect()] == [(1, "a line that nobody else has", 1, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    low, high = np.random.default_rng(n).integers(0, 2 ** 63, (2, n)).astype(np.uint64)
    low[: n // 2] = 7  # keys may share one half
    found = perfect_hash.PerfectHash(perfect_hash.build(low, high)).numbers(low, high)
    assert sorted(found) == list(range(n))
