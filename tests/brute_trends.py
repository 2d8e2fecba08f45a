"""Growth and trend rows computed by walking over the stored snapshots in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb


def _rows(base: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"FROM '{os.path.join(base, table)}.parquet' SELECT {columns}").fetchall()


def _minus(a, b):
    return None if a is None or b is None else a - b


def _series(base: str):
    """(repository, its snapshots by date) for every repository row."""
    snapshots = defaultdict(list)
    for repo_id, *rest in _rows(base, "repo_snapshots", "repo_id, snapshot_date, stars, forks, open_issues"):
        snapshots[repo_id].append(tuple(rest))
    for repo_id, name, language in _rows(base, "repositories", "repo_id, full_name, language"):
        yield repo_id, name, language, sorted(snapshots[repo_id], key=lambda r: r[0])


def growth_rows(base: str) -> list[tuple]:
    found = []
    for _, name, _, series in _series(base):
        last = None
        for day, stars, forks, _ in series:
            found.append((name, day, stars, forks, last, _minus(stars, last)))
            last = stars
    return found


def trend_rows(base: str, window: int = 7) -> list[tuple]:
    by_name = defaultdict(list)
    for repo_id, name, language, series in _series(base):
        last = (None, None)
        for at, (day, stars, forks, issues) in enumerate(series):
            score = None if stars is None or forks is None else (6 * stars + 4 * forks) / 10
            by_name[name].append(((day, repo_id, at), (
                name, language, day, stars, forks, issues, _minus(stars, last[0]),
                _minus(forks, last[1]), score)))
            last = (stars, forks)
    found = []
    for rows in by_name.values():
        rows.sort(key=lambda r: r[0])
        for at, (_, row) in enumerate(rows):
            gains = [r[6] for _, r in rows[max(0, at - window + 1):at + 1] if r[6] is not None]
            found.append((*row, sum(gains) / len(gains) if gains else None))
    return found
