"""Readers and writers: stored tables, landed envelopes, the watchlist and job output folders."""

from repo_pulse.sources.tables import (
    read_table,
    table_path,
    read_jdbc_table,
)
from repo_pulse.sources.workspace import job_dir, work_root

__all__ = ["read_table", "table_path", "read_jdbc_table", "job_dir", "work_root"]
