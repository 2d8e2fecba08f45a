"""repo_pulse: Spark jobs that measure how software repositories gain users and contributors.

The package turns landed API responses (repository records, release pages and contributor
pages) into four stored tables, and computes trends, leaderboards and release-note experiments
over them. Everything is expressed as DataFrame operations so that Spark can plan, partition
and scale the work.

Layout:

- ``schemas``: the typed tables and the landed envelope record.
- ``sources``: readers and writers for stored tables, envelopes and the watchlist.
- ``functions``: column expressions (JSON field access, scores, rounding, t-test statistics).
- ``operators``: DataFrame -> DataFrame building blocks (parsing, merging, trends, ...).
- ``plans``: end-to-end jobs taking ``(spark, base_dir)`` that read the stored tables.
- ``streaming``: Structured Streaming versions of the collection jobs.
"""

__version__ = "0.1.0"
