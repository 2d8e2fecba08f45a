"""Typed schemas of the stored tables and of the landed envelope record."""

from pyspark.sql import types as T

REPOSITORIES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

REPO_SNAPSHOTS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("forks", T.IntegerType()),
    T.StructField("open_issues", T.IntegerType()),
    T.StructField("watchers", T.IntegerType()),
])

RELEASES = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("release_tag", T.StringType()),
    T.StructField("release_name", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("body_length", T.IntegerType()),
    T.StructField("is_prerelease", T.BooleanType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

CONTRIBUTORS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("contributions", T.IntegerType()),
    T.StructField("snapshot_date", T.DateType()),
])

# One row per collection run and requested name: the three raw API answers as landed.
ENVELOPES = T.StructType([
    T.StructField("requested_name", T.StringType()),
    T.StructField("collected_at", T.StringType()),
    T.StructField("repo_status", T.IntegerType()),
    T.StructField("repo_json", T.StringType()),
    T.StructField("releases_status", T.IntegerType()),
    T.StructField("releases_json", T.StringType()),
    T.StructField("contributors_status", T.IntegerType()),
    T.StructField("contributors_json", T.StringType()),
])

WATCHLIST = T.StructType([T.StructField("requested_name", T.StringType())])

TABLE_SCHEMAS = {
    "repositories": REPOSITORIES,
    "repo_snapshots": REPO_SNAPSHOTS,
    "releases": RELEASES,
    "contributors": CONTRIBUTORS,
    "landed_envelopes": ENVELOPES,
    "watchlist": WATCHLIST,
}

# Column length limits of the store, in code points.
MAX_NAME = 255
MAX_LANGUAGE = 100
MAX_TAG = 100
MAX_RELEASE_NAME = 255
MAX_USERNAME = 255

# Page sizes the collector requests: the first page of releases and of contributors.
RELEASE_PAGE = 30
CONTRIBUTOR_PAGE = 50
