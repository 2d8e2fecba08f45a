"""Landed envelopes -> typed observations.

A collection run asks the host for a repository record, the first page of its releases and
the first page of its contributors, and stores them in four stages: repository, snapshot,
releases, contributors. A stage fails when its response is missing, an HTTP error, not JSON
of the expected shape, or carries a value the store would reject; later stages are then
skipped while earlier ones stay stored.

``parse_envelopes`` evaluates all of that in one narrow pass (no shuffle): each body is
parsed once, the stage outcome is a ``when`` chain, and the kept release and contributor
elements become arrays of typed structs. The other functions project that parsed frame into
the rows of each stored table and into the run report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.functions import jsonfields as J
from repo_pulse.schemas import (
    CONTRIBUTOR_PAGE,
    MAX_LANGUAGE,
    MAX_NAME,
    MAX_RELEASE_NAME,
    MAX_TAG,
    MAX_USERNAME,
    RELEASE_PAGE,
)

STAGES = ("repository", "snapshot", "releases", "contributors")
COUNTERS = {
    "stars": "stargazers_count",
    "forks": "forks_count",
    "open_issues": "open_issues_count",
    "watchers": "watchers_count",
}

REPORT_COLUMNS = ["requested_name", "collected_at", "repo_id", "failed_stage",
                  "releases_kept", "contributors_kept"]


def watchlisted(envelopes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Envelopes whose ``requested_name`` equals a watchlist name exactly.

    A semi join: a name listed twice does not duplicate envelopes, and repeated envelope
    rows are all kept.
    """
    return envelopes.join(watchlist.select("requested_name"), "requested_name", "left_semi")


def _ok(status: Column) -> Column:
    return status.isNotNull() & (status < 400)


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _release_published(e: Column) -> Column:
    """Raw published_at of a release element is present and non-empty."""
    pub = J.raw(e, "published_at")
    return _false_if_null(pub.isNotNull() & (pub != ""))


def _release_invalid(e: Column) -> Column:
    """A published element the store would reject: over-long tag or name, bad timestamp."""
    pub = J.raw(e, "published_at")
    bad = ((J.code_points(J.raw(e, "tag_name")) > MAX_TAG)
           | (J.code_points(J.raw(e, "name")) > MAX_RELEASE_NAME)
           | J.utc_text_to_timestamp(pub).isNull())
    return _release_published(e) & _false_if_null(bad)


def _contributor_invalid(e: Column) -> Column:
    """A contributor element the store would reject: over-long login, non-integer count."""
    bad = ((J.code_points(J.raw(e, "login")) > MAX_USERNAME)
           | ~J.is_int_or_null(e, "contributions"))
    return _false_if_null(bad)


def _release_row(e: Column, i: Column, details: bool) -> Column:
    more = [J.as_long(e, "id").alias("release_id"), J.raw(e, "body").alias("notes")] if details else []
    return F.struct(
        (i + 1).cast("int").alias("position"),
        J.raw(e, "tag_name").alias("release_tag"),
        J.raw(e, "name").alias("release_name"),
        J.utc_text_to_timestamp(J.raw(e, "published_at")).alias("published_at"),
        F.coalesce(J.code_points(J.raw(e, "body")), F.lit(0)).cast("int").alias("body_length"),
        F.when(J.has(e, "prerelease"), J.raw(e, "prerelease").try_cast("boolean"))
         .otherwise(F.lit(False)).alias("is_prerelease"),
        _release_published(e).alias("_published"), *more,
    )


def _contributor_row(e: Column, i: Column, details: bool) -> Column:
    more = [J.as_long(e, "id").alias("account_id"), J.raw(e, "type").alias("account_type")] if details else []
    return F.struct(
        (i + 1).cast("int").alias("position"),
        J.raw(e, "login").alias("username"),
        F.when(J.has(e, "contributions"), J.as_int(e, "contributions"))
         .otherwise(F.lit(0)).alias("contributions"), *more,
    )


def parse_envelopes(envelopes: DataFrame, release_page: int = RELEASE_PAGE,
                    contributor_page: int = CONTRIBUTOR_PAGE, details: bool = False) -> DataFrame:
    """One row per envelope row with its stage outcome and typed payload values.

    Columns: requested_name, collected_at_text, collected_at, snapshot_date, repo_id, name,
    full_name, description, language, created_at, stars, forks, open_issues, watchers,
    releases (array of release structs), contributors (array of contributor structs),
    failed_stage, releases_kept, contributors_kept.

    ``release_page`` and ``contributor_page`` are the page sizes the collector requested:
    only that many leading elements of each array count, in array order. With ``details``, releases
    also have their ``release_id`` and ``notes``, and contributors their ``account_id`` and ``account_type``.
    """
    parsed = envelopes.select(
        "requested_name",
        F.col("collected_at").alias("collected_at_text"),
        "repo_status", "releases_status", "contributors_status",
        J.parse_object(F.col("repo_json")).alias("_repo"),
        J.parse_array_of_objects(F.col("releases_json"), release_page).alias("_rel"),
        J.parse_array_of_objects(F.col("contributors_json"), contributor_page).alias("_con"),
    )
    repo = F.col("_repo")
    repo_id = J.as_long(repo, "id")
    name, full_name = J.raw(repo, "name"), J.raw(repo, "full_name")
    language = J.raw(repo, "language")
    created_raw = J.raw(repo, "created_at")
    created_at = J.utc_text_to_timestamp(created_raw)

    repo_ok = _false_if_null(
        _ok(F.col("repo_status")) & repo.isNotNull()
        & J.has(repo, "id") & J.has(repo, "name") & J.has(repo, "full_name")
        & J.has(repo, "created_at")
        & repo_id.isNotNull() & name.isNotNull() & full_name.isNotNull()
        & (J.code_points(name) <= MAX_NAME) & (J.code_points(full_name) <= MAX_NAME)
        & (language.isNull() | (J.code_points(language) <= MAX_LANGUAGE))
        & (created_raw.isNull() | created_at.isNotNull()))
    snapshot_ok = F.lit(True)
    for key in COUNTERS.values():
        snapshot_ok = snapshot_ok & J.has(repo, key) & J.is_int_or_null(repo, key)
    snapshot_ok = _false_if_null(snapshot_ok)
    releases_ok = _false_if_null(
        _ok(F.col("releases_status")) & F.col("_rel").isNotNull()
        & ~F.exists("_rel", _release_invalid))
    contributors_ok = _false_if_null(
        _ok(F.col("contributors_status")) & F.col("_con").isNotNull()
        & ~F.exists("_con", _contributor_invalid))

    flagged = parsed.select(
        "*",
        repo_ok.alias("_repo_ok"),
        (repo_ok & snapshot_ok).alias("_snapshot_ok"),
        (repo_ok & snapshot_ok & releases_ok).alias("_releases_ok"),
        (repo_ok & snapshot_ok & releases_ok & contributors_ok).alias("_contributors_ok"),
    )
    ok = {s: F.col(f"_{s}_ok") for s in ("repo", "snapshot", "releases", "contributors")}
    failed_stage = (F.when(~ok["repo"], "repository").when(~ok["snapshot"], "snapshot")
                    .when(~ok["releases"], "releases").when(~ok["contributors"], "contributors"))
    collected_at = J.utc_text_to_timestamp(F.col("collected_at_text"))

    releases = F.transform(
        F.filter(F.transform("_rel", lambda e, i: _release_row(e, i, details)), lambda r: r["_published"]),
        lambda r: r.dropFields("_published"))
    contributors = F.transform("_con", lambda e, i: _contributor_row(e, i, details))

    staged = flagged.select(
        "requested_name", "collected_at_text",
        collected_at.alias("collected_at"),
        F.to_date(collected_at).alias("snapshot_date"),
        F.when(ok["repo"], repo_id).alias("repo_id"),
        F.when(ok["repo"], name).alias("name"),
        F.when(ok["repo"], full_name).alias("full_name"),
        F.when(ok["repo"], J.raw(repo, "description")).alias("description"),
        F.when(ok["repo"], language).alias("language"),
        F.when(ok["repo"], created_at).alias("created_at"),
        *[F.when(ok["snapshot"], J.as_int(repo, key)).alias(col)
          for col, key in COUNTERS.items()],
        F.when(ok["releases"], releases).alias("releases"),
        F.when(ok["contributors"], contributors).alias("contributors"),
        failed_stage.alias("failed_stage"),
    )
    return staged.withColumns({
        "releases_kept": F.when(F.col("releases").isNull(), F.lit(0))
        .otherwise(F.size("releases")).cast("int"),
        "contributors_kept": F.when(F.col("contributors").isNull(), F.lit(0))
        .otherwise(F.size("contributors")).cast("int"),
    })


def evaluated_once(parsed: DataFrame, *cols: str) -> DataFrame:
    """Columns ``cols`` of ``parsed``, each row re-emitted by a one-row generator.

    The optimizer pushes a filter through projections by substituting the definitions of
    the columns it reads, so a ``where`` on a parsed column (or a not-null filter inferred
    for a join key or an ``explode``) would evaluate ``from_json`` again for every
    reference to the parsed body: hundreds of times per row. A filter on a generator's
    output cannot move below the generator, so parsing stays below it, once per row.
    Only ``cols`` are carried, so parsing work for other columns is still pruned away.
    Use it before filtering parsed envelopes; aggregations need no such care.
    """
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def passed(stage: str) -> Column:
    """True for envelopes whose ``stage`` succeeded (no failure at or before it)."""
    upto = list(STAGES[: STAGES.index(stage) + 1])
    return F.col("failed_stage").isNull() | ~F.col("failed_stage").isin(upto)


def repository_rows(parsed: DataFrame) -> DataFrame:
    """Typed repository rows of envelopes whose repository stage succeeded."""
    cols = ["repo_id", "name", "full_name", "description", "language", "created_at",
            "collected_at"]
    return evaluated_once(parsed, *cols, "failed_stage").where(passed("repository")) \
        .select(*cols)


def snapshot_rows(parsed: DataFrame) -> DataFrame:
    """Dated counter rows of envelopes whose snapshot stage succeeded."""
    cols = ["repo_id", "snapshot_date", "stars", "forks", "open_issues", "watchers",
            "collected_at"]
    return evaluated_once(parsed, *cols, "failed_stage").where(passed("snapshot")) \
        .select(*cols)


def release_rows(parsed: DataFrame) -> DataFrame:
    """One row per kept release element of envelopes whose releases stage succeeded."""
    return (evaluated_once(parsed, "repo_id", "collected_at", "failed_stage", "releases")
            .where(passed("releases"))
            .select("repo_id", "collected_at", F.explode("releases").alias("r"))
            .select("repo_id", "r.position", "r.release_tag", "r.release_name",
                    "r.published_at", "r.body_length", "r.is_prerelease", "collected_at"))


def contributor_rows(parsed: DataFrame) -> DataFrame:
    """One row per counted contributor element of fully successful envelopes."""
    return (evaluated_once(parsed, "repo_id", "snapshot_date", "collected_at", "failed_stage",
                           "contributors")
            .where(passed("contributors"))
            .select("repo_id", "snapshot_date", "collected_at",
                    F.explode("contributors").alias("c"))
            .select("repo_id", "c.position", "c.username", "c.contributions",
                    "snapshot_date", "collected_at"))


def run_report(parsed: DataFrame) -> DataFrame:
    """Outcome of each envelope: failed stage (NULL on success) and rows kept per list."""
    return parsed.select(*REPORT_COLUMNS)


def outcome() -> Column:
    """The failed stage, or 'none' when every stage succeeded."""
    return F.coalesce(F.col("failed_stage"), F.lit("none"))
