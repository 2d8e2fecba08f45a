"""Data behind the dashboard: the name selector, the default selection and chart series.

The dashboard itself (page, widgets, drawing) is not part of this library; these functions
compute everything it shows, as DataFrames a front end can read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SELECTION_SIZE = 3


def repository_names(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Distinct full names of repositories that have at least one snapshot."""
    return (repositories.join(snapshots.select("repo_id"), "repo_id", "left_semi")
            .select("full_name").distinct())


def default_selection(names: DataFrame, size: int = DEFAULT_SELECTION_SIZE) -> DataFrame:
    """The first ``size`` names in binary (code point) order, numbered from 1."""
    first = names.orderBy("full_name").limit(size)
    return first.select(
        F.row_number().over(Window.orderBy("full_name")).cast("int").alias("position"),
        "full_name")


def select_names(rows: DataFrame, selection: DataFrame | Iterable[str]) -> DataFrame:
    """Rows whose full_name is in ``selection`` (a list of names or a name column)."""
    if isinstance(selection, DataFrame):
        return rows.join(selection.select("full_name"), "full_name", "left_semi")
    return rows.where(F.col("full_name").isin(list(selection)))


def chart_series(summary: DataFrame, selected: DataFrame, record: DataFrame) -> DataFrame:
    """Every series the dashboard draws, as one tidy table of (chart, series, x, y)."""
    score = summary.select(F.lit("score_by_repository").alias("chart"),
                           F.col("language").alias("series"), F.col("full_name").alias("x"),
                           F.col("penetration_score").cast("double").alias("y"))
    day = F.date_format("snapshot_date", "yyyy-MM-dd")
    stars = selected.select(F.lit("stars_over_time").alias("chart"),
                            F.col("full_name").alias("series"), day.alias("x"),
                            F.col("stars").cast("double").alias("y"))
    momentum = selected.select(F.lit("momentum_over_time").alias("chart"),
                               F.col("full_name").alias("series"), day.alias("x"),
                               F.col("star_momentum").cast("double").alias("y"))
    arms = record.where(F.col("error").isNull()).select(F.explode(F.array(
        F.struct(F.lit("A").alias("series"), F.col("group_a_label").alias("x"),
                 F.col("group_a_mean").alias("y")),
        F.struct(F.lit("B").alias("series"), F.col("group_b_label").alias("x"),
                 F.col("group_b_mean").alias("y")))).alias("a"))
    arms = arms.select(F.lit("arm_means").alias("chart"), "a.series", "a.x",
                       F.col("a.y").cast("double").alias("y"))
    return score.unionByName(stars).unionByName(momentum).unionByName(arms)
