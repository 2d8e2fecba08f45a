"""Exact ranks within groups too large for one task.

``F.rank().over(Window.partitionBy(g).orderBy(...))`` sorts each group in a single task, so a
group holding millions of rows (every repository on one date) is one long task, and there
are only as many tasks as groups. ``rank_desc`` gives the same ranks without that:

1. Rows are counted per (group, value), combined map-side, so a value shared by a large share
   of the rows (ties) becomes one row with a count.
2. Approximate quantiles of the distinct values per group (a mergeable sketch) cut each
   group into ``buckets`` value ranges. Equal values always fall in the same range.
3. Per (group, range) totals are small (groups x buckets rows); a running sum over them gives
   each range's offset: how many rows of the group hold a larger value.
4. Within a range, a running sum of counts over the values in descending order gives how
   many rows hold a larger value inside the range.

rank = 1 + offset + rows above within the range, which is SQL ``RANK()``: equal values share
a rank and the next rank skips. The quantiles only balance the work; they never change a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def rank_desc(df: DataFrame, group: str, value: str, rank_col: str = "rank",
              buckets: int = DEFAULT_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """``df`` with ``rank_col``: the rank of ``value`` (descending) within ``group``.

    Rows whose ``value`` is NULL get a NULL rank and are not counted for other rows.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(group, value).agg(F.count("*").alias("_n"))
    if buckets > 1:
        cuts = [i / buckets for i in range(1, buckets)]
        bounds = counts.groupBy(group).agg(
            F.percentile_approx(value, cuts, accuracy).alias("_bounds"))
        # Range 0 holds the largest values: the number of cut points above the value.
        ranged = counts.join(bounds, group).select(
            group, value, "_n",
            F.size(F.filter("_bounds", lambda b: b > F.col(value))).alias("_range"))
    else:
        ranged = counts.withColumn("_range", F.lit(0))
    before = Window.unboundedPreceding, -1
    offsets = (ranged.groupBy(group, "_range").agg(F.sum("_n").alias("_total"))
               .select(group, "_range", F.coalesce(
                   F.sum("_total").over(Window.partitionBy(group).orderBy("_range")
                                        .rowsBetween(*before)), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(group, "_range").orderBy(F.desc(value)).rowsBetween(*before)
    ranks = (ranged.select(group, value, "_range",
                           F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_above"))
             .join(offsets, [group, "_range"])
             .select(group, value, (F.lit(1) + F.col("_offset") + F.col("_above"))
                     .cast("int").alias(rank_col)))
    return df.join(ranks, [group, value], "left")
