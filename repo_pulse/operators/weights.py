"""Weighted rows: one row standing for ``w`` identical rows, and its expansion back.

Jobs collapse repeated rows (a release re-listed by every run, repeated snapshots) into one
row with a weight, so joins and aggregations never multiply repeats. Where a result must list
every repeat, ``expand_weights`` turns the weights back into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_UNITS = 4096


def expand_weights(df: DataFrame, weight: str = "weight", unit: str | None = None,
                   chunk: int = CHUNK_UNITS) -> DataFrame:
    """One row per unit of ``weight`` (rows with a weight below 1 give none).

    A single row may stand for a large share of all rows, and exploding it in place would
    leave all its copies to one task. The weight is therefore first cut into chunks of at
    most ``chunk`` units, the chunks are dealt round-robin over the cluster's cores (the
    weighted rows are far fewer than their expansion, so this shuffle is small), and each
    chunk is expanded where it lands. ``unit``, if given, names a column numbering the
    copies of a row 1..weight; the ``weight`` column is kept.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    w = F.col(weight).cast("long")
    start = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    pieces = (df.where(w >= 1)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         ((w - 1) / chunk).cast("long"))))
              .repartition(cores))
    copies = pieces.withColumn(
        unit or "_copy",
        F.explode(F.sequence(start, F.least(start + F.lit(chunk - 1), w))))
    copies = copies.drop("_chunk")
    return copies if unit else copies.drop("_copy")
