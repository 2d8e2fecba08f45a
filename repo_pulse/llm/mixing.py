"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Among all rates that give
every source its target number of words, those closest to the base rates are exponentially tilted
ones: ``base * exp(tilt of the source)``, up to the largest rate allowed. The tilts solve a convex
problem by Newton's method; each iteration is one aggregation over a histogram of documents.
Divergence is counted per word, so that long and short documents are treated alike. Rates are then
rounded into whole copies whose words add up to the target; what is then missing is made up by the
documents that fit best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.llm.shared import materialize

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 64
ROUNDS = 30
FITS = 8


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, weights: tuple[int, ...], share: float,
              most: float) -> DataFrame:
    """Add ``target`` to a table of sources (``key, source_size``).

    Sources in order of ``key`` have the repeating ``weights`` and share ``share`` times all
    words. No target exceeds ``most`` times its source; what it would get beyond is shared by
    weight among the others.
    """
    order = Window.orderBy("key")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of cap / weight; the level is the first that holds.
    full = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    found = capped.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                              F.struct((F.col("cap") / F.col("weight")).alias("at"), "level")))
        .over(Window.partitionBy())["level"])
    return found.select("key", "source_size", F.least(
        "cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def tilts(classes: DataFrame, targets: DataFrame, most: float, rounds: int = ROUNDS) -> DataFrame:
    """``key, tilt``: the exponents with which each source's words reach its target.

    ``classes`` counts documents by source: ``key, base, words`` (words of all documents with that
    base rate). Newton's method runs for all sources at once, on the logarithm of their words (which is
    straight in the tilt until rates reach ``most``), and stops when every target is met.
    """
    state = targets.select("key", "target", F.lit(0.0).alias("tilt"))
    for _ in range(rounds):
        rate = F.col("base") * F.exp("tilt")
        sums = classes.join(state, "key").groupBy("key", "target", "tilt").agg(
            F.sum(F.col("words") * F.least(rate, F.lit(most))).alias("got"),
            F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"))
        miss = F.col("got") - F.col("target")
        done = (F.abs(miss) <= 1e-9 * F.col("target")) | (F.col("slope") <= 0) & (miss <= 0)
        step = F.when(done, 0.0).when(F.col("slope") <= 0, 0.5).otherwise(
            F.greatest(F.lit(-2.0), F.least(
                F.lit(2.0), F.log(F.col("got") / F.col("target")) * F.col("got") / F.col("slope"))))
        state = materialize(sums.select("key", "target", (F.col("tilt") - step).alias("tilt"),
                                        done.alias("done")), "mix-tilts")
        if state.where("NOT done").isEmpty():
            break
        state = state.drop("done")
    return state.select("key", "tilt")


def _take(rows: DataFrame, budget: DataFrame) -> DataFrame:
    """Mark (``extra``) the rows of each source, in order of ``turn``, that fit its budget of words.

    Sources are cut into ranges of ``turn`` whose sums are known first, so a large source is
    spread over many tasks.
    """
    open_rows = rows.join(budget, "key").withColumn(
        "free", ~F.col("extra") & (F.col("size") <= F.col("left")) & F.col("turn").isNotNull())
    words = F.when(F.col("free"), F.col("size")).otherwise(0)
    part = F.least(F.floor(F.col("turn") * (PARTS // 2)), F.lit(PARTS)).cast("int")
    open_rows = open_rows.withColumn("words", words).withColumn("part", F.coalesce(part, F.lit(-1)))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = open_rows.groupBy("key", "part").agg(F.sum("words").alias("sum")).select(
        "key", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("words").over(Window.partitionBy("key", "part").orderBy("turn", "doc_id", "row"))
    return open_rows.withColumn("so_far", so_far).join(starts, ["key", "part"]).select(
        *[c for c in rows.columns if c != "extra"],
        (F.col("extra") | F.col("free") & (F.col("before") + F.col("so_far") <= F.col("left")))
        .alias("extra"))


def row_hash() -> Column:
    """Tells the documents of a mix apart; equal ones have the same hash."""
    return F.xxhash64("doc_id", "text", "source")


def _fit(state: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Take one more copy of the document, in each source, that brings it nearest to its target.

    Equal rows are taken together. A source stays as it is if every document would lead away.
    """
    copies = F.col("whole") + F.col("extra").cast("int")
    left = state.groupBy("key").agg(F.sum(F.col("size") * copies).alias("got")).join(targets, "key").select(
        "key", (F.col("target") - F.col("got")).alias("left"))
    free = state.where((F.col("size") > 0) & (F.col("base") > 0)).groupBy("key", "row").agg(
        F.sum("size").alias("words"), F.max(copies).alias("copies")).where(F.col("copies") < most)
    miss = F.abs(F.col("left") - F.col("words"))
    best = free.join(left, "key").where(miss < F.abs("left")).groupBy("key").agg(
        F.min(F.struct(miss.alias("miss"), "row"))["row"].alias("_best"))
    more = F.coalesce(F.col("row") == F.col("_best"), F.lit(False)).cast("int")
    return state.join(best, "key", "left").withColumn("whole", F.col("whole") + more).drop("_best")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        most: int = 2, base: str | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken, row`` for every row of ``docs``.

    Sizes count words. ``share_out`` sets the targets from the sources' names (null last).
    ``copies`` (0 to ``most``) is how often the mix takes the document and ``taken`` the words that
    makes. ``base`` names a column of base rates, by default 1 for all; null or negative ones count
    as 0. The same rows give the same mix. An empty text is taken 0 times. ``row`` is the document's
    ``row_hash``.
    """
    key = F.when(F.col("source").isNull(), "b").otherwise(F.concat(F.lit("a"), F.col("source")))
    rate = F.greatest(F.coalesce(F.col(base).cast("double"), F.lit(0.0)), F.lit(0.0)) if base \
        else F.lit(1.0)
    rows = materialize(docs.select(
        "doc_id", key.alias("key"), word_count(F.col("text")).alias("size"), rate.alias("base"),
        row_hash().alias("row")), "mix-sizes")
    targets = materialize(share_out(rows.groupBy("key").agg(F.sum("size").alias("source_size")),
                                    weights, share, most), "mix-targets")
    classes = materialize(rows.groupBy("key", "base").agg(F.sum("size").alias("words")), "mix-classes")
    tilt = tilts(classes, targets, most)
    chance = (F.xxhash64("doc_id", "row").bitwiseAND(F.lit((1 << 53) - 1)) + 1) / float(1 << 53)
    rated = rows.join(tilt, "key").withColumn(
        "rate", F.least(F.col("base") * F.exp("tilt"), F.lit(float(most)))).withColumn(
        "whole", F.floor(F.col("rate") + 1e-9)).withColumn(
        "part_rate", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    # A small turn is likelier the larger the fraction, which makes it the chance of a copy.
    state = rated.select("doc_id", "row", "key", "size", "base", "whole", F.when(
        (F.col("part_rate") > 1e-9) & (F.col("size") > 0), chance / F.col("part_rate")).alias("turn"),
        F.lit(False).alias("extra"))
    for _ in range(3):
        state = materialize(state, "mix-copies")
        got = state.groupBy("key").agg(F.sum(
            F.col("size") * (F.col("whole") + F.col("extra").cast("int"))).alias("got"))
        budget = got.join(targets, "key").select("key", (F.col("target") - F.col("got")).alias("left"))
        state = _take(state, budget)
    for _ in range(FITS):
        state = _fit(materialize(state, "mix-copies"), targets, most)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("int")).otherwise(0)
    return materialize(state, "mix-copies").join(targets, "key").select(
        "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"), "row")
