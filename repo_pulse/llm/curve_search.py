"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves, each over
other projections and a shifted grid. Spark range-partitions every ordering by curve key and cuts
it into blocks. A query first meets the blocks around its own place on every curve; merging these
windows gives it a good lower bound for its k-th best score. A block of the first curve elsewhere
is then compared only if its centre and radius allow a better score, so results are exact
whatever the data look like. On vectors with structure most blocks are ruled out; on isotropic
ones in many dimensions no ordering can rule out much.

Equal vectors are one entry with their smallest ids, as no result can need more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_pulse.llm.shared import materialize

CURVES, DIMENSIONS, BITS = 3, 6, 8
BLOCK, PACK = 512, 2048
BLOCKS = "curve int, name long, low long, vectors binary, ids array<array<long>>, " \
         "asked_vectors binary, asked array<long>"
FOUND = "asked long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of grid cells (``n`` rows of coordinates under ``2 ** bits``) on a Hilbert curve.

    Follows Skilling's bitwise transform from axes to the transposed index.
    """
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] = np.where(high, x[0] ^ (bit - 1), x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> b & 1
    return key


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, "<f8").reshape(rows, -1)


def _entries(table: DataFrame, k: int, every: int) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors (as bytes of doubles) with their ``k`` + 1 smallest ids and whether a query
    asks for them; and the queries."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # adding 0.0 makes -0.0 equal to 0.0
            packed = [(np.array(v.as_py(), "<f8") + 0.0).tobytes() for v in batch.column("x")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())],
                                             names=["id", "vector"])

    x = F.col("x")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists(x, lambda v: v != 0)
    rows = materialize(
        table.select(F.col("vec_id").cast("long").alias("id"),
                     F.col("embedding").cast("array<double>").alias("x"))
        .where(F.col("id").isNotNull() & usable).mapInArrow(pack, "id long, vector binary"),
        "search-vectors")
    queries = rows.where(F.col("id") % every == 0)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = (rows.withColumn("n", smallest).where(F.col("n") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
               .join(queries.select("vector", F.lit(True).alias("asked")).distinct(), "vector", "left"))
    return materialize(entries, "search-entries"), queries


def _curve_blocks(entries: DataFrame) -> DataFrame:
    """Entries in blocks along every curve, numbered in curve order."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(b"".join(batch.column("vector").to_pylist()), batch.num_rows)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) * np.sqrt(x.shape[1])
            for curve in range(CURVES):
                chance = np.random.default_rng(curve)
                axes = np.linalg.qr(chance.normal(size=(x.shape[1], x.shape[1])))[0][:, :DIMENSIONS]
                cells = (x @ axes / 6 + 0.5 + chance.uniform(-0.1, 0.1)) * 2 ** BITS
                keys = hilbert_keys(np.clip(cells, 0, 2 ** BITS - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), pa.array(keys), *batch.columns],
                    names=["curve", "key", *batch.schema.names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def block() -> pa.RecordBatch:
            asked = [r for r in held if r["asked"]]
            row = {"curve": held[0]["curve"], "name": held[0]["ids"][0], "low": held[0]["key"],
                   "vectors": b"".join(r["vector"] for r in held), "ids": [r["ids"] for r in held],
                   "asked_vectors": b"".join(r["vector"] for r in asked),
                   "asked": [r["ids"][0] for r in asked]}
            held.clear()
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("curve", pa.int32()), ("name", pa.int64()), ("low", pa.int64()),
                ("vectors", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64()))),
                ("asked_vectors", pa.binary()), ("asked", pa.list_(pa.int64()))]))

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK or row["curve"] != held[0]["curve"]):
                    yield block()
                held.append(row)
        if held:
            yield block()

    placed = entries.mapInArrow(
        place, "curve int, key long, vector binary, ids array<long>, asked boolean")
    blocks = materialize(placed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key")
                         .mapInArrow(cut, BLOCKS), "search-blocks")
    number = F.row_number().over(Window.partitionBy("curve").orderBy("low", "name"))
    return blocks.join(blocks.select("curve", "name", number.alias("number")), ["curve", "name"])


def _compare(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` + 1 best ids for every query of a pair of queries and block.

    ``least`` holds each query's score to reach. A block whose centre and radius rule that out for
    all of them is skipped.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                q = _matrix(row["asked_vectors"], len(row["asked"]))
                x = _matrix(row["vectors"], len(row["ids"]))
                least = np.array(row["least"] or [-np.inf] * len(q))
                centre = x.mean(axis=0)
                radius = np.linalg.norm(x - centre, axis=1).max()
                reach = q @ centre + np.linalg.norm(q, axis=1) * radius * (1 + 1e-9) + 1e-9
                found = []
                for i in np.flatnonzero(reach >= least):
                    scores = x @ q[i]
                    floor = max(least[i] - 1e-12, np.partition(scores, -k - 1)[-k - 1]
                                if len(scores) > k else -np.inf)
                    best = sorted((-scores[j], name) for j in np.flatnonzero(scores >= floor)
                                  for name in row["ids"][j])[:k + 1]
                    found += [(row["asked"][i], name, -score) for score, name in best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[c] for f in found], kind) for c, kind in
                     enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["asked", "vec_id", "score"])

    return pairs.select("asked_vectors", "asked", "least", "ids", "vectors").mapInArrow(search, FOUND)


def _merge(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` + 1 best distinct ids of every query, as an array ``best`` in order."""
    once = found.groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("n", place).where(F.col("n") <= k + 1).groupBy("asked").agg(
        F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))


def nearest(table: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of every query.

    ``table`` has ``vec_id`` and ``embedding``. Queries are the rows whose id is divisible by
    ``every``; candidates are all rows but the query's own. Scores are inner products in double
    precision; ties go to the smaller id. Null, empty or zero vectors and those with null or
    non-finite components take no part. The others need the same length.
    """
    entries, queries = _entries(table, k, every)
    blocks = materialize(_curve_blocks(entries), "search-numbered")
    asking = blocks.where(F.size("asked") > 0).select(
        "curve", "asked_vectors", "asked", F.explode(F.array(
            F.col("number") - 1, F.col("number"), F.col("number") + 1)).alias("number"),
        F.lit(None).cast("array<double>").alias("least"))
    near = materialize(_merge(_compare(asking.join(
        blocks.select("curve", "number", "ids", "vectors"), ["curve", "number"]), k), k), "search-near")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK).to_pydict()
                yield pa.RecordBatch.from_pydict({
                    "asked_vectors": [b"".join(part["vector"])], "asked": [part["asked"]],
                    "least": [part["least"]]})

    # Every part of the blocks meets all queries, in packs.
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = F.when(F.size("best") > k, F.element_at("best", -1)["score"]).otherwise(float("-inf"))
    packs = entries.where("asked").select("vector", F.element_at("ids", 1).alias("asked")).join(
        near.select("asked", least.alias("least")), "asked").select("vector", "asked", "least") \
        .mapInArrow(gather, "asked_vectors binary, asked array<long>, least array<double>") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rest = blocks.where("curve = 0").select(
        (F.col("number") % parts).cast("int").alias("part"), "ids", "vectors")
    more = _compare(packs.join(rest, "part"), k)
    best = materialize(_merge(more.union(near.select("asked", F.inline("best")).drop("n")), k),
                       "search-best")
    names = entries.where("asked").select("vector", F.element_at("ids", 1).alias("asked"))
    own = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("id")), 1, k)
    return (queries.join(names, "vector").join(best, "asked")
            .select(F.col("id").alias("query_id"), F.posexplode(own).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score"))
