"""Near duplicates by HyperMinHash: documents whose shingle sets are at least 80 % alike.

1. One pass over the texts gives each document's set size, a digest of the set and its registers.
   Documents with equal sets are one class from here on.
2. Bands of registers put similar classes into the same buckets. Within a bucket, the classes are
   first linked to its head rather than to each other. The head is the class that meets most
   others over all buckets, such as the text that the others were copied from. Register
   estimates drop unlikely pairs; the full sets of the others decide.
3. Copies of copies can be linked with each other though not with the head. Classes near a head
   are compared by what they differ in from it, which is small: all those outside the head's
   component with all others. A class far from the head, such as a text that shares only a
   passage with it, is compared with all others of the bucket by registers. Both work in blocks that
   are spread over tasks; only likely pairs leave them.
4. Connected components name each document's group by its smallest ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.components import connected_components
from repo_pulse.llm.shared import byte_slices, materialize
from repo_pulse.llm.shingles import registers, shingle_sets, similarity

SLICE_BYTES = 2 << 20
BANDS, BAND_BYTES = 32, 8
# Estimates stray by 0.035 (one standard deviation) at a similarity of 0.8.
SLACK = 0.13
# Differences that one side of a comparison of blocks holds, in bytes and in classes.
BLOCK_BYTES, BLOCK_CLASSES = 4 << 20, 2048


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers`` of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                     pa.array([r.tobytes() for r in registers(sets)])],
                    names=["doc_id", "n_shingles", "digest", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_shingles long, digest binary, registers binary")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes whose registers allow the threshold."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                    .reshape(batch.num_rows, -1) for c in ("ra", "rb"))
            keep = similarity(a, b) >= threshold - SLACK
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda n: classes.select(F.col("class").alias(n), F.col("registers").alias(f"r{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ra", "rb").mapInArrow(
        estimate, "a long, b long")


def _dealt_in_blocks(members: DataFrame, group: str, sizes: DataFrame, second: str,
                     columns: list[str]) -> DataFrame:
    """Every block of a group's members beside every block of those marked ``second``.

    ``sizes`` holds the numbers of blocks, ``lefts`` and ``rights``, of each group. Blocks are dealt by all
    their keys, so a large group is spread over tasks.
    """
    members = members.join(sizes, group)
    dealt = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = members.select(group, *columns, F.lit(True).alias("first"), dealt("lefts").alias("left"),
                           every("rights").alias("right")).union(
        members.where(second).select(group, *columns, F.lit(False), every("lefts"), dealt("rights")))
    return sides.repartition(group, "left", "right")


def _likely_far_from_heads(buckets: DataFrame, groups: DataFrame, near: DataFrame, classes: DataFrame,
                           threshold: float) -> DataFrame:
    """Likely pairs ``a, b`` in different components of which one is far from its bucket's head."""
    near = near.select(F.col("a").alias("class"), F.col("b").alias("head"), F.lit(True).alias("near"))
    placed = buckets.where("class <> head").join(groups, F.col("class") == F.col("node"), "left").select(
        "bucket", "class", "head", F.coalesce("component", "class").alias("component")).join(
        near, ["class", "head"], "left").select("bucket", "class", "component", F.col("near").isNull().alias("far"))
    sizes = placed.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("lefts"),
        F.ceil(F.count_if("far") / BLOCK_CLASSES).cast("int").alias("rights"),
        F.min("component").alias("low"), F.max("component").alias("high")).where(
        "rights > 0 AND low < high").select("bucket", "lefts", "rights")
    members = placed.join(classes.select("class", "n_shingles", "registers"), "class")
    columns = ["class", "component", "n_shingles", "registers"]

    def compare(block: pa.Table) -> pa.Table:
        first = block["first"].to_numpy()
        names, components, sizes = (block[c].to_numpy() for c in columns[:3])
        own = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint16).reshape(len(first), -1)
        left, a, b = np.flatnonzero(first), [], []
        for i in np.flatnonzero(~first):
            fits = left[(components[left] != components[i]) & (
                np.minimum(sizes[left], sizes[i]) >= threshold * np.maximum(sizes[left], sizes[i]) - 1e-9)]
            hit = fits[similarity(own[fits], own[i]) >= threshold - SLACK]
            a.append(np.minimum(names[hit], names[i]))
            b.append(np.maximum(names[hit], names[i]))
        return pa.table({"a": np.concatenate([np.zeros(0, np.int64), *a]),
                         "b": np.concatenate([np.zeros(0, np.int64), *b])})

    return (_dealt_in_blocks(members, "bucket", sizes, "far", columns).groupBy("bucket", "left", "right")
            .applyInArrow(compare, "a long, b long").distinct())


def _compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b, linked, size, difference``: whether the full sets of a pair share at least ``percent`` %
    of their union, the size of the first set and the hashes that only one of the two holds."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "sa", SLICE_BYTES):
                linked, sizes, differences = [], [], []
                for x, y in zip(part.column("sa"), part.column("sb")):
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                    apart = np.setxor1d(x, y, assume_unique=True)
                    linked.append(_alike(len(x) + len(y), len(apart), percent))
                    sizes.append(len(x))
                    differences.append(apart.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(linked, pa.bool_()),
                     pa.array(sizes, pa.int64()), pa.array(differences, pa.binary())],
                    names=["a", "b", "linked", "size", "difference"])

    needed = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(),
                         "near-needed")
    sets = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")
                       .mapInArrow(build, "id long, shingles binary"), "near-sets")
    side = lambda n: sets.select(F.col("id").alias(n), F.col("shingles").alias(f"s{n}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(compare, "a long, b long, linked boolean, size long, difference binary"))


def _alike(sizes, apart, percent: int):
    """Whether two sets with ``sizes`` elements in sum, ``apart`` of them in only one set, share
    ``percent`` % of their union."""
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def _links_in_block(left: list[tuple], right: list[tuple], percent: int) -> tuple[list, list]:
    """Linked pairs between two lists of ``class, component, size, difference`` under one head.

    Two sets differ in what exactly one of them has apart from the head, so the differences alone
    give the exact similarity.
    """
    names, components, sizes = (np.array([x[i] for x in left], np.int64) for i in range(3))
    sets = [np.frombuffer(x[3], np.uint64) for x in left]
    lengths = np.array([len(x) for x in sets], np.int64)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(left)), lengths)[order]
    a, b = [], []
    for name, component, size, difference in right:
        own = np.frombuffer(difference, np.uint64)
        low, high = (np.searchsorted(values, own, side) for side in ("left", "right"))
        found = high - low
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(owners[at], minlength=len(left))
        hit = names[_alike(sizes + size, lengths + len(own) - 2 * shared, percent)
                    & (components != component)]
        a += hit.tolist()
        b += [name] * len(hit)
    return a, b


def _links_near_heads(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between classes compared with the same head that are in different components.

    One of the two is always outside the head's component. Every block of such classes meets
    every block of all classes near the head in a group of its own.
    """
    named = lambda key, name: groups.select(F.col("node").alias(key), F.col("component").alias(name))
    members = (compared.withColumnsRenamed({"a": "class", "b": "head"})
               .join(named("class", "own"), "class", "left").join(named("head", "top"), "head", "left")
               .select("head", "class", F.coalesce("own", "class").alias("component"), "size",
                       "difference", (F.coalesce("own", "class") != F.coalesce("top", "head"))
                       .alias("outside")))
    def blocks(rows):
        held = F.sum(F.when(rows, F.octet_length("difference")))
        return F.greatest(F.ceil(held / BLOCK_BYTES), F.ceil(F.count_if(rows) / BLOCK_CLASSES))

    heads = members.groupBy("head").agg(
        blocks(F.lit(True)).cast("int").alias("lefts"), blocks(F.col("outside")).cast("int").alias("rights"),
        F.count("*").alias("n")).where("rights > 0 AND n > 1").drop("n")
    columns = ["class", "component", "size", "difference"]

    def compare(block: pa.Table) -> pa.Table:
        rows = list(zip(*(block.column(c).to_pylist() for c in (*columns, "first"))))
        left, right = ([r[:4] for r in rows if r[4] == side] for side in (True, False))
        a, b = _links_in_block(left, right, percent) if left and right else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _dealt_in_blocks(members, "head", heads, "outside", columns).groupBy(
        "head", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` %
    of their union. ``component_id`` is the smallest ``doc_id`` reachable over links; ``kept`` marks
    that document. A document without words is linked with nothing. Columns other than ``doc_id``
    and ``text`` are ignored; an empty table gives no rows.
    """
    threshold = percent / 100
    sketches = materialize(sketch(docs, words), "near-sketches")
    full = sketches.where("n_shingles > 0")
    classes = materialize(full.groupBy("digest").agg(
        F.min("doc_id").alias("class"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "near-classes")
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + i * BAND_BYTES, BAND_BYTES))
                      for i in range(BANDS)])
    keys = classes.select("class", F.explode(bands).alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(keys.join(sizes, "bucket"), "near-buckets")
    met = buckets.groupBy("class").agg(F.sum("n").alias("met"))
    heads = buckets.join(met, "class").groupBy("bucket").agg(
        F.max(F.struct("met", (-F.col("class")).alias("low"))).alias("most")).select(
        "bucket", (-F.col("most")["low"]).alias("head"))
    buckets = materialize(buckets.join(heads, "bucket").select("bucket", "class", "head"),
                          "near-heads")
    pairs = buckets.where("class <> head").select(
        F.col("class").alias("a"), F.col("head").alias("b")).distinct()
    # Sizes don't matter yet: a class too small for a link with the head may have one with a copy.
    near = materialize(_likely(pairs, classes, threshold), "near-pairs")
    compared = materialize(_compared(near, docs, words, percent), "near-compared")
    groups = materialize(connected_components(compared.where("linked").select("a", "b")), "near-groups")
    close = materialize(_links_near_heads(compared, groups, percent), "near-blocks")
    far = materialize(_likely_far_from_heads(buckets, groups, near, classes, threshold), "near-pairs")
    links = _compared(far, docs, words, percent).where("linked").select("a", "b")
    groups = materialize(connected_components(
        links.union(close).union(groups.select("node", "component"))), "near-groups")
    named = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "class").alias("component_id"))
    named = materialize(named, "near-named")
    return (sketches.withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest")))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
