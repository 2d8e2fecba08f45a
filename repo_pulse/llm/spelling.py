"""Groups spelling variants: rare words next to a far more frequent word one edit away.

The vocabulary is never held whole. Two words one edit apart agree before and after the edit, so
they share everything but a window of letters around it. Words are grouped by what lies outside the
window, first with the left and the right half as windows; groups that are still large are cut
again. Each group is one starting state of the composed machine (``edit_automaton``) and only its
windows are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.edit_automaton import Acceptor, deleted_pairs, replaced_pairs
from repo_pulse.llm.shared import materialize

LEAST_LENGTH = 6
LEAST_COUNT = 5
LEAST_RATIO = 5
GROUP_WORDS = 20_000
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What the words of a group share: the length of the longer words, and the letters around the window.
GROUP = ["size", "head", "tail"]
NEAR = "word string, n_near long, near_n long, near string"
BATCH_ROWS = 10_000


def word_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, word`` for every run of at least ``least_length`` letters in whole texts, A-Z in lower
    case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{least_length},}})"))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def vocabulary(runs: DataFrame, least_length: int = LEAST_LENGTH,
               least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words in ``runs`` that are long and frequent enough."""
    return (runs.where(F.char_length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _halves(rows: DataFrame) -> DataFrame:
    """Cut every window in two: each row once with the left half as window, once with the right."""
    width = F.col("size") - F.char_length("head") - F.char_length("tail")
    half = F.floor(width / 2).cast("int")
    left = half - (width - F.char_length("middle"))  # the shorter words lack one letter of the window

    def part(start: int | Column, length: int | Column) -> Column:
        return F.substr("middle", F.lit(start) + 1, F.lit(length))

    windows = F.array(
        F.struct(F.col("head"), part(0, left).alias("middle"),
                 F.concat(part(left, F.col("size")), "tail").alias("tail")),
        F.struct(F.concat("head", part(0, half)).alias("head"), part(half, F.col("size")).alias("middle"),
                 F.col("tail")))
    return rows.select("size", "n", F.inline(windows))


def _groups(words: DataFrame, group_words: int) -> DataFrame:
    """Words with their windows, in groups of at most ``group_words``.

    A window of one letter can't be cut, but its group holds one word a letter of the alphabet.
    """
    longer = F.explode(F.array(F.lit(0), F.lit(1)))
    rows = _halves(words.select("word", "n", longer.alias("more")).select(
        (F.char_length("word") + F.col("more")).alias("size"), "n", F.lit("").alias("head"),
        F.col("word").alias("middle"), F.lit("").alias("tail")))
    done = []
    while True:
        sizes = rows.groupBy(*GROUP).agg(F.count("*").alias("words")).where("words > 1")
        rows = materialize(rows.join(sizes, GROUP), "spelling-groups")
        large = (F.col("words") > group_words) & (
            F.char_length("head") + F.char_length("tail") < F.col("size") - 1)
        done.append(rows.where(~large))
        rows = rows.where(large).drop("words")
        if rows.isEmpty():
            return reduce(DataFrame.union, done)
        rows = _halves(rows)


def _near_in_group(size: int, head: str, tail: str, members: list[tuple[str, int]]) -> Iterator[tuple]:
    """Per word of a group with near words: their number and the one with most occurrences."""
    width = size - len(head) - len(tail)
    longer = {word: n for word, n in members if len(word) == width}
    shorter = {word: n for word, n in members if len(word) < width}
    found: dict[str, tuple] = {}

    def note(word: str, near: str, n: int) -> None:
        count, best = found.get(word, (0, (0, "")))
        found[word] = count + 1, min(best, (-n, near + tail))

    full = Acceptor(list(longer))
    for a, b in replaced_pairs(full):
        note(a, b, longer[b])
        note(b, a, longer[a])
    if longer and shorter:
        for a, b in deleted_pairs(full, Acceptor(list(shorter)), tail[:1]):
            note(a, b, shorter[b])
            note(b, a, longer[a])
    for word, (count, (n, near)) in found.items():
        yield head + word + tail, count, -n, head + near


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the groups of a partition, which come one after another, their words in order."""
    names = ["word", "n_near", "near_n", "near"]
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in (*GROUP, "middle", "n"))))
    held = []
    for group, members in groupby(rows, key=lambda row: row[:3]):
        held.extend(_near_in_group(*group, [row[3:] for row in members]))
        if len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow forms to the last one; chains have at most ``steps`` links, halved in each round."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        roots = materialize(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"))
    return roots


def spelling_forms(words: DataFrame, least_ratio: int = LEAST_RATIO,
                   group_words: int = GROUP_WORDS) -> DataFrame:
    """The usual form of every word in ``words`` (``word``, distinct, not null or empty, and ``n``).

    Words are near if one inserted, deleted or replaced character turns one into the other. A
    word's ``form`` is its near word with most occurrences (of equal ones, the first in code-point
    order), if that has at least ``least_ratio`` times as many; else null. ``root`` follows forms to the last and is
    the word itself without one. Adds ``n_near``, the number of near words, and ``form_n``.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be 2 or more, or forms could lead in a circle")
    near = (_groups(words, group_words).repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
            .mapInArrow(_near_words, NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))
    usual = -F.col("best.n") >= least_ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")),
        "spelling-forms")
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = _roots(found.where("form IS NOT NULL"), ceil(log(most, least_ratio)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
