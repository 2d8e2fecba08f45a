"""Quality rules as weak supervision: rules vote or abstain, and their votes are weighed.

Every rule looks at one statistic of a text and votes good, bad or not at all. How far a rule can
be trusted is estimated from how the votes agree over all documents (expectation-maximisation of
a two-class model), and a document is kept by its posterior probability of being good rather than
by passing every rule. The model sees only how often each combination of votes occurs, which is
bounded by the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.shared import materialize

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD, BAD, ABSTAIN = 1, -1, 0
ROUNDS = 12
# Defects of one text are rarely of several kinds, so agreement alone would mistake rare ones for
# noise. A vote for bad therefore always counts 50 to 1 or more, one for good 3 to 2 or less, and
# an abstention nothing.
BAD_AT_LEAST, GOOD_AT_MOST = math.log(50), math.log(1.5)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text."""
    def covered(found: Column) -> Column:
        same = F.filter(found, lambda s, i: (F.get(found, i - 1)["h"] == s["h"])
                        | (F.get(found, i + 1)["h"] == s["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            same, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                 covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, count))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules look at, over every whole text; a null text has zeros."""
    text = F.coalesce("text", F.lit(""))
    counts = _let(F.array_remove(F.split(text, GAP), ""), lambda words: F.struct(
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct_words"),
        _repeated_words(words).alias("n_repeat_words")))
    lines = _let(F.filter(F.split(text, "\n"), lambda x: _without(x, SPACES) > 0),
                 lambda x: F.struct(F.size(x).alias("n_lines"),
                                    (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    size = F.char_length(text)
    return docs.select(
        "doc_id", F.inline(F.array(counts)), text.alias("text")).select(
        "*", F.inline(F.array(lines))).select(
        "doc_id", *[F.col(c).cast("long") for c in ("n_words", "n_distinct_words", "n_repeat_words",
                                                    "n_lines", "n_dup_lines")],
        _without(text, SPACES).cast("long").alias("word_chars"),
        (size - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (size - _without(text, CAPITALS)).cast("long").alias("n_capitals"))


def _defect(value: Column, limit: float) -> Column:
    """Votes bad above ``limit``; the lack of a defect is no sign of quality."""
    return F.when(value > limit, BAD).otherwise(ABSTAIN)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def votes() -> dict[str, Column]:
    """Each rule's vote, over the columns of ``rule_statistics``."""
    word_length = _share("word_chars", "n_words")
    distinct = F.when(F.col("n_words") <= 2000, _share("n_distinct_words", "n_words"))
    return {
        "repeats": _defect(_share("n_repeat_words", "n_words"), 0.3),
        "symbols": _defect(_share("n_symbols", "word_chars"), 0.05),
        "lines": _defect(F.when(F.col("n_lines") > 2, _share("n_dup_lines", "n_lines")), 0.3),
        "capitals": _defect(_share("n_capitals", "word_chars"), 0.3),
        "word_length": _vote(word_length, word_length.between(3.5, 7), ~word_length.between(2.5, 12)),
        "variety": _vote(distinct, distinct >= 0.4, distinct < 0.2),
    }


def _log_odds(model: dict, names: list[str]) -> Column:
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for name in names:
        good, bad = (math.log(a / b) for a, b in (model[name, GOOD], model[name, BAD]))
        odds = odds + F.when(F.col(name) == GOOD, min(max(good, 0.0), GOOD_AT_MOST)).when(
            F.col(name) == BAD, min(bad, -BAD_AT_LEAST)).otherwise(0.0)
    return odds


def fit_votes(patterns: DataFrame, names: list[str], rounds: int = ROUNDS) -> dict:
    """How often good and bad documents get each vote of each rule, and the share of good ones.

    ``patterns`` has a row per combination of votes with its count ``n``. Each round is one
    aggregation of it. At first, a vote for bad counts as strong evidence and one for good
    as weak: a defect is rarely seen in good texts, but a bad text passes most rules. Counts are smoothed by one
    document, so that a rule which never votes stays neutral.
    """
    model: dict = {"good": 0.7}
    for name in names:
        model |= {(name, GOOD): (0.6, 0.3), (name, BAD): (0.02, 0.4), (name, ABSTAIN): (0.38, 0.3)}
    keys = [(name, vote) for name in names for vote in (GOOD, BAD, ABSTAIN)]
    for _ in range(rounds):
        good = 1 / (1 + F.exp(-_log_odds(model, names)))
        sums = patterns.withColumn("p", good).agg(
            F.sum(F.col("n") * F.col("p")), F.sum("n"),
            *[F.sum(F.when(F.col(name) == vote, F.col("n") * F.col("p"))) for name, vote in keys],
            *[F.sum(F.when(F.col(name) == vote, F.col("n") * (1 - F.col("p")))) for name, vote in keys]
        ).first()
        total_good, total = (x or 0 for x in sums[:2])
        model = {"good": (total_good + 1) / (total + 2)}
        for i, key in enumerate(keys):
            model[key] = (((sums[2 + i] or 0) + 1) / (total_good + 3),
                          ((sums[2 + len(keys) + i] or 0) + 1) / (total - total_good + 3))
    return model


def judge(docs: DataFrame) -> DataFrame:
    """``rule_statistics`` of every document with ``p_good``, its probability of being good.

    An empty table gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rules = votes()
    voted = materialize(rule_statistics(docs), "rule-statistics").select(
        "*", *[vote.alias(f"vote_{name}") for name, vote in rules.items()])
    names = [f"vote_{name}" for name in rules]
    patterns = materialize(voted.groupBy(*names).agg(F.count("*").alias("n")), "rule-votes")
    model = fit_votes(patterns, names)
    return voted.withColumn("p_good", 1 / (1 + F.exp(-_log_odds(model, names))))
