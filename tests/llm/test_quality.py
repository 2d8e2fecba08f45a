"""Quality scores, weighed rules and the source mix on small tables."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repo_pulse.llm import boosted_trees, mixing, quality_classifier, weak_rules

ODD = [(1, None, "a"), (2, "", None), (3, "one\n one\none\n\n", "b"), (4, "a b c a b c a b c", "a"),
       (5, "#x $y %z &", "a"), (6, "w " * 4000, "b"), (6, "w " * 4000, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, source string")


def test_trees_learn_a_rule_and_hold_on_unseen_rows():
    chance = np.random.default_rng(1)
    x = chance.normal(size=(4000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)
    model = boosted_trees.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


@pytest.mark.parametrize("y", [[], [1.0, 1.0]])
def test_labels_of_one_class_give_a_constant_score(y):
    scores = boosted_trees.fit(np.zeros((len(y), 2)), np.array(y)).score(np.ones((3, 2)))
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_statistics_of_odd_texts_are_finite():
    x = quality_classifier.text_statistics(pa.array([None, "", " ", "É\n" * 50_000, "a b a b"]))
    assert np.isfinite(x).all() and not x[:2].any()


def test_classifier_separates_junk_and_keeps_all_rows(spark):
    # Invented texts: junk repeats one marked word.
    rows = [(i, "#junk# " * 40 if i % 3 == 0 else " ".join(f"w{1000 + i}{j}" for j in range(40)), "x")
            for i in range(120)] + [(500, None, "x"), (501, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(61, None)],
                                   "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_classifier.add_quality(docs, model).collect()}
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(60, 120))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_rule_statistics_equal_plain_counts(docs):
    rows = weak_rules.rule_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, rows)) == Counter((i, *plain_counts(t)) for i, t, _ in ODD)


def test_rules_keep_clean_texts_and_reject_junk(spark):
    # Invented texts with one kind of defect each.
    clean = [(i, " ".join(f"word{i * j % 97} thing{j}" for j in range(60))) for i in range(1, 60)]
    junk = [(100, "spam eggs ham " * 50), (101, " ".join(f"wo%%%{j}$$" for j in range(80))),
            (102, " ".join(f"SHOUT{'ABCDEFGHIJ'[j % 10]}{j}" for j in range(80)))]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string")
    p = {r.doc_id: r.p_good for r in weak_rules.judge(docs).collect()}
    assert all((p[i] >= 0.5) == (i < 100) for i in p)
    assert weak_rules.judge(docs.limit(0)).count() == 0


def targets_by_rounds(sizes, weights=(5, 2, 1), share=1.5, most=2):
    weight = {s: weights[i % 3] for i, s in enumerate(sizes)}
    left, done = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in done]
        given = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if given[s] > most * sizes[s]]
        if not over:
            return done | given
        for s in over:
            done[s] = most * sizes[s]
            left -= done[s]


def test_mix_meets_the_targets(spark):
    chance = np.random.default_rng(3)
    rows = [(i, "w " * int(chance.integers(1, 60)), ["a", "b", "c", "é", None][min(i % 9, 4)])
            for i in range(900)] + [(1000, None, "a"), (1001, "", "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(7)).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, again))
    source, size = {i: s for i, _, s in rows}, {i: len((t or "").split()) for i, t, _ in rows}
    order = sorted({s for s in source.values() if s is not None}) + [None]
    want = targets_by_rounds({s: sum(size[i] for i in size if source[i] == s) for s in order})
    taken = Counter()
    for r in mixed:
        assert r.size == size[r.doc_id] and r.taken == r.copies * r.size <= 2 * r.size
        assert r.target == pytest.approx(want[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 2 for s in order)


def test_small_sources_come_near_their_targets(spark):
    chance = np.random.default_rng(5)
    rows = [(i, "w " * int(chance.integers(100, 900)), f"s{i % 9}") for i in range(90)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix(rows).groupBy(F.col("doc_id") % 9, "target").agg(F.sum("taken").alias("n")).collect()
    assert len(taken) == 9 and all(abs(r.n - r.target) <= 0.02 * r.target for r in taken)


def test_base_rates_tilt_the_mix(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                   F.lit("s").alias("source"), (F.col("id") % 2).alias("rate"))
    rows = mixing.mix(docs, share=0.5, base="rate").collect()
    assert {r.copies for r in rows if r.doc_id % 2 == 0} == {0}
    assert sum(r.taken for r in rows) == pytest.approx(600, abs=3)
    assert mixing.mix(docs.limit(0).drop("rate")).count() == 0
