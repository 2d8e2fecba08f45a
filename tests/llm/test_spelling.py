"""Spelling variants against a comparison of all pairs of words."""

import random
from itertools import combinations

import pytest

from repo_pulse.llm import spelling
from repo_pulse.llm.edit_automaton import Acceptor


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words):
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("letters,group_words", [("ab", 3), ("abcé", 20_000), ("abÿ", 12)])
def test_forms_equal_those_of_all_pairs(spark, letters, group_words):
    chance = random.Random(letters)
    words = {"".join(chance.choices(letters, k=chance.randint(1, 8))): 5 * 3 ** chance.randint(0, 9)
             for _ in range(400)}
    words |= {"a" * 3000 + "b": 5, "a" * 3001 + "b": 900, "a" * 3001: 25}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_forms(rows, group_words=group_words).collect()),
                  key=lambda r: r[0]) == plain(words)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Colour-colour COLOUR's coloursĀcolour ÀÉcolour short"), (None, "colour"), (2, None), (3, "")],
        "doc_id long, text string")
    counted = spelling.vocabulary(spelling.word_runs(docs), least_count=1)
    assert {r.word: r.n for r in counted.collect()} == {"colour": 5, "colours": 1, "ÀÉcolour": 1}
    assert spelling.spelling_forms(counted.where("n > 9")).count() == 0


def test_acceptors_share_endings():
    acceptor = Acceptor(["rating", "rowing", "sting"])
    assert sum(acceptor.final) == 1 and len(acceptor.arcs) < 12
