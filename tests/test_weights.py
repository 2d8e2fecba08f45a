"""Expansion of weighted rows back into one row per repeat."""

from collections import Counter

from repo_pulse.operators.weights import expand_weights


def test_every_copy_once_across_chunk_edges(spark):
    weights = {"none": 0, "one": 1, "edge": 3, "over": 4, "many": 7, "big": 1000}
    df = spark.createDataFrame(list(weights.items()), "k string, weight long")
    rows = expand_weights(df, unit="u", chunk=3).collect()
    got = Counter((r.k, r.u) for r in rows)
    want = Counter((k, u) for k, w in weights.items() for u in range(1, w + 1))
    assert got == want
    assert {r.weight for r in rows if r.k == "big"} == {1000}


def test_without_unit_column(spark):
    df = spark.createDataFrame([("a", 5), ("b", 2)], "k string, weight long")
    out = expand_weights(df, chunk=2)
    assert out.columns == ["k", "weight"]
    assert Counter(r.k for r in out.collect()) == Counter({"a": 5, "b": 2})
