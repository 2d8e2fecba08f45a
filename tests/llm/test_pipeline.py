"""Stages of the corpus pipeline on small tables."""

import zlib

import numpy as np
from repo_pulse.llm import packing, queries, tokens


def test_packed_documents_are_packed_with_their_ids(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one two")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    packed, place = [], packing._placed
    monkeypatch.setattr(packing, "_placed", lambda pieces, *a: packed.append(pieces.columns) or place(pieces, *a))
    row = queries.packed_documents(spark, str(tmp_path)).first()
    assert "ids" in packed[0] and (row.doc_id, row.offset) == (1, 0)
