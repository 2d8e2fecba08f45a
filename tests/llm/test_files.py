"""Archives, token files and packing: round trips and hand-sized cases."""

import base64
import gzip
import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from repo_pulse.llm import packing, token_files, tokens, warc
from repo_pulse.llm.packing_plan import plan_sequences
from repo_pulse.llm.shared import open_store

DOCS = "doc_id long, text string, source string, offset string"
TEXTS = [None, "", "a", "Hello, WORLD's  end.\n\nÉté\t7 ...", "x" * 9000, "word " * 5000, "a",
         "<|endoftext|> J̌   İ", "tail"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "s", "clash") for i, t in enumerate(TEXTS)], DOCS)


def ids_of(text):
    found = Tokenizer.from_file(tokens.default_vocabulary())
    return found.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_wise_ids_equal_those_of_whole_texts():
    encoder = tokens.TextEncoder(tokens.read_vocabulary())
    assert encoder.by_word
    ids, bounds = encoder.encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [ids_of(t) for t in TEXTS]


def test_a_vocabulary_that_keeps_spaces_is_encoded_text_by_text():
    path = tokens.default_vocabulary().replace("word_bpe_49k", "byte_bpe_50k")
    encoder = tokens.TextEncoder(tokens.read_vocabulary(path))
    ids, _ = encoder.encode(pa.array(["a b  c"]))
    assert not encoder.by_word
    assert ids.tolist() == Tokenizer.from_file(path).encode("a b  c", add_special_tokens=False).ids


def test_only_repeated_words_are_remembered():
    encoder = tokens.TextEncoder(tokens.read_vocabulary())
    plain = Tokenizer.from_file(tokens.default_vocabulary())
    text = "common " * 3 + " ".join(f"rare{i}word" for i in range(500))
    for _ in range(2):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"common"}


def test_token_files_hold_all_documents_in_order(docs):
    manifest = token_files.write_token_files(docs, tokens.read_vocabulary(), keep=("source",))
    rows = sorted(tuple(r) for r in token_files.read_token_digests(manifest).collect())
    want, start = [], 0
    for i, text in enumerate(TEXTS):
        ids = ids_of(text) + [1]
        want.append((i * 3, start, len(ids), crc(ids)))
        start += len(ids)
    assert rows == want
    store, path = open_store(manifest.first()["path"])
    stored = pq.ParquetFile(store.open_input_file(path))
    column = stored.metadata.row_group(0).column(0)
    assert column.has_offset_index and "DELTA_BINARY_PACKED" in column.encodings
    assert "source" in stored.schema_arrow.names


def test_no_documents_give_no_files(docs):
    manifest = token_files.write_token_files(docs.limit(0), tokens.read_vocabulary())
    assert manifest.count() == 0
    assert token_files.read_token_digests(manifest).count() == 0


def test_packing_places_every_piece_once_without_gaps(docs):
    pieces = packing.token_pieces(docs.union(docs), tokens.read_vocabulary(), capacity=512)
    rows = packing.pack(pieces, capacity=512).collect()
    for i, text in enumerate(TEXTS):
        ids = ids_of(text) + [1]
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == i * 3)
        cut = [(n, n * 512, np.array(ids[n * 512:][:512], "<u4").tobytes())
               for n in range(-(-len(ids) // 512))]
        assert own == sorted(cut + cut)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1


def test_packing_nothing(docs):
    assert packing.pack(packing.token_pieces(docs.limit(0), tokens.read_vocabulary())).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_cover_all_lengths_and_come_near_the_bound(seed):
    chance = np.random.default_rng(seed)
    lengths = np.clip(chance.lognormal(5, 1, 4000).astype(int), 1, 1000)
    counts = np.bincount(lengths, minlength=1001)
    plan = plan_sequences(counts, 1000)
    packed = np.zeros_like(counts)
    for taken, times in plan:
        assert sum(n * k for n, k in taken.items()) <= 1000
        for n, k in taken.items():
            packed[n] += k * times
    assert (packed == counts).all()
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 1000 + 2


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "<p>é</p>", "\r\n\r\n"]
    pages = spark.createDataFrame(
        [(9 - i, f"http://a/{i}" if i else None, h, "clash") for i, h in enumerate(html)],
        "page_id long, url string, html string, record_type string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    first = {}
    for i in reversed(range(len(html))):
        first.setdefault((html[i] or "").encode(), 9 - i)
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        data, row = (text or "").encode(), rows[9 - i]
        response = first[data] == 9 - i
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.record_type == ("response" if response else "revisit")
        assert row.refers_to == (None if response else first[data])
        assert row.payload == (data if response else None)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_small_payloads_can_be_stored_in_full(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, least_bytes=2)).collect()
    assert {r.record_type for r in rows} == {"response"}


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "v", "b"), (3, "w", "b")],
                                  "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages)).collect()
    assert {(r.page_id, r.url, r.record_type, r.refers_to) for r in rows} == {
        (None, "u", "response", None), (None, "v", "revisit", 3), (3, "w", "response", None)}


def test_damaged_archives_are_refused():
    member = warc.encode_record(1, "u", b"payload", None)
    assert len(list(warc.read_records(io.BytesIO(member * 3)))) == 3
    plain = gzip.decompress(member)
    for bad in (member[:-12], gzip.compress(plain[:-5]), gzip.compress(plain.replace(b"payload", b"pAyload")),
                gzip.compress(b"text")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))
