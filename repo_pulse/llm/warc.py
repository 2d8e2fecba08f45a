"""Web archives (WARC): written one gzip member per record and read back sequentially.

Pages with equal payloads are stored once. The one with the smallest ``page_id`` becomes a
``response`` record; the others become ``revisit`` records, which keep the HTTP headers (with the
payload's length and digest) and point at the response. The reader inflates one member at a
time, frames the record by its ``Content-Length`` and verifies its digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_pulse.llm.shared import each_row_a_task, materialize, open_store, output_dir

FILE_BYTES = 1 << 30
CHUNK = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
PAGES = "page_id long, url string, payload binary, payload_bytes long, " \
        "payload_digest string, record_type string, refers_to long"


NO_PAGE = 1 << 64


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_PAGE if page_id is None else page_id % (1 << 64))}>"


def _page_of(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    if number == NO_PAGE:
        return None
    return number - (1 << 64) if number >= 1 << 63 else number


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           f"Content-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "" if url is None else "".join(url.splitlines())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            f"WARC-Block-Digest: sha1:{_digest(block)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    deflate = zlib.compressobj(4, zlib.DEFLATED, 31)
    return b"".join(deflate.compress(x) for x in ("\r\n".join(head).encode(), b"\r\n\r\n", block,
                                                  b"\r\n\r\n")) + deflate.flush()


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an archive in order, as (headers in lower case, block).

    Holds one record at a time. Raises ``ValueError`` for a cut-off member, a record that is
    not framed as its length says, or a digest that does not match.
    """
    rest = b""
    while rest or (rest := source.read(CHUNK)):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
            if not inflate.eof and not (rest := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
        head, found, body = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode("utf-8").split("\r\n")
        if not found or not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        if body[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} isn't {size} bytes long")
        block = body[:size]
        if fields.get("warc-block-digest", want := f"sha1:{_digest(block)}") != want:
            raise ValueError(f"record {fields.get('warc-record-id')} has another digest")
        yield fields, block


def _page(fields: dict[str, str], block: bytes) -> dict:
    """A page row from a record; the payload of a revisit is null."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n")
                  if x.lower().startswith(b"content-length:"))
    response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if response and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    return {"page_id": _page_of(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "payload": payload if response else None, "payload_bytes": length,
            "payload_digest": digest, "record_type": fields["warc-type"],
            "refers_to": None if response else _page_of(fields["warc-refers-to"])}


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``); return the archives written
    as ``path, records``.

    Payloads are the html in UTF-8, a null one being empty. Those under ``least_bytes`` are
    always stored in full. Other columns are ignored. Rows that repeat a ``page_id`` with the
    same payload are all written, as responses if they are the first of that payload. A page without an id refers to one that has
    one, if any.
    """
    folder = output_dir(pages.sparkSession, "warc")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    large = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    firsts = materialize(
        pages.select("page_id", large.alias("same")).where("same IS NOT NULL").groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "warc-repeats")
    linked = pages.withColumn("same", large).join(firsts, "same", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, records, size = None, "", 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, path = open_store(uri)
                    out, records, size = store.open_output_stream(path, compression=None), 0, 0
                member = encode_record(*(column[i].as_py() for column in batch.columns))
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [uri], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri], "records": [records]})

    return materialize(linked.mapInArrow(write, "path string, records long"), "warc-archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the pages of ``archives`` (a table with ``path``), each file in one sequential pass.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``.
    The payload of a revisit is null, and so are all with ``payloads=False``; they are verified
    all the same.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = open_store(uri)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for fields, block in read_records(source):
                        row = _page(fields, block)
                        rows.append(row if payloads else row | {"payload": None})
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size > CHUNK * 32:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return each_row_a_task(archives.select("path")).mapInArrow(read, PAGES)
