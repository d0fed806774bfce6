"""Web pages as WARC archives, written and read record by record.

Each record is one gzip member. A page whose payload equals an earlier one's is
written as a revisit that refers to it and holds the HTTP head only. The reader
inflates a file in small pieces, takes the block by its Content-Length, checks its
digest and that of the payload, and goes on with the next member.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glimmer.llm.tasks import map_batches, open_input, open_output, utf8, written
from glimmer.workspace import fresh_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _head(first: str, fields: dict[str, object]) -> bytes:
    # a line break inside a value would start another field
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One compressed record: a response, or a revisit of the record ``refers_to``."""
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if refers_to is None:
        block += payload
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": url, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order; raises ValueError where one is cut off or fails its digests."""
    packed = file.read(PIECE)
    while packed:
        inflater, data = zlib.decompressobj(wbits=31), bytearray()

        def more() -> None:
            nonlocal packed
            if inflater.eof:
                raise ValueError("the record ends before its Content-Length")
            packed = packed or file.read(PIECE)
            if not packed:
                raise ValueError("the archive ends within a record")
            data.extend(inflater.decompress(packed, PIECE * 16))
            packed = inflater.unused_data if inflater.eof else inflater.unconsumed_tail

        while (end := data.find(b"\r\n\r\n")) < 0:
            more()
        headers = _fields(bytes(data[:end]))
        size = int(headers["content-length"])
        while len(data) < end + 4 + size + 4 or not inflater.eof:
            more()
        block = bytes(data[end + 4:end + 4 + size])
        if data[end + 4 + size:] != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')} does not end where its Content-Length says")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] != "revisit")
        for field, content in checks:
            if headers.get(field) != f"sha256:{hashlib.sha256(content).hexdigest()}":
                raise ValueError(f"{headers.get('warc-record-id')} fails its {field}")
        yield Record(headers, _fields(http), payload)
        packed = packed or file.read(PIECE)


def _record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def write_archives(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` as archives in the shared folder; returns (path, records).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    id is a response and the others revisit it; rows that repeat that id, and all rows
    if none has an id, are responses too. Null html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce("html", F.lit("")).alias("html"))
    long = F.octet_length("html") >= least_bytes
    rows = rows.withColumn("digest", F.when(long, F.sha2("html", 256)))
    firsts = (rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
              .where("pages > 1").select("digest", "first"))
    planned = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    folder = fresh_folder(pages.sparkSession, "llm/warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        # a repeated attempt writes another file; only the one that is reported gets read
        path, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with open_output(path) as file:
            while batch is not None:
                columns = (batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                           utf8(batch.column("html")), batch.column("refers_to").to_pylist())
                for page_id, url, html, refers_to in zip(*columns):
                    file.write(record_bytes(_record_id(page_id), url, html,
                                            None if refers_to is None else _record_id(refers_to)))
                records += batch.num_rows
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

    return written(map_batches(planned, write, "path string, records long"), "warc_files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the archives in ``files(path)``.

    Returns (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload);
    for a revisit, size and digest are those of the page, and the payload is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_input(path) as file:
                    rows, held = [], 0
                    for headers, http, payload in read_records(file):
                        kind = headers["warc-type"]
                        rows.append((_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), kind,
                                     _page_id(headers.get("warc-refers-to")), int(http["content-length"]),
                                     headers["warc-payload-digest"].removeprefix("sha256:"),
                                     payload if kind == "response" else None))
                        held += len(payload) + 1024
                        if held > 1 << 24:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    tasks = max(files.count(), 1)  # one for each file: adaptive execution would merge such short rows into one task
    return map_batches(files.select("path").repartition(tasks, "path"), read,
                       "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                       "payload_digest string, payload binary")
