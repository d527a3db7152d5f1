"""Web archives: pages written as WARC files, normalised and read back.

Some crawlers compress a whole WARC file as one gzip stream, which can only be
read from its start. The normaliser inflates such a file once, as a stream,
writes every record as a gzip member of its own and adds an index with the
offset and length of each member. Readers can then fetch single records.

The folder can be any that all machines share (see ``sources.files``). A lost
task leaves a file that no later step reads; each step works from the list of
finished files of the step before.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import broadcast_if_small, corpus_table, stored
from skyvane.session import new_work_dir
from skyvane.sources.files import make_folder, open_store

#: Payload bytes after which a new archive begins.
ARCHIVE_BYTES = 64 << 20
BLOCK = 1 << 20
LEVEL = 4
GZIP = 31

FILES = "path string, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, block by block."""
    tool = zlib.decompressobj(GZIP)
    while data := source.read(BLOCK):
        while data:
            yield tool.decompress(data)
            data = tool.unused_data
            if tool.eof:
                tool = zlib.decompressobj(GZIP)
    yield tool.flush()


def split_records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream of WARC text into whole records."""
    held = bytearray()
    need = None
    for block in blocks:
        held += block
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = dict(x.split(b": ", 1) for x in bytes(held[:end]).split(b"\r\n")[1:])
                need = end + 8 + int(fields[b"Content-Length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends inside a record")


def parse(raw: bytes) -> tuple:
    """The columns of ``RECORDS`` from one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    number = lambda s: int(s[len("<urn:page:") : -1]) if s and s != "<urn:page:>" else None
    kind = fields["WARC-Type"]
    size = int(http.rpartition(b"Content-Length: ")[2])
    return (
        number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, number(fields.get("WARC-Refers-To")),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, payload if kind == "response" else None,
    )


def _listed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["path", "records"])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives of one gzip stream each.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id becomes the response and the others refer to it. Null html
    is an empty payload. A page without an id refers to an equal page that has
    one; repeated rows of the largest id are all responses.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("key", F.sha1(F.col("html").cast("binary")))
    same = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("key").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("target")
    )
    same = stored(same.where("copies > 1 and target is not null").select("key", "target"), "payloads")
    typed = keyed.join(broadcast_if_small(same, same.count(), 96), "key", "left").drop("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, tool, size, count = None, "", None, 0, 0
        for batch in batches:
            for page_id, url, html, target in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, place = open_store(path)
                    out, tool, size, count = system.open_output_stream(place, compression=None), zlib.compressobj(LEVEL, wbits=GZIP), 0, 0
                payload = html.encode("utf-8")
                out.write(tool.compress(record(page_id, url, payload, target, target is not None and page_id != target)))
                size, count = size + len(payload), count + 1
                if size >= ARCHIVE_BYTES:
                    out.write(tool.flush())
                    out.close()
                    out = None
                    yield _listed([(path, count)])
        if out is not None:
            out.write(tool.flush())
            out.close()
            yield _listed([(path, count)])

    make_folder(folder)
    return stored(typed.select("page_id", "url", "html", "target").mapInArrow(write, FILES), "archives")


def _each_file(files: DataFrame) -> DataFrame:
    """The list with one file for each task."""
    return files.repartition(max(1, files.count()))


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member for each record and an index.

    The index ``<file>.idx`` holds a JSON line ``[offset, length]`` for each record.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, place = open_store(path)
                origin, start = open_store(source)
                at = count = 0
                with (
                    origin.open_input_stream(start, compression=None) as old,
                    system.open_output_stream(place, compression=None) as new,
                    system.open_output_stream(place + ".idx", compression=None) as index,
                ):
                    for raw in split_records(inflated(old)):
                        tool = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = tool.compress(raw) + tool.flush()
                        new.write(member)
                        index.write(json.dumps([at, len(member)]).encode() + b"\n")
                        at, count = at + len(member), count + 1
                yield _listed([(path, count)])

    make_folder(folder)
    return stored(_each_file(files).mapInArrow(rewrite, FILES), "normalised")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of normalised archives, fetched by their index entries."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = open_store(path)
                with system.open_input_stream(place + ".idx", compression=None) as f:
                    entries = [json.loads(x) for x in f.read().splitlines()]
                with system.open_input_file(place) as f:
                    rows, size = [], 0
                    for offset, length in entries:
                        rows.append(parse(zlib.decompress(f.read_at(length, offset), wbits=GZIP)))
                        size += rows[-1][5]
                        if size > 4 * BLOCK:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    return _each_file(files).mapInArrow(read, RECORDS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, normalise them, read them back."""
    folder = new_work_dir(pages.sparkSession, "archives")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/streams"), f"{folder}/records"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The archive records of all ``pages``."""
    records = archive_pages(corpus_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
