"""Web archives: write pages as WARC records, index the archives, and read chosen records by byte range.

Each record is a gzip member of its own, so it can be read without what stands
before it. An index row holds a record's file, offset, length, URL and digest.
Reads go through the index: chosen records are sorted by file and offset, and
those that lie close together are fetched in one range.

Tasks write files of their own under names that no other attempt uses, and a
file counts only once the table of written files lists it. A task that is run
again leaves at most a file that nobody reads.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import workspace
from churnlake.llm.stored import stored
from churnlake.plans.inputs import load

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
MAX_GAP = 64 << 10
_CHUNK = 1 << 20
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the response's HTTP headers and leaves out the payload."""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archives(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``.

    Returns the table of written files: ``file`` and ``records``. Each task writes its
    rows in order and begins another file after ``file_bytes``.
    """
    spark = pages.sparkSession
    folder = workspace.new_location(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0

        def written() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date))
                records += 1
                if out.tell() >= file_bytes:
                    yield written()
                    out = None
        if out is not None:
            yield written()

    chosen = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(spark, chosen.mapInArrow(write, "file string, records long"), "archive_files")


def _members(store: fs.FileSystem, path: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member, reading the file once from start to end."""
    with store.open_input_stream(path, compression=None) as source:
        begin = at = 0
        unpacker, parts, data = zlib.decompressobj(31), [], source.read(_CHUNK)
        while data:
            parts.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data
            if unpacker.eof:
                yield begin, at - begin, b"".join(parts)
                begin, unpacker, parts = at, zlib.decompressobj(31), []
            data = data or source.read(_CHUNK)


def index_archives(files: DataFrame) -> DataFrame:
    """One row for each record in the archives that column ``file`` names: file, offset, length, url, digest."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                rows = []
                for offset, length, record in _members(store, path):
                    fields, _ = _parsed(record)
                    rows.append({"file": file, "offset": offset, "length": length,
                                 "url": fields.get("WARC-Target-URI"),
                                 "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _INDEX)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _INDEX)

    # One row is a whole file of work, so files are dealt out singly.
    dealt = files.select("file").repartition(max(1, files.count()), "file")
    return dealt.mapInArrow(scan, "file string, offset long, length long, url string, digest string")


_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                    ("digest", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _page(record: bytes, with_payload: bool) -> dict:
    fields, block = _parsed(record)
    head, _, payload = block.partition(b"\r\n\r\n")

    def number(name: str) -> int:
        return int(fields[name].strip("<>").removeprefix(_RECORD_ID))

    revisit = fields["WARC-Type"] == "revisit"
    length = int(head.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload doesn't match its digest")
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if revisit else None, "payload_bytes": length,
            "payload_digest": digest, "payload": payload if with_payload and not revisit else None}


def read_records(chosen: DataFrame, range_bytes: int = RANGE_BYTES, max_gap: int = MAX_GAP,
                 with_payload: bool = True) -> DataFrame:
    """Read the records that index rows (``file``, ``offset``, ``length``) point to.

    Records at most ``max_gap`` apart are fetched in one range of up to ``range_bytes``.
    A payload that doesn't match its digest is an error. Revisits have no payload.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int]] = []
        file = None

        def pages() -> pa.RecordBatch:
            store, path = fs.FileSystem.from_uri(file)
            begin, end = waiting[0][0], max(offset + length for offset, length in waiting)
            with store.open_input_file(path) as source:
                data = source.read_at(end - begin, begin)
            return pa.RecordBatch.from_pylist(
                [_page(zlib.decompress(data[offset - begin:offset - begin + length], 31), with_payload)
                 for offset, length in waiting], _RECORDS)

        for batch in batches:
            for row in batch.to_pylist():
                if waiting and (row["file"] != file or row["offset"] > sum(waiting[-1]) + max_gap
                                or row["offset"] + row["length"] > waiting[0][0] + range_bytes):
                    yield pages()
                    waiting = []
                file = row["file"]
                waiting.append((row["offset"], row["length"]))
        if waiting:
            yield pages()

    ordered = chosen.select("file", "offset", "length").repartition(
        "file", F.floor(F.col("offset") / (16 * range_bytes))).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, "page_id long, record_type string, refers_to long, payload_bytes long, "
                                     "payload_digest string, payload binary")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (the html in UTF-8), ``digest`` and ``refers_to`` of each page.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest
    id is archived and the others refer to it. Null html is an empty payload. Only
    ids of repeated pages are joined back, so page bodies aren't sorted by content.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    bodies = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = stored(spark, bodies.filter(F.length("payload") >= min_bytes).select("page_id", "digest"), "digests")
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
             .filter("first < last").select("digest", "first"))
    repeats = stored(spark, digests.join(first, "digest").filter("page_id > first")
                     .select(F.col("page_id").alias("repeat"), F.col("first").alias("refers_to")).distinct(), "repeats")
    return bodies.join(repeats, bodies["page_id"] == repeats["repeat"], "left").drop("repeat")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    files = write_archives(with_revisits(load(spark, data_dir, "pages")))
    index = stored(spark, index_archives(files), "archive_index")
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
