"""Web pages in WARC bundles: Zstandard files that can be read from any record on.

A bundle is a run of WARC records in independently compressed frames, then two frames that
decompressors skip: the record table (each record's id, frame, and offset and length inside the
decompressed frame) and a seek table in the Zstandard seekable format (each frame's sizes). To
read one record, one frame is decompressed. Pages with equal content are stored once; the others
become revisit records that refer to the page with the smallest id.

Spark's own writer and reader move the files, so they work with every file system it knows, and a
repeated task leaves no half-written bundle.

Defined results for odd input: a null page is empty; a null address is left out. Rows without a
page_id get a record id of their own; no revisit can refer to them, so they are stored in full unless a page
with an id has their content. Rows that repeat a page_id and its content are both stored in full. Where a
page_id has several contents, a revisit's digest tells which one it means.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.joins import maybe_broadcast
from costlens.plans.workspace import new_run_dir

FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 24
#: First bytes of the two skippable frames, and the last bytes of a seek table.
TABLE_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ARROW_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
        payload, digest = b"", _digest(payload)
    else:
        digest = _digest(payload)
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


class _Bundle:
    """Collects records; ``content`` is the finished file without the seek table's last four bytes."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.table: list[tuple[int | None, int, int, int]] = []
        self.open, self.filled, self.total = [], 0, 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.table.append((page_id, len(self.frames), self.filled, len(record)))
        self.open.append(record)
        self.filled += len(record)
        self.total += len(record)
        if self.filled >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.compress(b"".join(self.open), 3))
            self.sizes.append((len(self.frames[-1]), self.filled))
            self.open, self.filled = [], 0

    def content(self) -> bytes:
        self.close_frame()
        table = zstandard.compress(json.dumps(self.table).encode(), 3)
        table = struct.pack("<II", TABLE_MAGIC, len(table)) + table
        sizes = [*self.sizes, (len(table), 0)]
        seek = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IB", len(sizes), 0)
        return b"".join([*self.frames, table, struct.pack("<II", SEEK_MAGIC, len(seek) + 4), seek])


def _with_first_copy(pages: DataFrame, least_bytes: int, folder: str) -> DataFrame:
    """``refers_to``: the smallest page_id with the same content, if it is another page."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    keys = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "content")
    first = keys.groupBy("content").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"), F.bool_or(F.isnull("page_id")).alias("unnamed"))
    copies = keys.join(first.where("refers_to <> last or unnamed").select("content", "refers_to"), "content")
    copies = copies.where("refers_to is not null and not (page_id <=> refers_to)")
    copies.select(F.col("page_id").alias("copy"), F.col("content").alias("copied"), "refers_to").distinct().write.parquet(f"{folder}/copies")
    copies = pages.sparkSession.read.parquet(f"{folder}/copies")
    return pages.join(maybe_broadcast(copies, copies.count()), F.expr("page_id <=> copy and content = copied"), "left")


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as bundles to the new folder ``folder``/bundles.

    ``date`` is the time of the crawl. Pages of fewer than ``least_bytes`` are stored in full even if
    they repeat.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Bundle()
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                record = _record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)
                own.add(page_id.as_py(), record)
                if own.total >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [own.content()]})
                    own = _Bundle()
        if own.total:
            yield pa.RecordBatch.from_pydict({"content": [own.content()]})

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = _with_first_copy(rows, least_bytes, folder).select("page_id", "url", "payload", "refers_to")
    bundles = rows.mapInArrow(bundle, "content binary").select(F.col("content").cast("string"))
    # One row is one file; the writer ends it with its line separator, the seek table's last bytes.
    end = struct.pack("<I", SEEK_END).decode("latin-1")
    bundles.write.options(encoding="ISO-8859-1", lineSep=end, maxRecordsPerFile=1).text(f"{folder}/bundles")


def seek_table(content: bytes) -> list[tuple[int, int]]:
    """Each frame's place and size in a bundle; the last one is the record table."""
    count, _, end = struct.unpack("<IBI", content[-9:])
    if end != SEEK_END:
        raise ValueError("not a seekable bundle")
    sizes = [compressed for compressed, _ in struct.iter_unpack("<II", content[-9 - 8 * count : -9])]
    places = [0]
    for size in sizes:
        places.append(places[-1] + size)
    return list(zip(places, sizes, strict=False))


def record_table(content: bytes) -> list[tuple[int | None, int, int, int]]:
    """Page id, frame, and offset and length inside the decompressed frame, for each record."""
    place, size = seek_table(content)[-1]
    return [tuple(r) for r in json.loads(zstandard.decompress(content[place + 8 : place + size]))]


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "").startswith("<urn:page:") else None
    refers_to = page("WARC-Refers-To")
    size = int(http.rpartition(b"Content-Length: ")[2]) if refers_to is not None else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if refers_to is not None else _digest(payload)
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, size, digest, payload


def read_record(content: bytes, page_id: int) -> tuple:
    """One record of a bundle, in the order of RECORDS, by decompressing its frame alone."""
    frame, offset, length = next(r[1:] for r in record_table(content) if r[0] == page_id)
    place, size = seek_table(content)[frame]
    return _parsed(zstandard.decompress(content[place : place + size])[offset : offset + length])


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the bundles under ``folder``. A revisit's payload is empty; its size and digest are the page's."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                content = value.as_py()
                frames, table = seek_table(content), record_table(content)
                for k, (place, size) in enumerate(frames[:-1]):
                    raw = zstandard.decompress(content[place : place + size])
                    rows = [_parsed(raw[offset : offset + length]) for _, frame, offset, length in table if frame == k]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW_RECORDS.types, strict=True)], schema=_ARROW_RECORDS)

    files = spark.read.format("binaryFile").load(f"{folder}/bundles").select("content")
    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to bundles in the shared checkpoint folder and read every record back."""
    folder = new_run_dir(spark, "archives")
    write_bundles(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_bundles(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
