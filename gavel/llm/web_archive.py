"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own.  A bundle
ends with a table of its frames' sizes, in the seekable format of Zstandard:
ordinary tools decompress the whole file, and a reader can open any frame
alone.  An index maps each page to its frame and its place inside it.  Pages
with the payload of another page refer to that page instead of repeating it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import flag_listed, key_filter, limit_batches, stored

FRAME_BYTES = 1 << 20
# Uncompressed records of a bundle; a task with more starts another.
BUNDLE_BYTES = 1 << 30
BATCH_BYTES = 1 << 22
# Uncompressed records that a task reads: the index is too small to tell how many tasks they take.
TASK_BYTES = 1 << 27
# Smaller payloads are stored again, as a reference would take as much room.
LEAST_SHARED_BYTES = 100

SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

ID_PREFIX = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

INDEX = "id bigint, bundle string, frame int, offset bigint, length bigint"
RECORDS = "id bigint, record_type string, refers_to bigint, url string, payload_digest string, payload binary"


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, filesystem: pa.fs.FileSystem, path: str) -> None:
        self.path, self.file = path, filesystem.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.waiting: list[bytes] = []
        self.size = self.total = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that holds the record and the record's offset in it."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        self.total += len(record)
        return place

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.file.write(frame)
        self.frames.append((len(frame), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        self.file.write(ENTRY.pack(SKIPPABLE_FRAME, len(self.frames) * ENTRY.size + FOOTER.size))
        self.file.write(b"".join(ENTRY.pack(*frame) for frame in self.frames))
        self.file.write(FOOTER.pack(len(self.frames), 0, SEEK_TABLE))
        self.file.close()


class BundleReader:
    """Opens single frames of a bundle by its seek table."""

    def __init__(self, filesystem: pa.fs.FileSystem, path: str) -> None:
        self.file = filesystem.open_input_file(path)
        end = self.file.size()
        n, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEK_TABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(n * ENTRY.size, end - FOOTER.size - n * ENTRY.size)
        self.frames, start = [], 0
        for packed, size in ENTRY.iter_unpack(table):
            self.frames.append((start, packed, size))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=size)


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a WARC record; one that refers to another page has no payload of its own."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{ID_PREFIX}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's fields as a row of ``RECORDS``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    page, first = (fields.get(name, "")[1 + len(ID_PREFIX) : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {
        "id": int(page) if page else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(first) if first else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def repeated_payloads(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(id, digest, first) of pages (id, payload) whose payload a page with a smaller id has as well.

    Only digests are compared, and each is counted before it moves, so
    payloads that very many pages share do no harm.
    """
    digests = pages.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull())
    digests = stored(digests.select("id", F.sha2("payload", 256).alias("digest")), "archive-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = digests.join(stored(first.drop("last"), "archive-first"), "digest").where("id > first")
    return stored(shared.select("id", "digest", "first").distinct(), "archive-revisits")


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        bundle, places = None, []

        def close() -> pa.RecordBatch:
            bundle.close()
            ids, frames, offsets, lengths = zip(*places)
            names = [bundle.path.rpartition("/")[2]] * len(ids)
            arrays = [pa.array(ids, pa.int64()), pa.array(names), pa.array(frames, pa.int32()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, ["id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for page, url, payload, first in zip(*(batch[name] for name in ("id", "url", "payload", "first"))):
                if bundle is None:
                    # A name of its own for every attempt: what a lost task leaves is in no index.
                    bundle, places = BundleWriter(filesystem, f"{root}/{uuid.uuid4().hex}.warc.zst"), []
                record = warc_record(page.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)
                places.append((page.as_py(), *bundle.add(record), len(record)))
                if bundle.total >= BUNDLE_BYTES:
                    yield close()
                    bundle = None
        if bundle is not None:
            yield close()

    return write


def write_archives(
    pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = LEAST_SHARED_BYTES,
) -> DataFrame:
    """Write every page to bundles in ``folder``; returns the index: id, bundle, frame, offset, length.

    ``folder`` must be one that all executors see, in a file system that ``pyarrow``
    opens.  ``date`` (such as ``2024-05-01T00:00:00Z``) is when the pages
    were fetched.  ``key`` is a long.

    Of pages with the same payload of ``least_bytes`` or more, the one with
    the smallest key is a response and the others are revisits of it; all others are
    responses.  NULL pages count as empty, pages without a key are responses
    that nothing refers to, and fully repeated rows are written again.
    Bundles that a lost task leaves behind stay in the folder but in no index.
    """
    limit_batches(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    source = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    revisits = repeated_payloads(source, least_bytes)
    # Pages that surely are no revisits are not moved to look them up.
    flagged = flag_listed(source, F.col("id"), key_filter(revisits, F.col("id")), "_listed")
    alone = flagged.where(~F.col("_listed")).withColumn("first", F.lit(None).cast("bigint"))
    listed = flagged.where("_listed").withColumn("digest", F.sha2("payload", 256)).join(revisits, ["id", "digest"], "left")
    rows = alone.select("id", "url", "payload", "first").unionByName(listed.select("id", "url", "payload", "first"))
    return stored(rows.mapInArrow(_write(folder, date), INDEX), "archive-index")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        name, number, bundle, frame, rows, size = None, None, None, b"", [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["bundle"] != name:
                    name, number = place["bundle"], None
                    bundle = BundleReader(filesystem, f"{root}/{name}")
                if place["frame"] != number:
                    number = place["frame"]
                    frame = bundle.frame(number)
                rows.append(parse_record(frame[place["offset"] : place["offset"] + place["length"]]))
                size += place["length"]
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, all or some of those of ``write_archives``, read from their bundles.

    Columns: id, record_type, refers_to, url, payload_digest, payload.  Each frame is
    opened once, whatever the number of records asked for; revisits have a NULL payload.
    """
    tasks = 1 + (index.agg(F.sum("length")).head()[0] or 0) // TASK_BYTES
    tasks = max(tasks, index.sparkSession.sparkContext.defaultParallelism)
    places = index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return places.mapInArrow(_read(folder), RECORDS)


def resolved(records: DataFrame, *facts: Column) -> DataFrame:
    """id, record_type, refers_to and ``facts`` about the payload; revisits take those of the page they refer to."""
    known = stored(records.select("id", "record_type", "refers_to", *facts), "archive-records")
    names = known.columns[3:]
    own = known.where("record_type = 'response'")
    first = own.select(F.col("id").alias("refers_to"), *names).dropDuplicates(["refers_to"])
    revisits = known.where("record_type = 'revisit'").drop(*names).join(first, "refers_to", "left")
    return own.unionByName(revisits.select(*known.columns))
