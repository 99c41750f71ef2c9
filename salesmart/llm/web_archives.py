"""Writes web pages as WARC records into seekable Zstandard bundles, and reads them back.

A bundle is a row of independent Zstandard frames, each with several whole records, and
ends with a seek table in a frame that other readers skip. An index maps each record to
its bundle, its frame and the place inside the frame, so one record costs one frame.

Each task writes bundles of its own under fresh names, and the index, which is an
ordinary table, names only those of tasks that completed. A repeated task does no harm.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b16decode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.session import fresh_folder, stored

LEAST_REPEATED_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
READ_BYTES = 1 << 26
#: Magic numbers of the seekable format: the frame that readers skip, and the end of the table.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id bigint, record_id string, bundle string, frame int, start bigint, length bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
NO_DATE = "1970-01-01T00:00:00Z"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str = NO_DATE) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit without it if ``refers_to`` is given."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{b32encode(b16decode(digest, casefold=True)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[-2:-2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """What a record says of its page; a response's digest and size are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit else sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields.get("WARC-Refers-To")),
    }


class BundleWriter:
    """A file of Zstandard frames with a seek table at its end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = FileSystem.from_uri(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file, self.packer = files.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.size = 0

    def add_frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPED, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, name = FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(8 * frames, end - 9 - 8 * frames), "<u4").reshape(-1, 2).astype(np.int64)
        self.sizes, self.starts = table[:, 0], np.append(0, table[:, 0].cumsum())

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(int(self.sizes[number]), int(self.starts[number])))


def _write_bundles(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, records, places, size = None, [], [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "payload_bytes", "digest", "refers_to"))):
                record = warc_record(*(x.as_py() for x in row))
                bundle = bundle or BundleWriter(folder)
                page = row[0].as_py()
                places.append((page, record_id(page), bundle.path, len(bundle.frames), size, len(record)))
                records.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    bundle.add_frame(b"".join(records))
                    records, size = [], 0
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
                        yield _rows(places)
                        places = []
        if bundle:
            if records:
                bundle.add_frame(b"".join(records))
            bundle.close()
            yield _rows(places)

    return write


def _rows(places: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in INDEX.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*places), types)], names)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the index.

    Of pages with equal payloads of at least 1,000 bytes, the one with the largest id is
    written whole and the others refer to it. NULL html is an empty payload, and a NULL url is
    written as about:blank. Rows without a ``page_id`` are written whole, since nothing can
    refer to them. Repeated rows are records of their own: with one id, all are written whole
    or none. ``folder`` must be one that all tasks reach.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")}
    )
    long = rows.where(F.col("payload_bytes") >= LEAST_REPEATED_BYTES).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = rows.join(first, "digest", "left").withColumn("refers_to", F.expr("if(page_id < newest, newest, NULL)"))
    known = known.withColumn("payload", F.expr("if(refers_to IS NULL, payload, X'')"))
    return stored(known.mapInArrow(_write_bundles(folder), INDEX), "archive-index")


def _read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path = reader = None
    for batch in batches:
        found = []
        for bundle, frame, places in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "places"))):
            if bundle != path:
                path, reader = bundle, BundleReader(bundle)
            data = reader.frame(frame)
            found += [read_record(data[p["start"] : p["start"] + p["length"]]) for p in places]
        yield pa.RecordBatch.from_pylist(found, pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        ))


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, one row each, with each frame unpacked once.

    The index says little of the work behind it, so the number of tasks follows the records' bytes.
    """
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    return frames.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(_read_frames, RECORDS)


def run_web_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archives every page of ``location`` under the shared work folder and returns the records as read back."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return read_archives(write_archives(pages, fresh_folder(spark, "archives")))
