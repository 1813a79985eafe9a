"""Dictionary-compressed WARC archives, written and read by Spark tasks.

An archive starts with a skippable Zstandard frame that holds a
dictionary built from the archive's own first records. Every record is a
frame of its own, compressed with that dictionary, so a reader can seek
to any record and needs nothing but the file.

Tasks write to the session's shared folder through Arrow's file systems
(local, HDFS or object stores). Each attempt writes new files; the
returned manifest names those of the attempts that succeeded, and reading
follows the manifest alone.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.stored import stored
from weekcast.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds the dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # records kept back to build an archive's dictionary from
ARCHIVE_BYTES = 256 << 20  # compressed size after which a task starts a new archive
LEAST_PAYLOAD = 0  # smallest payload (bytes) for which revisits are written

_MANIFEST = pa.schema([("archive", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())])
_READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        header["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records; None if they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        held, held_bytes, out, archives = [], 0, None, []

        def begin():
            nonlocal out, held, held_bytes
            name = f"{uuid.uuid4().hex}.warc.zst"
            stream, dictionary = store.open_output_stream(posixpath.join(root, name)), build_dictionary(held)
            if dictionary:
                frame = dictionary.as_bytes()
                stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(frame)) + frame)
            out = (stream, zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True))
            archives.append([name, 0, 0])
            first, held, held_bytes = held, [], 0
            for record in first:
                add(record)

        def add(record: bytes):
            nonlocal out
            frame = out[1].compress(record)
            out[0].write(frame)
            archives[-1][1] += 1
            archives[-1][2] += len(frame)

        def end():
            nonlocal out
            if held:
                begin()
            if out:
                out[0].close()
                out = None

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                record = _record(row[0], row[1], (row[2] or "").encode("utf-8", "replace"), row[3], date)
                if out:
                    add(record)
                    if archives[-1][2] >= ARCHIVE_BYTES:
                        end()
                else:
                    held.append(record)
                    held_bytes += len(record)
                    if held_bytes >= SAMPLE_BYTES:
                        begin()
        end()
        yield pa.RecordBatch.from_pydict(dict(zip(_MANIFEST.names, map(list, zip(*archives, strict=True)) if archives else ([], [], []), strict=True)), schema=_MANIFEST)
    return run


def _frames(stream, size: int = 4 << 20) -> Iterator[bytes]:
    """Decompressed records of an archive, one frame at a time."""
    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", data)[1]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(size)):
        one, parts = decompressor.decompressobj(), []
        while True:
            parts.append(one.decompress(data))
            if one.eof:
                data = one.unused_data
                break
            if not (data := stream.read(size)):
                raise EOFError("the archive ends inside a record")
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple:
    """(page id, url, payload or None for a revisit, payload length, digest, type, id it refers to)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(header["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    ids = [header.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    kind = header["WARC-Type"]
    return page_id, header["WARC-Target-URI"], None if kind == "revisit" else payload, length, header["WARC-Payload-Digest"].removeprefix("sha1:"), kind, refers_to


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with store.open_input_stream(posixpath.join(root, name)) as stream:
                    for record in _frames(stream):
                        page_id, url, payload, length, digest, kind, refers_to = parse_record(record)
                        if payload is not None and (len(payload) != length or payload_digest(payload) != digest):
                            raise ValueError(f"damaged payload of page {page_id} in {name}")
                        rows.append((page_id, url, length, digest, kind, refers_to))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pydict(dict(zip(_READ.names, zip(*rows, strict=True), strict=True)), schema=_READ)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(_READ.names, zip(*rows, strict=True), strict=True)), schema=_READ)
    return run


def write_archives(pages: DataFrame, least_payload: int = LEAST_PAYLOAD, date: str | None = None) -> tuple[str, DataFrame]:
    """Write every page as a WARC record; return the folder and the manifest of its archives.

    Reads ``page_id``, ``url`` and ``html`` (NULL: an empty payload). Of
    pages with an equal payload of at least ``least_payload`` bytes, the
    one with the largest id is a response and the others are revisits of
    it; rows that share the largest id are all responses. Pages without an
    id revisit one that has an id, or else are responses. ``date`` is when the
    pages were fetched (UTC, as 2024-01-31T12:00:00Z), by default now.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "corpus", "archives", fresh=True)
    if ":" not in folder.split("/")[0]:  # on the file system that Spark writes to
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        folder = f"file://{folder}" if default.startswith("file:") else default.rstrip("/") + folder
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = keyed.where(F.octet_length("html") >= least_payload).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "newest")
    known = keyed.join(repeated, "digest", "left").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest")).alias("refers_to"))
    manifest = stored(known.mapInArrow(_write(folder, date or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"), "archive string, n_records long, n_bytes long"), "manifest")
    return folder, manifest


def read_archives(folder: str, manifest: DataFrame) -> DataFrame:
    """Read the archives of a manifest: one row for each record.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``
    (bare base32 SHA-1), ``record_type`` and ``refers_to``. Payloads are
    held against their digests on the way; a damaged one fails the job.
    """
    names = manifest.select("archive")
    names = names.repartition(max(1, names.count()), "archive")
    return names.mapInArrow(_read(folder), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
