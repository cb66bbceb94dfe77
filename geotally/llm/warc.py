"""Web archives with dictionary compression.

Each task writes one ``.warc.zst`` file: a Zstandard dictionary trained on the first records leads it in a skippable
frame, and every record is a frame of its own.  Pages with equal payloads are archived once, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.common import stored
from geotally.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D  # marks a skippable frame that holds a dictionary
RECORD_ID = "urn:page:"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_records(records: Iterator[bytes], out, sample_bytes: int = 4_000_000, dictionary_bytes: int = 65_536) -> int:
    """Write records to a binary file and return their number.

    The dictionary is trained on the first ``sample_bytes``; records too few or too short to train on go without one.
    """
    first, size, n = [], 0, 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    try:
        dictionary = zstandard.train_dictionary(min(dictionary_bytes, max(1_024, size // 8)), first, k=200, d=8)
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    except (zstandard.ZstdError, ValueError):
        writer = zstandard.ZstdCompressor(level=3)
    for part in (first, records):
        for record in part:
            out.write(writer.compress(record))
            n += 1
    return n


def frames(file, reader: zstandard.ZstdDecompressor, step: int = 16_384) -> Iterator[bytes]:
    """The content of each frame of the rest of a binary file."""
    ahead = file.read(step)
    while ahead:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not ahead:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(ahead))
            ahead = frame.unused_data if frame.eof else file.read(step)
        yield b"".join(parts)
        ahead = ahead or file.read(step)


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of every record of a binary file."""
    lead = file.read(8)
    dictionary = None
    if len(lead) == 8 and struct.unpack("<II", lead)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", lead)[1]))
    else:
        file.seek(0)
    for record in frames(file, zstandard.ZstdDecompressor(dict_data=dictionary)):
        head, _, rest = record.partition(b"\r\n\r\n")
        lines = [line.partition(": ") for line in head.decode().split("\r\n")[1:]]
        headers = {name.lower(): value for name, _, value in lines}
        yield headers, rest[: int(headers["content-length"])]


def revisits(pages: DataFrame) -> DataFrame:
    """Pages (``id``, ``digest``) whose payload a page with a larger id has too, and the largest such id."""
    keepers = pages.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pages.join(keepers, "digest").where("id < refers_to").distinct()


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", captured: datetime | None = None) -> DataFrame:
    """Write every page to archives in ``folder`` and return their ``path`` and number of ``records``.

    A null payload counts as an empty one.  Of pages with equal payloads the one with the largest id is archived whole,
    and the others refer to it; rows that share this id are all whole, and so is a page without an id.  Records bear the
    time ``captured``, or else that of this call.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    rows = rows.join(revisits(rows.select("id", "digest")), ["id", "digest"], "left").select("id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(page, url, html.encode(), refers_to, date)
            for batch in batches
            for page, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True)
        )
        first = next(records, None)
        if first is None:
            return
        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst"  # a repeated attempt writes another file, and one is listed
        store, place = fs.FileSystem.from_uri(path)
        with store.open_output_stream(place, compression=None) as out:
            n = write_records(_with(first, records), out)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "records"])

    return rows.mapInArrow(write, "path string, records long")


def _with(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives at ``path`` back, one row per record.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1), both of the full payload,
    ``record_type`` and ``refers_to`` (null for responses).  A payload that doesn't match its digest raises an error.
    """

    def number(text: str | None) -> int | None:
        digits = (text or "").strip("<>").removeprefix(RECORD_ID)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_file(place) as file:
                for headers, block in read_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload of {headers['warc-record-id']} in {path}")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((number(headers["warc-record-id"]), size, digest, headers["warc-type"], number(headers.get("warc-refers-to"))))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return archives.select("path").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, spark: SparkSession) -> DataFrame:
    """Archive every page in a new folder under the shared work folder, and read the archives back."""
    archives = stored(archive_pages(pages, run_dir(spark, "archives")), spark, "archive-list")
    return read_archives(archives.repartition(max(1, archives.count())))
