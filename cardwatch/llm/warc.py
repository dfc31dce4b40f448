"""Web archives as Zstandard-compressed WARC files.

An archive starts with a skippable frame that holds the compression
dictionary, followed by one frame per record, so records can be read one by
one.  Pages with equal payloads are stored once: the others are revisit records
that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.files import new_file, open_file

#: Frame type of the leading dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def digest_of(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in {**self.headers, "Content-Length": len(self.block)}.items())
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + self.block + b"\r\n\r\n"

    @classmethod
    def from_bytes(cls, data: bytes) -> Record:
        """Parse one record; a wrong version line, header or length is an error."""
        head, found, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
        if not found or not version.startswith("WARC/1.") or missing:
            raise ValueError(f"bad record head: {version!r}, without {sorted(missing)}")
        length = int(headers["Content-Length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record has {len(rest) - 4} bytes instead of {length}")
        return cls(headers, rest[:length])


def read_records(stream) -> Iterator[Record]:
    """The records of an archive, from an open binary stream."""
    head = stream.read(8)
    if len(head) < 8:
        raise ValueError("empty archive")
    magic, length = struct.unpack("<II", head)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("archive has no leading dictionary frame")
    dictionary = stream.read(length)
    if len(dictionary) != length:
        raise ValueError("dictionary frame is cut short")
    if dictionary.startswith(ZSTD_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    rest = b""
    while rest := rest or stream.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("record frame is cut short")
            parts.append(frame.decompress(rest))
            rest = b""
        rest = frame.unused_data
        yield Record.from_bytes(b"".join(parts))


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Record:
    """A response record of a page, or a revisit record that refers to one."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Page-ID": "" if page_id is None else str(page_id),
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return Record(headers, HTTP_HEAD % len(payload) + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>"
    headers["WARC-Refers-To-Page-ID"] = str(refers_to)
    return Record(headers, HTTP_HEAD % len(payload))


def train_dictionary(pages: DataFrame, html_column: str, samples: int, size: int = 65536) -> bytes:
    """A compression dictionary from the pages that come first, at most
    ``samples``; it only affects how small the archives get."""
    rows = pages.select(F.substring(html_column, 1, 20_000)).where(F.length(html_column) > 0).limit(samples).collect()
    texts = [row[0].encode() for row in rows]
    if len(texts) < 20:
        return b""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # too little or too uniform text
        return b""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: str = "2025-01-01T00:00:00Z",
    archive_bytes: int = 256 << 20,
    dictionary_samples: int = 500,
    level: int = 3,
) -> DataFrame:
    """Write one record per page into ``.warc.zst`` archives below ``folder``.

    Of the pages with one payload of at least ``min_bytes`` bytes, that with the
    largest id gets a response record and the others revisits of it.  Pages that
    have the largest id twice are all responses, and so are pages without an
    id.  A null payload is empty.  ``archive_bytes`` bounds the payload bytes of
    an archive; ``date`` is the crawl time put into the records.

    Returns the list of archives: ``uri`` and ``n_records``.  Evaluate it once.
    """
    dictionary = train_dictionary(pages, html_column, dictionary_samples)
    id_type = pages.schema[id_column].dataType
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    named = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("html")
    )
    # Only ids and digests are compared; the payloads themselves move once.
    narrow = named.where(F.octet_length("html") >= min_bytes).select("id", F.sha1("html").alias("digest"))
    first = narrow.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = narrow.join(first, "digest").where(F.col("id") < F.col("refers_to")).select("id", "digest", "refers_to")
    revisits = revisits.distinct()
    marked = named.withColumn("digest", F.sha1("html")).join(revisits, ["id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
        rows = (row for batch in batches for row in zip(*(c for c in batch.columns), strict=True))
        row = next(rows, None)
        while row is not None:
            written = records = 0
            with new_file(folder, ".warc.zst") as (uri, stream):
                stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                while row is not None and (not records or written < archive_bytes):
                    page_id, url, html, refers_to = (value.as_py() for value in row)
                    html = html.encode()
                    stream.write(compressor.compress(page_record(page_id, url, html, refers_to, date).to_bytes()))
                    written, records = written + len(html), records + 1
                    row = next(rows, None)
            yield pa.record_batch([pa.array([uri]), pa.array([records])], names=["uri", "n_records"])

    ready = marked.select("id", "url", "html", F.col("refers_to").cast(id_type))
    return ready.mapInArrow(write, "uri string, n_records long")


def read_archives(archives: DataFrame, id_column: str = "page_id") -> DataFrame:
    """One row per record of the listed archives: page id, ``url``,
    ``payload_bytes`` and ``payload_digest`` of the full payload (of a revisit
    too), ``record_type``, ``refers_to`` (a revisit's page) and ``html`` (null
    for revisits).  A response whose payload doesn't match its digest is an
    error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                rows, size = [], 0
                with open_file(uri) as stream:
                    for record in read_records(stream):
                        rows.append(_row_of(record))
                        size += len(record.block)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=READ_SCHEMA)

    columns = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    rows = archives.select("uri").repartition(max(1, archives.count())).mapInArrow(read, columns)
    return rows.withColumnRenamed("id", id_column)


READ_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("html", pa.string()),
    ]
)


def _row_of(record: Record) -> dict:
    headers = record.headers
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(headers["WARC-Payload-Length"])
    payload = None
    if headers["WARC-Type"] == "response":
        payload = record.block.partition(b"\r\n\r\n")[2]
        if len(payload) != size or digest_of(payload) != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
    number = {k: int(headers[k]) if headers.get(k) else None for k in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")}
    return {
        "id": number["WARC-Page-ID"],
        "url": headers["WARC-Target-URI"],
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": number["WARC-Refers-To-Page-ID"],
        "html": None if payload is None else payload.decode(),
    }
