"""Dictionary-compressed web archives (WARC 1.1 in Zstandard), written and read by Spark.

Small records compress badly on their own, so a dictionary is built from a
bounded sample of them. Every archive file starts with a skippable frame that
holds it, and each record is a frame of its own that can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.tables import slices, table
from roadflow.session import scratch_path

#: Skippable frames: the one that holds a dictionary, and one whose content is a single byte.
_DICTIONARY_FRAME = 0x184D2A5D
#: Spark's text writer ends each row with a line feed; this header makes that byte a frame of its own.
_LINE_END = struct.pack("<II", 0x184D2A50, 1)
#: A shorter payload is stored again rather than referred to.
SHARED_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: Payload bytes that an archive file holds on average, at most; files are read back whole.
ARCHIVE_BYTES = 128 << 20
#: The dictionary is built from at most so many payloads, none over so many characters.
SAMPLE_PAGES, SAMPLE_CHARS = 500, 20_000


def build_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary on a bounded sample of archived records; empty if there is too little to learn from."""
    typical = pages.filter(F.length("html").between(1, SAMPLE_CHARS)).select(F.xxhash64("page_id", "html").alias("draw"), "page_id", "url", "html")
    # Only numbers are compared to choose the sample; then just its own pages are fetched.
    drawn = [row.draw for row in typical.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).collect()]
    chosen = typical.filter(F.col("draw") <= max(drawn, default=0)).groupBy("draw").agg(F.min(F.struct("page_id", "url", "html")).alias("page"))
    sample = sorted(chosen.collect(), key=lambda row: row.draw)
    records = [_record(row.page.page_id, row.page.url, row.page.html.encode(), "", None) for row in sample]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 8), records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id: int | None, url: str | None, payload: bytes, captured: str, refers_to: int | None, revisit: bool = False) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and the digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_owners(pages: DataFrame) -> DataFrame:
    """Add ``owner``: for a payload of SHARED_BYTES or more that several pages have, the largest page_id among them."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    large = F.octet_length("html") >= SHARED_BYTES
    # Small payloads are never shared; a key of their own spreads them over the cluster.
    pages = pages.withColumn("digest", F.when(large, F.sha1(F.col("html").cast("binary"))).otherwise(F.concat(F.lit("page "), F.xxhash64("page_id", "html").cast("string"))))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    parts = max(pages.sparkSession.sparkContext.defaultParallelism, -(-total // ARCHIVE_BYTES))
    pages = pages.repartition(parts, "digest")
    shared = pages.filter(~F.col("digest").startswith("page ")).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("pages"))
    return pages.join(shared.filter("pages > 1").select("digest", "owner"), "digest", "left").select("page_id", "url", "html", "owner")


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to archive files under ``path``, which may be any store that Spark writes.

    Pages that share a large payload store it once, under the largest page_id;
    the others revisit it. Rows that repeat that page_id all store it. A null
    html is an empty payload, and an empty table leaves an archive without records.
    """
    pages = with_owners(pages)
    trained = build_dictionary(pages)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", _DICTIONARY_FRAME, len(trained)) + trained + _LINE_END])], ["frame"])
        for batch in slices(batches, "html"):
            frames = []
            for row in batch.to_pylist():
                revisit = row["owner"] is not None and row["owner"] != row["page_id"]
                frames.append(packer.compress(_record(row["page_id"], row["url"], row["html"].encode(), captured, row["owner"], revisit)) + _LINE_END)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    pages.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def _frames(data: memoryview) -> Iterator[bytes]:
    """The records of one archive file, whose first frame may hold their dictionary."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        (magic, size) = struct.unpack_from("<II", data, at)
        if magic >> 4 == _DICTIONARY_FRAME >> 4:
            if magic == _DICTIONARY_FRAME and size:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data[at : at + 8192]))
            at += min(8192, len(data) - at) - len(frame.unused_data)
        yield b"".join(parts)


def _read_record(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if (found := fields.get(name, "None>")[:-1].rpartition(":")[2]) == "None" else int(found)
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), hashlib.sha1(payload).digest()) != (length, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    A stored payload is checked against its digest. A revisit has no payload
    of its own; its size and digest are those of the payload it refers to.
    """
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _frames(memoryview(content.as_buffer())):
                    rows.append(_read_record(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    numbers, texts = ("page_id", "payload_bytes", "refers_to"), ("url", "payload_digest", "record_type")
    kind = lambda name: pa.int64() if name in numbers else pa.string() if name in texts else pa.binary()
    fields = pa.schema([(part.split()[0], kind(part.split()[0])) for part in schema.split(", ")])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records without payloads."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
