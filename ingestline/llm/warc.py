"""Web archives as Zstandard WARC files: one frame per record and a shared dictionary in front.

Archives are written through Spark's text writer, so they land on any storage Spark can write, with its
commit protocol.  The writer's line separator is an empty skippable frame, which decompressors
pass over.  An archive is closed at a given size, since it is read back as one binary file.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Magic number of the frame that holds the dictionary, from the .warc.zst format.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
#: An empty skippable frame; all its bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 100
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 200
#: An archive is closed after this many bytes or frames, whichever comes first.
ARCHIVE_BYTES = 256 << 20
ARCHIVE_FRAMES = 20_000
RECORDS = ("record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, "
           "refers_to string, payload binary")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most ``DICTIONARY_PAGES`` pages of up to 64 KB; empty if those are too few."""
    some = pages.where(F.length("html").between(64, 1 << 16)).select("html").limit(DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row["html"].encode() for row in some]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _header(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]) if row["url"] else None
    return _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", *, archive_bytes: int = ARCHIVE_BYTES,
                   archive_frames: int = ARCHIVE_FRAMES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as .warc.zst files into the new folder ``path``.

    Of pages with the same payload of at least ``REVISIT_BYTES`` bytes, the one with the smallest id is stored as
    a response and the others as revisits of it.  A null html is an empty payload and a null url is left out.
    ``date`` is the capture time of all records.  Each archive starts with the dictionary and is closed once it holds
    ``archive_bytes`` or ``archive_frames``.
    """
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    first = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = pages.join(first, "digest", "left").withColumn("refers_to", F.expr("nullif(first_id, page_id)")).drop("first_id")
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary.value) if dictionary.value else None
        compress = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True).compress
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.value)) + dictionary.value] if shared else []
        count = size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found: list[bytes] = []
                for row in batch.slice(at, 500).to_pylist():
                    if count == archive_frames or size >= archive_bytes:
                        # The writer starts a new file after a fixed number of lines; empty ones fill up this file.
                        found += [b""] * (archive_frames - count)
                        count = size = 0
                    if not count:
                        found += lead
                        count = len(lead)
                    found.append(compress(_record(row, date)))
                    count, size = count + 1, size + len(found[-1])
                yield pa.record_batch({"value": pa.array(found, pa.binary())})

    (rows.mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").option("maxRecordsPerFile", archive_frames).text(path))


def split_frames(data: bytes) -> Iterator[bytes]:
    """The content of each record frame, decompressed with the dictionary of the leading skippable frame."""
    shared, at, view = None, 0, memoryview(data)
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0:
                content = data[8 : 8 + size]
                if content[:4] == struct.pack("<I", ZSTD_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                shared = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        if magic != ZSTD_MAGIC:
            raise ValueError(f"no Zstandard frame at byte {at}")
        frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the last frame is cut off")
            piece = view[at : at + (1 << 14)]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORDS`` for one record; a malformed record raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError(f"not a WARC record: {head[:80]!r}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_fields(http)[1].get("content-length", len(payload)))
    revisit = fields["warc-type"] == "revisit"
    if not revisit and size != len(payload):
        raise ValueError(f"{fields['warc-record-id']}: the payload is not {size} bytes long")
    digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    if not revisit and digest and digest != hashlib.sha256(payload).hexdigest():
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload": None if revisit else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the columns of ``RECORDS``.

    Each archive is read by one task, which decodes one frame at a time.  A revisit has no payload of its own.  A
    frame, header or length that is not as the format demands fails the job.
    """
    schema = spark.createDataFrame([], RECORDS).schema

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in split_frames(content.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in schema])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)
