"""Web archives (WARC 1.1) in Zstandard files with a dictionary of their own.

An archive begins with a skippable frame that holds the dictionary; one frame
for each record follows. Pages with equal content are stored once: the page
with the smallest id is the response, the others revisit it. Spark's writers and
readers move the files, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveytab.llm.tables import joined, stored, table
from surveytab.session import new_work_dir

#: Begins the skippable frame that holds a dictionary.
DICTIONARY = struct.pack("<I", 0x184D2A5D)
#: A skippable frame without content, which closes an archive.
CLOSING = struct.pack("<II", 0x184D2A50, 0)
#: Compressed bytes after which a task begins a new archive.
ARCHIVE_BYTES = 32 << 20
#: Bytes of payload that the reader returns at a time.
BATCH_BYTES = 8 << 20
#: The dictionary is learnt from so many pages, and so many characters of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 32 << 10

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "<urn:page:{}>"
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit without it.

    Control characters in the address are percent-encoded, since a header can't hold them.
    """
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": length})
    block = http if refers_to is not None else http + payload
    return _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else _PAGE.format(refers_to),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def learn_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """What compressed records may refer to: trained, or too few samples as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join([*samples, _headers("WARC/1.1", {})])[-size:]


def frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """The frames of a Zstandard file with their magic numbers, found by the lengths they state."""
    at = 0
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, length = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            end = at + 8 + length
        else:
            head = archive[at:at + 18]
            end, last = at + zstandard.frame_header_size(head), False
            while not last:
                if end + 3 > len(archive):
                    raise ValueError("the archive ends within a frame")
                block = int.from_bytes(archive[end:end + 3], "little")
                last, repeated = bool(block & 1), block >> 1 & 3 == 1
                end += 3 + (1 if repeated else block >> 3)
            end += 4 * zstandard.get_frame_parameters(head).has_checksum
        if end > len(archive):
            raise ValueError("the archive ends within a frame")
        yield magic, archive[at:end]
        at = end


def _fields(data: bytes, begins: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a WARC or HTTP message, by lower-cased name, and what follows them."""
    head, end, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.split(b"\r\n")
    if not end or not first.startswith(begins) or not all(b":" in line for line in lines):
        raise ValueError(f"not a header: {head[:80]!r}")
    return {name.lower(): value for name, value in (line.decode().split(": ", 1) for line in lines)}, rest


def _page(uri: str | None) -> int | None:
    number = re.fullmatch(_PAGE.format("(-?[0-9]*)"), uri or "")
    return int(number[1]) if number and number[1] else None


def read_record(data: bytes) -> tuple:
    """A record as a row of the reader, once its header, lengths and digest are found right."""
    fields, rest = _fields(data, b"WARC/1.")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} isn't as long as it says")
    http, payload = _fields(rest[:length], b"HTTP/")
    size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        payload = None
    elif len(payload) != size or payload_digest(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']} doesn't have the payload that it names")
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, fields["warc-type"],
            _page(fields.get("warc-refers-to")), payload)


def read_archive(archive: bytes) -> Iterator[tuple]:
    """The records of one archive."""
    decoder = zstandard.ZstdDecompressor()
    for i, (magic, frame) in enumerate(frames(memoryview(archive))):
        if magic == zstandard.MAGIC_NUMBER:
            yield read_record(decoder.decompressobj().decompress(frame))
        elif i == 0 and frame[:4] == DICTIONARY:
            # The dictionary itself may be compressed.
            content = bytes(frame[8:])
            if content[:4] == zstandard.FRAME_HEADER:
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``id``, ``content`` (a SHA-256) and ``refers_to`` of pages whose content a page with a smaller id has.

    ``pages`` has ``id`` and ``payload``.
    """
    contents = stored(pages.where(F.octet_length("payload") >= least_bytes).select("id", F.sha2("payload", 256).alias("content")), "contents")
    firsts = stored(contents.groupBy("content").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "firsts")
    return joined(contents, firsts, "content", "n").where("id <> refers_to").select("id", "content", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page into archives in the new folder ``path``.

    A null page is an empty one. Contents of fewer than ``least_bytes`` are
    always stored in full. Rows that repeat an id and a content, and rows
    without an id, are responses each. Records bear ``date``, by default now.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    samples = pages.where(F.octet_length("payload") > 0).select(F.substring("payload", 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()
    dictionary = spark.sparkContext.broadcast(learn_dictionary([bytes(r[0]) for r in samples]))
    written = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary.value), write_checksum=True)
        leading = DICTIONARY + struct.pack("<I", len(dictionary.value)) + dictionary.value
        parts, size = [leading], 0
        for batch in batches:
            for page_id, url, payload, sha1, length, refers_to in zip(*batch.columns):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                parts.append(encoder.compress(record(page_id.as_py(), url.as_py(), payload.as_py() or b"", digest, length.as_py(), refers_to.as_py(), written)))
                size += len(parts[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])
                    parts, size = [leading], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["archive"])

    known = revisits(pages, least_bytes).withColumnsRenamed({"id": "_id", "content": "_content"})
    records = pages.join(known, (F.col("id") == F.col("_id")) & (F.sha2("payload", 256) == F.col("_content")), "left").select(
        "id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("length"), "refers_to")
    # One archive is one row, one row is one file; its line end is a frame that readers skip.
    (records.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", CLOSING.decode()).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder.

    One row per record: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base 32), ``record_type``, ``refers_to`` and
    ``payload`` (null for revisits, and for all without ``payloads``). An
    archive that is cut short or contradicts itself is an error.
    """
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column("content"):
                for row in read_archive(archive.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its record in freshly written archives tells it."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
