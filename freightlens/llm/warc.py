"""Web archives (WARC 1.1): written from a table of pages, read back record by record.

Every record is a gzip member of its own, so an archive can be read from any
record's start. Pages whose payload equals that of an earlier page become revisit
records that name it and carry no payload.

Archives are written by Spark's text writer, with its commit protocol, to any file
system that Spark reaches. That writer ends each row with a separator and a gzip
member smaller than 16 MiB before compression ends in a zero byte; with a zero byte
as separator the file is exactly the members in a row. A larger record is followed by
one zero byte of padding, which gzip readers skip.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.tables import stored

#: Shorter payloads are always stored: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
#: Records per archive file; bounds what one task holds when reading.
RECORDS_PER_FILE = 2000
_READ_BYTES = 1 << 16
_GZIP = 31  # zlib's window setting for gzip framing


def _lines(*pairs: tuple[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs).encode()


def _uri(url: str | None) -> str:
    """The address on one header line: control characters and spaces are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")


def record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, original: int | None,
           date: str) -> bytes:
    """One gzip member: a response, or a revisit of the page ``original`` without payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)) + b"\r\n"
    body = http if original is not None else http + payload
    head = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
            ("WARC-Target-URI", _uri(url)), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if original is not None:
        head += [("WARC-Refers-To", f"<urn:page:{original}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    else:
        head.append(("WARC-Block-Digest", f"sha256:{hashlib.sha256(body).hexdigest()}"))
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(b"WARC/1.1\r\n" + _lines(*head) + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if line)
    return {k.lower(): v for k, v in pairs}


class DamagedArchive(ValueError):
    """A record that is cut off, wrongly framed or does not match its digest."""


def members(data: memoryview) -> Iterator[bytes]:
    """The decompressed gzip members of an archive, one after the other, fed in small pieces."""
    at = 0
    while at < len(data):
        if data[at] == 0:  # padding
            at += 1
            continue
        reader, parts = zlib.decompressobj(_GZIP), []
        while not reader.eof:
            if at >= len(data):
                raise DamagedArchive("the last record is cut off")
            piece = data[at:at + _READ_BYTES]
            try:
                parts.append(reader.decompress(piece))
            except zlib.error as error:
                raise DamagedArchive(str(error)) from error
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def records(data: memoryview) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, payload) of every record, framing and digests checked."""
    for member in members(data):
        head, _, rest = member.partition(b"\r\n\r\n")
        warc = _headers(head)
        size = int(warc["content-length"])
        if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
            raise DamagedArchive(f"record {warc.get('warc-record-id')} has a wrong length")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        if warc["warc-type"] == "response" and f"sha256:{hashlib.sha256(payload).hexdigest()}" != warc["warc-payload-digest"]:
            raise DamagedArchive(f"record {warc['warc-record-id']} does not match its digest")
        yield warc, _headers(http), payload


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Writes a record per row of ``pages`` into archive files below ``path``, which must not exist yet.

    Payloads are UTF-8; null counts as empty. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` the smallest id is stored and the others revisit
    it; a row that repeats that id is stored too. Rows without an id can
    revisit but are never referred to. ``date`` is the capture date.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    # Stored, so that its size is known: while it is small, pages are not shuffled.
    firsts = stored(rows.filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 AND first IS NOT NULL").drop("n"))
    original = F.when(F.col("page").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = rows.join(firsts, "digest", "left").select(
        "page", "url", F.when(original.isNull(), F.col("payload")).alias("payload"), "size", "digest", original.alias("original"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in range(0, batch.num_rows, 200):
                packed = [record(r["page"], r["url"], r["payload"] or b"", r["size"], r["digest"], r["original"], date)
                          for r in batch.slice(s, 200).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([p[:-1] if p[-1] == 0 else p for p in packed], pa.binary())], ["member"])

    rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    Revisit records have a null payload; size and digest are those of the page
    they refer to. A damaged archive fails the job.
    """
    def page(uri: str | None) -> int | None:
        name = (uri or "").strip("<>").rpartition(":")[2]
        return None if name in ("", "None") else int(name)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for warc, http, payload in records(memoryview(content.as_buffer())):
                    revisit = warc["warc-type"] == "revisit"
                    rows.append({
                        "page_id": page(warc["warc-record-id"]), "url": warc["warc-target-uri"],
                        "payload": None if revisit else payload,
                        "payload_bytes": int(http["content-length"]) if revisit else len(payload),
                        "payload_digest": warc["warc-payload-digest"].partition(":")[2],
                        "record_type": warc["warc-type"], "refers_to": page(warc.get("warc-refers-to"))})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long")
