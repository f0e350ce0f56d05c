"""WARC archives: a writer that stores repeated payloads once, and a splittable reader.

Each record is a gzip member of its own. A reading task scans its byte range for the gzip magic
number, takes a candidate only if it decodes to a WARC header, and owns the records that start
inside its range, wherever they end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 16 << 20
#: Payloads shorter than this are always written in full.
LEAST_BYTES = 100

RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
RECORD_COLUMNS = "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^s3[an]://", "s3://", path)  # the names that Hadoop gives to S3
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def recorded_digest(value: str | None, payload: bytes | None) -> tuple[str | None, bool]:
    """(digest without the label of SHA-256, whether it can be right) of a digest as a record names it.

    Digests are written in base 16 or 32. One of an unknown kind, or without a payload to
    compare with, counts as right; without any, the payload's SHA-256 is returned.
    """
    if not value:
        return (hashlib.sha256(payload).hexdigest() if payload is not None else None), True
    kind, _, digest = value.rpartition(":")
    kind = kind.lower().replace("-", "")
    right = True
    if payload is not None and kind in ("md5", "sha1", "sha256", "sha512"):
        found = hashlib.new(kind, payload)
        right = digest.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower().rstrip("="), base64.b32encode(found.digest()).decode().lower())
    return (digest if kind == "sha256" else value), right


def record(kind: str, record_id: str, refers_to: str | None, uri: str | None, digest: str, size: int, payload: bytes) -> bytes:
    """One gzip member holding a response or revisit record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if uri is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one response or revisit record per row of (page_id, url, html) into `folder`.

    `folder` has to be reachable by all executors. Of equal payloads of at least 100 bytes, the
    one with the smallest page_id is a response and the others refer to it; shorter ones are
    all responses. A null html is an empty payload, a null url leaves the target out.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    digests = stored(pages.where(F.col("size") >= LEAST_BYTES).select("page_id", "digest"), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = stored(digests.join(firsts, "digest").where("page_id > first").select("page_id", "first").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, base = _file_system(folder)
        name = f"{base}/part-{context.partitionId():06d}"
        draft, n = f"{name}.{context.taskAttemptId()}.tmp", 0
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for page, url, text, digest, size, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    again = first is not None
                    payload = b"" if again else text.encode()
                    out.write(record("revisit" if again else "response", f"urn:page:{page}", f"urn:page:{first}" if again else None, url, digest, size, payload))
                    n += 1
        system.move(draft, f"{name}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["records"])

    system, base = _file_system(folder)
    system.create_dir(base)
    # A revisit leaves its payload behind before the rows are handed to the writer.
    rows = pages.join(revisits, "page_id", "left").select("page_id", "url", F.when(F.col("first").isNull(), F.col("html")).alias("html"), "digest", "size", "first")
    rows.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def _unpack(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """(content, end) of the WARC record whose gzip member starts at `at`; None if there is none."""
    source.seek(at)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            chunk = source.read(READ_BYTES if parts else 1 << 16)
            if not chunk:
                return None
            read += len(chunk)
            parts.append(unpacker.decompress(chunk))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at + read - len(unpacker.unused_data)


def _next_magic(source: pa.NativeFile, at: int, end: int) -> int:
    """First place of the gzip magic number from `at` that starts before `end`, or -1."""
    while at < end:
        source.seek(at)
        chunk = source.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = chunk.find(MAGIC)
        if found >= 0:
            return at + found
        at += READ_BYTES
    return -1


def records(path: str, start: int, end: int) -> Iterator[dict]:
    """The WARC records of a file that start in the byte range."""
    system, name = _file_system(path)
    with system.open_input_file(name) as source:
        while (start := _next_magic(source, start, end)) >= 0:
            found = _unpack(source, start)
            if found is None:
                start += 1
                continue
            content, after = found
            head, _, rest = content.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
            block, kind = rest[: int(fields.get("content-length", 0))], fields.get("warc-type")
            # Other blocks, such as a crawl's description, have no headers of their own.
            http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
            length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = len(payload) if kind != "revisit" else int(length[1]) if length else None
            digest, right = recorded_digest(fields.get("warc-payload-digest"), None if kind == "revisit" else payload)
            if not right:
                raise ValueError(f"{path} at byte {start}: the payload does not match its digest")
            yield {
                "path": path, "offset": start, "record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
                "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
                "payload_digest": digest, "payload_bytes": size, "payload": None if kind == "revisit" else payload,
            }
            start = after


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the .warc.gz files in `folder`, read in byte ranges of `split_bytes`.

    Columns: path, offset, record_type, record_id, refers_to, target_uri, payload_digest,
    payload_bytes (of the full payload, also for revisits) and payload (null for revisits).
    Archives of any crawler can be read. Records of other types, such as requests, are returned
    too; a block that is no HTTP message is a payload as a whole. Payloads are checked against
    the digest that their record names. It is returned with its kind (`sha1:...`), but for
    SHA-256, which also stands in where a record names none.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    # The ranges are tiny rows that stand for much work: without a fixed number of partitions,
    # adaptive execution would merge them into one task.
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held, size = [], 0
                for row in records(path, start, end):
                    held.append(row)
                    size += len(row["payload"] or b"")
                    if size > 4 * READ_BYTES or len(held) == 5000:
                        yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)

    return ranges.mapInArrow(read, RECORD_COLUMNS)
