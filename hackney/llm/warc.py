"""Web archives: writing pages as WARC records and reading archives record by record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import slices, write_shared_file
from hackney.session import materialize, work_dir
from hackney.sources.tables import read_table

# Compressed bytes after which a task starts its next archive.
FILE_BYTES = 16_000_000
# Payloads shorter than this are stored again rather than referred to.
SHORTEST_REVISIT = 100
CHUNK = 1 << 16
# The format's name for revisits that are found by their payload's digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(headers: dict[str, str], payload: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + payload + b"\r\n\r\n") + packer.flush()


def digest_fits(digest: str, block: bytes) -> bool:
    """Whether a labelled digest, in hexadecimal or base 32, is that of the block; unknown algorithms pass."""
    name, _, value = digest.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name, block).digest()
    return value.strip().lower() == found.hex() or value.strip().upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def header_fields(lines: str) -> dict[str, str]:
    """Named fields by lower-case name; a line that starts with white space continues the one before."""
    fields = (line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read an archive from front to back, holding one record at a time.

    Every record is a gzip member, decompressed as its bytes arrive. Its content length says where
    the block ends, and a block digest, if it has one, must match; otherwise, or if the archive
    ends within a record, ValueError is raised. Gives each record's header fields, by lower-case
    name, and its block.
    """
    waiting = stream.read(CHUNK)
    while waiting:
        unpacker, data = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if not waiting:
                raise ValueError("the archive ends within a record")
            data += unpacker.decompress(waiting)
            waiting = unpacker.unused_data or stream.read(CHUNK)
        head, _, body = bytes(data).partition(b"\r\n\r\n")
        version, _, lines = head.decode("utf-8", "replace").partition("\r\n")
        headers = header_fields(lines)
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or length < 0 or body[length:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its content length")
        block = body[:length]
        if not digest_fits(headers.get("warc-block-digest", ""), block):
            raise ValueError("a record's content differs from its digest")
        yield headers, block


def repeated_payloads(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """``page_id, refers_to`` for pages whose payload a page with a smaller id has too."""
    digests = materialize(pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")), "digests")
    first = materialize(digests.where(F.col("size") >= shortest).groupBy("digest")
                        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    return digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder``.

    Of equal payloads of at least ``SHORTEST_REVISIT`` bytes, the page with the smallest id is a
    response and the others are revisits, which carry no payload but its digest, its length and the
    id that they refer to. Shorter pages are always responses; a null page is an empty payload and
    a null address an empty one. Rows repeated with one id count as one page for this purpose.
    Returns the list of archives, ``name, n_records``; it is empty for an empty table.
    """
    pages = pages.select(F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                         F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    repeats = materialize(repeated_payloads(pages), "revisits")
    planned = pages.join(repeats, "page_id", "left")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        part, written, waiting, size = TaskContext.get().partitionId(), [], [], 0

        def flush():
            name = f"part-{part:06d}-{len(written):06d}.warc.gz"
            written.append((write_shared_file(folder, name, waiting), len(waiting)))

        for batch in slices(batches):
            for page in batch.to_pylist():
                payload, first = page["payload"], page["refers_to"]
                digest = hashlib.sha256(payload).hexdigest()
                headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
                           "WARC-Date": now, "WARC-Target-URI": " ".join(page["url"].split()), "Content-Type": "text/html",
                           "WARC-Payload-Digest": f"sha256:{digest}"}
                if first is not None:
                    headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Payload-Length": str(len(payload))}
                    payload = b""
                headers["WARC-Block-Digest"] = "sha256:" + hashlib.sha256(payload).hexdigest()
                waiting.append(record(headers, payload))
                size += len(waiting[-1])
                if size >= FILE_BYTES:
                    flush()
                    waiting, size = [], 0
        if waiting:
            flush()
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)], ["name", "n_records"])

    return planned.mapInArrow(run, "name string, n_records long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives, own ones or others: ``record_id, record_type, date, target_uri, refers_to, payload_digest,
    payload_bytes, payload``.

    Records of every type are given; fields that a record lacks are null. The payload of a stored
    HTTP response is what follows its HTTP header. A revisit has no payload of its own (null) but
    the digest of the one it refers to, and the length if the archive tells it. SHA-256 digests come
    bare, others with the name of their algorithm.
    """
    fields = ["record_id", "record_type", "date", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]

    def row(headers, payload):
        kind, uri = headers.get("warc-type"), headers.get("warc-target-uri")
        if kind == "response" and headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        size = len(payload)
        if kind == "revisit":
            payload, size = None, headers.get("warc-payload-length")
        return (headers.get("warc-record-id"), kind, headers.get("warc-date"), uri and uri.removeprefix("<").removesuffix(">"),
                headers.get("warc-refers-to"), headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                None if size is None else int(size), payload)

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, payload in read_records(io.BytesIO(content.as_py())):
                    rows.append(row(headers, payload))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], fields)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(
        run, "record_id string, record_type string, date string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report the records as read back."""
    target = work_dir(spark, "archives")
    written = write_archives(read_table(spark, folder, "pages"), target)
    if written.agg(F.sum("n_records")).first()[0] is None:
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

    def page(column):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    return read_archives(spark, target).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
