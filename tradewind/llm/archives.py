"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block, which names the fields of the header
line that each record has. A record's content follows its header line and is as
long as the line declares. Each becomes a WARC record with an identifier, a
timestamp, a type and digests made from what the line and the content say.
Captures whose payload an earlier capture has are written as revisits without it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.joins import join_splittable
from tradewind.session import checkpointed

RECORD_END = "\r\n\r\n"
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_FIELDS = {
    "archive": ("string", pa.string()),
    "offset": ("long", pa.int64()),
    "url": ("string", pa.string()),
    "ip": ("string", pa.string()),
    "date": ("string", pa.string()),
    "mime": ("string", pa.string()),
    "key": ("long", pa.int64()),
    "head": ("binary", pa.binary()),
    "payload": ("binary", pa.binary()),
    "digest": ("string", pa.string()),
}
READ_FIELDS = {
    "record_id": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "url": ("string", pa.string()),
    "date": ("string", pa.string()),
    "refers_to": ("string", pa.string()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}


def schema_of(fields: dict) -> str:
    return ", ".join(f"{name} {kind}" for name, (kind, _) in fields.items())


def in_batches(rows: Iterator[tuple], fields: dict) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES`` of payload and head."""
    schema = pa.schema([(name, kind) for name, (_, kind) in fields.items()])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row if isinstance(v, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its blank line, and the payload; content of other kinds has no head."""
    if content.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", content)):
        return content[: end.end()], content[end.end() :]
    return b"", content


def unpacked(path: str, content: bytes) -> bytes:
    return gzip.decompress(content) if path.endswith(".gz") or content[:2] == b"\x1f\x8b" else content


def arc_records(path: str, content: bytes, key_header: str) -> Iterator[tuple]:
    """The records of one ARC file of version 1 or 2, without the version block."""
    data, at = unpacked(path, content), 0
    key_line = re.compile(rb"(?im)^" + re.escape(key_header.encode()) + rb":\s*(\d+)")
    fields: list[str] = []
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # the line end after a record's content
            at += 1
            continue
        line_end = data.index(b"\n", at)
        line = data[at:line_end].decode("utf-8", "replace").rstrip("\r")
        length = int(line.rpartition(" ")[2])
        body = data[line_end + 1 : line_end + 1 + length]
        if len(body) < length:
            raise ValueError(f"{path}: the record at byte {at} is cut off")
        if not fields:
            version, names = body.decode("utf-8", "replace").splitlines()[:2]
            if version.split()[0] not in ("1", "2"):
                raise ValueError(f"{path}: unknown ARC version {version!r}")
            fields = names.split(" ")
        else:
            said = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
            head, payload = split_http(body)
            key = key_line.search(head)
            yield path, at, said["URL"], said["IP-address"], said["Archive-date"], said["Content-type"], int(key[1]) if key else None, head, payload, payload_digest(payload)
        at = line_end + 1 + length


def read_arc(archives: DataFrame, key_header: str = "X-Capture-Key") -> DataFrame:
    """The records of ARC files, given as rows of path and content as Spark's ``binaryFile`` source has them.

    ``key`` is the whole number in the HTTP header ``key_header``, null without it.
    A record that ends before its declared length stops the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((p.as_py(), c.as_py() or b"") for batch in batches for p, c in zip(batch["path"], batch["content"]))
        return in_batches((record for path, content in files for record in arc_records(path, content, key_header)), RECORD_FIELDS)

    return archives.select("path", "content").mapInArrow(parse, schema_of(RECORD_FIELDS))


def write_warc(records: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = 64 << 20) -> None:
    """Write ARC records as gzip-compressed WARC files into the new folder ``path``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest key (without keys: the earliest, then by archive and offset) is a
    response, and the others are revisits that refer to it. They are found by digest,
    without payloads, so one that very many captures share isn't gathered anywhere. A file
    holds about ``file_bytes`` bytes of average payloads, before compression.
    """
    last = F.lit((1 << 63) - 1)
    place = F.struct(F.coalesce("key", last).alias("k"), F.col("date"), F.col("archive"), F.col("offset"))
    n_bytes = F.octet_length("payload").cast("long")
    found = checkpointed(records.select("archive", "offset", "digest", place.alias("place"), n_bytes.alias("n_bytes")))
    first = found.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = join_splittable(found.where(F.col("n_bytes") >= least_bytes), first, ["digest"]).select("archive", "offset", "first").distinct()
    joined = records.join(repeated, ["archive", "offset"], "left")
    mean = found.agg(F.avg("n_bytes")).first()[0] or 0.0

    def record_id(k, archive, offset):
        return F.concat(F.lit("<urn:capture:"), F.when(k != last, k.cast("string")).otherwise(F.concat(F.sha1(archive), F.lit("."), offset.cast("string"))), F.lit(">"))

    revisit = F.col("first").isNotNull() & (F.col("first") != place) & (n_bytes >= least_bytes)
    http = F.octet_length("head") > 0
    block = F.concat(F.col("head").cast("string"), F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    referred = record_id(F.col("first.k"), F.col("first.archive"), F.col("first.offset"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", record_id(F.coalesce("key", last), F.col("archive"), F.col("offset"))),
        line("WARC-Date", date),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", n_bytes.cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", referred), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # The text writer puts the two line ends that close a WARC record after each row.
    writer = joined.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(file_bytes / (mean + 1000)))).text(path)


def warc_records(path: str, content: bytes) -> Iterator[tuple]:
    data, at = unpacked(path, content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"{path}: no WARC record at byte {at}")
        said = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, length = end + 4, int(said["content-length"])
        kind = said["warc-type"]
        if kind == "revisit":
            payload, n, digest = None, int(said.get("x-payload-length", 0)), said["warc-payload-digest"].removeprefix("sha1:")
        else:
            payload = split_http(data[start : start + length])[1]
            n, digest = len(payload), payload_digest(payload)
        yield said["warc-record-id"], kind, said.get("warc-target-uri"), said["warc-date"], said.get("warc-refers-to"), n, digest, payload
        at = start + length + len(RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder; digests of payloads that are there are worked out anew."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((p.as_py(), c.as_py()) for batch in batches for p, c in zip(batch["path"], batch["content"]))
        return in_batches((record for path, content in files for record in warc_records(path, content)), READ_FIELDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(parse, schema_of(READ_FIELDS))


def capture_key(record_id: Column) -> Column:
    """The key in a record's identifier."""
    return F.regexp_extract(record_id, r"^<urn:capture:(\d+)>$", 1).try_cast("long")


def convert(archives: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Convert ARC files to WARC files in the new folder ``path``, and return what these hold.

    One row per record: page_id (the capture's key), payload_bytes, payload_digest
    (bare base32 SHA-1), record_type and refers_to (the key of the capture that a
    revisit refers to).
    """
    write_warc(read_arc(archives), path, least_bytes)
    return read_warc(archives.sparkSession, path).select(
        capture_key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", capture_key(F.col("refers_to")).alias("refers_to")
    )
