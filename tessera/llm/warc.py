"""Web archives (WARC): writing with revisit records, and reading that salvages.

Archives are written by Spark's text writer: a record is one "line" and the two
empty lines that end it are the line separator. The reader checks every record
(version line, headers, length, closing lines, payload digest). After a failed
check it searches for the next version line or gzip member that starts a record
which passes, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.session import run_path

#: Payloads below so many bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Records and payload bytes per archive file, so that a reading task can hold one
#: file. A payload above that has a file of its own.
RECORDS_PER_FILE, FILE_BYTES = 5_000, 256 << 20
#: Bytes of a gzip archive that are unpacked at once.
BLOCK = 1 << 16

RECORD = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("kind", pa.string()), ("reason", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def mark_revisits(records: DataFrame) -> DataFrame:
    """Adds digest, record_type and refers_to to (id, payload) rows.

    Of rows with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the
    one with the smallest id is the response and the others revisit it. A null
    payload counts as empty; rows that share the smallest id are all responses.
    Only ids and digests of repeated payloads are gathered, one row for each;
    they are written first, so that the join moves no payloads where they are few."""
    payload = F.coalesce("payload", F.lit(""))
    marked = records.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    firsts = (marked.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest"))
              .agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").drop("_rows"))
    path = run_path(records.sparkSession, "repeated")
    firsts.write.parquet(path)
    firsts = records.sparkSession.read.parquet(path)
    joined = marked.join(firsts, F.col("digest") == F.col("_digest"), "left")
    again = F.col("_first").isNotNull() & ~F.col("id").eqNullSafe(F.col("_first"))
    return (joined.withColumn("record_type", F.when(again, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(again, F.col("_first"))).drop("_digest", "_first"))


def _header(name: str, value: Column) -> Column:
    """A header line; none for null. Line breaks in the value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE, file_bytes: int = FILE_BYTES) -> None:
    """Writes rows of id, uri, date, payload, digest, record_type and refers_to
    as uncompressed archives in the new folder ``path``. A revisit keeps its HTTP
    headers (with the full payload's length) but no payload. Small, large and huge
    payloads go to files of their own, with ever fewer records in each."""
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.col("record_type")), _header("WARC-Record-ID", urn("id")),
        _header("WARC-Date", F.col("date")), _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Refers-To", F.when(revisit, urn("refers_to"))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    size, above, mode = F.coalesce(F.octet_length("payload"), F.lit(0)), -1, "error"
    for n in sorted({records_per_file, math.ceil(records_per_file / 50), 1}, reverse=True):
        fits = (size > above) & (size <= file_bytes // n) if n > 1 else size > above
        (records.filter(fits).select(F.concat(head, block).alias("value")).write.mode(mode)
         .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", n).text(path))
        above, mode = file_bytes // n, "append"


VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


class Damaged(Exception):
    """A record fails a check."""


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends."""
    if data[at:at + 3] == b"\x1f\x8b\x08":
        member, parts, after = zlib.decompressobj(31), [], at
        while not member.eof:
            if after >= len(data):
                raise Damaged("gzip member has no end")
            try:
                parts.append(member.decompress(data[after:after + BLOCK]))
            except zlib.error as e:
                raise Damaged("broken gzip member") from e
            after = min(after + BLOCK, len(data))
        plain = b"".join(parts)
        record, end = parse_record(plain, 0)
        if end != len(plain):
            raise Damaged("gzip member holds more than a record")
        return record, after - len(member.unused_data)
    if not VERSION.match(data, at):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise Damaged("headers have no end")
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:-2]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("warc-type"):
        raise Damaged("no record type")
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    end = body + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("length is wrong")
    payload, full = data[body:end], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        full = re.search(rb"(?i)^content-length:\s*(\d+)\s*$", http, re.M)
    revisit = headers.get("warc-type") == "revisit"
    method, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if not revisit:
        found = hashlib.sha256(payload).hexdigest()
        if method == "sha256" and digest != found:
            raise Damaged("payload digest is wrong")
        digest = found
    return {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to"), "payload_digest": digest or None,
            "payload_bytes": int(full[1]) if revisit and full else len(payload), "payload": payload}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Every record that passes its checks, and every gap between them."""
    at = 0
    while at < len(data):
        try:
            record, end = parse_record(data, at)
            yield {"kind": "record", "offset": at, "length": end - at, **record}
        except Damaged as damage:
            end = len(data)
            for start in START.finditer(data, at + 1):
                try:
                    parse_record(data, start.start())
                except Damaged:
                    continue
                end = start.start()
                break
            yield {"kind": "gap", "offset": at, "length": end - at, "reason": str(damage)}
        at = end


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record (kind ``record``) and per quarantined run of bytes
    (kind ``gap``, with offset, length and the check that failed first).

    Reads plain archives and gzip archives of one member a record; a task holds
    one file at a time. Inside a damaged stretch, an archive that was itself a
    payload can be read as records. ``payloads=False`` leaves payloads out.
    Empty files give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"], strict=True):
                rows: list[dict] = []
                for row in salvage(data.as_py()):
                    rows.append({**row, "path": file.as_py(), "payload": row.get("payload") if payloads else None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.filter("length > 0").select("path", "content").mapInArrow(run, from_arrow_schema(RECORD))
