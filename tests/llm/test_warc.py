"""Round trips, and archives that the tests damage on purpose."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import warc


def write(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "id long, uri string, payload string, date string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.mark_revisits(df), path)
    return path


def test_round_trip_keeps_payloads_and_refers_to_the_smallest_id(spark, tmp_path):
    same, small = "é" * 60, "tiny"
    rows = [(4, "http://a/4", same, "d"), (2, "http://a/2", same, "d"), (9, "http://a/\r\nX: 9", same, "d"),
            (5, None, small, "d"), (6, "u", small, None), (7, "u", None, "d"), (8, "u", "WARC/1.1\r\n\r\n\r\n", "d"),
            (None, "u", "no id " * 30, "d"), (11, "u", "long " * 100_000, "d")]
    read = {r.record_id: r for r in warc.read_archives(spark, write(spark, tmp_path, rows)).collect()}
    assert len(read) == len(rows) and all(r.kind == "record" for r in read.values())
    for i, _, payload, _ in rows:
        r = read[f"<urn:record:{'none' if i is None else i}>"]
        assert r.payload_bytes == len((payload or "").encode())
        again = i in (4, 9)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:record:2>") if again else ("response", None))
        assert bytes(r.payload).decode() == ("" if again else payload or "")


def plain(payload: bytes, kind=b"resource") -> bytes:
    return (b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nContent-Length: " + str(len(payload)).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n")


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered_and_gaps_are_logged(pack):
    parts = [pack(plain(b"payload number %d " % i * 9)) for i in range(6)]
    broken = bytearray(parts[2])
    broken[15:25] = b"\0" * 10
    junk = b"\x1f\x8b\x08 torn WARC/1.0 "
    data = parts[0] + parts[1] + bytes(broken) + parts[3] + junk + parts[4] + parts[5][:-7]
    rows = list(warc.salvage(data))
    assert [r["kind"] for r in rows] == ["record", "record", "gap", "record", "gap", "record", "gap"]
    assert [r["payload"][:16] for r in rows if r["kind"] == "record"] == [b"payload number %d" % i for i in (0, 1, 3, 4)]
    assert sum(r["length"] for r in rows) == len(data)
    assert [(r["offset"], r["length"]) for r in rows if r["kind"] == "gap"][1] == (sum(map(len, parts[:4])), len(junk))


def test_a_wrong_digest_is_damage():
    record = plain(b"abc").replace(b"WARC-Type", b"WARC-Payload-Digest: sha256:00\r\nWARC-Type")
    assert [r["kind"] for r in warc.salvage(record + plain(b"next"))] == ["gap", "record"]


def test_no_pages(spark, tmp_path):
    assert warc.read_archives(spark, write(spark, tmp_path, [])).count() == 0


def test_gzip_members_of_many_blocks():
    rng = random.Random(5)
    payloads = [rng.randbytes(n) for n in (10, 3 * warc.BLOCK, warc.BLOCK, 0, 200_000)]
    data = b"".join(gzip.compress(plain(p)) for p in payloads)
    rows = list(warc.salvage(data))
    assert [r["payload"] for r in rows] == payloads and sum(r["length"] for r in rows) == len(data)
    assert [r["kind"] for r in warc.salvage(data[:-9])] == ["record"] * 4 + ["gap"]


def test_files_are_cut_by_records_and_bytes(spark, tmp_path):
    rows = [(i, "u", "x" * n, "d") for i, n in enumerate([9] * 12 + [700] * 3 + [9_000] * 2)]
    path = tmp_path / "archives"
    records = warc.mark_revisits(spark.createDataFrame(rows, "id long, uri string, payload string, date string").coalesce(1))
    warc.write_archives(records.withColumn("record_type", F.lit("response")), str(path), records_per_file=100, file_bytes=2_000)
    held = sorted(f.read_bytes().count(b"WARC/1.1") for f in path.glob("part-*"))
    assert held == [1, 1, 1, 2, 12]
    assert warc.read_archives(spark, str(path)).filter("kind = 'record'").count() == len(rows)
