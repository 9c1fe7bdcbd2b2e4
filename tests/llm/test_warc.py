"""Archives against the pages they were written from, and records of other writers."""

import gzip
import hashlib
import uuid

import pytest

from freightlens.llm import queries, warc

TYPES = "number long, payload binary"


def marked(spark, rows, **options):
    found = warc.with_revisits(spark.createDataFrame(rows, TYPES), **options)
    return sorted(tuple(r) for r in found.select("number", "record_type", "refers_to").collect())


def test_equal_payloads_refer_to_the_largest_number(spark):
    rows = [(3, b"a" * 1000), (9, b"a" * 1000), (1, b"a" * 1000), (4, b"b" * 1000), (5, b"c" * 999), (6, b"c" * 999), (7, None)]
    assert marked(spark, rows) == [
        (1, "revisit", 9), (3, "revisit", 9), (4, "response", None), (5, "response", None), (6, "response", None),
        (7, "response", None), (9, "response", None)]
    assert marked(spark, [(1, b"aa"), (1, b"aa"), (2, b"aa"), (2, b"aa")], least_bytes=2) == [
        (1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "response", None)]
    assert marked(spark, []) == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_come_back(spark, tmp_path, compression):
    location = f"file://{tmp_path}/{uuid.uuid4().hex}"
    payloads = [b"", b"WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", "\x00\r\n\r\nñ".encode() * 9, b"x" * 3_000_000, None]
    rows = [(f"urn:n:{i}", "response", f"http://a.example/\r\n{i}ñ" if i else None, "2026-01-02T03:04:05Z", None,
             hashlib.sha1(p or b"").hexdigest(), p) for i, p in enumerate(payloads)]
    rows.append(("urn:n:9", "revisit", "http://b.example/", "2026-01-02T03:04:05Z", "urn:n:3", rows[3][5], payloads[3]))
    warc.write_warc(spark.createDataFrame(
        rows, "record_id string, record_type string, target_uri string, recorded_at string, refers_to string, "
              "payload_digest string, payload binary"), location, compression)
    found = {r.record_id: r for r in warc.read_warc(spark, location).collect()}
    for record_id, kind, _, at, refers_to, digest, payload in rows:
        row = found.pop(record_id)
        assert (row.record_type, row.recorded_at, row.refers_to, row.payload_digest) == (kind, at, refers_to, digest)
        assert row.payload_length == len(payload or b"")
        assert row.payload == (None if kind == "revisit" else payload or b"")
        assert record_id == "urn:n:0" and row.target_uri is None or "\r" not in row.target_uri
    assert not found
    few = warc.read_warc(spark, location, "record_id", "record_type").where("record_type = 'revisit'")
    assert [tuple(r) for r in few.collect()] == [("urn:n:9", "revisit")]


def test_filters_are_checked_before_payloads_are_read(spark, tmp_path):
    # The second record ends too early: reading its payload would give fewer bytes than it declares.
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:{}>\r\nContent-Type: text/plain\r\nContent-Length: {}\r\n\r\n"
    (tmp_path / "x.warc.gz").write_bytes(
        gzip.compress(head.format("warcinfo", 1, 3).encode() + b"abc\r\n\r\n") + gzip.compress(head.format("metadata", 2, 9).encode()))
    records = warc.read_warc(spark, str(tmp_path), "record_id", "record_type", "content_length", "payload")
    kept = records.where("record_type in ('warcinfo', 'request') and content_length < 5 and record_id like 'urn:%'")
    assert [tuple(r) for r in kept.collect()] == [("urn:1", "warcinfo", 3, b"abc")]
    assert "Filter" not in kept._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]


def test_files_of_failed_jobs_are_not_read(spark, tmp_path):
    one = spark.createDataFrame([("urn:1", "response", None, None, None, None, b"a")], warc.SCHEMA.replace(
        "content_length long, payload_length long, ", ""))
    warc.write_warc(one, str(tmp_path))
    (tmp_path / "left-over.warc").write_bytes(b"WARC/1.1\r\nhalf a rec")
    warc.write_warc(one, str(tmp_path))
    assert warc.read_warc(spark, str(tmp_path)).count() == 2
    warc.write_warc(one, str(tmp_path), mode="overwrite")
    assert warc.read_warc(spark, str(tmp_path)).count() == 1


def test_whole_table(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet").collect()
    keeper = {}
    for p in pages:
        data = (p.html or "").encode()
        if len(data) >= 1000:
            keeper[data] = max(keeper.get(data, p.page_id), p.page_id)
    expected = []
    for p in pages:
        data = (p.html or "").encode()
        other = keeper.get(data, p.page_id)
        expected.append((p.page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if other == p.page_id else "revisit",
                         None if other == p.page_id else other))
    assert sorted(map(tuple, queries.archived_pages(spark, tiny).collect())) == sorted(expected)
