import pytest
from pyspark.sql import functions as F

from flowsieve.llm import warc


def record(kind, name, at, url, status, headers="", body=""):
    """A made-up archive record."""
    own = f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {at}\r\nWARC-Target-URI: {url}\r\n\r\n"
    return f"{own}HTTP/1.1 {status} X\r\n{headers}\r\n{body}\r\n\r\n"


RECORDS = [
    record("response", "a1", "2024-01-01T00:00:00Z", "http://Ex.org:80/p?b=2&a=1#top", 200, 'ETag: "v1"\r\nContent-Type: text/html\r\nDate: one\r\n', "first\r\n\r\nbody"),
    record("response", "a2", "2024-03-01T00:00:00Z", "http://ex.org/p?a=1&b=2", 200, 'ETag: "v2"\r\n', "second"),
    record("revisit", "r0", "2023-12-31T00:00:00Z", "http://ex.org/p?a=1&b=2", 304),
    record("revisit", "r1", "2024-02-01T00:00:00Z", "http://ex.org/p?a=1&b=2", 304, 'ETag: W/"v1"\r\nDate: two\r\nContent-Type: no\r\n'),
    record("revisit", "r2", "2024-03-01T00:00:01Z", "http://ex.org/p?a=1&b=2", 304, 'ETag: "v1"\r\n'),
    record("revisit", "r3", "2024-03-01T00:00:00Z", "http://ex.org/p?a=1&b=2", 304, 'ETag: "v1"\r\n'),
    record("revisit", "r4", "2024-03-05T00:00:00Z", "http://ex.org/p?b=2&a=1", 304),
    record("response", "e1", "2024-03-04T00:00:00Z", "http://ex.org/p?a=1&b=2", 500, body="error"),
    record("revisit", "r5", "never", "http://ex.org/p?a=1&b=2", 304),
]


def resolved(spark, rows):
    records = spark.createDataFrame([(r, 1) for r in rows], "record string, extra int")
    return warc.resolve_revisits(warc.parse_records(records)).collect()


def test_revisits_take_the_latest_earlier_response(spark):
    found = {r["record_id"]: r for r in resolved(spark, RECORDS)}
    assert {k: (r["outcome"], r["source_id"]) for k, r in found.items()} == {
        "a1": ("full", "a1"), "a2": ("full", "a2"), "r0": ("missing", None), "r1": ("resolved", "a1"), "r2": ("changed", None),
        "r3": ("resolved", "a1"), "r4": ("resolved", "a2"), "e1": ("other", None), "r5": ("missing", None),
    }
    assert found["r1"]["payload"] == "first\r\n\r\nbody" and found["r1"]["status"] == 200
    assert [tuple(h) for h in found["r1"]["headers"]] == [("content-type", "text/html"), ("etag", 'W/"v1"'), ("date", "two")]


def test_odd_records(spark):
    found = resolved(spark, [None, "", "no headers", *RECORDS[:1] * 2, *RECORDS[3:4] * 2])
    assert sorted(r["outcome"] for r in found) == ["full", "full", "other", "other", "other", "resolved", "resolved"]
    assert resolved(spark, []) == []


def test_every_record_is_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    records = spark.createDataFrame([(r,) for r in RECORDS], "record string").select(counted.asNondeterministic()("record").alias("record"))
    assert len(warc.resolve_revisits(warc.parse_records(records)).collect()) == len(RECORDS)
    assert read.value == len(RECORDS)


def test_records_are_read_from_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes("".join(f"WARC/1.1\r\n{r}" for r in RECORDS).encode())
    records = warc.read_records(spark, str(tmp_path / "a.warc"))
    assert sorted(r["record"] for r in records.collect()) == sorted(RECORDS)


def test_files_of_another_version(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes("".join(f"WARC/1.0\r\n{r}" for r in RECORDS).encode())
    records = warc.read_records(spark, str(tmp_path / "a.warc"), "WARC/1.0")
    assert sorted(r["record"] for r in records.collect()) == sorted(RECORDS)
    with pytest.raises(Exception, match="expected records of WARC/1.1, found WARC/1.0"):
        warc.read_records(spark, str(tmp_path / "a.warc")).collect()
