"""Archives written and read back, and secrets found in made-up texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from clickscope.llm import secrets, warc


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Invented pages: two large equal ones, two small equal ones, a null one and one with accents."""
    pages = [(1, "u/1", "<p>" + "a" * 300), (2, "u/2", "short"), (3, None, "<p>" + "a" * 300), (4, "u/4", "short"),
             (5, "u/5", None), (6, "u/6", "é\r\n\r\n" * 90_000)]
    warc.use_warc(spark)
    path = str(tmp_path_factory.mktemp("archive"))
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.page_records(rows).write.format("warc").mode("append").save(path)
    return path, pages


def test_archive_round_trip(spark, archive):
    path, pages = archive
    got = {r["record_id"]: r for r in spark.read.format("warc").load(path).collect()}
    for page, url, html in pages:
        row, payload = got[f"urn:page:{page}"], (html or "").encode()
        assert row["target_uri"] == url and row["payload_length"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["record_type"] == ("revisit" if page == 3 else "response")
        assert row["refers_to"] == ("urn:page:1" if page == 3 else None)
        assert bytes(row["payload"]) == (b"" if page == 3 else payload)


def test_filters_reach_the_reader(spark, archive):
    reader = spark.read.format("warc").schema("record_id string, record_type string, payload_length long")
    found = reader.load(archive[0]).where((F.col("record_type") == "response") & (F.col("payload_length") > 100))
    assert {r["record_id"] for r in found.collect()} == {"urn:page:1", "urn:page:6"}
    asked = warc.WarcReader(archive[0], found.schema)
    assert list(asked.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    assert sum(len(b) for p in asked.partitions() for b in asked.read(p)) == 1


def test_plain_archives_are_read(spark, tmp_path):
    records = [{"record_id": str(k), "record_type": "response", "payload": b"x" * k} for k in (3, 70_000, 0, 9)]
    (tmp_path / "a.warc").write_bytes(b"".join(map(warc.record_bytes, records)))
    warc.use_warc(spark)
    got = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [bytes(r["payload"]) for r in got] == [r["payload"] for r in records]


@pytest.mark.parametrize("members", [[4], [1, 3], [1, 1, 1, 1]])
def test_gzip_members_of_many_records_are_read(spark, tmp_path, members):
    """Invented records, the second without blanks behind the colons of its headers."""
    records = [{"record_id": str(k), "record_type": "response", "payload": b"\r\n x" * k} for k in (3, 70_000, 0, 9)]
    stored = list(map(warc.record_bytes, records))
    stored[1] = stored[1].replace(b"WARC-Type: ", b"WARC-Type:").replace(b"Content-Length: ", b"Content-Length:")
    parts = iter(stored)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(b"".join(next(parts) for _ in range(n))) for n in members))
    warc.use_warc(spark)
    table = spark.read.format("warc").load(str(tmp_path))
    assert [bytes(r["payload"]) for r in table.collect()] == [r["payload"] for r in records]
    headers = spark.read.format("warc").schema("record_id string, payload_length long").load(str(tmp_path))
    assert [tuple(r) for r in headers.collect()] == [(r["record_id"], len(r["payload"])) for r in records]
    assert table.where("record_id = '9'").count() == 1


def test_secrets(spark):
    """All credentials here are made up for this test."""
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"size": "1234567"}).encode()).decode().rstrip("=")
    number = b"\x02\x20" + b"\x11" * 32
    key = base64.b64encode(b"\x30\x47" + b"\x02\x01\x00" + number * 2).decode()
    broken = base64.b64encode(b"\x30\x48" + b"\x02\x01\x00" + number * 2).decode()
    texts = {
        1: 'é PassWord = "abc123" token: short secret=a1', 2: "AKIA" + "Z" * 16 + " AKIA" + "Z" * 15, 3: "0f" * 12 + " " + "0f" * 11,
        4: f"see {header}.abc.def and {other}.abc.def", 5: f"key {key} not {broken}", 6: None, 7: "",
    }
    got = {r["doc_id"]: list(zip(r["kinds"], r["starts"], r["ends"]))
           for r in secrets.scan_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got[1] == [("assign", 2, 20)]
    assert got[2] == [("access", 0, 20)] and got[3] == [("hex", 0, 24)]
    assert got[4] == [("signed_token", 4, 4 + len(header) + 8)]
    assert got[5] == [("asn1_key", 4, 4 + len(key))]
    assert got[6] == got[7] == []


def test_keys_beside_other_lines():
    """Keys are found whatever stands on the next line. All keys here are made up for this test."""
    def found(text):
        return [(text[start:end], kind) for start, end, kind in secrets.find_secrets(text) if kind.endswith("key")]

    field = lambda data: len(data).to_bytes(4) + data
    encode = lambda data: base64.b64encode(data).decode().rstrip("=")
    public = [encode(field(b"ssh-ed25519") + field(bytes([k]) * 32)) for k in range(1, 4)]
    assert found("\n".join(f"ssh-ed25519 {key}" for key in public)) == [(key, "ssh_key") for key in public]
    assert found("\n".join(public)) == [(key, "ssh_key") for key in public]

    data = b"\x30\x81\x8b" + b"\x02\x01\x00" + (b"\x02\x42" + b"\x11" * 66) * 2
    for break_ in ("\n", "\r\n", "\\n", "\\r\\n"):
        key = break_.join(encode(data)[k:k + 64] for k in range(0, 192, 64))
        assert found(f"BEGIN{break_}{key}{break_}This is prose{break_}{key}{break_}{key}") == [(key, "asn1_key")] * 3
    assert found(f"{encode(data)}\nKeep it safe") == [(encode(data), "asn1_key")]
    assert found(f"id {data.hex().upper()} end") == [(data.hex().upper(), "asn1_key")]
    assert found(f"id {data.hex()} end") == [(data.hex(), "asn1_key")]

    private = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"a" * 51) + field(b"b" * 90)
    key = "\n".join(encode(private)[k:k + 70] for k in range(0, len(encode(private)), 70))
    assert found(f"{key}\nand more") == [(key, "ssh_key")]
