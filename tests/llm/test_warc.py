"""Archives: exact round trip, ZIP64 directories, and which records revisit others."""

import base64
import hashlib
import io
import zipfile

import pytest

from starmart.llm import warc
from starmart.llm.warc import archive_round_trip, read_archives, stored_members, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def test_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    monkeypatch.setattr(warc, "RANGE_BYTES", 400)
    pages = [(9, "http://a.example/ä b?c=%20", "<p>x</p>"), (4, None, "<p>x</p>"), (7, "u", None), (6, "u", ""),
             (2, "u", "é\r\n\r\nPK\x05\x06" * 300), (11, "u", "<p>x</p>")]
    data = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA)
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        revisits = first[html or ""] != i
        want.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "revisit" if revisits else "response", first[html or ""] if revisits else None))
    assert sorted(tuple(r) for r in archive_round_trip(spark, data).collect()) == sorted(want)
    archives = write_archives(spark, data, f"file://{tmp_path}/a")
    assert archives.count() > 1
    got = {r["id"]: r for r in read_archives(archives).collect()}
    assert {i: r["payload"] for i, r in got.items() if r["record_type"] == "response"} == {
        str(i): (html or "").encode() for i, _, html in pages if first[html or ""] == i}
    assert got["9"]["url"] == pages[0][1]
    assert archive_round_trip(spark, data.limit(0)).collect() == []


def test_small_payloads_are_never_revisits(spark, tmp_path):
    data = spark.createDataFrame([(1, "u", "abc", ""), (2, "u", "abc", ""), (None, "u", "abcd", "")], SCHEMA)
    archives = write_archives(spark, data, f"file://{tmp_path}/a", least_bytes=4)
    assert {r["record_type"] for r in read_archives(archives).collect()} == {"response"}


@pytest.mark.parametrize("large", [False, True])
def test_members_of_zip_and_zip64(large, monkeypatch):
    if large:  # makes the writer use 64-bit directories for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as pack:
        pack.comment = b"a comment"
        pack.writestr("packed.txt", "p" * 100, zipfile.ZIP_DEFLATED)
        for name in ("a.txt", "ü/b.txt"):
            with pack.open(name, "w", force_zip64=large) as member:
                member.write(name.encode() * 20)
    found = stored_members(file)
    assert set(found) == {"a.txt", "ü/b.txt"}
    for name, (start, size) in found.items():
        assert file.getvalue()[start:start + size] == name.encode() * 20
