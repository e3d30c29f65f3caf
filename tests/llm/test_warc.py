"""Archives against the pages they were written from, with odd rows."""

import base64
import gzip
import hashlib
import os

import pytest

from sketchwatch.llm import warc

SCHEMA = "page_id long, url string, html string, shard string, digest string, last string, n string"


def _pages(spark, rows):
    return spark.createDataFrame([(*row, "", "", "", "") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    copy = "<p>same é</p>"
    rows = [(i, f"http://a.example/{i}", f"<p>{i}</p>\r\n\r\n" * (i % 50)) for i in range(200)]
    # Copies, blanks in urls and null values are made up for the test.
    return rows + [(900, "http://b.example/x y\r\nz", copy), (901, None, copy), (-5, "http://c.example", copy), (902, "", None), (903, "u", ""),
                   (None, "u", copy), (904, "long", "x" * 3_000_000)]


@pytest.mark.parametrize("least,shard_bytes,file_bytes", [(0, 1 << 24, 1 << 30), (10, 3_000, 900), (1 << 40, 3_000, 1)])
def test_archive_gives_back_every_page(spark, rows, scratch, monkeypatch, least, shard_bytes, file_bytes):
    monkeypatch.setattr(warc, "SHARD_BYTES", (shard_bytes, 4 << 30))
    monkeypatch.setattr(warc, "BLOCK_BYTES", 2_000)
    path = f"{scratch}/archive"
    manifest = warc.write_archive(_pages(spark, rows), path, least_bytes=least, file_bytes=file_bytes).collect()
    assert sum(f.records for f in manifest) == len(rows)
    assert sorted(os.listdir(path)) == sorted([f.file for f in manifest] + ["manifest"])
    last = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        last[data] = max(last.get(data, -1 << 63), -1 << 63 if page_id is None else page_id)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        other = last[data] if len(data) >= least and last[data] != page_id else None
        assert (r.payload_bytes, r.refers_to) == (len(data), other)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.payload) == (("response", data) if other is None else ("revisit", None))


def test_same_pages_give_the_same_files(spark, rows, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", (3_000, 4 << 30))
    made = []
    for name, some in (("a", rows), ("b", rows[::-1])):
        warc.write_archive(_pages(spark, some).repartition(3), f"{scratch}/{name}")
        made.append({f: open(f"{scratch}/{name}/{f}", "rb").read() for f in os.listdir(f"{scratch}/{name}") if f != "manifest"})
    assert made[0] == made[1] and len(made[0]) > 5
    text = gzip.decompress(min(made[0].items())[1])
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.endswith(b"\r\n\r\n")


def test_damage_is_noticed(spark, scratch):
    path = f"{scratch}/archive"
    warc.write_archive(_pages(spark, [(1, "u", "abc")]), path)
    name = next(f for f in os.listdir(path) if f != "manifest")
    data = gzip.decompress(open(f"{path}/{name}", "rb").read())
    with pytest.raises(ValueError):
        warc.parse(data[data.index(b"WARC/1.1", 10):].replace(b"abc", b"abd"))
    with pytest.raises(FileExistsError):
        warc.write_archive(_pages(spark, [(1, "u", "abc")]), path)


def test_without_pages_there_are_no_files(spark, scratch):
    assert warc.write_archive(_pages(spark, []), f"{scratch}/archive").count() == 0
    assert warc.read_archive(spark, f"{scratch}/archive").count() == 0
