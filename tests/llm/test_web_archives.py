"""Archives written from invented pages and read back, whole and damaged."""

import glob
import hashlib

import pytest
import zstandard

from clickpulse.llm import queries, web_archives

LONG = "<p>shared paragraph</p>" * 60
PAGES = [
    (1, "http://a.example/1", LONG),
    (2, "http://a.example/2", LONG),
    (9, "http://a.example/9", LONG),
    (3, "http://b.example/ü\r\nInjected: yes", "short"),
    (4, None, "short"),
    (5, "http://c.example/", None),
    (6, "http://c.example/", ""),
    (7, "http://c.example/\r\n\r\n", "é😀\r\n\r\n" * 5000),
    (-8, "", "WARC/1.1\r\n\r\n"),
    (9, "http://a.example/9", LONG),
]


def table(spark, rows, extra="payload string, row int"):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], f"page_id long, url string, html string, {extra}")


def expected(pages):
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        largest = max(j for j, _, h in pages if (h or "") == (html or ""))
        first = len(data) < 1000 or i == largest
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if first else "revisit", None if first else largest))
    return sorted(out, key=str)


def test_pages_come_back(spark, scratch_dir):
    table(spark, PAGES).write.parquet(scratch_dir + "/pages.parquet")
    got = queries.archived_pages(spark, scratch_dir).collect()
    assert sorted(map(tuple, got), key=str) == expected(PAGES)


def test_payloads_dictionary_and_no_repeated_payload(spark, scratch_dir):
    pages = [(1000 + i, f"http://d.example/{i}", f"<html><head><title>Page {i}</title></head><body>{'text ' * (i % 50)}</body></html>") for i in range(600)]
    web_archives.write_archives(table(spark, pages + PAGES).coalesce(1), scratch_dir + "/warc")
    records = web_archives.read_archives(spark, scratch_dir + "/warc").collect()
    assert [r["problem"] for r in records] == [None] * (len(pages) + len(PAGES))
    payloads = {r["record_id"]: r["payload"].decode() for r in records if r["record_type"] == "response"}
    assert payloads == {f"urn:page:{i}": h or "" for i, _, h in pages + PAGES if i not in (1, 2)}
    assert {r["target_uri"] for r in records if r["record_id"] == "urn:page:3"} == {"http://b.example/%C3%BC%0D%0AInjected:%20yes"}
    starts = [open(f, "rb").read(4) for f in glob.glob(scratch_dir + "/warc/part-*")]
    assert (0x184D2A5D).to_bytes(4, "little") in starts


def archive(records, dictionary=None):
    frames = b"".join(zstandard.ZstdCompressor(dict_data=dictionary).compress(r) for r in records)
    if dictionary is None:
        return frames
    data = dictionary.as_bytes()
    return (0x184D2A5D).to_bytes(4, "little") + len(data).to_bytes(4, "little") + data + frames


def record(payload=b"hello", **changes):
    data = web_archives.record_bytes("urn:page:1", "http://a.example/", "2026-01-01T00:00:00Z", hashlib.sha1(payload).hexdigest(), len(payload), payload, None)
    for old, new in changes.values():
        assert old in data
        data = data.replace(old, new, 1)
    return data


def test_plain_dictionary_and_other_skippable_frames():
    samples = [record(str(i).encode() * 40) for i in range(500)]
    data = archive(samples, zstandard.train_dictionary(4096, samples))
    found = list(web_archives.archive_records(data + web_archives.EMPTY_FRAME))
    assert [f["payload"] for f in found] == [str(i).encode() * 40 for i in range(500)]


@pytest.mark.parametrize(
    "change, problem",
    [
        ((b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        ((b"WARC-Date: 2026-01-01T00:00:00Z\r\n", b""), "missing warc-date"),
        ((b"WARC-Type: response", b"WARC Type: response"), "no header field"),
        ((b"hello", b"hell"), "block of"),
        ((b"hello", b"jello"), "does not match its digest"),
        ((b"Content-Length: 5\r\n\r\n", b"Content-Length: 4\r\n\r\n"), "payload of 5 bytes"),
    ],
)
def test_damaged_records_are_named_and_the_rest_read(change, problem):
    found = list(web_archives.archive_records(archive([record(), record(damage=change), record(b"last")])))
    assert [f.get("payload") for f in found] == [b"hello", None, b"last"]
    assert problem in found[1]["problem"]


def test_an_archive_cut_short():
    data = archive([record(), record(b"second" * 100)])
    found = list(web_archives.archive_records(data[:-9]))
    assert found[0]["payload"] == b"hello" and "ends inside a record" in found[1]["problem"]


def test_no_pages(spark, scratch_dir):
    table(spark, PAGES[:1]).limit(0).write.parquet(scratch_dir + "/pages.parquet")
    assert queries.archived_pages(spark, scratch_dir).count() == 0
