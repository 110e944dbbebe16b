"""Pages stored as WARC archives and read back."""

import gzip
import hashlib

from salescope.llm import web_archives

# Made-up pages: long ones in several records, one that quotes record marks, copies, and damaged urls and ids.
LONG = "Grüße an alle " * 5_000
QUOTE = ("A record starts with WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0 did so too. " * 300)
COPY = "<p>the same page</p>" * 60
PAGES = [(1, "http://a.example.com/", LONG), (2, "http://a.example.com/2", QUOTE), (3, None, None), (4, "http://b.example.com/x\r\ny", ""), (5, "u", COPY), (9, "u", COPY), (7, "v", COPY),
         (10, "u", COPY[:980]), (11, "u", COPY[:980]), (12, "u", "WARC/1."), (12, "u", "other"), (None, "w", COPY), (13, "u", LONG[::-1]), (13, "u", LONG[::-1])]


def test_round_trip(spark, scratch):
    path = f"{scratch}/archives"
    web_archives.write_archives(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3), path)
    records = web_archives.read_archives(spark, path).collect()
    stored = [(r.page_id, bytes(r.payload).decode()) for r in records if r.record_type == "response"]
    shared = [(None, COPY), (5, COPY), (7, COPY)]
    expected = [(i, html or "") for i, _, html in PAGES if (i, html) not in shared]
    assert sorted(stored) == sorted(expected) and all(r.intact for r in records)
    assert {r.url for r in records if r.page_id == 4} == {"http://b.example.com/x%20%20y"}

    facts = web_archives.payload_facts(web_archives.read_archives(spark, path)).collect()
    kept = {5: 9, 7: 9, None: 9}
    expected = [(str(i), len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(), kept.get(i)) for i, _, html in PAGES]
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to) for r in facts) == sorted(expected)


def test_records_of_other_writers_and_missing_parts(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>whole</p>"
    chunks = b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n4;note=1\r\nabcd\r\n2\r\nef\r\n0\r\n\r\n"
    cut = {"origin": "<b>", "record_type": "continuation"}
    records = [web_archives.record(b"software: x", record_type="warcinfo", record_id="<i>"), web_archives.record(page, record_type="response", record_id="<a>"),
               web_archives.record(chunks[60:], record_id="<b3>", segment=3, total=len(chunks), **cut), web_archives.record(chunks[:50], record_type="response", record_id="<b>", segment=1),
               web_archives.record(chunks[50:60], record_id="<b2>", segment=2, **cut),
               web_archives.record(chunks[:50], record_type="response", record_id="<c>", segment=1),
               web_archives.record(chunks[60:], record_type="continuation", record_id="<c3>", origin="<c>", segment=3, total=len(chunks)),
               web_archives.record(page, record_type="response", record_id="<d>", digest=web_archives.digest_of(b"another payload"))]
    with open(f"{scratch}/crawl.warc.gz", "wb") as archive:
        for r in records:  # each compressed for itself, as crawlers do
            archive.write(gzip.compress(r + web_archives.END))
    found = {r.record_id: (r.payload and bytes(r.payload), r.intact) for r in web_archives.read_archives(spark, scratch).collect()}
    assert found == {"<a>": (b"<p>whole</p>", True), "<b>": (b"abcdef", True), "<c>": (None, False), "<d>": (None, False)}


def test_no_pages(spark, scratch):
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert web_archives.payload_facts(web_archives.read_archives(spark, f"{scratch}/archives")).collect() == []
