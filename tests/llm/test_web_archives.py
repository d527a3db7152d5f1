"""Archives written, normalised and read back, against the pages themselves."""

import base64
import gzip
import hashlib
import json
from urllib.parse import urlparse

from skyvane.llm import web_archives as wa


def pages():
    html = ["<p>é</p>", "", None, "a\r\n\r\nb", "WARC/1.1\r\n\r\n", "x" * 3_000_000, "<p>é</p>", "<p>é</p>"]
    rows = [(i, f"http://h/{i}", x, i) for i, x in enumerate(html)]
    return rows + [(None, None, "alone", 1), (None, "u\nv", "<p>é</p>", 1), (7, "again", "<p>é</p>", 2), (9, "", None, 2)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(wa, "ARCHIVE_BYTES", 1000)
    rows = pages()
    out = wa.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, payload long")).collect()
    want = []
    for key, _, html, _ in rows:
        payload = (html or "").encode()
        last = max((k for k, _, h, _ in rows if k is not None and (h or "") == (html or "")), default=None)
        revisit = last is not None and key != last
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((key, "revisit" if revisit else "response", last if revisit else None, digest, len(payload), None if revisit else payload))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload)) for r in out]
    norm = lambda x: sorted((tuple(v or None for v in r) for r in x), key=repr)
    assert norm(got) == norm(want)


def test_members_and_index(spark, scratch):
    docs = spark.createDataFrame(pages(), "page_id long, url string, html string, payload long")
    files = wa.write_archives(docs, f"{scratch}/a")
    for r in wa.normalise_archives(files, f"{scratch}/b").collect():
        path = urlparse(r.path).path
        data = open(path, "rb").read()
        entries = [json.loads(x) for x in open(path + ".idx")]
        assert len(entries) == r.records and sum(n for _, n in entries) == len(data)
        records = [gzip.decompress(data[a : a + n]) for a, n in entries]
        assert all(x.startswith(b"WARC/1.1\r\n") for x in records) and b"".join(records) == gzip.decompress(data)


def test_empty_table(spark):
    assert wa.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
