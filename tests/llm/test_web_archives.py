"""Archives read back exactly, whole or in splits of any size."""

import io

import pytest

from ledgerlens.llm import web_archives as w
from ledgerlens.session import run_folder


class Bytes(io.BytesIO):
    """A file in memory with the reading methods of an Arrow file."""

    def read_at(self, n, at):
        return self.getbuffer()[at:at + n].tobytes()

    def size(self):
        return len(self.getbuffer())


@pytest.mark.parametrize("split", [1, 37, 500, 10**6])
def test_each_record_belongs_to_one_split(split):
    payloads = [b"", w.MAGIC * 50, b"WARC/1.1 inside", bytes(range(256)) * 40, "é".encode() * 90_000]
    data = b"".join(w.record(i, None, p, None, "2026-01-01T00:00:00Z") for i, p in enumerate(payloads))
    if split == 1:
        data = data[:600]
    found = [w.parsed(r, True) for start in range(0, len(data), split)
             for r in w.records_from(Bytes(data), start, start + split)]
    whole = [w.parsed(r, True) for r in w.records_from(Bytes(data), 0, len(data))]
    assert found == whole
    if split > 1:
        assert [r["payload"] for r in found] == payloads


def test_pages_come_back(spark):
    rows = [(1, "http://a/\r\nx: y é", "<p>same</p>", "x"), (5, None, "<p>same</p>", "x"), (3, "u", "<p>same</p>", "x"),
            (4, "u", None, "x"), (6, "u", "", "x"), (7, "u", "é" * 100_000, "x"), (None, "u", "lost id", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, holder string")
    listing = w.write_archives(pages, run_folder(spark, "test"))
    found = {r.page_id: r for r in w.read_archives(listing, split_bytes=300).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 4: ("revisit", 6), 6: ("response", None),
        7: ("response", None)}
    for page_id, _, html, _ in rows[:-1]:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), w.payload_digest(payload))
        assert found[page_id].payload == (payload if found[page_id].record_type == "response" else None)
    assert w.read_archives(w.write_archives(pages.limit(0), run_folder(spark, "test"))).count() == 0
