"""Archives: round trip, revisits, plain gzip framing and damage."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random
import tempfile

import pytest

from freightlens.llm import warc


def test_round_trip(spark):
    big = "".join(random.Random(9).choices("abcdefgh", k=17 << 20))  # its gzip member does not end in a zero byte
    pages = [(1, "http://a/é b\r\n", "x" * 200), (2, None, "x" * 200), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None),
             (6, "http://f", ""), (7, "http://g", "é\0\r\n\r\n" * 50), (8, "http://h", big), (None, "http://i", "x" * 200), (9, "http://j", "y" * 100)]
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = {x["page_id"]: x for x in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        original = 1 if len(payload) >= 100 and html == pages[0][2] and page != 1 else None
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == ("revisit" if original else "response", original)
        assert row["payload"] == (None if original else payload)
    file, = glob.glob(f"{path}/part-*")
    with gzip.open(file) as archive:  # any gzip reader sees the records one after the other
        assert archive.read().count(b"WARC/1.1\r\n") == len(pages)


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_damage_is_noticed():
    good = warc.record(1, "http://a", b"payload", 7, hashlib.sha256(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert [p for _, _, p in warc.records(memoryview(good + b"\0" + good))] == [b"payload"] * 2
    wrong = warc.record(1, "http://a", b"payload", 7, "0" * 64, None, "2026-01-01T00:00:00Z")
    for data in (good[:-9], wrong, good + b"rest"):
        with pytest.raises(warc.DamagedArchive):
            list(warc.records(memoryview(data)))
