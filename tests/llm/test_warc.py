import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from planledger.llm.capture_index import (
    build_index,
    read_capture_histories,
    lookup_capture_history,
    url_key,
)
from planledger.llm.sorted_runs import loser_tree_merge
from planledger.llm.warc import read_archives, write_archives
from tests.support.tables import to_multiset

DAY = datetime(2024, 3, 1)
PAGE_SCHEMA = "page_id bigint, url string, html string"


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_payloads_round_trip_and_duplicates_become_revisit_records(
    either_spark, tmp_path
):
    # Synthetic pages, some of which embed WARC syntax.
    large_html = "é" * 50
    small_html = "é" * 49 + "x"
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "http://a.test/", large_html, "revisit", 3),
        (3, "http://b.test/ä b\r\nWARC-Type: x", large_html, "response", None),
        (3, "http://b.test/ä b\r\nWARC-Type: x", large_html, "response", None),
        (None, "http://c.test/", large_html, "revisit", 3),
        (6, "http://a.test/", small_html, "response", None),
        (7, "", small_html, "response", None),
        (8, None, None, "response", None),
        (9, "http://d.test/", "", "response", None),
        (
            10,
            "http://e.test/",
            warc_like_html + random.Random(8).randbytes(99_000).hex(),
            "response",
            None,
        ),
    ]
    pages = either_spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("digest", "text", "original", "date")}
    )
    records = read_archives(write_archives(pages, str(tmp_path / "ä crawl"), DAY))

    expected = Counter()
    for page_id, _, html, record_type, refers_to in rows:
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        expected[
            page_id,
            record_type,
            refers_to,
            len(payload),
            digest,
            None if refers_to else payload,
        ] += 1
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert to_multiset(records, *columns) == expected

    def read_headers(page_id):
        record = records.where(F.col("page_id") == page_id).first()
        member = to_local_path(record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        version, *lines = (
            gzip.decompress(member).split(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert version == "WARC/1.1"
        return dict(line.split(": ", 1) for line in lines)

    assert read_headers(5)["WARC-Refers-To"] == read_headers(3)["WARC-Record-ID"]


def test_multi_pass_merge_produces_sorted_capture_histories(spark, tmp_path):
    rng = random.Random(9)
    urls = ["http://www.busy.test/"] * 20 + [f"https://s{n}.test/p" for n in range(40)]
    rows = [
        (page_id, rng.choice(urls), "x", DAY + timedelta(hours=rng.randrange(90)))
        for page_id in range(400)
    ]
    pages = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, captured_at timestamp_ntz")
    manifest = write_archives(pages, str(tmp_path), DAY, archive_bytes=8000)
    assert manifest.count() > 8
    blocks = build_index(
        manifest, str(tmp_path), fan_in=3, block_lines=7, blocks_per_merge=4
    )
    entries = read_capture_histories(blocks).orderBy("position").collect()

    assert [entry.position for entry in entries] == list(range(400))
    assert {(e.page_id, e.time) for e in entries} == {
        (r[0], f"{r[3]:%Y%m%d%H%M%S}") for r in rows
    }
    keys = [(entry.url_key, entry.time) for entry in entries]
    assert keys == sorted(keys)
    hot_key_entries = [entry for entry in entries if entry.url_key == "test,busy)/"]
    assert [entry.capture_number for entry in hot_key_entries] == list(
        range(1, hot_key_entries[0].n_captures + 1)
    )
    assert (
        lookup_capture_history(blocks, "https://BUSY.test#top").count()
        == len(hot_key_entries)
        > 100
    )
    largest_merge = (
        blocks.groupBy("file").agg(F.sum("n_lines").alias("n")).agg(F.max("n"))
    )
    assert largest_merge.first()[0] <= (4 + 3) * 7


@pytest.mark.parametrize("k", range(10))
def test_loser_tree_merges_any_number_of_runs(k):
    rng = random.Random(k)
    runs = [sorted(rng.choices(["", *"abcdef"], k=rng.randrange(9))) for _ in range(k)]
    assert list(loser_tree_merge(runs)) == sorted(line for run in runs for line in run)


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.Example.com:80/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "https://example.com/a?a=1&b=2": "com,example)/a?a=1&b=2",
        "https://m.example.com": "com,example,m)/",
        "https://example.com:8080/a b": "com,example:8080)/a%20b",
    }
    urls = spark.createDataFrame(zip(expected_keys), "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_empty_input_produces_empty_index(spark, tmp_path):
    manifest = write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), DAY
    )
    assert read_capture_histories(build_index(manifest, str(tmp_path))).isEmpty()


def test_reading_corrupt_archive_raises(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.test/", "payload")], PAGE_SCHEMA)
    manifest = write_archives(pages, str(tmp_path), DAY)
    archive = to_local_path(manifest.first().archive)
    original = archive.read_bytes()
    # Deliberately corrupt the archive in two ways: truncate it and modify its payload.
    tampered = gzip.compress(
        gzip.decompress(original).replace(b"\npayload", b"\nPAYLOAD")
    )
    for data, message in (
        (original[:-5], "ends inside"),
        (tampered, "match its digest"),
    ):
        archive.write_bytes(data)
        with pytest.raises(PythonException, match=message):
            read_archives(manifest).collect()
