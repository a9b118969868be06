"""Test lossless WARC round trips and check the capture index against an in-memory sort."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, udf

from carelake.llm import warc
from carelake.llm.capture_index import build_capture_index, merge_runs, url_key
from carelake.llm.queries import archive_pages
from carelake.llm.tables import read_pages
from carelake.llm.warc_records import pack_record, read_records
from carelake.session import create_local_dataframe
from tests.helpers import (
    evaluate_expression,
    sort_rows,
    collect_sorted_rows,
    session_settings,
)
from tests.llm.helpers import collect_by_id, make_pages_df, generate_text

# The payload of page 2 mimics a WARC record boundary.
PAGES = [
    (5, "http://a.test/é", "<p>same é</p>"),
    (3, "http://b.test/", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (2, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://a.test/8", None),
    (9, "http://a.test/9", ""),
    (7, "http://a.test/7", generate_text(7, 100_000)),
    (7, "http://a.test/7", generate_text(7, 100_000)),
]


def write(pages, folder, **options):
    fetched_at = timestamp_seconds(lit(1_700_000_000))
    return warc.write_archives(pages, str(folder), fetched_at, **options)


def test_pages_round_trip_through_archives(spark, tmp_path, join_strategy):
    folder = f"{tmp_path}/a folder"
    archives = write(make_pages_df(spark, PAGES), folder, file_bytes=600)
    assert collect_sorted_rows(warc.read_archived_pages(archives)) == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    captures = warc.read_captures(archives)
    revisits = captures.filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits, "page_id", "refers_to", "payload_bytes") == [
        (None, 3, 14),
        (5, 3, 14),
        (9, 8, 0),
    ]


def test_record_at_offset_is_readable_with_standard_gzip(spark, tmp_path):
    pages = make_pages_df(
        spark, [(1, "http://a.test/a b\r\nWARC-Type: x", "hi"), (2, "x", "hi")]
    )
    archives = write(pages, tmp_path, min_revisit_bytes=3)
    first, second = sorted(warc.read_captures(archives).collect())
    compressed_record = Path(first.path).read_bytes()[
        first.offset : first.offset + first.length
    ]
    header, _, block = gzip.decompress(compressed_record).partition(b"\r\n\r\n")
    assert {
        b"WARC/1.1",
        b"WARC-Type: response",
        b"WARC-Date: 2023-11-14T22:13:20Z",
        b"WARC-Target-URI: http://a.test/a%20b%0D%0AWARC-Type:%20x",
        b"Content-Length: %d" % (len(block) - 4),
    } <= set(header.split(b"\r\n"))
    assert block.endswith(b"\r\n\r\nhi\r\n\r\n")
    assert second.record_type == "response"
    with pytest.raises(AnalysisException, match="already exists"):
        write(pages, tmp_path)


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    @udf("string", useArrow=True)
    def fetch(page_id):
        if page_id == 1500 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return f"page {page_id}"

    pages = spark.range(2000, numPartitions=1).select("id", lit("x"), fetch("id"))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        archives = write(pages.toDF("page_id", "url", "html"), tmp_path)
    assert sorted(collect_by_id(warc.read_captures(archives), "url")) == list(
        range(2000)
    )


def test_corrupt_archives_raise(spark, tmp_path):
    # Both records are intentionally corrupt.
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(pack_record({}, b"text")[:-3])))
    bad_digest_headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": f"sha1:{'A' * 32}",
    }
    (tmp_path / "a.warc.gz").write_bytes(pack_record(bad_digest_headers, b"text"))
    with pytest.raises(Exception, match="fails its digest"):
        warc.read_captures(
            create_local_dataframe(spark, [[f"{tmp_path}/a.warc.gz"]], "path string")
        ).count()


@given(st.lists(st.lists(st.text("abc", max_size=2)), max_size=12))
def test_loser_tree_merge_is_stable(runs):
    entries = [
        [{"key": key, "run": n} for key in sorted(run)] for n, run in enumerate(runs)
    ]
    expected = sorted(
        (entry for run in entries for entry in run), key=lambda entry: entry["key"]
    )
    assert list(merge_runs(list(map(iter, entries)))) == expected


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://example.org": "org,example)/",
        "http://blog.example.org./?": "org,example,blog)/",
        "not a url": "not%20a%20url",
    }
    assert evaluate_expression(spark, url_key(col("x")), expected_keys) == expected_keys


@pytest.mark.parametrize(("run_size", "page_size"), [(70, 3), (10_000, 256)])
def test_capture_index_is_globally_sorted_with_skewed_urls(spark, run_size, page_size):
    rng = random.Random(4)
    urls = [
        None,
        *["http://hot.test/"] * 30,
        *(f"http://hot.test/{n}" for n in range(15)),
    ]
    urls += [f"http://a{n}.test/" for n in range(15)]
    dates = [None, *(f"2024-01-0{day}T00:00:00Z" for day in range(1, 5))]
    rows = [
        (rng.choice([None, -2, 1, 16]), rng.choice(urls), rng.choice(dates))
        for _ in range(2500)
    ]
    captures = create_local_dataframe(
        spark,
        [(*row, "file", n) for n, row in enumerate(rows)],
        "page_id bigint, url string, date string, path string, offset bigint",
    )
    index = build_capture_index(captures.repartition(5), run_size, page_size)
    index_rows = index.withColumn("task", spark_partition_id()).collect()
    sort_keys = [
        (r.url_key, r.timestamp, r.page_id is None, r.page_id, r.offset)
        for r in index_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert [row.position for row in index_rows] == list(range(1, 2501))
    running_counts = Counter()
    for row in index_rows:
        running_counts[row.url_key] += 1
        assert row.capture_no == running_counts[row.url_key]
    assert max(Counter(row.task for row in index_rows).values()) < 2500 / 4


def test_query_reports_every_payload(spark, sample_dir):
    first_id_by_digest, expected = {}, []
    for page_id, html in sorted(
        collect_by_id(read_pages(spark, sample_dir), "html").items()
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if digest in first_id_by_digest else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, first_id_by_digest.get(digest))
        )
        first_id_by_digest.setdefault(digest, page_id)
    assert [
        row[:5] for row in collect_sorted_rows(archive_pages(spark, sample_dir))
    ] == expected
