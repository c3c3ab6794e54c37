"""Tests for writing, reading and deduplicating WARC archives. Pages are synthetic, and some deliberately malformed."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from kronefolio.llm.queries import archived_pages
from kronefolio.llm.revisits import (
    deduplicate,
    resolve_revisits,
    build_response_records,
)
from kronefolio.llm.warc import read_archives, write_archives
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_conflicting_columns
from tests.tables import read_rows

RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGES = [
    (7, "http://a.example/7", "<p>blåbær 😀</p>"),
    (3, "http://a.example/3\r\nWARC-Type: revisit", "<p>blåbær 😀</p>"),
    (None, "http://a.example/unnamed", "<p>blåbær 😀</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://b.example/", "﻿\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0\n\r"),
    (8, "http://b.example/long", "x" * (17 << 20)),
    *[(9, "http://b.example/twice", "twice")] * 2,
    *(
        (page_id, f"http://c.example/{page_id}", "not found")
        for page_id in range(100, 400)
    ),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(pages):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sort_rows(pages):
        payload = (html or "").encode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        rows.append(
            (
                page_id,
                len(payload),
                digest(payload),
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    return sort_rows(rows)


def round_trip_archive(spark, pages, path):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    write_archives(deduplicate(build_response_records(pages_df)), str(path))
    return read_archives(spark, str(path))


def members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining_bytes = path.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining_bytes)
            assert decompressor.eof
            remaining_bytes = decompressor.unused_data


def test_edge_case_pages_round_trip_through_valid_deduplicated_archives(
    spark, no_broadcast, tmp_path
):
    assert collect_sorted_tuples(
        resolve_revisits(round_trip_archive(spark, PAGES, tmp_path / "out")),
        *RESULT_COLUMNS,
    ) == expected(PAGES)
    headers_by_id, payloads = {}, []
    for record in filter(None, members(tmp_path / "out")):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, int(fields["Content-Length"])) == ("WARC/1.1", len(block))
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        headers_by_id[fields["WARC-Record-ID"]] = fields
        payloads.append(block.partition(b"\r\n\r\n")[2])
    assert len(headers_by_id) == len(PAGES)
    assert Counter(filter(None, payloads)) == {
        html.encode(): 1 for _, _, html in PAGES if html
    }
    for revisit in (
        fields for fields in headers_by_id.values() if fields["WARC-Type"] == "revisit"
    ):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_merges_two_deduplicated_crawls(spark, tmp_path):
    first_crawl = [(5, "u5", "same"), (6, "u6", "same")]
    second_crawl = [(2, "u2", "same"), (3, "u3", "other")]
    union_df = round_trip_archive(spark, first_crawl, tmp_path / "first").unionByName(
        round_trip_archive(spark, second_crawl, tmp_path / "second")
    )
    write_archives(deduplicate(union_df), str(tmp_path / "both"))
    merged_df = read_archives(spark, str(tmp_path / "both"))
    assert collect_sorted_tuples(
        resolve_revisits(merged_df), *RESULT_COLUMNS
    ) == expected(first_crawl + second_crawl)
    orphan_revisits_df = deduplicate(merged_df.filter("record_type = 'revisit'"))
    assert collect_sorted_tuples(orphan_revisits_df, "page_id", "original_url") == [
        (5, "u2"),
        (6, "u2"),
    ]
    assert (
        collect_sorted_tuples(
            resolve_revisits(orphan_revisits_df), "payload_bytes", "refers_to"
        )
        == [(None, None)] * 2
    )


def test_reads_binary_payloads_from_external_archives_and_raises_on_truncation(
    spark, tmp_path
):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256))
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type:response\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(warcinfo + response))
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "page_id", "payload"
    ) == [(None, bytes(range(256)))]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(response[:-100]))
    with pytest.raises(PySparkException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_sample_pages_round_trip(spark, data_root):
    pages = [tuple(page.values()) for page in read_rows(f"{data_root}/sf0.01", "pages")]
    assert collect_sorted_tuples(
        archived_pages(spark, f"{data_root}/sf0.01"), *RESULT_COLUMNS
    ) == expected(pages)


def test_empty_table_produces_no_records(spark, tmp_path):
    assert resolve_revisits(round_trip_archive(spark, [], tmp_path / "out")).isEmpty()
