"""Test that WARC archives round-trip exactly, via the index and via a sequential reader. All pages are synthetic."""

import gzip
import hashlib
import re
from collections import Counter

import pytest

from linefill.llm import queries, warc
from tests.building import parse_utc
from tests.llm.corpus import (
    assert_matches_reference_sql,
    collect_multiset,
    make_pages_df,
    random_text,
)

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
ROWS = [
    *(
        (page_id, "x" * 100, f"https://hot.example/{page_id}")
        for page_id in range(1000, 400, -1)
    ),
    (1, "y" * 99, "https://short.example/"),
    (2, "y" * 99, "https://short.example/"),
    (3, None, None),
    (4, "", "https://odd.example/é a\r\nWARC-Type: forged"),
    (5, WARC_LIKE_PAYLOAD, "https://tie.example/"),
    (5, WARC_LIKE_PAYLOAD, "https://tie.example/"),
    (None, WARC_LIKE_PAYLOAD, ""),
    (0, random_text(1, 500_000), "https://long.example/"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    return archive_dir, warc.write_archive(
        make_pages_df(spark, ROWS),
        str(archive_dir),
        parse_utc("2026-10-01"),
        file_bytes=20_000,
    )


def test_every_page_round_trips_as_response_or_revisit(archive):
    archive_dir, index_df = archive
    expected = Counter()
    for page_id, html, _ in ROWS:
        payload = (html or "").encode()
        original_id = 5 if page_id is None else 401 if page_id > 401 else None
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        ] += 1
    assert (
        collect_multiset(
            warc.describe_records(warc.read_records(index_df, str(archive_dir)))
        )
        == expected
    )
    assert collect_multiset(index_df, "page_id", "url") == Counter(
        (page_id, url) for page_id, _, url in ROWS
    )


def test_filtered_index_reads_only_matching_records(archive):
    archive_dir, index_df = archive
    records_df = warc.read_records(
        index_df.filter("url LIKE '%tie.example%' OR page_id = 4"), str(archive_dir)
    )
    assert collect_multiset(records_df, "url", "string(payload)") == {
        ("https://tie.example/", WARC_LIKE_PAYLOAD): 2,
        ("https://odd.example/%C3%A9%20a%0D%0AWARC-Type:%20forged", ""): 1,
    }


def test_revisits_resolve_to_full_pages_when_original_response_is_filtered_out(archive):
    archive_dir, index_df = archive
    pages_df = warc.read_pages(
        index_df.filter("page_id IS NULL OR page_id NOT IN (5, 401)"), str(archive_dir)
    )
    expected = Counter(
        (page_id, html or "") for page_id, html, _ in ROWS if page_id not in (5, 401)
    )
    assert collect_multiset(pages_df, "page_id", "html") == expected
    assert warc.read_pages(index_df.filter("false"), str(archive_dir)).isEmpty()


def test_sequential_reader_parses_all_files(archive):
    type_counts = Counter()
    files = list((archive[0] / "records").iterdir())
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-10-01T00:00:00Z" in header
            )
            type_counts[re.search(rb"\nWARC-Type: (\w+)", header)[1]] += 1
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    assert len(files) > 8 and type_counts == {b"response": 8, b"revisit": 600}


def test_duplicate_payloads_produce_same_files_regardless_of_row_order(spark, tmp_path):
    def write_and_list_files(rows, dir_name):
        index_df = warc.write_archive(
            make_pages_df(spark, rows).coalesce(1),
            str(tmp_path / dir_name),
            parse_utc("2026-10-01"),
        )
        return collect_multiset(index_df, "file")

    assert write_and_list_files(ROWS[:50], "first") == write_and_list_files(
        ROWS[49::-1], "second"
    )


def test_nearby_byte_ranges_are_coalesced():
    distant_offset = 30 + warc.MAX_GAP_BYTES + 1
    spans = [
        (0, 10),
        (10, 5),
        (20, 10),
        (distant_offset, 1),
        (distant_offset + 1, warc.MAX_RANGE_BYTES),
    ]
    assert [grouped_spans for *_, grouped_spans in warc.coalesce_ranges(spans)] == [
        spans[:3],
        spans[3:4],
        spans[4:],
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(
        queries.warc_round_trip(spark, data_dir), "warc_round_trip", data_dir
    )
