"""Test suffix arrays against naive sorting and substring deduplication against a brute-force index of all windows."""

import hashlib
import math
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linefill.llm import queries, substring_dedup
from linefill.llm.substring_dedup import PartitionSizes, remove_duplicate_substrings
from linefill.llm.suffix_array import permuted_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    mutate_text,
    random_text,
    read_parquet_rows,
)


@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"ab" * 40, b"aab" * 9]),
        min_size=1,
    ).map(b"".join)
)
@example(b"a" * 3000)
@example(random_text(1, 600, 30).encode() * 2)
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert permuted_lcp_array(symbols, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def brute_force_substring_dedup(rows, window=50):
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (text[offset : offset + window], rank)
            for offset in range(len(text) - window + 1)
        )
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if min_rank_by_window[text[offset : offset + window]] < rank:
                removal_mask[offset : offset + window] = b"x" * window
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        yield doc_id, len(text), removed_spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (50, PartitionSizes()),
        (50, PartitionSizes(100, 30_000, 20_000, 3, 10)),
        (17, PartitionSizes(333)),
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, window, sizes):
    passage = random_text(1, 40)
    first = random_text(2, 30)
    second = random_text(3, 30)
    texts = [
        *(
            f"{random_text(100 + seed, 9)} {passage} {random_text(200 + seed, 9)}"
            for seed in range(60)
        ),
        *(mutate_text(random_text(4, 2500), seed, 30) for seed in range(3)),
        *(f"<{first[:length]}>" for length in (200, 49, 50, 51)),
        second[:40],
        second[40:80],
        second[:80],
        first[:50] + passage[:50],
        "twice " + random_text(5, 20) * 2,
        "é" * 200,
        "x" + "é" * 30 + "è",
        "a" * 20_000,
        "a" * 50,
        random_text(901, 30_000)[-4000:],
    ]
    rows = [
        *((doc_id * 7919 % 10007, text) for doc_id, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]
    deduped_rows = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, sizes
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    )
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))


def test_line_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    def record_shard_sizes(chunks_df, sizes):
        shard_stats.extend(
            assign_shards(chunks_df, sizes)
            .selectExpr("shard", "length(text) AS size")
            .groupBy("shard")
            .sum()
            .collect()
        )
        raise InterruptedError

    shard_stats = []
    assign_shards = substring_dedup._dealt_to_shards
    monkeypatch.setattr(substring_dedup, "_dealt_to_shards", record_shard_sizes)
    line = " Copyright by the made-up publisher. All its rights reserved. "
    num_docs = 400_000
    docs_df = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"md5(string(id)) || '{line}' || md5(string(~id)) AS text"
    )
    with pytest.raises(InterruptedError):
        remove_duplicate_substrings(docs_df)
    shard_sizes = [row["sum(size)"] for row in shard_stats]
    assert max(shard_sizes) < 3 * PartitionSizes().shard_bytes and sum(
        shard_sizes
    ) < 4 * num_docs * (len(line) + 64)


def test_texts_without_shared_substrings_are_unchanged(spark):
    rows = [(1, random_text(1, 50)), (2, random_text(2, 50))]
    assert collect_multiset(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        "doc_id",
        "string(kept)",
    ) == Counter(rows)


def test_query_hashes_deduplicated_text(spark, data_dir):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in brute_force_substring_dedup(
            read_parquet_rows(data_dir, "documents", "doc_id", "text")
        )
    )
    assert collect_multiset(queries.substring_dedup(spark, data_dir)) == expected
