"""Tests for near-duplicate detection against an all-pairs comparison, and for signature statistics."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linefill.llm import minmax_hash, queries
from linefill.llm.minmax_hash import (
    BAND_WIDTH,
    BANDS,
    BLOCK_BYTES,
    find_near_duplicates,
    signature,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    collect_multiset,
    make_documents_df,
    mutate_text,
    random_text,
)


def brute_force_minmax_hash(rows):
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and 4 * overlap
            >= 3 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            and j not in components[i]
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    member_ids = (
        {rows[member][0] for member in component} - {None} for component in components
    )
    min_ids = (min(ids, default=None) for ids in member_ids)
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


@pytest.mark.parametrize("block_bytes", [20_000, BLOCK_BYTES])
def test_components_match_brute_force_across_block_sizes(spark, block_bytes):
    chain = [random_text(1, 200)]
    for seed in range(12):
        chain.append(mutate_text(chain[-1], seed, 4))
    # The base text is not in the corpus, and the similarity between its variants is close to the threshold.
    variants = [
        mutate_text(random_text(2, 100), seed, 1 + seed % 3) for seed in range(150)
    ]
    hot_cluster = [mutate_text(random_text(3, 120), seed, 1) for seed in range(300)] + [
        random_text(3, 120)
    ] * 300
    shared_prefix = [
        f"{random_text(4, 60)} {random_text(100 + seed, 5 + seed)}"
        for seed in range(30)
    ]
    boundary_cases = [
        random_text(5, 8),
        random_text(5, 7),
        random_text(6, 103),
        random_text(6, 78),
        "One  two",
        "one\nTWO",
        "one two three",
    ]
    templated = [
        f"{random_text(7, 120)} {random_text(300 + n // 2, 12)} {random_text(400 + n, 6 + n % 25)}"
        for n in range(120)
    ]
    texts = [
        *chain[::-1],
        *variants,
        *hot_cluster,
        *shared_prefix,
        *boundary_cases,
        *templated,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert collect_multiset(result_df.drop("text_hash")) == brute_force_minmax_hash(
        rows
    )


def test_skips_comparing_pages_that_share_only_a_template(spark, monkeypatch):
    def spy_compare(members_df, *args):
        compared_counts.append(members_df.count())
        return original_compare(members_df, *args)

    compared_counts = []
    original_compare = minmax_hash._compare_in_tiles
    monkeypatch.setattr(minmax_hash, "_compare_in_tiles", spy_compare)
    texts = [
        f"{random_text(0, 240)} {random_text(seed, 60)}" for seed in range(1, 3000)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate([*texts, mutate_text(texts[5], 0, 3)]))
    )
    assert list(
        collect_multiset(result_df.filter("NOT kept"), "doc_id", "component_id")
    ) == [(len(texts), 5)]
    assert compared_counts[0] < len(texts) / 100


@pytest.mark.parametrize("size", [4, 400])
def test_signatures_are_unbiased_and_bands_collide_at_threshold(size):
    matches = []
    for trial in range(600):
        union = [f"{trial} {item}".encode() for item in range(size)]
        left, right = (
            np.frombuffer(signature(set(subset)), np.uint8)
            for subset in (union, union[: size * 3 // 4])
        )
        matches.append(left == right)
    match_rates = np.mean(matches, axis=1)
    band_matches = np.reshape(matches, (-1, BANDS, BAND_WIDTH)).all(axis=2)
    assert match_rates.mean() == pytest.approx(0.75 + 0.25 / 256, abs=0.004)
    assert match_rates.var() < (0.85 if size == 4 else 1.2) * 0.75 * 0.25 / (
        BANDS * BAND_WIDTH
    )
    assert band_matches.mean() == pytest.approx(0.75**BAND_WIDTH, abs=0.01)
    assert band_matches.any(axis=1).all()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(
        queries.near_dedup(spark, data_dir), "near_dedup", data_dir
    )
