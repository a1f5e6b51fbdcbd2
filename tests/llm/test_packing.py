"""Tests for tokenized pieces against the reference tokenizer, and packing against the minimum sequence count."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linefill.llm import queries
from linefill.llm.packing import build_sequences, pack_pieces, pack_lengths
from linefill.llm.tokens import TOKEN_DTYPE, encode_by_word, tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    random_text,
    read_parquet_rows,
    tokenizer_path,
    unpack_sequence,
)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def split_into_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                piece_ids := ids[start : start + capacity]
            ), piece_ids.tobytes()


def assert_contiguous(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pdf.offset + sorted_pdf.length
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("seed", range(20))
def test_large_pieces_are_paired_optimally(seed):
    def count_min_sequences(lengths):
        if not lengths:
            return 0
        first, *rest = lengths
        remainders = (
            rest[:i] + rest[i + 1 :]
            for i, other in enumerate(rest)
            if first + other <= 100
        )
        return 1 + min(map(count_min_sequences, [rest, *remainders]))

    rng = Random(seed)
    lengths = [rng.randint(34, 70) for _ in range(9)]
    assert len(set(pack_lengths(lengths, 100)[0])) == count_min_sequences(lengths)


def test_small_pieces_use_best_fit():
    sequence_ids, offsets = pack_lengths([90, 55, 40, 70, 5, 10, 30, 31], 100)
    assert (sequence_ids, offsets) == (
        [0, 2, 2, 1, 2, 0, 1, 3],
        [0, 0, 55, 0, 95, 90, 70, 0],
    )
    with pytest.raises(ValueError, match="capacity"):
        pack_lengths([101], 100)


@pytest.mark.parametrize("seed", range(10))
def test_small_piece_packing_matches_naive_best_fit_decreasing(seed):
    def get_sequence_lengths(lengths):
        return sorted(np.bincount(pack_lengths(lengths, 100)[0], lengths))

    lengths = Random(seed).choices([*range(1, 70), *range(20, 34)], k=200)
    expected = get_sequence_lengths([length for length in lengths if length > 33])
    for length in sorted((length for length in lengths if length <= 33), reverse=True):
        expected.append(0)
        expected[
            expected.index(max(used for used in expected if used + length <= 100))
        ] += length
    assert get_sequence_lengths(lengths) == sorted(filter(None, expected))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packing(spark, name):
    unicode_text = "It's\x1cA\x85b c ́é ΟΔΟΣ 12<|endoftext|>x 'll"
    rows = [
        (-1, unicode_text),
        *((seed, random_text(seed, seed)) for seed in range(80)),
        *EDGE_CASE_ROWS,
    ]
    expected = list(split_into_pieces(rows, tokenizer_path(name), 128))
    pieces_df = tokenize(make_documents_df(spark, rows), tokenizer_path(name), 1, 128)
    conflicting_columns = {
        name: F.lit("extra") for name in ("row", "lot", "lane", "offset")
    }
    packed_df = pack_pieces(
        pieces_df.withColumns(conflicting_columns), 128, pieces_per_lane=300
    )
    assert collect_multiset(packed_df, *pieces_df.columns) == Counter(expected)
    assert_contiguous(packed_df.toPandas(), 128)

    sequences = build_sequences(
        make_documents_df(spark, rows), tokenizer_path(name), 1, 128, lane_bytes=50_000
    ).collect()
    actual = [piece for sequence in sequences for piece in unpack_sequence(sequence)]
    assert Counter(
        (doc_id, piece_index, ids) for doc_id, _, piece_index, ids in actual
    ) == Counter(
        (doc_id, piece_index, ids) for doc_id, piece_index, *_, ids in expected
    )
    assert {doc_id for doc_id, copy_index, *_ in actual if copy_index} == {9006}
    assert max(sum(sequence.lengths) for sequence in sequences) == 128
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


@given(
    st.lists(
        st.text(st.sampled_from("aZ's.,!#0 \néİ\u0301") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
@example(["Aa<|endoftext|>. <|ENDOFTEXT|> ...a... It's! J\u030c, ǅ, ⅷ."])
@settings(deadline=None, database=None, max_examples=300)
def test_encode_by_word_matches_full_text_encoding(word_tokenizer, texts):
    expected = [
        np.array(
            word_tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()
        for text in texts
    ]
    assert encode_by_word(word_tokenizer, pa.array(texts), {}) == expected


def test_query_sequence_count_is_near_lower_bound(spark, data_dir):
    expected = split_into_pieces(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        tokenizer_path(),
        4096,
    )
    packed_df = queries.sequence_packing(spark, data_dir)
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    packed_pdf = packed_df.toPandas()
    assert_contiguous(packed_pdf, 4096)
    assert (
        packed_pdf.sequence_id.nunique() <= packed_pdf.length.sum() / 4096 * 1.005 + 1
    )
