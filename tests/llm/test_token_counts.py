"""Test token counts against reference tokenizers run on the full text."""

import base64
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import AddedToken, Tokenizer

from linefill.llm import queries
from linefill.llm.pre_tokens import ADDED_TOKEN, Splitter
from linefill.llm.token_counts import count_tokens, build_pre_token_lexicon
from linefill.llm.vocabularies import BYTE_BPE_PATTERN, Vocabulary
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    random_text,
    read_parquet_rows,
    tokenizer_path,
)

TOKENIZER_FILES = [
    queries.TOKENIZER_FILENAME,
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
]
EDGE_CASE_TEXT = "It's\x1cA\x85b c ́é ΟΔΟΣ 12<|endoftext|>x <|ENDOFTEXT|> 'll é. ǅ, ÿ!'s <|startoftext|><|endoftext|>"
SAMPLE_CHARS = "aZ's.,!#0 \n\véÀßİ́▁^"


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return Encoding(
            "whole", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def reference_token_counts(rows, path):
    encode = load_reference_encoder(path)
    texts = ((doc_id, text or "") for doc_id, text in rows)
    return Counter(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoder_and_vocabulary(request):
    return load_reference_encoder(tokenizer_path(request.param)), Vocabulary.open(
        tokenizer_path(request.param)
    )


@given(
    st.lists(
        st.text(st.sampled_from(SAMPLE_CHARS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
@example(
    [
        EDGE_CASE_TEXT,
        "",
        " ",
        "^ ^",
        "a ",
        "  a   b \n c\xa0 \xa0 d▁ e ▁f <s> </s>" + " " * 40,
    ]
)
@settings(deadline=None, database=None, max_examples=400)
def test_pre_token_subword_counts_sum_to_token_count(encoder_and_vocabulary, texts):
    encode, vocabulary = encoder_and_vocabulary
    frequencies = vocabulary.splitter.frequencies(pa.array(["cut off", *texts])[1:])
    totals = [0] * len(texts)
    for row, pre_token, count in zip(
        frequencies.rows,
        frequencies.pre_tokens.take(frequencies.which).to_pylist(),
        frequencies.counts,
    ):
        totals[row] += count * vocabulary.pieces(pre_token)
    assert totals == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_word_level_splitting_requires_tokenizer_that_drops_whitespace(name):
    assert bool(Splitter.of(Tokenizer.from_file(tokenizer_path(name))).spelling) == (
        name == queries.TOKENIZER_FILENAME
    )


def test_word_level_splitting_supports_cased_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.normalizer = None
    splitter = Splitter.of(tokenizer)
    text = f"{EDGE_CASE_TEXT} The the, THE. ÉTÉ été!"
    frequencies = splitter.frequencies(pa.array([text]))
    pre_token_counts = dict(
        zip(
            frequencies.pre_tokens.take(frequencies.which).to_pylist(),
            frequencies.counts,
        )
    )
    assert splitter.spelling and pre_token_counts == Counter(splitter.split(text))


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 60),
        (TOKENIZER_FILES[1], 1 << 20),
        (TOKENIZER_FILES[2], 60),
        (TOKENIZER_FILES[3], 60),
    ],
)
def test_edge_case_counts_match_reference_regardless_of_broadcast_size(
    spark, name, common_bytes
):
    duplicate_rows = [(seed, "Over and over.") for seed in range(100, 200)]
    rows = [
        (-1, EDGE_CASE_TEXT),
        (-2, "z" * 20_000),
        *((seed, random_text(seed, seed)) for seed in range(50)),
        *duplicate_rows,
        *EDGE_CASE_ROWS,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(name), common_bytes
    )
    assert collect_multiset(counts_df) == reference_token_counts(
        rows, tokenizer_path(name)
    )


def test_lexicon_has_one_row_per_pre_token(spark):
    docs_df = make_documents_df(
        spark, [(1, "The the, THE zqxj."), (2, "the.<|endoftext|>"), (3, None)]
    ).repartition(3)
    lexicon_df = build_pre_token_lexicon(docs_df, Vocabulary.open(tokenizer_path()))
    expected = {
        "the": (4, 1),
        ",": (1, 1),
        ".": (2, 1),
        "zqxj": (1, 3),
        ADDED_TOKEN: (1, 1),
    }
    assert collect_by_key(lexicon_df, "pre_token", "occurrences", "pieces") == expected


def test_rejects_context_dependent_added_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_tokens([AddedToken("mask", lstrip=True)])
    with pytest.raises(ValueError, match="literally"):
        Splitter.of(tokenizer)


def test_rejects_tokens_that_span_words(tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"x ", b"x y"]
    path = tmp_path / "phrases.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="span words"):
        Vocabulary.open(str(path), pattern="(?s).+")


def test_query_counts_tokens_for_every_document(spark, data_dir):
    expected = reference_token_counts(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), tokenizer_path()
    )
    counts_df = queries.token_counts(spark, data_dir)
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert collect_multiset(counts_df) == Counter(
        (*row, row[2] > 2048) for row in expected
    )
