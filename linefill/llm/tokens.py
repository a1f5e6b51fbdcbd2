"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linefill.llm.documents import text_or_empty
from linefill.llm.steps import split_batches_by_bytes

# Token ids are serialized to bytes with this dtype.
TOKEN_DTYPE = np.dtype("<u4")
# Each Python worker caches token ids until it has seen this many distinct words, enough to cover all common ones.
MAX_CACHED_WORDS = 800_000
_WORD_BATCH_SIZE = 500
_TRAILING_PUNCTUATION = ".,;:!?)#$%&*"
_PROBE_TEXT = f" One's  Two,\nTHREE\t45 é... four{_TRAILING_PUNCTUATION} "


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    Reads ``doc_id`` and ``text``. Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` offset in
    the document's ids, its ``length`` and its ``ids`` as ``TOKEN_DTYPE`` bytes. ``tokenizer_file`` is opened only on
    the driver.

    Null or empty text yields only the end id. Rows are tokenized independently, even with null or duplicate ids. Empty
    input produces empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _encode(tokenizer, [_PROBE_TEXT]) == encode_by_word(
        tokenizer, pa.array([_PROBE_TEXT]), {}
    )
    # Workers reuse broadcast values across tasks, so the word cache persists along with the tokenizer.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    stride = max_tokens * TOKEN_DTYPE.itemsize

    def split_into_pieces(encoded: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        for row, ids in enumerate(token_ids + end_bytes for token_ids in encoded):
            yield from (
                (row, offset // stride, ids[offset : offset + stride])
                for offset in range(0, len(ids), stride)
            )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so disable the tokenizer's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, cache = tokenizer_bc.value
        for batch in split_batches_by_bytes(batches, "text"):
            texts = batch["text"]
            encoded = (
                encode_by_word(encoder, texts, cache)
                if use_word_cache
                else _encode(encoder, texts.to_pylist())
            )
            row, piece, ids = zip(*split_into_pieces(encoded))
            columns = [
                batch["doc_id"].take(pa.array(row)),
                pa.array(piece, pa.int32()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        texts.selectExpr("doc_id", "0 AS piece", "X'' AS ids").schema,
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS length",
        "ids",
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> list[bytes]:
    """Return each text's token ids as ``TOKEN_DTYPE`` bytes, encoding each word missing from ``cache`` only once.

    This is exact for tokenizers that drop whitespace, lowercase and split letters from trailing punctuation.
    """
    words = pc.ascii_split_whitespace(texts)
    word_dict = words.values.dictionary_encode()
    distinct = word_dict.dictionary
    stripped = pc.ascii_rtrim(distinct, _TRAILING_PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped)
    stems = pc.if_else(is_alpha, pc.ascii_lower(stripped), distinct)
    punctuation = pc.if_else(
        is_alpha,
        pc.replace_substring_regex(distinct, f"^[^{_TRAILING_PUNCTUATION}]+", ""),
        "",
    )

    part_dict = pa.concat_arrays([stems, punctuation]).dictionary_encode()
    distinct_parts = part_dict.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = pa.array(
        _encode_with_cache(tokenizer, distinct_parts, cache), pa.large_binary()
    )
    empty_sep = pa.scalar(b"", pa.large_binary())
    stem_and_punct_ids = (
        ids.take(part_dict.indices.slice(start, len(distinct)))
        for start in (0, len(distinct))
    )
    ids_per_word = pc.binary_join_element_wise(*stem_and_punct_ids, empty_sep).take(
        word_dict.indices
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, ids_per_word), empty_sep
    ).to_pylist()


def _encode_with_cache(
    tokenizer: Tokenizer, words: list[str], cache: dict[str, bytes]
) -> list[bytes]:
    cached_ids = list(map(cache.get, words))
    cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
    new_entries = {}
    for encode_fn, filter_fn in (
        (_encode_alphabetic_words, filter),
        (_encode, filterfalse),
    ):
        for batch in batched(filter_fn(str.isalpha, cache_misses), _WORD_BATCH_SIZE):
            new_entries.update(zip(batch, encode_fn(tokenizer, list(batch))))
    if len(cache) < MAX_CACHED_WORDS:
        cache.update(new_entries)
    return [
        new_entries[word] if ids is None else ids
        for word, ids in zip(words, cached_ids)
    ]


def _encode_alphabetic_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode alphabetic words as one digit-separated string, which takes a third less time than one at a time."""
    joined_ids, sep_ids = _encode(tokenizer, [" 0 ".join(words), "0"])
    sep_offsets = (
        np.flatnonzero(
            np.isin(
                np.frombuffer(joined_ids, TOKEN_DTYPE),
                np.frombuffer(sep_ids, TOKEN_DTYPE),
            )
        )
        * TOKEN_DTYPE.itemsize
    )
    if len(sep_offsets) != len(words) - 1:
        return _encode(tokenizer, words)
    bounds = [-TOKEN_DTYPE.itemsize, *sep_offsets.tolist(), len(joined_ids)]
    return [
        joined_ids[start + TOKEN_DTYPE.itemsize : end]
        for start, end in pairwise(bounds)
    ]
