"""Count tokens without materializing token ids.

No piece (subword token) spans two pre-tokens, so a text's token count is the sum of frequency times piece count over
its distinct pre-tokens. Each distinct pre-token in the corpus is tokenized once to build a *lexicon*, which is then
joined to the per-document frequencies. A size-limited subset of the lexicon, its most common pre-tokens, is broadcast
for a map-side join. Only rare pre-tokens are shuffled, so the shuffle join has no hot keys.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import text_or_empty
from linefill.llm.pre_tokens import SpaceSplitter, Splitter
from linefill.llm.steps import split_batches_by_bytes, materialize_and_clean_up
from linefill.llm.vocabularies import BYTE_BPE_PATTERN, Vocabulary
from linefill.storage.scratch import materialize

# Size limit for the part of the lexicon that is collected and broadcast. It does not affect the counts.
COMMON_BYTES = 16 << 20
_ENTRY_BYTES = "(octet_length(pre_token) + 8)"


@materialize_and_clean_up
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    common_bytes: int = COMMON_BYTES,
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Count the tokens in each document, without special tokens, truncation or padding.

    Reads only ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every input row.
    ``tokenizer_file`` is opened only on the driver and may be a tokenizers, sentencepiece or tiktoken file; tiktoken
    files use the split ``pattern``. With a tokenizers file, an added token that appears in a text counts as one token.

    Null text is treated as empty and has no tokens. Rows with null or duplicate ids are counted independently. Texts of
    any length are counted in full, but each must fit in a task's memory. Empty input produces empty output.
    """
    vocabulary = Vocabulary.open(tokenizer_file, pattern)
    lexicon = materialize(build_pre_token_lexicon(docs, vocabulary))
    is_common = _common_pre_token_predicate(lexicon, common_bytes)
    partial_counts = _count_common_tokens(
        docs, vocabulary.splitter, lexicon.filter(is_common)
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )
    # Spark can't estimate the row count of the exploded arrays, so force a sort-merge join to rule out a broadcast.
    rare_counts = (
        partial_counts.selectExpr("row", "inline(rare)")
        .join(lexicon.filter(f"NOT ({is_common})").hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.expr("sum(frequency * pieces) AS rare_tokens"))
    )
    joined = partial_counts.drop("rare").join(rare_counts, "row", "left")
    return joined.selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def build_pre_token_lexicon(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and its number of ``pieces``."""
    splitter = vocabulary.splitter
    piece_counter_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            freqs = splitter.frequencies(batch["text"])
            occurrences = np.bincount(freqs.which, freqs.counts).astype(np.int64)
            yield pa.record_batch(
                {"pre_token": freqs.pre_tokens, "occurrences": occurrences}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = map(
                piece_counter_bc.value,
                batch["pre_token"].to_numpy(zero_copy_only=False),
            )
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))

    return (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_occurrences, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(count_pieces, "pre_token string, occurrences long, pieces int")
    )


def _common_pre_token_predicate(lexicon: DataFrame, common_bytes: int) -> str:
    """Build a SQL predicate for the repeated pre-tokens with the most occurrences per byte, up to ``common_bytes``."""
    score_expr = f"floor(4 * log2(occurrences / {_ENTRY_BYTES}))"
    bins = (
        lexicon.filter("occurrences > 1")
        .groupBy(F.expr(score_expr))
        .agg(F.expr(f"sum({_ENTRY_BYTES})"))
        .collect()
    )
    bins.sort(reverse=True)
    cutoffs = [
        score
        for (score, _), total in zip(bins, accumulate(size for _, size in bins))
        if total <= common_bytes
    ]
    return f"occurrences > 1 AND {score_expr} >= {cutoffs[-1]}" if cutoffs else "false"


def _count_common_tokens(
    docs: DataFrame, splitter: Splitter | SpaceSplitter, common_lexicon: DataFrame
) -> DataFrame:
    """Count each document's tokens from common pre-tokens, and list its ``rare`` ones with their ``frequency``."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        common_lexicon.select("pre_token", "pieces").toArrow()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_keys, piece_counts = (
            column.combine_chunks() for column in lexicon_bc.value.columns
        )
        for batch in split_batches_by_bytes(batches, "text"):
            freqs = splitter.frequencies(batch["text"])
            pieces = (
                piece_counts.take(pc.index_in(freqs.pre_tokens, lookup_keys))
                .fill_null(-1)
                .to_numpy()[freqs.which]
            )
            token_counts = np.bincount(
                freqs.rows, freqs.counts * pieces.clip(0), len(batch)
            )
            is_rare = pieces < 0
            rare_entries = pa.StructArray.from_arrays(
                [freqs.pre_tokens.take(freqs.which[is_rare]), freqs.counts[is_rare]],
                ["pre_token", "frequency"],
            )
            offsets = np.searchsorted(freqs.rows[is_rare], np.arange(len(batch) + 1))
            result = batch.drop_columns("text").append_column(
                "common_tokens", pa.array(token_counts.astype(np.int64))
            )
            yield result.append_column(
                "rare", pa.ListArray.from_arrays(offsets, rare_entries)
            )

    texts = docs.select("doc_id", text_or_empty().alias("text")).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    added_columns = (
        "0L AS common_tokens",
        "CAST(NULL AS array<struct<pre_token string, frequency long>>) AS rare",
    )
    return texts.mapInArrow(
        count_partition, texts.selectExpr("doc_id", "n_bytes", *added_columns).schema
    )
