"""Sequence packing for tokenized pieces, using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so packing those is a matching problem, which
a greedy pass solves exactly. Smaller pieces are then placed, largest first, in the smallest gap that fits. Pieces are
hashed into buckets (*lanes*) that are packed in parallel; each lane ends with one sequence that may be partly empty.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import text_or_empty
from linefill.llm.tokens import tokenize
from linefill.operators.skew import task_count
from linefill.storage.scratch import materialize

PIECES_PER_PARTITION = 50_000
# Target bytes of text per lane when the lane carries the token ids themselves.
PARTITION_TEXT_BYTES = 8 << 20

_ARRAY_COLUMN_SOURCES = {
    "doc_ids": "doc_id",
    "copies": "copy",
    "pieces": "piece",
    "lengths": "length",
}


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack the lengths and return each item's sequence index and its offset within that sequence."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}.")
    item_sequences = [0] * len(lengths)
    item_offsets = [0] * len(lengths)
    sequence_lengths = []

    def place_item(item: int, sequence: int | None = None) -> int:
        if sequence is None:
            sequence = len(sequence_lengths)
            sequence_lengths.append(0)
        item_sequences[item], item_offsets[item] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[item]
        return sequence

    sorted_items = sorted(range(len(lengths)), key=lengths.__getitem__)
    split_index = bisect_right(sorted_items, capacity // 3, key=lengths.__getitem__)
    small_items = sorted_items[:split_index]
    large_items = sorted_items[split_index:]
    while large_items:
        sequence = place_item(large_items.pop())
        if num_fitting := bisect_right(
            large_items, capacity - sequence_lengths[sequence], key=lengths.__getitem__
        ):
            place_item(large_items.pop(num_fitting - 1), sequence)

    sequences_by_gap = defaultdict(list)
    for sequence, used in enumerate(sequence_lengths):
        sequences_by_gap[capacity - used].append(sequence)
    gaps = sorted(sequences_by_gap)
    for item in reversed(small_items):
        best_fit = bisect_left(gaps, lengths[item])
        sequence = place_item(
            item,
            sequences_by_gap[gaps[best_fit]].pop() if best_fit < len(gaps) else None,
        )
        if best_fit < len(gaps) and not sequences_by_gap[gaps[best_fit]]:
            del gaps[best_fit]
        if not sequences_by_gap[gap := capacity - sequence_lengths[sequence]]:
            insort(gaps, gap)
        sequences_by_gap[gap].append(sequence)
    return item_sequences, item_offsets


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_lane: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Pack pieces into sequences of ``capacity`` tokens, assigning each a ``sequence_id`` and an ``offset``.

    Pieces within a sequence are contiguous from offset 0. Reads ``length``, treating null as zero, and preserves all
    other columns, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Only the lengths, not
    the full rows, are sent to the lanes. Duplicate rows are packed like any others. The result is independent of row
    order and partitioning, and empty input produces empty output.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    hashable_columns = (
        pieces_df[index]
        for index, (_, dtype) in enumerate(pieces_df.dtypes)
        if "map<" not in dtype
    )
    indexed_df = pieces_df.select(
        F.struct("*").alias("piece"),
        F.expr("bigint(coalesce(length, 0)) AS length"),
        F.xxhash64(*hashable_columns).alias("lot"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed_df = materialize(indexed_df)
    num_lanes = indexed_df.count() // pieces_per_lane + 1

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("lot", "ascending"), ("row", "ascending")])
        sequences, offsets = np.array(
            pack_lengths(lane["length"].to_pylist(), capacity), np.int64
        )
        sequence_ids = sequences * num_lanes + lane["lane"][0].as_py()
        return pa.table(
            {"row": lane["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments_df = (
        indexed_df.select(
            "row", "length", "lot", F.pmod("lot", F.lit(num_lanes)).alias("lane")
        )
        .groupBy("lane")
        .applyInArrow(pack_lane, "row long, sequence_id long, offset long")
    )
    return (
        indexed_df.select("row", "piece")
        .join(assignments_df, "row")
        .select("piece.*", "sequence_id", "offset")
    )


def build_sequences(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    lane_bytes: int = PARTITION_TEXT_BYTES,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most ``capacity`` tokens.

    Reads only ``doc_id`` and ``text``. Returns one row per ``sequence_id``, with its concatenated token ``ids`` as
    ``TOKEN_DTYPE`` bytes and the arrays ``doc_ids``, ``copies``, ``pieces`` (piece numbers) and ``lengths``, which
    describe its pieces in order.

    Rows with the same id and text are tokenized once and given copy numbers starting at 0. Copies are assigned to
    lanes round-robin and there are at least two lanes, so the copies of a document sampled twice never share a
    sequence. Null or empty text yields only ``end_id``, long text is split into pieces, and null document ids pass
    through. Empty input produces empty output.
    """
    num_lanes = (
        docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // lane_bytes + 2
    num_partitions = max(task_count(docs_df), num_lanes // 8)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    distinct_df = (
        texts_df.groupBy("doc_id", "text")
        .count()
        .selectExpr("struct(doc_id, count) AS doc_id", "text")
    )
    pieces_df = (
        tokenize(distinct_df, tokenizer_path, end_id, capacity)
        .selectExpr(
            "doc_id.doc_id",
            "piece",
            "length",
            "ids",
            "explode(sequence(0, doc_id.count - 1)) AS copy",
        )
        .selectExpr("*", "xxhash64(doc_id, piece, ids) AS lot")
        .selectExpr("*", f"(pmod(lot, {num_lanes}) + copy) % {num_lanes} AS lane")
    )

    def build_lane_sequences(lane: pa.Table) -> pa.Table:
        by_hash = pc.sort_indices(
            lane, [("lot", "ascending"), ("copy", "ascending")]
        ).to_numpy()
        sequences, offsets = np.array(
            pack_lengths(lane["length"].take(by_hash).to_pylist(), capacity), np.int64
        )
        row_order = by_hash[np.lexsort([offsets, sequences])]
        bounds = np.append(0, np.cumsum(np.bincount(sequences)))

        def collect_list(column: str) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                bounds, lane[column].take(row_order).combine_chunks()
            )

        sequence_ids = np.arange(len(bounds) - 1) * num_lanes + lane["lane"][0].as_py()
        arrays = {
            target: collect_list(source)
            for target, source in _ARRAY_COLUMN_SOURCES.items()
        }
        return pa.table(
            {
                "sequence_id": sequence_ids,
                **arrays,
                "ids": pc.binary_join(collect_list("ids"), b""),
            }
        )

    array_exprs = (
        f"array({source}) AS {target}"
        for target, source in _ARRAY_COLUMN_SOURCES.items()
    )
    schema = pieces_df.selectExpr(
        "0L AS sequence_id", *array_exprs, "ids"
    ).schema.toNullable()
    return (
        pieces_df.repartition(num_partitions, "lane")
        .groupBy("lane")
        .applyInArrow(build_lane_sequences, schema)
    )
