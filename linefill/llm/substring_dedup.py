"""Exact substring deduplication: remove passages that also occur in an earlier document, with a suffix array per shard.

A *window* is any ``min_bytes`` consecutive bytes. All copies of a window must land in the same shard, so windows are
partitioned by their *anchor*: the minimum hash of their substrings (a minimizer), which depends only on their bytes.

1. Texts are split into overlapping chunks and hash-partitioned into *slabs*. Each slab emits its distinct anchors.
2. An anchor found in only one chunk cannot indicate a duplicate. Every other anchor gets a *route*, its partition key.
   This is the first chunk that contains it, so that a long copy is shuffled as one *segment* to the same shard as its
   original, or the anchor itself if it occurs in many chunks.
3. Identical segments are deduplicated, routes are hash-partitioned into shards, and each shard's suffix array finds the
   earliest document that contains each window.
4. Segments with a hot (``crowded``) route, such as a line shared by millions of documents, are spread over all shards
   instead. Each shard's suffix array keeps only the earliest of its identical windows, and those are then compared
   across shards.

Hashes only determine partitioning. Equality is decided by comparing bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.llm.documents import ROW_KEY, id_rank, sha256, text_hash, text_or_empty
from linefill.llm.steps import (
    split_into_chunks,
    evaluate_once,
    materialize_and_clean_up,
)
from linefill.llm.suffix_array import (
    sliding_uint64_view,
    permuted_lcp_array,
    build_suffix_array,
)
from linefill.operators.skew import split_by_bloom_filter, task_count
from linefill.storage.scratch import materialize

MIN_BYTES = 50

_CHUNK_KEY = [*ROW_KEY, "start"]
_MATCH_SCHEMA = "rank long, digest binary, first int, last int, doubtful binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 15
_SHARDS_PER_TASK, _SLABS_PER_TASK = 16, 8
# Anchors are shuffled as packed arrays, one per slab and bucket. An anchor consists of its bucket and a tag.
_ANCHOR_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<u4"), ("chunk", "<u2"), ("holders", "<u2")]
)
# Sentinel values for ``owner``, meaning that the anchor itself is the route.
_COMMON, _CROWDED = -1, -2
_ANCHOR_ROUTE_DTYPE = np.dtype([("tag", "<u4"), ("owner", "<i8")])


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning parameters, none of which affect the result. A shard needs about 70 times its size in memory."""

    chunk_bytes: int = 8192
    slab_bytes: int = 8 << 20
    shard_bytes: int = 1 << 20
    # An anchor in more than ``common_holders`` chunks is its own route. Above ``crowded_holders`` it is a hot key.
    common_holders: int = 64
    crowded_holders: int = 10_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text``, as UTF-8. Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans as ``(start, end)`` offsets, and the ``kept`` bytes. A span may begin or end inside a character.
    Windows are matched against the original input and never cross documents; repeats within one document are kept.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, and a null id ranks
    last. The search splits long texts across many tasks. Empty input returns an empty result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16.")
    texts = docs.select(
        "doc_id", id_rank(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    duplicate_spans = _find_duplicate_spans(texts.drop("doc_id"), min_bytes, sizes)
    candidates, unmatched = split_by_bloom_filter(texts, duplicate_spans, ["rank"])

    def remove_spans(text: Column) -> Column:
        starts = F.array_prepend("removed.end", 0)
        ends = F.array_append("removed.start", F.length(text))
        kept_parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(kept_parts, "").cast("binary")

    return (
        candidates.join(duplicate_spans, ROW_KEY, "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("removed", F.expr("coalesce(removed, array())"))
        .withColumn("kept", evaluate_once(F.col("text"), remove_spans))
        .selectExpr("doc_id", "bigint(length(text)) AS n_bytes", "removed", "kept")
    )


@materialize_and_clean_up
def _find_duplicate_spans(
    texts: DataFrame, window: int, sizes: PartitionSizes
) -> DataFrame:
    segments = materialize(_find_candidate_segments(texts, window, sizes))
    shard_matches = (
        _dealt_to_shards(segments, sizes)
        .withColumn("digest", sha256(F.col("text")))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_duplicates(shard, window), _MATCH_SCHEMA
        )
    )
    # Each shard emits a byte window for at most one rank, so this partition stays small however common the window is.
    min_rank = F.min("rank").over(
        Window.partitionBy("doubtful", F.expr("IF(doubtful IS NULL, digest, NULL)"))
    )
    matches = shard_matches.withColumn("earliest", min_rank).filter(
        "doubtful IS NULL OR earliest < rank"
    )
    # A segment with no match row duplicates a segment of an earlier document, so it is removed entirely.
    spans = (
        segments.select(
            *ROW_KEY,
            "start",
            F.length("text").alias("length"),
            sha256(F.col("text")).alias("digest"),
        )
        .join(matches, ["rank", "digest"], "left")
        .selectExpr(
            *ROW_KEY,
            "start + coalesce(first, 0) AS start",
            "start + coalesce(last, length) AS end",
        )
    )
    return _merge_spans(spans.filter("start < end"))


def _dealt_to_shards(pieces: DataFrame, sizes: PartitionSizes) -> DataFrame:
    """Deduplicate the segments, keeping the minimum ``rank``, and hash-partition them by ``shard``."""
    num_shards = _total_text_bytes(pieces) // sizes.shard_bytes + 1
    return (
        pieces.groupBy("route", "crowded", "text")
        .agg(F.min("rank").alias("rank"))
        .selectExpr(
            f"pmod(xxhash64(route, IF(crowded, text, NULL)), {num_shards}) AS shard",
            "rank",
            "crowded",
            "text",
        )
        .repartition(max(task_count(pieces), num_shards // _SHARDS_PER_TASK), "shard")
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.length("text"))).first()[0] or 0


def _find_candidate_segments(
    texts: DataFrame, window: int, sizes: PartitionSizes
) -> DataFrame:
    """Return runs of possibly duplicated windows that share a ``route``, each with its ``start`` and ``text``."""
    num_slabs = max(_total_text_bytes(texts) // sizes.slab_bytes + 1, task_count(texts))
    num_partitions = max(task_count(texts), num_slabs // _SLABS_PER_TASK)
    chunks = (
        texts.filter(f"length(text) >= {window}")
        .select(
            *ROW_KEY,
            F.posexplode_outer(
                split_into_chunks(F.col("text"), sizes.chunk_bytes, window - 1)
            ),
        )
        .selectExpr(*ROW_KEY, f"pos * {sizes.chunk_bytes} AS start", "col AS text")
        .withColumn(
            "slab", F.expr(f"pmod(xxhash64(rank, text_hash, start), {num_slabs})")
        )
        .repartition(num_partitions, "slab")
        .dropDuplicates(["slab", *_CHUNK_KEY])
    )
    packed_schema = "slab long, bucket long, records binary"
    occurrences = chunks.groupBy("slab").applyInArrow(
        lambda slab: _count_anchor_occurrences(slab, window, num_slabs), packed_schema
    )
    by_bucket = occurrences.repartition(num_partitions, "bucket").groupBy("bucket")
    anchor_routes = by_bucket.applyInArrow(
        lambda bucket: _route_anchors(bucket, sizes), packed_schema
    )
    return (
        chunks.groupBy("slab")
        .cogroup(anchor_routes.groupBy("slab"))
        .applyInArrow(
            lambda slab, routes: _extract_segments(slab, routes, window, num_slabs),
            "rank long, text_hash long, start int, route long, crowded boolean, text binary",
        )
    )


def _concat_texts(table: pa.Table) -> tuple[bytes, np.ndarray]:
    """Return the table's concatenated texts and their start offsets, followed by the total length."""
    return b"".join(table["text"].to_pylist()), np.append(
        0, np.cumsum(pc.binary_length(table["text"]), dtype=np.intp)
    )


def _window_min_hashes(text: np.ndarray, window: int) -> np.ndarray:
    """Return, for each window of ``text``, the minimum hash of its substrings of about half the window length."""
    uint64_view = sliding_uint64_view(text)
    width = window // 16 * 8
    hashes = np.zeros(len(text) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += uint64_view[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    while (step := min(covered, window - width + 1 - covered)) > 0:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _anchor_runs(
    text: bytes, offsets: np.ndarray, window: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, chunk, start and exclusive end of each run of windows in a chunk that share an anchor."""
    data = np.frombuffer(text, np.uint8)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    start_batches, hash_batches = [], []
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        min_hashes = _window_min_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1], window
        )
        changes = np.flatnonzero(
            np.append(True, min_hashes[1:] != min_hashes[:-1])
            | is_boundary[batch_start : batch_start + len(min_hashes)]
        )
        start_batches.append(batch_start + changes)
        hash_batches.append(min_hashes[changes])
    run_start = np.concatenate(start_batches)
    hashes = np.concatenate(hash_batches)
    run_end = np.append(run_start[1:], len(data) - window + 1)
    chunk = np.searchsorted(offsets, run_start, "right") - 1
    for _ in range(2):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    anchor = ((hashes % num_buckets) << 32 | hashes >> 32).astype(np.int64)
    within_chunk = run_start + window <= offsets[chunk + 1]
    return (
        anchor[within_chunk],
        chunk[within_chunk],
        run_start[within_chunk],
        run_end[within_chunk],
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _pack_records(
    records: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and the serialized records for each key."""
    starts = _run_starts(sorted_keys)
    return sorted_keys[starts], pa.array(
        [part.tobytes() for part in np.split(records, starts)[1:]], pa.binary()
    )


def _unpack_records(
    table: pa.Table, key: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's value of the ``key`` column, and the deserialized records."""
    counts = pc.binary_length(table["records"]).to_numpy() // dtype.itemsize
    return np.repeat(table[key].to_numpy(), counts), np.frombuffer(
        b"".join(table["records"].to_pylist()), dtype
    )


def _count_anchor_occurrences(
    slab: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Return each distinct anchor in a slab, with the first chunk and the number of chunks that contain it."""
    # Sort so that a retried task numbers the chunks identically; otherwise one anchor could get two routes.
    slab = slab.sort_by([(name, "ascending") for name in _CHUNK_KEY])
    anchor, chunk, _, _ = _anchor_runs(*_concat_texts(slab), window, num_buckets)
    order = np.argsort(anchor, kind="stable")
    anchor, chunk = anchor[order], chunk[order]
    starts = _run_starts(anchor)
    is_new_chunk = np.append(True, chunk[1:] != chunk[:-1])
    is_new_chunk[starts] = True
    records = np.empty(len(starts), _ANCHOR_OCCURRENCE_DTYPE)
    records["tag"], records["chunk"] = anchor[starts], chunk[starts]
    records["holders"] = np.add.reduceat(is_new_chunk, starts).clip(
        max=np.iinfo(np.uint16).max
    )
    bucket, packed = _pack_records(records, anchor[starts] >> 32)
    return pa.table(
        {
            "slab": pa.repeat(slab["slab"][0], len(bucket)),
            "bucket": bucket,
            "records": packed,
        }
    )


def _route_anchors(bucket: pa.Table, sizes: PartitionSizes) -> pa.Table:
    """Return, per slab, the ``owner`` of each of its anchors that occurs in more than one chunk."""
    slab, occurrences = _unpack_records(bucket, "slab", _ANCHOR_OCCURRENCE_DTYPE)
    tags, anchor_idx = np.unique(occurrences["tag"], return_inverse=True)
    chunk_counts = np.bincount(anchor_idx, occurrences["holders"]).astype(np.int64)
    first_chunk = np.full(len(tags), np.iinfo(np.int64).max)
    np.minimum.at(first_chunk, anchor_idx, slab << 16 | occurrences["chunk"])
    owner = np.where(chunk_counts > sizes.common_holders, _COMMON, first_chunk)
    owner[chunk_counts > sizes.crowded_holders] = _CROWDED
    is_shared = chunk_counts[anchor_idx] > 1
    records = np.empty(is_shared.sum(), _ANCHOR_ROUTE_DTYPE)
    records["tag"], records["owner"] = (
        occurrences["tag"][is_shared],
        owner[anchor_idx[is_shared]],
    )
    slab, packed = _pack_records(records, slab[is_shared])
    return pa.table(
        {
            "slab": slab,
            "bucket": pa.repeat(bucket["bucket"][0], len(slab)),
            "records": packed,
        }
    )


def _extract_segments(
    slab: pa.Table, routes: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    text, offsets = _concat_texts(slab)
    anchor, chunk, run_start, run_end = _anchor_runs(text, offsets, window, num_buckets)
    bucket, route_records = _unpack_records(routes, "bucket", _ANCHOR_ROUTE_DTYPE)
    route_idx = (
        pc.index_in(anchor, pa.array(bucket << 32 | route_records["tag"]))
        .fill_null(-1)
        .to_numpy()
    )
    anchor, chunk, run_start, run_end, route_idx = (
        values[route_idx >= 0]
        for values in (anchor, chunk, run_start, run_end, route_idx)
    )
    owner = route_records["owner"][route_idx]
    route = np.where(owner < 0, ~anchor, owner)

    is_boundary = (route[1:] != route[:-1]) | (run_start[1:] != run_end[:-1])
    is_first_run = np.append(True, is_boundary)[: len(route)]
    is_last_run = np.append(is_boundary, True)[: len(route)]
    chunk, run_start, segment_end = (
        chunk[is_first_run],
        run_start[is_first_run],
        run_end[is_last_run] + window - 1,
    )
    return pa.table(
        {
            **{name: slab[name].take(chunk) for name in ROW_KEY},
            "start": (
                slab["start"].to_numpy()[chunk] + run_start - offsets[chunk]
            ).astype(np.int32),
            "route": route[is_first_run],
            "crowded": owner[is_first_run] == _CROWDED,
            "text": pa.array(
                [
                    text[start:end]
                    for start, end in zip(run_start.tolist(), segment_end.tolist())
                ],
                pa.binary(),
            ),
        }
    )


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Return each segment's spans whose windows occur in a lower-ranked segment, or an empty span if it has none.

    The remaining windows of ``crowded`` segments are appended one per row, with their bytes in ``doubtful``, for
    comparison across shards.
    """
    concatenated, offsets = _concat_texts(shard)
    text = np.frombuffer(concatenated, np.uint8)
    suffix_array = build_suffix_array(text)
    # Suffixes that start with the same window are adjacent. Windows that cross a segment's end get a sentinel rank.
    group_starts = np.flatnonzero(
        permuted_lcp_array(text, suffix_array)[suffix_array] < window
    )
    sentinel_rank = len(shard)
    ranks = np.repeat(
        np.unique(shard["rank"], return_inverse=True)[1].astype(np.int32),
        np.diff(offsets),
    )
    ranks[offsets[1:, None] - np.arange(1, window)] = sentinel_rank
    ranks = ranks[suffix_array]
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks, group_starts),
        np.diff(group_starts, append=len(text)),
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffix_array[(min_ranks < ranks) & (ranks < sentinel_rank)]] = True

    run_start, run_end = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    matched_segments = np.searchsorted(offsets, run_start, "right") - 1
    unmatched_segments = np.setdiff1d(np.arange(len(shard)), matched_segments)
    spans = np.array(
        [run_start, run_end + window - 1] - offsets[matched_segments], np.int32
    )
    is_unresolved = (
        np.repeat(shard["crowded"].to_numpy(), np.diff(offsets)) & ~is_duplicate
    )
    is_unresolved[offsets[1:, None] - np.arange(1, window)] = False
    starts = np.flatnonzero(is_unresolved)
    unresolved_segments = np.searchsorted(offsets, starts, "right") - 1
    windows = np.lib.stride_tricks.sliding_window_view(text, window)[starts]
    unresolved_windows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(window), len(starts), [None, pa.py_buffer(windows)]
    )

    spans = np.hstack(
        [
            np.pad(spans, [(0, 0), (0, len(unmatched_segments))]),
            [starts, starts + window] - offsets[unresolved_segments],
        ]
    )
    matches = shard.select(["rank", "digest"]).take(
        np.concatenate([matched_segments, unmatched_segments, unresolved_segments])
    )
    matches = matches.append_column("first", [spans[0].astype(np.int32)]).append_column(
        "last", [spans[1].astype(np.int32)]
    )
    null_padding = pa.nulls(
        len(matched_segments) + len(unmatched_segments), pa.binary()
    )
    return matches.append_column(
        "doubtful", [null_padding, unresolved_windows.cast(pa.binary())]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into the sorted array ``removed``."""
    preceding_rows = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated = (
        spans.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(if(reach >= start, NULL, struct(start, reach)))) AS openings"
            ),
            F.expr("max(end) AS last_end"),
        )
    )
    ends = "array_append(slice(openings.reach, 2, size(openings)), last_end)"
    merged_spans = f"zip_with(openings.start, {ends}, (first, last) -> struct(first AS start, last AS end))"
    return aggregated.selectExpr(*ROW_KEY, f"{merged_spans} AS removed")
