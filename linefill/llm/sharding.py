"""Sharding by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Each group of identical texts is a demand vector of bytes, tokens and rows, and is assigned to the shard whose residual
capacity has the largest dot product with it. The heuristic is sequential, so groups are partitioned into *lanes*. One
lane packs the few heavy groups first. The other lanes then run in parallel, each filling its share of the remaining
capacity.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import sha256, text_hash, text_or_empty, word_count
from linefill.llm.steps import materialize_and_clean_up, with_exclusive_prefix_sum
from linefill.operators.skew import salted_join
from linefill.storage.scratch import materialize, scratch_scope

DIMENSIONS = ("size", "tokens", "rows")
# Approximate number of groups per shard in each lane.
LANE_DEPTH = 1000
# A group is heavy if it fills this fraction of a shard in any dimension, which bounds the number of heavy groups.
_HEAVY_SHARE = 1 / 64
# Maximum weight ratio between groups in a lane, except for the lightest, so that no single group dominates a lane.
_WEIGHT_CLASS = 16.0


@materialize_and_clean_up
def assign_shards(
    docs: DataFrame,
    shards: int,
    lane_depth: int = LANE_DEPTH,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Assign documents to ``shards`` shards balanced by bytes, tokens and rows, co-locating identical texts.

    Reads ``doc_id`` and ``text``. Returns one row per input row, with ``doc_id``, ``size`` (UTF-8 bytes plus one
    separator), ``tokens`` (words), ``text_crc32``, ``text_hash``, ``shard``, ``slot`` (position in the shard,
    consecutive from 0 in a seeded order) and any ``carried`` pass-through columns. Bytes take priority: a group never
    pushes a shard over its byte capacity while another shard can fit it.

    Null and empty texts form one group. A group is never split, even if it exceeds a shard's capacity. Ids only
    determine slot order, so null and duplicate ids get slots like any other. A very long text is a heavy group, and
    only its metrics are shuffled. Other columns are ignored, whatever their names. Empty input returns an empty result.
    """
    text = text_or_empty().cast("binary")
    doc_stats = docs.select(
        "doc_id",
        *carried,
        (F.length(text).cast("long") + 1).alias("size"),
        word_count().alias("tokens"),
        F.crc32(text).alias("text_crc32"),
        text_hash(),
        sha256(text).alias("group"),
    )
    doc_stats = materialize(doc_stats)
    groups = materialize(
        doc_stats.withColumn("rows", F.lit(1)).groupBy("group").agg(*_dimension_sums())
    )
    assigned = salted_join(
        doc_stats,
        _assign_groups_to_shards(groups, shards, lane_depth),
        ["group"],
        ["doc_id"],
    )
    assigned = materialize(
        assigned.withColumn("lot", F.xxhash64("doc_id", "group")).drop("group")
    )
    numbered = with_exclusive_prefix_sum(assigned, "shard", F.lit(1), ties=["doc_id"])
    return numbered.select(
        *doc_stats.drop("group").columns, "shard", F.col("total_before").alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, output_dir: str) -> None:
    """Write the documents as Parquet to a new ``output_dir``, partitioned by the ``shard`` from ``assign_shards``.

    All columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Multiple tasks write
    each shard; reading its files in name order yields its rows in slot order. Every row is written exactly once,
    including duplicates and rows with nulls. Empty input produces a directory with no partitions.
    """
    with scratch_scope():
        doc_and_row_id = F.struct("*").alias(
            "doc"
        ), F.monotonically_increasing_id().alias("row")
        numbered = materialize(docs.drop("shard", "slot").select(*doc_and_row_id))
        assignments = assign_shards(
            numbered.select("doc.doc_id", "doc.text", "row"), shards, carried=["row"]
        )
        sharded = numbered.join(assignments, "row").select("doc.*", "shard", "slot")
        sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def assign_to_shards(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the shard for each row of ``demands``, given each shard's ``capacity`` in the same dimensions, bytes first.

    Large groups are assigned first, in descending order of weight. The rest stay interleaved, because balancing bytes
    against rows requires a mix of large and small groups, but larger groups are kept further from the end.
    """
    capacity = capacity.astype(float)
    assignments = np.empty(len(demands), np.int32)
    weights = demands.sum(axis=1)
    position_scale = np.maximum(
        1 - weights / (_HEAVY_SHARE * weights.sum() / len(capacity)), 0
    )
    for item in np.lexsort([-weights, position_scale * np.arange(1, len(demands) + 1)]):
        demand = demands[item]
        shard = np.where(
            capacity[:, 0] >= demand[0], capacity @ demand, -np.inf
        ).argmax()
        if capacity[shard, 0] < demand[0]:
            shard = capacity[:, 0].argmax()
        capacity[shard] -= demand
        assignments[item] = shard
    return assignments


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, lane_depth: int
) -> DataFrame:
    num_groups, *totals = (
        value or 1 for value in groups.agg(F.count("*"), *_dimension_sums()).first()
    )
    weight = F.greatest(
        *(F.col(name) / total for name, total in zip(DIMENSIONS, totals))
    )
    is_heavy = weight >= _HEAVY_SHARE / shards

    def pack_lanes(lanes: DataFrame, capacity: np.ndarray, shared: bool) -> DataFrame:
        def pack_lane(lane: pa.Table) -> pa.Table:
            lane = lane.sort_by("group")
            demands = np.column_stack([lane[name] for name in DIMENSIONS]) / totals
            share = (
                demands.sum(axis=0) / capacity.sum(axis=0).clip(min=1e-300)
                if shared
                else 1
            )
            # Ties go to the first shard, so rotate the shard order per lane to avoid skew.
            offset = lane["lane"][0].as_py() % shards
            assignments = (
                assign_to_shards(demands, np.roll(capacity * share, -offset, axis=0))
                + offset
            ) % shards
            return lane.append_column("shard", [assignments])

        return lanes.groupBy("lane").applyInArrow(
            pack_lane, lanes.withColumn("shard", F.lit(0)).schema
        )

    capacity = np.full((shards, len(DIMENSIONS)), 1 / shards)
    heavy_groups = materialize(
        pack_lanes(
            groups.filter(is_heavy).withColumn("lane", F.expr("0L")),
            capacity.copy(),
            shared=False,
        )
    )
    for shard, *load in heavy_groups.groupBy("shard").agg(*_dimension_sums()).collect():
        capacity[shard] = np.maximum(capacity[shard] - np.divide(load, totals), 0)

    weight_class = F.floor(
        F.log(_WEIGHT_CLASS, F.greatest(weight * num_groups, F.lit(1)))
    )
    light_groups = groups.filter(~is_heavy).withColumn("class", weight_class)
    lane_counts = light_groups.groupBy("class").agg(
        F.ceil(F.count("*") / (lane_depth * shards)).alias("lanes")
    )
    lanes = light_groups.join(F.broadcast(lane_counts), "class").select(
        *groups.columns, F.expr("xxhash64(class, pmod(xxhash64(group), lanes)) AS lane")
    )
    return heavy_groups.unionByName(pack_lanes(lanes, capacity, shared=True)).select(
        "group", "shard"
    )
