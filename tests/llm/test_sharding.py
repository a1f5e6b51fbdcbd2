"""Tests that shards are balanced by bytes, tokens and rows, co-locate duplicates and have contiguous slots."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from linefill.llm import queries
from linefill.llm.sharding import assign_shards, assign_to_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    random_text,
    read_parquet_rows,
)


def assert_well_formed(sharded_pdf):
    assert (sharded_pdf.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_assigns_group_to_shard_with_most_capacity_in_dominant_dimension():
    capacities = np.array([[10, 1, 9], [10, 9, 1], [0, 99, 99]])
    assert assign_to_shards(
        np.array([[1, 5, 0], [1, 0, 5], [11, 0, 0]]), capacities
    ).tolist() == [1, 1, 0]
    assert assign_to_shards(np.array([[1, 5, 0], [1, 0, 5]]), capacities).tolist() == [
        1,
        0,
    ]


def test_large_group_assignment_matches_naive_greedy():
    demands = np.random.default_rng(0).uniform(1, 9, (40, 3))
    capacities = np.tile(demands.sum(axis=0) / 4, (4, 1))
    remaining, expected = capacities.tolist(), {}
    for group_index, demand in sorted(
        enumerate(demands.tolist()), key=lambda pair: -sum(pair[1])
    ):
        dot_products = {
            shard: math.sumprod(capacity, demand)
            for shard, capacity in enumerate(remaining)
            if capacity[0] >= demand[0]
        }
        scores = dot_products or {
            shard: capacity[0] for shard, capacity in enumerate(remaining)
        }
        shard = expected[group_index] = max(scores, key=scores.get)
        remaining[shard] = [
            available - required
            for available, required in zip(remaining[shard], demand)
        ]
    assert dict(enumerate(assign_to_shards(demands, capacities))) == expected


def test_balances_bytes_tokens_and_rows_across_many_lanes_regardless_of_row_order(
    spark,
):
    texts = [
        random_text(seed, 1 + seed % 90) if seed % 2 else f"{seed}" * (1 + seed % 200)
        for seed in range(4000)
    ]
    rows = list(enumerate(texts + ["copied " * 20] * 300))
    sharded_df = assign_shards(make_documents_df(spark, rows), 4, lane_depth=100)
    sharded_pdf = sharded_df.toPandas()
    assert_well_formed(sharded_pdf)
    loads = (
        sharded_pdf.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    assert len(loads) == 4 and (loads.max() / loads.min() < [1.01, 1.05, 1.05]).all()
    assert collect_multiset(
        assign_shards(
            make_documents_df(spark, rows[::-1]).repartition(5), 4, lane_depth=100
        )
    ) == collect_multiset(sharded_df)


def test_balances_bytes_with_duplicate_skew_and_edge_case_rows(spark):
    rows = [
        *enumerate([random_text(seed, 100) for seed in range(1200)] + ["x"] * 600),
        *EDGE_CASE_ROWS,
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows), 3)
    assert collect_multiset(sharded_df, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    sharded_pdf = sharded_df.toPandas()
    assert_well_formed(sharded_pdf)
    loads = sharded_pdf.groupby("shard")["size"].sum()
    assert loads.max() / loads.min() < 1.01


def test_writes_every_row_exactly_once_in_slot_order(spark, tmp_path):
    texts = [
        *enumerate([random_text(seed, 100) for seed in range(1000)] + ["x"] * 300),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        (doc_id, text, f"note {index}") for index, (doc_id, text) in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, rows, "note")
    shards_dir = tmp_path / "shards"
    write_shards(docs_df, 3, str(shards_dir))
    written_df = spark.read.parquet(str(shards_dir))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert collect_multiset(written_df, "doc_id", "text", "note") == Counter(rows)
    assert collect_multiset(written_df, "doc_id", "shard", "slot") == collect_multiset(
        assign_shards(docs_df, 3), "doc_id", "shard", "slot"
    )
    for shard in range(3):
        files = sorted((shards_dir / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(make_documents_df(spark, []), 3, str(tmp_path / "shards"))
    assert (tmp_path / "shards").is_dir() and not list(tmp_path.glob("shards/shard=*"))


def test_query_balances_shards_by_bytes(spark, data_dir):
    sharded_pdf = queries.sharding(spark, data_dir).toPandas()
    assert_well_formed(sharded_pdf)
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text")
    }
    assert dict(zip(sharded_pdf.doc_id, sharded_pdf.text_crc32)) == checksums and set(
        sharded_pdf.law
    ) == {"bytes"}
    loads = sharded_pdf.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(8)) and loads.max() / loads.min() < 1.01
