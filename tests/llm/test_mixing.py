"""Tests for source mixing: per-source targets, min-cost flow against brute force, and document sampling."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from linefill.llm import queries
from linefill.llm.min_cost_flow import STEPS_PER_EPOCH, solve_min_cost_flow
from linefill.llm.mixing import plan_mix, with_capped_shares
from tests.comparing import collect_by_key, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    random_text,
    read_parquet_rows,
)


@pytest.mark.parametrize(
    ("total", "targets"),
    [(120, (10, 55, 55, 0)), (12, (6, 2, 4, 0)), (999, (10, 500, 55, 0))],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, total, targets):
    sources_df = spark.sql(
        "VALUES (0, 3, 10), (1, 1, 500), (2, 2, 55), (3, NULL, 9) AS sources(source, weight, most)"
    )
    assert collect_by_key(
        with_capped_shares(sources_df, total), "source", "target"
    ) == dict(enumerate(targets))


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    capacities = {
        tuple(pattern): rng.randint(1, 2)
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[key] > 2 * capacities[key] for key in outflow) or any(
            inflow[key] > quotas[key] for key in inflow
        ):
            return -1, 0
        negated_costs = (
            -token * STEPS_PER_EPOCH // capacities[key]
            for key in outflow
            for token in range(1, outflow[key] + 1)
        )
        return sum(amounts), sum(negated_costs)

    flows = solve_min_cost_flow(capacities, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_solver_fills_every_quota_with_many_overlapping_patterns():
    rng = Random(0)
    patterns = (
        tuple(sorted(rng.sample(range(40), rng.randint(2, 6)))) for _ in range(30_000)
    )
    capacities = {pattern: rng.randint(1, 10**6) for pattern in patterns}
    quotas = {
        source: sum(capacities.values()) * (1 + source % 3) // 55
        for source in range(40)
    }
    inflow = Counter()
    for pattern, amounts in solve_min_cost_flow(
        capacities, quotas, max_epochs=2
    ).items():
        assert (
            min(amounts.values()) >= 0
            and sum(amounts.values()) <= 1.5 * capacities[pattern]
        )
        inflow.update(amounts)
    assert inflow == quotas


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    patterns = ["web"] * 600 + ["web,news"] * 200 + ["news"] * 100 + [None]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, random_text(doc_id, 10), tags)
            for doc_id, tags in enumerate(patterns)
        ],
        "tags",
    )
    mix = plan_mix(
        docs_df, F.split("tags", ","), F.expr("IF(source = 'web', 3, 1)"), budget=0.8
    )
    sampled = collect_tuples(mix.draws(docs_df, "tags"))
    assert all(
        len(draws) <= 1 and set(draws) <= set((tags or "").split(","))
        for tags, draws in sampled
    )
    for source, target in collect_by_key(mix.sources, "source", "target").items():
        assert 10 * sum(source in draws for _, draws in sampled) == pytest.approx(
            target, abs=10
        )


def test_sampling_with_edge_case_rows_depends_on_seed_but_not_row_order(spark):
    rows = [
        (doc_id, random_text(doc_id, 400), "hot" if doc_id % 3 else None)
        for doc_id in range(300)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS] + [(9100, "", "wordless")]
    docs_df = make_documents_df(spark, rows, "source")
    mixed_df = queries.plan_source_mix(docs_df).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    sampled = collect_multiset(mixed_df, "doc_id", "text", "source")
    assert sampled <= Counter(rows * 2) and {source for *_, source in sampled} == {
        "hot",
        "odd",
        None,
    }

    reordered_df = make_documents_df(spark, rows[::-1], "source").repartition(7)
    assert (
        collect_multiset(
            queries.plan_source_mix(reordered_df).apply(reordered_df),
            "doc_id",
            "text",
            "source",
        )
        == sampled
    )
    reseeded_mix = plan_mix(
        docs_df, F.array("source"), F.expr("array(3, 1, 2, 3)[place]"), 1.5, seed=1
    )
    assert (
        collect_multiset(reseeded_mix.apply(docs_df), "doc_id", "text", "source")
        != sampled
    )


def test_sampling_matches_sequential_scan_in_sort_key_order(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, random_text(doc_id, 1 + doc_id % 37)) for doc_id in range(200)]
    )
    mix = plan_mix(docs_df, F.array(F.lit("only")), F.lit(1), budget=1.37)
    sorted_docs = sorted(collect_tuples(docs_df.select(mix.lot, "doc_id")))
    remaining_budget = round(1.37 * sum(1 + doc_id % 37 for _, doc_id in sorted_docs))
    expected = Counter()
    for _, doc_id in sorted_docs * 2:
        expected[doc_id,] += 2 * remaining_budget >= 1 + doc_id % 37
        remaining_budget -= 1 + doc_id % 37
    assert collect_multiset(mix.apply(docs_df), "doc_id") == expected


def test_meets_targets_when_sources_exceed_collect_limit(spark):
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", "'one two' AS text", "format_string('%06d', id) AS source"
    )
    mix = plan_mix(docs_df, F.array("source"), F.col("place") % 3)
    assert not mix.is_small
    assert collect_multiset(
        mix.draws(docs_df, "doc_id"), "size(draws) = doc_id % 3"
    ) == {(True,): 120_000}


def test_query_meets_every_target_within_half_a_document(spark, data_dir):
    input_rows = read_parquet_rows(data_dir, "documents", "doc_id", "text", "source")
    docs_by_id = {
        doc_id: (len(text.encode().split()), source)
        for doc_id, text, source in input_rows
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mixing(spark, data_dir).collect():
        size, source = docs_by_id.pop(row.doc_id)
        assert row.size == size and row.taken in (0, size, 2 * size)
        rows_by_source[source].append(row)
    assert not docs_by_id

    normalized_targets = set()
    for source_index, (_, rows) in enumerate(sorted(rows_by_source.items())):
        ((source_size, target),) = {(row.source_size, row.target) for row in rows}
        assert (
            source_size == sum(row.size for row in rows) and target <= 2 * source_size
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        normalized_targets |= (
            {round(target / (3, 1, 2)[source_index % 3], 6)}
            if target < 2 * source_size
            else set()
        )
    assert len(normalized_targets) == 1
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )
