"""Test sketch-based approximate aggregates against exact results."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from linefill.plans import estimates
from linefill.storage.outputs import Outputs
from linefill.vocabulary import THROUGHPUT_HEADERS
from tests import plain_readers
from tests.building import flow_row
from tests.comparing import run_reference_sql, collect_by_key, collect_tuples


def normalize_whitespace(text):
    return " ".join((text or "").split())


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for flow in run_reference_sql("product_flows", data_dir).to_pylist():
        groups[flow["product"], flow["date"].year].append(flow["throughput_m3_d"])
    result = collect_tuples(estimates.approx_flow_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for product, year, observation_count, *quantiles in result:
        values = groups[product, year]
        assert observation_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                probability - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                probability + 0.005
            ) * len(values)


def test_column_profiles_match_exact_statistics(spark, data_dir):
    values_by_column = defaultdict(list)
    for row in plain_readers.table(data_dir, "throughput_rows"):
        for field in THROUGHPUT_HEADERS:
            values_by_column[row["feed_id"], field].append(row[field])
    result = collect_tuples(estimates.approx_column_profile(spark, data_dir))
    assert len(result) == len(values_by_column)
    for feed_id, field, *stats in result:
        values = values_by_column[feed_id, field]
        normalized = list(map(normalize_whitespace, values))
        max_length = max(
            (len(value) for value in values if value is not None), default=None
        )
        distinct_count = len(set(normalized) - {""})
        assert stats == [
            len(values),
            normalized.count(""),
            max_length,
            approx_count(distinct_count) if distinct_count else 0,
        ]


def test_monthly_cumulative_and_date_range_distinct_counts(spark, data_dir, output_dir):
    keys_by_month = defaultdict(list)
    rows = run_reference_sql("throughput_values", data_dir)
    for feed_id, key, retrieved_at in collect_tuples(
        rows.select(["feed_id", "unique_key", "retrieved_at"])
    ):
        keys_by_month[retrieved_at.date().replace(day=1)].append((feed_id, *key))

    def expected_distinct_count(start, end):
        return approx_count(
            len(
                set().union(
                    *(
                        keys
                        for month, keys in keys_by_month.items()
                        if start <= month <= end
                    )
                )
            )
        )

    result_df = estimates.approx_distinct_observations(spark, data_dir, output_dir)
    expected = {
        month: (
            len(keys),
            expected_distinct_count(month, month),
            expected_distinct_count(date.min, month),
        )
        for month, keys in keys_by_month.items()
    }
    assert collect_by_key(result_df, *result_df.columns) == expected
    date_range = (date(2026, 1, 1), date(2026, 6, 1))
    assert estimates.observations_between(
        Outputs(spark, output_dir), *date_range
    ).first()[0] == expected_distinct_count(*date_range)


def test_finds_frequent_reasons_when_cardinality_exceeds_sketch_capacity(spark, folder):
    reasons = [f"Outage {number}" for number in range(30_000)] + [None, " ", "\n"] * 500
    reasons += (
        ["Ice jam", " Ice\njam "] * 80 + ["ice jam"] * 70 + ["Long text " * 500] * 400
    )
    folder.deliver(
        folder.line(), [flow_row(reason_for_variance=reason) for reason in reasons]
    )
    counts = Counter(filter(None, map(normalize_whitespace, reasons)))
    total = counts.total()
    actual = collect_by_key(
        estimates.approx_frequent_reasons(spark, folder.save()),
        "reason",
        "count_estimate",
        "total_reasons",
    )
    frequent_counts = {
        reason: count for reason, count in counts.items() if count >= 0.005 * total
    }
    assert actual == {
        reason: (pytest.approx(count, abs=0.0025 * total), total)
        for reason, count in frequent_counts.items()
    }
