"""Tests for throughput validation, using one small delivery per case."""

import json
from pathlib import Path

import pytest
from linefill.plans.validation import (
    quarantine_throughput,
    suggest_label_repairs,
    validate_throughput,
)
from linefill.sources.tables import Inputs
from linefill.validation import throughput
from linefill.validation.result import union_issues, union_verdicts
from linefill.validation.rules import MESSAGES
from tests.building import HEADERS, LINE, InputFolderBuilder, flow_row, helper_row
from tests.comparing import (
    read_csv_rows,
    assert_matches_reference_sql,
    collect_by_key,
    collect_tuples,
)

# Case name -> (reporting style, input row, expected rule violations).
ROW_CASES = {
    "valid": ("benchmark_point", flow_row(), []),
    "padded": (
        "total_row",
        flow_row(
            pipeline_name=f"{LINE}\r\n", product=" domestic\xa0heavy", month_text="+08"
        ),
        [],
    ),
    "unapproved product": (
        "benchmark_point",
        flow_row(product="unapproved product"),
        ["product"],
    ),
    "blank helper": ("benchmark_point", helper_row(key_point="system"), []),
    "padded total helper": (
        "total_row",
        helper_row(product="total ", latitude="north"),
        [],
    ),
    "helper with a bad date": (
        "system_row",
        helper_row(key_point="system", date_text=None),
        ["date_format"],
    ),
    "total away from system": (
        "system_row",
        flow_row(product="total"),
        ["product_helper"],
    ),
    "bad date ends the checks": (
        "total_row",
        flow_row(date_text=" 2026-08-01", month_text="x"),
        ["date_format"],
    ),
    "day of retrieval": (
        "total_row",
        flow_row(9, date_text="2026-09-16"),
        ["month_start"],
    ),
    "day after retrieval": (
        "total_row",
        flow_row(9, date_text="2026-09-17"),
        ["future_date", "month_start"],
    ),
    "month as decimal": (
        "total_row",
        flow_row(month_text="8.0", year_text="12"),
        ["month_year_type"],
    ),
    "endless year": ("total_row", flow_row(year_text="9" * 400), ["month_year_range"]),
    "other month": ("total_row", flow_row(month_text="7"), ["month_year_match"]),
    "case counts": (
        "total_row",
        flow_row(company="prairie carriers ltd.", pipeline_name=None),
        ["company", "pipeline"],
    ),
    "key point of signs": ("benchmark_point", flow_row(key_point="é--"), ["key_point"]),
    "open domains": (
        "total_row",
        flow_row(direction_of_flow="up", trade_type=None),
        ["direction_of_flow", "trade_type"],
    ),
    "bounds are inclusive": (
        "total_row",
        flow_row(latitude="90", longitude="-180", throughput="-0"),
        [],
    ),
    "beyond the bounds": (
        "total_row",
        flow_row(latitude="90.01", longitude="0.01"),
        ["latitude", "longitude"],
    ),
    "not a number": ("total_row", flow_row(throughput="NaN"), ["throughput"]),
    "two volumes": (
        "total_row",
        flow_row(committed_volume="-1", uncommitted_volume="x"),
        ["volume_metric"] * 2,
    ),
    "optional capacity": ("system_row", flow_row(available_capacity=" "), []),
    "zero capacity": (
        "total_row",
        flow_row(available_capacity="0"),
        ["available_capacity", "capacity_metric"],
    ),
    "empty reason": ("total_row", flow_row(reason_for_variance=""), []),
    "white reason": (
        "total_row",
        flow_row(reason_for_variance="\xa0"),
        ["reason_for_variance"],
    ),
}


@pytest.fixture(scope="module")
def broken_rules(spark, tmp_path_factory):
    folder = InputFolderBuilder(tmp_path_factory.mktemp("cases"))
    delivery_ids = {
        case: folder.deliver(folder.line(style), [row])
        for case, (style, row, _) in ROW_CASES.items()
    }
    validation = throughput.validate(Inputs(spark, folder.save()))
    issues = collect_tuples(
        union_issues([validation], union_verdicts([validation])).select(
            "delivery_id", "rule"
        )
    )
    return {
        case: sorted(
            rule for delivery_id, rule in issues if delivery_id == delivery_ids[case]
        )
        for case in ROW_CASES
    }


@pytest.mark.parametrize("case", ROW_CASES)
def test_row_rules(case, broken_rules):
    assert broken_rules[case] == ROW_CASES[case][2]
    assert MESSAGES.keys() >= set(broken_rules[case])


def test_verdicts_report_duplicates_and_drift(spark, folder):
    feed_id = folder.line()
    other_feed_id = folder.line("total_row")
    valid_rows = [flow_row(key_point=f"Point {number}") for number in range(10)]
    folder.add(
        "count_history",
        line_id=1,
        line_text='{"source_name": "source_2", "total_rows": 3}',
    )
    rows_with_duplicates = [
        flow_row(),
        flow_row(pipeline_name=f"{LINE}\n"),
        flow_row(date_text="2026-8-1"),
        flow_row(trade_type="import"),
    ]
    expected = {
        folder.deliver(feed_id, valid_rows, "2026-09-01"): (
            10,
            10,
            0,
            0,
            0,
            False,
            False,
        ),
        folder.deliver(feed_id, valid_rows[:8], "2026-09-02"): (
            8,
            8,
            0,
            1,
            1,
            False,
            False,
        ),
        folder.deliver(feed_id, valid_rows[:8], "2026-09-02"): (
            8,
            8,
            0,
            0,
            0,
            False,
            False,
        ),
        folder.deliver(feed_id, [], "2026-09-03", headers=["Date", "Date"]): (
            0,
            0,
            0,
            0,
            3,
            True,
            False,
        ),
        folder.deliver(feed_id, rows_with_duplicates, "2026-09-04"): (
            4,
            2,
            2,
            0,
            2,
            False,
            True,
        ),
        folder.deliver(feed_id, valid_rows[:1], "2026-09-05", headers=None): (
            1,
            0,
            0,
            0,
            1,
            True,
            False,
        ),
        folder.deliver(
            other_feed_id,
            rows_with_duplicates[::3],
            headers=["Extra", *HEADERS["throughput"]],
        ): (2, 0, 2, 1, 3, False, True),
    }
    verdicts_df = validate_throughput(spark, folder.save())
    assert (
        collect_by_key(verdicts_df, "delivery_id", *verdicts_df.columns[2:]) == expected
    )
    assert_matches_reference_sql(verdicts_df, "validate_throughput", folder.save())


def test_rerun_overwrites_quarantine_only_for_reprocessed_deliveries(
    spark, folder, output_dir
):
    feed_id = folder.line(key_points=["ex-Border"])
    folder.deliver(feed_id, [flow_row(key_point="New point")])
    other_delivery_id = folder.deliver(feed_id, [flow_row(throughput="-1")])
    quarantine_throughput(spark, folder.save(), output_dir)

    folder.tables["feed_contracts"][0]["key_points"].append("New point")
    folder.tables["deliveries"].pop()
    assert quarantine_throughput(spark, folder.save(), output_dir).isEmpty()
    quarantined_rows = read_csv_rows(f"{output_dir}/quarantine/throughput")
    assert [(row["delivery_id"], row["rules"]) for row in quarantined_rows] == [
        (str(other_delivery_id), "throughput")
    ]


def test_label_repairs_use_code_point_edit_distance_and_break_ties_lexicographically(
    spark, folder
):
    feed_id = folder.line(key_points=["Rivière", "Point B", "Point A"])
    folder.deliver(
        feed_id,
        [
            flow_row(key_point=label)
            for label in ("RIVIÈRE", "Riviera", "Point C", "Elsewhere")
        ],
    )
    assert collect_by_key(
        suggest_label_repairs(spark, folder.save()), "label", "suggestion", "distance"
    ) == {
        "RIVIÈRE": ("Rivière", 0),
        "Riviera": ("Rivière", 2),
        "Point C": ("Point A", 1),
        "Elsewhere": (None, None),
    }
