"""Test that when the ledger is too large to broadcast, only suspect rows are shuffled and validation results are unchanged."""

from collections import Counter

import pytest

from linefill.sources.tables import Inputs
from linefill.validation import throughput
from tests.building import flow_row, helper_row
from tests.comparing import collect_by_key, collect_tuples

EDGE_CASE_OVERRIDES = (
    {},
    {"company": "Other Ltd."},
    {"company": " Prairie  Carriers Ltd."},
    {"pipeline_name": None},
    {"key_point": "Unlisted"},
    {"key_point": "system"},
    {"key_point": "--"},
    {"product": "total"},
    {"product": None},
    {"product": "tar"},
    {"available_capacity": None},
    {"available_capacity": "-1"},
    {"throughput": "x"},
    {"date_text": None},
    {"date_text": "2026-12-01", "month_text": "12"},
    {"date_text": "2026-7-1", "month_text": "7"},
    {"date_text": " 2026-07-01", "month_text": "7", "key_point": "ex-Border "},
    {"date_text": "2026-07-01", "month_text": "7", "trade_type": "import"},
    {"feed_id": 99},
    {"feed_id": None},
)


@pytest.fixture
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_full_rows_are_shuffled_only_for_suspect_series(session, folder, monkeypatch):
    join_inputs = []
    original_join = throughput.join_by_slice

    def spy_join(df, *args, **kwargs):
        join_inputs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(throughput, "join_by_slice", spy_join)
    rows = [
        flow_row(month, key_point=f"Point {n}")
        for n in range(30)
        for month in range(1, 8)
    ]
    invalid_rows = [
        flow_row(7, key_point="Point 0"),
        flow_row(key_point="Point 1", company="Other Ltd."),
    ]
    folder.deliver(
        folder.line(),
        [*rows, *invalid_rows, flow_row(key_point="Point 2", throughput="-1")],
    )
    validation = throughput.validate(Inputs(session, folder.save()))
    assert collect_by_key(
        validation.verdicts, "delivery_id", "passed_rows", "rejected_rows"
    ) == {1: (209, 4)}
    shuffled_points = {
        point
        for df in join_inputs
        if "latitude" in df.columns
        for (point,) in collect_tuples(df.select("key_point"))
    }
    assert shuffled_points == {"Point 0", "Point 1"}


def test_validation_results_match_with_and_without_broadcast(spark, session, folder):
    for style in ("benchmark_point", "system_row", "total_row"):
        for key_points in (None, ["ex-Border", "system"]):
            feed_id = folder.line(style, key_points=key_points)
            for overrides in EDGE_CASE_OVERRIDES:
                folder.deliver(feed_id, [flow_row(7), flow_row(**overrides)])
                folder.deliver(feed_id, [helper_row(7), helper_row(**overrides)])
            folder.deliver(
                feed_id, [flow_row(), flow_row(delivery_id=9_999)], headers=["Date"]
            )
    input_dir = folder.save()
    no_broadcast_df, broadcast_df = (
        throughput.validate(Inputs(spark_session, input_dir)).rows
        for spark_session in (session, spark)
    )
    assert Counter(collect_tuples(no_broadcast_df)) == Counter(
        collect_tuples(broadcast_df)
    )
    assert no_broadcast_df.count() == 24 * len(EDGE_CASE_OVERRIDES)
