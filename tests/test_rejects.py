"""Test returning, releasing and auditing rejected rows after validation. Stored files are deliberately corrupted."""

import csv
from pathlib import Path

import pytest

from linefill.cli import main
from linefill.plans.validation import validate_throughput
from linefill.storage.outputs import Outputs
from linefill.validation import throughput
from tests.building import flow_row
from tests.comparing import read_csv_rows, collect_by_key


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_audit_reports_missing_orphaned_duplicate_and_modified_rows(
    spark, without_broadcasts, folder, tmp_path, output_dir
):
    feed_id = folder.line()
    rows = [
        flow_row(),
        flow_row(7),
        *(flow_row(product=f"sludge {n}") for n in range(4)),
    ]
    intact_id, corrupted_id, deleted_id = (
        folder.deliver(feed_id, rows, f"2026-{month}-01")
        for month in ("09", "10", "11")
    )
    validate_throughput(spark, folder.save(), output_dir)

    (quarantine_path,) = Path(output_dir).glob(
        "quarantine/throughput/retrieved_month=2026-10/*/*/*.csv"
    )
    _, duplicated_row, modified_row, unchanged_row = read_csv_rows(
        str(quarantine_path.parent)
    )
    with quarantine_path.open("w", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, list(unchanged_row), lineterminator="\n")
        writer.writeheader()
        writer.writerows(
            [
                duplicated_row,
                duplicated_row,
                modified_row | {"product": "total"},
                unchanged_row,
                unchanged_row | {"row_number": 2},
            ]
        )
    unprocessed_id = folder.deliver(feed_id, [flow_row()], "2026-12-01")
    del folder.tables["deliveries"][deleted_id - 1]

    options = [
        "--input-dir",
        folder.save(),
        "--output-dir",
        output_dir,
        "--result-dir",
        f"{tmp_path}/audit",
    ]
    assert main(["audit_records", *options, "--strict"], without_broadcasts) == 1
    result_df = spark.read.parquet(f"{tmp_path}/audit")
    assert collect_by_key(result_df, "delivery_id", *result_df.columns[1:]) == {
        intact_id: (feed_id, 2, 4, 0, 0, 0, 0, True, True),
        corrupted_id: (feed_id, 2, 5, 1, 0, 2, 1, False, False),
        deleted_id: (None, 2, 4, 0, 6, 0, 0, True, False),
        unprocessed_id: (feed_id, 0, 0, 1, 0, 0, 0, False, False),
    }
    findings_df = (
        Outputs(spark, output_dir).table("reports/audit_findings", "json").latest()
    )
    problems = collect_by_key(
        findings_df.filter(f"delivery_id = {corrupted_id}"), "row_number", "problem"
    )
    assert problems == {2: "doubled", 4: "lost", 5: "doubled", 6: "altered"}
