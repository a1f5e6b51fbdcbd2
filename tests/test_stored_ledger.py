"""Test that job cost on a stored ledger scales with current and changed deliveries, not with history size."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from linefill.facts.published import get_current_production, get_current_rail
from linefill.sources import counted_rows
from linefill.sources.counted_rows import PAGE_ROWS, append_with_counts
from linefill.sources.tables import Inputs
from linefill.vocabulary import RAIL_SHEET
from tests.building import ANNUAL_SHEET, production_row, rail_row


def count_with_scan_metrics(df):
    """Return the row count of ``df``, and the rows and file bytes its plan scanned from ``throughput_rows``."""
    count = len(df.collect())
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [
        leaf.metrics()
        for leaf in map(leaves.apply, range(leaves.size()))
        if "date_text" in leaf.toString()
    ]
    return count, *(
        sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in ("numOutputRows", "filesSize")
    )


def test_scan_of_old_loads_reads_only_parquet_pages_of_inactive_feeds(
    spark, output_dir, monkeypatch
):
    def count_matched_and_scanned_rows():
        pruned_df = (
            Inputs(session, output_dir)
            .pruned("throughput_rows", delivery_ids_df)
            .select("delivery_id", "date_text")
        )
        return count_with_scan_metrics(
            pruned_df.join(delivery_ids_df, "delivery_id", "left_semi")
        )[:2]

    session, delivery_size = spark.newSession(), 1000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = (
        f"id DIV {delivery_size} AS delivery_id",
        "id AS row_no",
        "'May' AS date_text",
        "false AS superseded",
    )
    for start_id in (0, 500, 1000):
        load_df = session.range(
            start_id * delivery_size, (start_id + 500) * delivery_size, numPartitions=1
        ).selectExpr(*columns)
        append_with_counts(
            load_df, f"{output_dir}/throughput_rows.parquet", f"{output_dir}/pending"
        )
    delivery_ids_df = session.sql(
        "SELECT explode(array(3, 250, 251, 497, 503, 997, 1250L)) AS delivery_id"
    )
    assert count_matched_and_scanned_rows() == (7 * delivery_size, 6 * PAGE_ROWS)
    monkeypatch.setattr(counted_rows, "MOST_GAPS", 1)
    assert count_matched_and_scanned_rows() == (
        7 * delivery_size,
        500 * delivery_size + 3 * PAGE_ROWS,
    )


def deliver_workbooks(folder, feed_ids, day, report_date="2026-09-01"):
    production_id = folder.deliver(feed_ids[0], [production_row()], f"2026-09-{day:02}")
    rail_id = folder.deliver(
        feed_ids[1], [rail_row("2025", "May", f"{day}")], f"2026-09-{day:02}"
    )
    folder.cell(production_id, ANNUAL_SHEET, report_date)
    folder.cell(rail_id, RAIL_SHEET.sheet, f"Last updated {report_date}")
    return [{production_id}, {rail_id}]


def get_published_delivery_ids(spark, output_dir):
    ledger = Inputs(spark, f"{output_dir}/ledger")
    return [
        {row.delivery_id for row in get_facts(ledger).collect()}
        for get_facts in (get_current_production, get_current_rail)
    ]
