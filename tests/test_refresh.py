"""Test the end-to-end refresh: its validation gate, its stages, and its state after reruns and interruptions."""

from pathlib import Path

import pytest
from linefill.plans.lineage import append_retrieval_ledger
from linefill.storage.outputs import Outputs
from linefill.streaming.ingest import stream_ingest_files
from linefill.vocabulary import SOURCE_KINDS
from tests import plain_readers
from tests.building import (
    ANNUAL_SHEET,
    flow_row,
    production_row,
    rail_row,
)
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_by_key,
    list_files,
    collect_tuples,
)


def add_run(folder, run_id, retrieved_at, rate, **rail_kwargs):
    """Add one delivery per source kind, all with the same rate so that facts can be traced to their run."""
    if not folder.tables["feeds"]:
        folder.line()
        folder.feed("production")
        folder.feed("rail")
    folder.deliver(
        1,
        [flow_row(throughput=str(rate / 1000)), flow_row(7, product="sludge")],
        retrieved_at,
        run_id=run_id,
    )
    production_record = production_row() | {"sk_light": str(rate)}
    folder.cell(
        folder.deliver(2, [production_record], retrieved_at, run_id=run_id),
        ANNUAL_SHEET,
        "2025-02-01",
    )
    if rail_kwargs.pop("retrieved", True):
        folder.deliver(
            3,
            [rail_row("2025", "May", str(rate))],
            retrieved_at,
            run_id=run_id,
            **rail_kwargs,
        )


def test_ledger_is_append_only(spark, folder, output_dir):
    feed_id = folder.line()
    folder.deliver(feed_id, [])
    for run_type, content in (
        ("forced", b""),
        ("forced", b""),
        ("Forced", b"x"),
        (None, b"x"),
        ("forced", None),
    ):
        folder.land(feed_id, content, run_type=run_type)
    append_retrieval_ledger(spark, folder.save(), output_dir)
    files_before = list_files(output_dir)

    folder.land(feed_id, b"x", run_id="later", run_type="scheduled")
    ledger_df = append_retrieval_ledger(spark, folder.save(), output_dir)
    assert_same_rows(
        collect_tuples(ledger_df.select("origin", "entry_id", "run_id", "run_type")),
        [
            ("ledger", 1, None, None),
            ("landed", 1, "run", "forced"),
            ("landed", 2, "run", "forced"),
            ("landed", 6, "later", "scheduled"),
        ],
    )
    assert list_files(output_dir) > files_before
    rejected_df = (
        Outputs(spark, output_dir).table("reports/refused_files", "json").latest()
    )
    assert collect_by_key(rejected_df, "file_id", "refusal") == {
        3: "unknown_run_type",
        4: "unknown_run_type",
        5: "file_missing",
    }


@pytest.fixture(scope="module")
def ledger(data_dir, tmp_path_factory):
    """Build a ledger by parsing the generated files with the reference readers."""
    return plain_readers.build_ledger_from_landed_files(
        data_dir, tmp_path_factory.mktemp("ledger")
    )


@pytest.fixture(scope="module")
def file_outcomes(ledger):
    """Compute each generated file's expected outcome using the reference readers and the ledger jobs' SQL."""
    input_dir = ledger.save()
    run_id_by_delivery = {
        entry["delivery_id"]: entry["run_id"] for entry in ledger.tables["deliveries"]
    }
    validation_results = [
        row
        for kind in SOURCE_KINDS
        for row in run_reference_sql(f"validate_{kind}", input_dir).to_pylist()
    ]
    blocked_runs = {
        run_id_by_delivery[result["delivery_id"]]
        for result in validation_results
        if result["fatal"]
    }
    fact_totals = {
        row["delivery_id"]: (row["rows_loaded"], row["sum_m3_d"])
        for row in run_reference_sql("load_facts_by_run", input_dir).to_pylist()
        if row["fact_table"] != "capacity" and row["run_id"] not in blocked_runs
    }
    outcomes = []
    for result in validation_results:
        file_id = result["delivery_id"]
        run_id = run_id_by_delivery[result["delivery_id"]]
        counts = (
            result[name]
            for name in ("total_rows", "passed_rows", "rejected_rows", "fatal")
        )
        totals = fact_totals.get(file_id, (0, 0.0))
        outcomes.append(
            (
                file_id,
                result["feed_id"],
                run_id,
                *counts,
                run_id not in blocked_runs,
                *totals,
            )
        )
    return outcomes
