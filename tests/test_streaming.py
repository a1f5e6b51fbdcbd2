"""Test that streaming results match batch results despite late, out-of-order input and a replayed micro-batch."""

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from linefill.cli import discover_jobs
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.streaming import capacity, ingest, monitors
from linefill.streaming.journal import Journal
from linefill.streaming.runner import catch_up
from tests.batching import TwoBatchMixin
from tests.building import (
    InputFolderBuilder,
    make_csv_bytes,
    flow_row,
    parse_utc,
    make_raw_workbook,
)
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_by_key,
    collect_tuples,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
SEVENTH, NINTH, TENTH, SUNDAY_NIGHT = (
    parse_utc(f"2026-09-{day}") for day in ("07", "09", "10", "13T23:59:59")
)
# Expected output of each stream after both the initial and later files have landed, computed by hand.
EXPECTED = {
    "stream_ingest_files": [
        (1, 1, 2, 1, 1, False),
        (2, 4, 0, 0, 0, True),
        (3, 1, 2, 1, 1, False),
        (4, 2, 0, 0, 0, True),
    ],
    "stream_validate_throughput": [
        (1, 3, 0, 2, 1),
        (2, 1, 0, 0, 1),
        (3, 2, 0, 0, 2),
        (4, 1, 0, 0, 1),
        (5, 1, 1, 0, 0),
        (6, 1, 0, 0, 1),
    ],
    "stream_publish_capacity": [
        (1, 1, JANUARY, "ex-Border", "key_point", 96_000.0, 100_000.0, 0.96),
        (1, 1, FEBRUARY, "ex-Border", "key_point", 99_000.0, 100_000.0, 0.99),
        (3, 6, JANUARY, "ex-Border", "key_point", 10_000.0, 100_000.0, 0.1),
    ],
    "stream_utilization_alerts": [
        (1, JANUARY, "ex-Border", 3, SEVENTH, 0.97, True),
        (1, FEBRUARY, "ex-Border", 1, NINTH, 0.99, True),
        (1, MARCH, "ex-Border", 3, SEVENTH, 0.98, False),
        (2, JANUARY, "ex-Border", 2, NINTH, 0.95, False),
    ],
    "stream_row_count_drift": [
        (1, "source_1", 10, 8),
        (3, "source_1", 8, 7),
        (5, "source_1", 9, 0),
    ],
    "stream_retrieval_windows": [
        (date(2026, 9, 7), "throughput", 5, 3, 1, 0, 0),
        (date(2026, 9, 14), "throughput", 1, 1, 0, 1, 1),
    ],
    "stream_run_completeness": [
        ("a", 3, 1, False, "source_2,source_3", SEVENTH, SEVENTH),
        ("b", 3, 3, True, None, NINTH, TENTH),
        ("c", 3, 1, False, "source_1,source_3", SUNDAY_NIGHT, SUNDAY_NIGHT),
    ],
}


def log(folder, *row_counts):
    for row_count in row_counts:
        line = json.dumps({"source_name": "source_1", "total_rows": row_count})
        folder.add(
            "count_history", line_id=len(folder.tables["count_history"]), line_text=line
        )


def land_initial_files(folder):
    for _ in range(3):
        folder.line()
    folder.deliver(
        1,
        [flow_row(1, throughput="96"), flow_row(2, throughput="99")],
        "2026-09-09",
        run_id="b",
    )
    folder.deliver(
        2, [flow_row(1, throughput="95")], "2026-09-09", run_id="b", run_type="forced"
    )
    log(folder, 10, 8, 8)
    folder.land(1, make_csv_bytes([flow_row(1), flow_row(2, product="sludge")]))
    # This workbook is deliberately malformed.
    folder.land(
        folder.feed("rail", basin_id=2),
        make_raw_workbook({"Sheet": f'<row r="{"9" * 20}"><c><v>1</v></c></row>'}),
    )


def land_later_files(folder):
    folder.deliver(
        1,
        [flow_row(1, throughput="97"), flow_row(3, throughput="98")],
        "2026-09-07",
        run_id="a",
    )
    folder.deliver(1, [flow_row(1)], "2026-09-14", headers=None)
    folder.deliver(
        2, [flow_row(1, product="sludge")], "2026-09-13T23:59:59", run_id="c"
    )
    folder.deliver(3, [flow_row(1)], "2026-09-10", run_id="b")
    log(folder, 7, 9, 0)
    folder.land(1, folder.tables["landed_files"][0]["file_bytes"])
    folder.land(2, None)


@pytest.fixture(scope="module")
def stop_once():
    """Yield a set of output directories whose stream fails once, after a batch is written but before Spark commits it."""
    dirs_to_fail = set()

    def run_with_injected_failure(stream, outputs, process_batch, *options):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if (
                output_root := outputs.folder.partition("/streams/")[0]
            ) in dirs_to_fail:
                dirs_to_fail.remove(output_root)
                raise InterruptedError

        catch_up(stream, outputs, process_batch_then_fail, *options)

    with pytest.MonkeyPatch.context() as patch:
        for module in (capacity, ingest, monitors):
            patch.setattr(module, "catch_up", run_with_injected_failure)
        yield dirs_to_fail


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory, stop_once, run_ahead):
    root = tmp_path_factory.mktemp("streams")

    def fail_and_resume(job):
        folder = InputFolderBuilder(root / job)

        def run_job():
            return discover_jobs()[job](
                spark, folder.save(), str(folder.path / "output"), journal=TwoBatchMixin
            )

        land_initial_files(folder)
        stop_once.add(str(folder.path / "output"))
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_job()
        land_later_files(folder)
        if job == "stream_validate_throughput":
            folder.add(
                "throughput_rows", **flow_row(1), delivery_id=1, feed_id=1, row_no=50
            )
        run_job()
        return run_job().toArrow(), str(folder.path)

    return run_ahead(fail_and_resume)


@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_resumed_stream_matches_batch_result(job, resumed):
    result, input_dir = resumed[job].result()
    assert_same_rows(collect_tuples(result), EXPECTED[job])
    if job != "stream_ingest_files":
        assert_matches_reference_sql(result, job, input_dir)


def test_late_duplicate_retracts_row_and_late_ledger_entry_resolves_orphans(
    spark, folder, output_dir
):
    first_id = folder.deliver(folder.line(), [flow_row(1), flow_row(2)])
    folder.add(
        "throughput_rows", **flow_row(), delivery_id=first_id + 1, feed_id=1, row_no=7
    )

    def run_validation():
        result_df = ingest.stream_validate_throughput(spark, folder.save(), output_dir)
        return collect_by_key(
            result_df,
            "delivery_id",
            "total_rows",
            "faulty_rows",
            "duplicate_rows",
            "passed_rows",
        )

    def get_orphan_rows():
        stream_outputs = Outputs(spark, output_dir).below("streams/validate_throughput")
        orphans_df = stream_outputs.manifest("parts", "delivery_id", "batch_id").read(
            stream_outputs.table("without_ledger_entry")
        )
        return collect_by_key(orphans_df, "delivery_id", "row_no")

    assert (run_validation(), get_orphan_rows()) == (
        {first_id: (2, 0, 0, 2)},
        {first_id + 1: 7},
    )
    folder.add(
        "throughput_rows",
        **flow_row(1, throughput="x"),
        delivery_id=first_id,
        feed_id=1,
        row_no=9,
    )
    late_id = folder.deliver(1, [flow_row(), flow_row(1)])
    assert (run_validation(), get_orphan_rows()) == (
        {first_id: (3, 1, 2, 1), late_id: (3, 0, 2, 1)},
        {},
    )


def test_rows_are_streamed_exactly_once_regardless_of_file_layout(
    spark, tmp_path, output_dir
):
    outputs, batches = Outputs(spark, output_dir), []
    for num_rows, num_files in ((60, 1), (60, 4), (90, 6), (90, 2)):
        inputs = Inputs(spark, str(tmp_path))
        lines_df = spark.range(0, num_rows, numPartitions=num_files).selectExpr(
            "id AS line_id"
        )
        lines_df.write.parquet(inputs.path("count_history"), mode="overwrite")
        stream = TwoBatchMixin(inputs, outputs, "count_history").capture()
        catch_up(
            stream,
            outputs,
            lambda batch_df, _: batches.append(
                [row.line_id for row in batch_df.collect()]
            ),
        )
    assert len(batches) == 4
    assert sorted(line_id for batch in batches for line_id in batch) == list(range(90))


@pytest.mark.parametrize(("batch_bytes", "expected"), [(1 << 20, [60]), (1, [30, 30])])
def test_batches_are_sized_by_bytes(
    spark, tmp_path, monkeypatch, batch_bytes, expected
):
    monkeypatch.setattr("linefill.streaming.journal.BATCH_BYTES", batch_bytes)
    inputs = Inputs(spark, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path / "output"))
    batch_sizes = []
    spark.range(0, 60, numPartitions=2).selectExpr("id AS line_id").write.parquet(
        inputs.path("count_history")
    )
    stream = Journal(inputs, outputs, "count_history").capture()
    catch_up(stream, outputs, lambda batch_df, _: batch_sizes.append(batch_df.count()))
    assert batch_sizes == expected


def test_short_log_is_processed_in_single_batch(spark, folder, output_dir):
    log(folder, 10, 8, 8, 7, 9, 0)
    warnings_df = monitors.stream_row_count_drift(spark, folder.save(), output_dir)
    assert_same_rows(collect_tuples(warnings_df), EXPECTED["stream_row_count_drift"])
    assert Outputs(spark, output_dir).table(
        "streams/row_count_drift/warnings"
    ).loads() == [1]
