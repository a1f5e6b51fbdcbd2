"""Tests that per-task and driver memory stay bounded as the input grows, regardless of its compression ratio."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from linefill.geo import tiles
from linefill.operators.keys import find_new_rows
from linefill.operators.sizing import ROWS_PER_TASK
from linefill.operators.skew import estimated_bytes, is_broadcastable
from linefill.operators.slices import (
    repartition_by_feed,
    repartition_by_delivery_slice,
    join_by_slice,
    find_duplicate_keys_by_slice,
)
from linefill.plans import files, publishing, revisions, validation
from linefill.sources.byte_ranges import RANGE_BYTES_KEY, WHOLE_FILE_BYTES_KEY
from linefill.storage.scratch import materialize
from linefill.streaming import ingest
from tests.building import make_csv_bytes, flow_row
from tests.comparing import assert_matches_reference_sql, collect_by_key, collect_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def session(spark):
    """Return a new SparkSession without the jobs' configuration."""
    return spark.newSession()


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_many_keys_in_a_small_file_are_not_broadcast(session, written, capsys):
    session.conf.set(BROADCAST_THRESHOLD_KEY, "256k")
    keys_df = materialize(
        session.range(300_000).selectExpr(
            "id DIV 100 AS delivery_id", "id % 100 AS row_no"
        )
    )
    assert estimated_bytes(keys_df) < 256 << 10
    assert not is_broadcastable(keys_df)
    assert is_broadcastable(keys_df.filter("delivery_id < 10"))

    new_df = find_new_rows(keys_df, keys_df.filter("delivery_id > 0"), keys_df.columns)
    assert "Broadcast" not in capture_plan(written[-1], capsys)
    assert sorted(collect_tuples(new_df)) == [(0, row_no) for row_no in range(100)]


def test_find_new_rows_skips_join_without_existing_keys(session, capsys):
    df = session.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c")], "key bigint, value string"
    )
    new_df = find_new_rows(df, df.filter("false"), ["key"])
    assert "Join" not in capture_plan(new_df, capsys)
    assert sorted(collect_tuples(new_df)) == [(1, "a"), (1, "b")]
    assert find_new_rows(df.filter("false"), df.filter("false"), ["key"]) is None


def test_validated_rows_are_partitioned_without_sorting_or_changing_session_conf(
    session, folder, written
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(max_writers_key, "0")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    folder.deliver(
        folder.line(), [flow_row(6), flow_row(7, throughput="-1"), flow_row(8)]
    )
    input_dir = folder.save()
    assert_matches_reference_sql(
        validation.validate_throughput(session, input_dir),
        "validate_throughput",
        input_dir,
    )

    (writer_conf,) = (df.sparkSession.conf for df in written if "outcome" in df.columns)
    assert (
        int(writer_conf.get(max_writers_key)) > 2
        and writer_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    )
    assert session.conf.get(max_writers_key) == "0"


def test_skewed_low_zoom_tiles_are_balanced_across_tasks_in_order(session, monkeypatch):
    monkeypatch.setattr("linefill.operators.sizing.BYTES_PER_TASK", 50_000)
    features_df = session.range(512).selectExpr(
        "id AS layer_id", "0 AS feature_no", "explode(sequence(0, 9)) AS zoom"
    )
    features_df = features_df.selectExpr(
        "*",
        "int(shiftright(layer_id, 9 - zoom)) AS tile_x",
        "0 AS tile_y",
        "'{}' AS geometry",
    )
    records = (
        tiles.build_tile_records(features_df, record_bytes=10_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    record_keys = [record[:4] for record in records]
    features_per_task = Counter()
    for record in records:
        features_per_task[record.task] += record.geojson.count('"Feature"')
    assert record_keys == sorted(set(record_keys))
    assert (
        features_per_task.total() == 5_120 and max(features_per_task.values()) < 1_100
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_csv_header_is_not_materialized_per_block(session, folder, written, threshold):
    for key, value in {
        WHOLE_FILE_BYTES_KEY: "0",
        RANGE_BYTES_KEY: "256",
        BROADCAST_THRESHOLD_KEY: threshold,
    }.items():
        session.conf.set(key, value)
    folder.land(
        folder.line(),
        make_csv_bytes(flow_row(key_point=f"Point\n{n}") for n in range(30)),
    )
    throughput_df = files.read_throughput_csv(session, folder.save())
    assert collect_by_key(throughput_df, "row_no", "key_point") == {
        n + 2: f"Point\n{n}" for n in range(30)
    }
    assert not any({"block_no", "header"} <= set(df.columns) for df in written)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_duplicate_keys_are_found_across_slices_in_bounded_tasks(
    session, monkeypatch, written, capsys, threshold
):
    monkeypatch.setattr("linefill.operators.sizing.ROWS_PER_TASK", 10_000)
    session.conf.set(BROADCAST_THRESHOLD_KEY, threshold)
    df = session.range(110_000).selectExpr(
        "IF(id < 100000, 0, id DIV 1000) AS delivery_id",
        "id AS row_number",
        "IF(id % 500 = 0, -1, id) AS key",
    )
    df = materialize(
        df.withColumn(
            "key", F.expr("IF(row_number BETWEEN 21 AND 40, row_number - 20, key)")
        )
    )
    deliveries_df = materialize(
        df.groupBy("delivery_id").agg(F.count("*").alias("delivered_rows"))
    )
    duplicates_df = find_duplicate_keys_by_slice(
        join_by_slice(df, deliveries_df), deliveries_df, ["key"]
    )
    expected_pairs = [(0, key, 2, key) for key in range(1, 21)] + [
        (n, -1, 2, n * 1000) for n in range(100, 110)
    ]
    assert sorted(collect_tuples(duplicates_df)) == [(0, -1, 200, 0), *expected_pairs]

    plan = capture_plan(written[-1], capsys)
    assert re.findall(
        r"Exchange hashpartitioning\(delivery_id#\w+, _slice#\w+, (\d+)\), REPARTITION",
        plan,
    ) == ["11"]
    assert "SortMergeJoin" not in plan


def test_staging_partition_count_scales_with_row_count(session, monkeypatch):
    monkeypatch.setattr("linefill.operators.sizing.ROWS_PER_TASK", 100)
    df = session.range(2_000).selectExpr(
        "id DIV 10 AS feed_id", "id % 10 AS row_number"
    )
    assert repartition_by_feed(df).rdd.getNumPartitions() == 20


def test_large_snapshots_are_compared_by_slice(session, folder, monkeypatch):
    monkeypatch.setattr("linefill.operators.sizing.ROWS_PER_TASK", 10)
    monkeypatch.setattr("linefill.history.changes.ROWS_PER_SLICE", 10)
    feed_id = folder.line()
    for day in (1, 2):
        rows = [
            flow_row(key_point=f"Point {n + day}", throughput=str(n % 4 // 2))
            for n in range(60)
        ]
        folder.deliver(feed_id, rows, at=f"2026-09-0{day}")
    input_dir = folder.save()
    changes_df = revisions.delivery_changes(session, input_dir)
    assert changes_df.rdd.getNumPartitions() == 12
    assert_matches_reference_sql(changes_df, "delivery_changes", input_dir)


def test_only_candidate_duplicates_are_shuffled_by_key(session, folder, capsys):
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    folder.deliver(
        folder.line(), [flow_row(key_point=f"Point {n % 17}") for n in range(20)]
    )
    input_dir = folder.save()
    duplicates_df = validation.throughput_duplicate_keys(session, input_dir)
    assert re.search(
        r"bit_or\(.*xxhash64\(delivery_id#\w+, date_label",
        capture_plan(duplicates_df, capsys),
    )
    assert_matches_reference_sql(duplicates_df, "throughput_duplicate_keys", input_dir)


def test_quarantine_resolution_sorts_only_candidate_matches_in_bounded_tasks(
    session, folder, monkeypatch, capsys
):
    monkeypatch.setattr("linefill.operators.sizing.ROWS_PER_TASK", 2)
    feed_id = folder.line()
    for day in (1, 2, 3):
        rows = [flow_row(month, throughput=str(day - month)) for month in range(1, 7)]
        folder.deliver(feed_id, rows, at=f"2026-09-0{day}")
    input_dir = folder.save()
    resolved_df = revisions.quarantine_resolution(session, input_dir)
    plan = capture_plan(resolved_df, capsys)
    assert "_bits" in plan and ", 9), REPARTITION_BY_NUM" in plan
    assert_matches_reference_sql(resolved_df, "quarantine_resolution", input_dir)


@pytest.fixture
def writes_of(session, folder, written):
    """Return a helper that runs a job on one small delivery and its file, returning written DataFrames with a given column."""

    def run_job(job, column):
        feed_id = folder.line()
        rows = [flow_row(7), flow_row(8), flow_row(8)]
        folder.deliver(feed_id, rows, run_id="run", run_type="forced")
        folder.land(feed_id, make_csv_bytes(rows))
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
        job(session, folder.save())
        return [df for df in written if column in df.columns]

    return run_job


def assert_partitioned_without_sort(writes_of, job):
    (validated_df,) = (
        df for df in writes_of(job, "outcome") if "latitude" in df.columns
    )
    assert (
        int(
            validated_df.sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
        )
        > 2
    )


def assert_keys_counted_by_slice(writes_of, job, capsys):
    (duplicates_df,) = (
        df for df in writes_of(job, "copies") if "date_label" in df.columns
    )
    assert re.search(
        r"_slice#\w+, \d+\), REPARTITION", capture_plan(duplicates_df, capsys)
    )
    assert collect_tuples(duplicates_df.select("copies", "first_row_number")) == [
        (2, 3)
    ]


def test_stream_ingest_does_not_sort_validated_rows(writes_of):
    assert_partitioned_without_sort(writes_of, ingest.stream_ingest_files)


def test_issue_details_does_not_sort_validated_rows(writes_of):
    assert_partitioned_without_sort(writes_of, validation.validation_issue_details)


def test_delivery_profile_counts_keys_by_slice(writes_of, capsys):
    assert_keys_counted_by_slice(writes_of, validation.delivery_profile, capsys)


def test_quarantine_counts_keys_by_slice(writes_of, capsys):
    assert_keys_counted_by_slice(writes_of, validation.quarantine_throughput, capsys)


def test_issue_counts_job_counts_keys_by_slice(writes_of, capsys):
    assert_keys_counted_by_slice(writes_of, validation.validation_issue_counts, capsys)


def test_staging_counts_keys_by_slice(writes_of, capsys):
    assert_keys_counted_by_slice(writes_of, publishing.stage_flow, capsys)


def test_validation_counts_keys_by_slice(writes_of, capsys):
    assert_keys_counted_by_slice(writes_of, validation.validate_throughput, capsys)


@pytest.fixture
def long_history(session, folder):
    """Build deliveries with keys occurring two or three times, too large to broadcast once joined to their contract."""
    session.conf.set(BROADCAST_THRESHOLD_KEY, "1k")
    feed_id = folder.line(key_points=["ex-Border", *(f"Point {n}" for n in range(200))])
    for day in range(1, 21):
        months = [5, 6, 7, 6] if day > 1 else [5, 8, 6, 8, 8, 6]
        rows = [flow_row(month, key_point="ex-Border") for month in months]
        folder.deliver(
            feed_id,
            rows,
            at=f"2026-09-{day:02}",
            run_id=f"run {day}",
            run_type="forced",
        )
    return folder.save()


def assert_validated_without_shuffle(written, capsys):
    validated_df = next(df for df in written if "latitude" in df.columns)
    plan = capture_plan(validated_df, capsys)
    assert (
        "throughput_rows" in " ".join(validated_df.inputFiles())
        and "Exchange hashpartitioning" not in plan
    )


def columns_with_statistics(folder):
    footers = (pq.read_metadata(path) for path in Path(folder).rglob("*.parquet"))
    chunks = (
        chunk
        for footer in footers
        for row_group in footer.to_dict()["row_groups"]
        for chunk in row_group["columns"]
    )
    return {
        chunk["path_in_schema"]
        for chunk in chunks
        if chunk["statistics"] and chunk["statistics"]["has_min_max"]
    }


def test_archive_skips_digests_and_writes_statistics_only_for_filter_columns(
    session, long_history, output_dir, written
):
    loaded_df = revisions.load_facts_by_run(session, long_history, output_dir)
    assert_matches_reference_sql(loaded_df, "load_facts_by_run", long_history)
    (validated_df,) = (df for df in written if "latitude_number" in df.columns)
    assert validated_df.filter("digest IS NOT NULL").isEmpty()
    assert columns_with_statistics(f"{output_dir}/archive/flow") == {
        "delivery_id",
        "feed_id",
        "date",
    }


def test_stream_ingest_flags_many_duplicates_without_shuffling_full_rows(
    session, folder, written, capsys
):
    session.conf.set(BROADCAST_THRESHOLD_KEY, "1k")
    folder.land(
        folder.line(), make_csv_bytes(flow_row(month) for month in (5, 8, 6, 8, 8, 6))
    )
    ingested_df = ingest.stream_ingest_files(session, folder.save())
    assert collect_by_key(ingested_df, "file_id", "passed_rows", "rejected_rows") == {
        1: (1, 5)
    }
    (validated_df,) = (
        df for df in written if {"latitude", "outcome"} <= set(df.columns)
    )
    assert "Exchange hashpartitioning" not in capture_plan(validated_df, capsys)


def test_key_aggregation_partition_count_scales_with_delivery_size(
    session, monkeypatch, written, capsys
):
    monkeypatch.setattr("linefill.operators.sizing.ROWS_PER_TASK", 10_000)
    df = session.range(130_000).selectExpr(
        "0L AS delivery_id", "id AS row_number", "id % 129999 AS key"
    )
    deliveries_df = materialize(
        session.sql("SELECT 0L AS delivery_id, 130000L AS delivered_rows")
    )
    duplicates_df = find_duplicate_keys_by_slice(
        join_by_slice(materialize(df), deliveries_df), deliveries_df, ["key"]
    )
    assert collect_tuples(duplicates_df) == [(0, 0, 2, 0)]
    assert re.search(
        r"\(delivery_id#\w+, key#\w+, 13\), REPARTITION",
        capture_plan(written[-1], capsys),
    )


def test_partition_skew_is_bounded_for_large_deliveries(session):
    df = session.range(4_000_000).selectExpr(
        "id % 2 AS delivery_id", "id DIV 2 AS row_number"
    )
    deliveries_df = materialize(
        session.range(2).selectExpr("id AS delivery_id", "2000000L AS delivered_rows")
    )
    partition_sizes_df = (
        repartition_by_delivery_slice(join_by_slice(df, deliveries_df), deliveries_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    row_counts = [count for _, count in collect_tuples(partition_sizes_df)]
    assert sum(row_counts) == 4_000_000 and max(row_counts) < 1.4 * ROWS_PER_TASK


def test_issue_details_writes_statistics_only_for_filter_columns(
    session, long_history, output_dir
):
    issues_df = validation.validation_issue_details(session, long_history, output_dir)
    assert collect_by_key(issues_df.groupBy("rule").count(), "rule", "count") == {
        "duplicate_key": 43,
        "row_count_decrease": 1,
    }
    filter_columns = {"delivery_id", "feed_id", "errors", "warnings"}
    assert (
        columns_with_statistics(f"{output_dir}/validated/throughput") == filter_columns
    )


def test_issue_counts_job_skips_digests(session, long_history, written):
    counts_df = validation.validation_issue_counts(session, long_history)
    assert_matches_reference_sql(counts_df, "validation_issue_counts", long_history)
    (validated_df,) = (
        df
        for df in written
        if df.columns[-4:] == ["feed_id", "errors", "warnings", "digest"]
    )
    assert validated_df.filter("digest IS NOT NULL").isEmpty()


def test_staging_repartitions_by_feed_before_deriving_rates(
    session, long_history, written, capsys
):
    assert_matches_reference_sql(
        publishing.stage_flow(session, long_history), "stage_flow", long_history
    )
    assert_validated_without_shuffle(written, capsys)
    (staged_df,) = (df for df in written if "throughput_barrels_d" in df.columns)
    assert (
        "throughput_barrels_d"
        not in capture_plan(staged_df, capsys).partition("Exchange")[2]
    )


def test_duplicate_lookup_scans_only_deliveries_with_more_than_two_rows_per_key(
    session, long_history, written
):
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    assert_matches_reference_sql(
        validation.validate_throughput(session, long_history),
        "validate_throughput",
        long_history,
    )
    (lookup_df,) = (
        df for df in written if {"date_label", "row_number"} <= set(df.columns)
    )
    assert sorted(collect_tuples(lookup_df.select("delivery_id", "row_number"))) == [
        (1, 3),
        (1, 5),
        (1, 6),
    ]
