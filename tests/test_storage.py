"""Test that table writes are idempotent and recover from failures."""

from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from linefill.plans.lineage import prior_row_counts
from linefill.session import apply_job_settings, run_concurrently
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize, move, new_shared_folder, scratch_scope
from tests.comparing import read_csv_rows, list_files, collect_tuples


@pytest.fixture
def outputs(spark, output_dir):
    return Outputs(spark, output_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key bigint, value string")


def test_failed_write_preserves_last_complete_load(outputs, rows):
    table = outputs.table("facts")
    table.write(rows((1, "old")))
    with pytest.raises(SparkRuntimeException):
        table.write(
            rows((1, "new")).selectExpr(
                "key", "string(raise_error('stopped')) AS value"
            )
        )
    assert collect_tuples(table.latest()) == [(1, "old")]
    table.write(rows((1, "new")))
    assert collect_tuples(table.latest()) == [(1, "new")]


def test_append_new_keeps_existing_rows_and_inserts_only_new_keys(outputs, rows):
    table = outputs.table("log", "json")
    table.append_new(rows((1, "first")), ["key"])
    table.append_new(rows((1, "again"), (2, None)), ["key"])
    files_before = list_files(outputs.folder)
    table.append_new(rows((2, "again")), ["key"])
    assert sorted(collect_tuples(table.read())) == [(1, "first"), (2, None)]
    assert list_files(outputs.folder) == files_before


def test_manifest_replace_overwrites_keys_even_without_new_rows(outputs, rows):
    table = outputs.table("facts")
    manifest = outputs.manifest("manifest", "key")
    manifest.replace(
        rows((1, "v1"), (2, "v1"), (3, "v1")),
        {table: rows((1, "a"), (1, "b"), (2, "c"), (3, "d"))},
    )
    manifest.stage({table: rows((3, "never committed"))})
    manifest.replace(rows((1, "v2"), (2, "v2")), {table: rows((1, "e"))})
    assert sorted(collect_tuples(manifest.read(table))) == [(1, "e"), (3, "d")]


def test_fully_superseded_loads_are_not_scanned(outputs, rows):
    table = outputs.table("facts")
    manifest = outputs.manifest("manifest", "key")
    for index, key in enumerate([1, 2, 2, 2, 2]):
        manifest.replace(rows((key, None)), {table: rows((key, f"load {index + 1}"))})
    current_df = manifest.read(table)
    assert sorted(collect_tuples(current_df)) == [(1, "load 1"), (2, "load 5")]
    assert {
        path.split("/")[-2] for path in current_df.inputFiles() if "/facts/" in path
    } == {"load=1", "load=5"}


def test_manifest_update_writes_only_changed_keys(outputs, rows):
    table = outputs.table("facts")
    manifest = outputs.manifest("manifest", "key")
    manifest.update(rows((1, None), (2, "v1")), {table: rows((1, "a"), (2, "b"))})
    manifest.update(rows((1, None), (2, "v2")), {table: rows((1, "a"), (2, "c"))})
    files_before = list_files(outputs.folder)
    manifest.update(rows((1, None), (2, "v2")), {table: rows((1, "a"), (2, "c"))})
    assert collect_tuples(table.latest()) == [(2, "c")]
    assert sorted(collect_tuples(manifest.read(table))) == [(1, "a"), (2, "c")]
    assert list_files(outputs.folder) == files_before


def test_manifest_never_moves_or_rewrites_files(outputs, rows):
    table = outputs.table("facts")
    manifest = outputs.manifest("manifest", "key")
    manifest.replace(rows((1, "v1"), (2, "v1")), {table: rows((1, "old"), (2, "kept"))})
    files_before = list_files(outputs.folder)
    manifest.replace(rows((1, "v2")), {table: rows((1, "new"))})
    assert list_files(outputs.folder) > files_before and collect_tuples(
        table.latest()
    ) == [(1, "new")]


@pytest.mark.parametrize("moves_before_the_stop", range(7))
def test_interrupted_partitioned_replace_does_not_lose_or_duplicate_rows(
    spark, outputs, monkeypatch, moves_before_the_stop
):
    def create_df(values):
        return spark.sql(f"VALUES {values} AS rows(key, value, part)")

    def failing_move(*args):
        if next(move_counter) == moves_before_the_stop:
            raise InterruptedError
        move(*args)

    export = outputs.partitioned_export("facts", "csv", ("part",), "key", ("key",))
    move_counter = count()
    export.replace(
        initial_df := create_df(
            "(1, 'old', 1), (2, 'kept', 1), (3, 'emptied', 2), (4, 'apart', 3)"
        ),
        initial_df,
    )
    replace_args = create_df("(1, 'moved', 0)"), create_df(
        "(1, '', 0), (3, '', 2)"
    ).select("key")
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr("linefill.storage.partitioned.move", failing_move)
        export.replace(*replace_args)
    exported_keys = [row["key"] for row in read_csv_rows(export.path)]
    assert len(exported_keys) == len(set(exported_keys))
    assert (
        exported_keys in (list("1234"), list("124"))
        or not Path(export.path, "_SUCCESS").exists()
    )

    export.replace(*replace_args)
    assert [row["value"] for row in read_csv_rows(export.path)] == [
        "moved",
        "kept",
        "apart",
    ]
    assert Path(export.path, "_SUCCESS").exists()


def test_export_survives_failed_write_and_preserves_unrelated_files(outputs, rows):
    export = outputs.export("export")
    export.replace(rows((1, "old")))
    with pytest.raises(SparkRuntimeException):
        export.replace(
            rows((1, "new")).selectExpr(
                "key", "string(raise_error('stopped')) AS value"
            )
        )
    assert read_csv_rows(export.path) == [{"key": "1", "value": "old"}]

    Path(export.path, "notes.txt").write_text("mine")
    export.replace(rows((1, "new")))
    assert read_csv_rows(export.path) == [{"key": "1", "value": "new"}]
    assert (
        Path(export.path, "notes.txt").exists()
        and Path(export.path, "_SUCCESS").exists()
    )
    assert read_csv_rows(export.editions.path) == [{"key": "1", "value": "old"}]


def test_job_leaves_session_config_unchanged(spark, data_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert prior_row_counts(session, data_dir).count() > 0
    assert session.conf.getAll == original_conf


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def files_exist(files):
        return [Path(file.removeprefix("file:")).exists() for file in files]

    outer_files = materialize(spark.range(5)).inputFiles()
    with scratch_scope():
        (inner_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(5)).inputFiles()
        )
        assert inner_files and all(files_exist(inner_files))
    assert all(files_exist(outer_files)) and not any(files_exist(inner_files))


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_folder(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_job_settings_do_not_override_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    apply_job_settings(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "123"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
