"""End-to-end CLI tests, from a folder of downloaded files to the fact tables. All values are synthetic."""

import pytest

from linefill import presets
from linefill.cli import main
from linefill.sources.landing import scan_landing_folder
from linefill.sources.tables import Inputs
from tests.building import flow_row, helper_row
from tests.comparing import collect_by_key

BORDER = "International boundary at or near Haskett, Manitoba"
ROWS = {
    "enbridge_mainline": [flow_row(key_point="ex-Gretna", throughput="80")],
    "keystone": [
        flow_row(
            key_point=BORDER,
            throughput="90",
            reason_for_variance=presets.BOILERPLATE_REASONS[1],
        )
    ],
    "transmountain": [
        flow_row(key_point="Sumas"),
        helper_row(key_point="system", available_capacity="40"),
    ],
}


def test_scan_distinguishes_missing_from_empty_files(spark, tmp_path):
    (tmp_path / "keystone.csv").write_bytes(b"")
    (tmp_path / "cer_rail.xlsx").write_bytes(b"x")
    first_df, second_df = (
        scan_landing_folder(presets.feeds(spark), str(tmp_path)) for _ in range(2)
    )
    assert collect_by_key(first_df, "feed_id", "file_bytes") == {
        1: None,
        2: b"",
        3: None,
        4: None,
        5: b"x",
    }
    assert first_df.union(second_df).selectExpr(
        "count(DISTINCT run_id)", "count(DISTINCT file_id)"
    ).first() == (2, 10)
    with pytest.raises(ValueError, match="manual"):
        scan_landing_folder(presets.feeds(spark), str(tmp_path), "manual")


def test_reingesting_layer_overwrites_previous_version(spark, tmp_path):
    input_dir = tmp_path / "input"
    for run_id, name in (("first", "route"), ("second", "spur"), ("third", "route")):
        (tmp_path / f"{name}.geojson").write_text(f'{{\n"from": "{run_id}"}}')
        command = [
            "land_layers",
            f"{tmp_path}/{name}.*",
            "--input-dir",
            str(input_dir),
            "--run-id",
            run_id,
        ]
        assert (
            main(
                [
                    *command,
                    "--feed-id",
                    "3",
                    "--role",
                    "corridor",
                    "--provider",
                    "Atlas",
                ],
                spark,
            )
            == 0
        )
    layers_df = Inputs(spark, str(input_dir))["geo_layers"]
    assert sorted(collect_by_key(layers_df, *layers_df.columns).values()) == [
        (3, "corridor", "Atlas", f'{{\n"from": "{run_id}"}}', None)
        for run_id in ("second", "third")
    ]
    runs_df = spark.read.parquet(f"{input_dir}/geo_layers.parquet")
    assert collect_by_key(runs_df, "run_id", "run_type") == {
        "second": "forced",
        "third": "forced",
    }


def test_strict_mode_fails_on_fatal_file_errors_but_still_writes_result(
    spark, folder, tmp_path
):
    folder.land(folder.line(), None)
    command = ["check_csv_files", "--input-dir", folder.save()]
    assert main(command, spark) == 0
    assert (
        main([*command, "--strict", "--result-dir", str(tmp_path / "result")], spark)
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().rules == "file_missing"


@pytest.mark.parametrize("arguments", [["no_such_job", "--input-dir", "x"]])
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
