"""Test that a refetched layer replaces its previous version. The layers are synthetic."""

import json
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linefill.geo.layer_store import LayerStore
from linefill.plans.maps import refresh_layers
from linefill.storage.outputs import Outputs
from tests.building import parse_utc, point, polygon, square
from tests.comparing import collect_by_key, list_files

COLUMNS = (
    "status",
    "retrievals",
    "run_id",
    "published_features",
    "quarantined_features",
    "position_count",
)


def test_refresh_publishes_latest_retrieval_as_geoparquet_and_is_idempotent(
    spark, folder, output_dir
):
    def run_refresh(run_id, run_time):
        layers_df = refresh_layers(
            spark, folder.save(), output_dir, run_id, "forced", parse_utc(run_time)
        )
        return collect_by_key(layers_df, "layer_id", *COLUMNS)

    feed_id = folder.line(pipeline_id="trunk")
    corridor_id = folder.layer(
        feed_id, "corridor", [polygon(square(0, 0, 1)), point(1, 2)]
    )
    payloads = ([point(1, 2)] * 2, [point(5, 6)], "<html>", None)
    updated_id, missing_id, unreadable_id, never_fetched_id = (
        folder.layer(feed_id, "facility", payload) for payload in payloads
    )
    run_refresh("first", "2026-10-01")

    feature = {"geometry": point(3, 4, 99), "properties": {"OWNER": "Prairie"}}
    folder.tables["geo_layers"][updated_id - 1]["geojson"] = json.dumps(
        {"type": "FeatureCollection", "features": [feature]}
    )
    folder.tables["geo_layers"][missing_id - 1]["geojson"] = None
    expected = {
        corridor_id: ("published", 2, "second", 1, 1, 5),
        updated_id: ("published", 2, "second", 1, 0, 1),
        missing_id: ("file_missing", 1, "first", 1, 0, 1),
        unreadable_id: ("file_unreadable", 2, "second", 0, 0, 0),
        never_fetched_id: ("file_missing", 0, None, 0, 0, 0),
    }
    assert run_refresh("second", "2026-11-01") == expected
    files_before = list_files(output_dir)
    assert (
        run_refresh("second", "2026-11-01") == expected
        and list_files(output_dir) == files_before
    )

    store = LayerStore(Outputs(spark, output_dir))
    facilities = {
        row["layer_id"]: row for row in pq.read_table(store.facilities.path).to_pylist()
    }
    positions = {
        layer_id: struct.unpack("<BI2d", row["geometry"])
        for layer_id, row in facilities.items()
    }
    assert (
        positions == {updated_id: (1, 1, 3, 4), missing_id: (1, 1, 5, 6)}
        and pq.read_table(store.facilities.path).num_rows == 2
    )
    assert facilities[updated_id]["pipeline_id"] == "trunk"
    assert json.loads(facilities[updated_id]["properties"]) == {"OWNER": "Prairie"}
    (corridor_file,) = Path(store.corridors.path).rglob("*.parquet")
    geo_metadata = json.loads(pq.read_schema(corridor_file).metadata[b"geo"])
    assert geo_metadata["columns"]["geometry"]["geometry_types"] == ["MultiPolygon"]
    (wkb,) = pq.read_table(corridor_file)["geometry"].to_pylist()
    assert struct.unpack("<BIIBIII10d", wkb) == (
        1,
        6,
        1,
        1,
        3,
        1,
        5,
        0,
        0,
        1,
        0,
        1,
        1,
        0,
        1,
        0,
        0,
    )
    problems = collect_by_key(
        store.problems.read().filter("run_id = 'second'"), "layer_id", "problem"
    )
    assert problems == {
        missing_id: "file_missing",
        unreadable_id: "file_unreadable",
        never_fetched_id: "file_missing",
    }


def test_refreshing_one_layer_rewrites_only_its_bucket(spark, folder, output_dir):
    feed_id = folder.line()
    for i in range(48):
        folder.layer(feed_id, "facility", [point(i, 1)])
    refresh_layers(
        spark, folder.save(), output_dir, "all", "forced", parse_utc("2026-10-01")
    )
    files_before = list_files(facilities_path := f"{output_dir}/maps/facilities")

    del folder.tables["geo_layers"][1:]
    refresh_layers(
        spark, folder.save(), output_dir, "one", "forced", parse_utc("2026-11-01")
    )
    (rewritten_file,) = list_files(facilities_path) - files_before
    assert pq.read_metadata(rewritten_file).num_rows < 48 / 4
    assert sorted(pq.read_table(facilities_path)["run_id"].to_pylist()) == [
        "all"
    ] * 47 + ["one"]


def test_layer_reassigned_to_another_feed_is_removed_from_old_bucket(
    spark, folder, output_dir
):
    def run_refresh(run_id, run_time):
        refresh_layers(
            spark, folder.save(), output_dir, run_id, "forced", parse_utc(run_time)
        )
        (feature,) = pq.read_table(f"{output_dir}/maps/facilities").to_pylist()
        return feature

    folder.layer(folder.line(), "facility", [point(1, 2)])
    original_feature = run_refresh("first", "2026-10-01")
    folder.tables["geo_layers"][0]["feed_id"] = 50_000
    reassigned_feature = run_refresh("second", "2026-11-01")
    assert (
        reassigned_feature["feed_id"] == 50_000
        and reassigned_feature["layer_bucket"] != original_feature["layer_bucket"]
    )


def test_rejects_unknown_run_type(spark, folder, output_dir):
    with pytest.raises(ValueError, match="manual"):
        refresh_layers(spark, folder.save(), output_dir, run_type="manual")
