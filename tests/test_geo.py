"""Test geospatial feature processing and point locations. The invalid geometries and layers are synthetic."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linefill.geo.centerlines import compute_centerline
from linefill.plans import maps
from linefill.sources.geojson import layer_features, open_layers
from linefill.storage.outputs import Outputs
from tests import plain_readers
from tests.building import InputFolderBuilder, flow_row, point, polygon, square
from tests.comparing import assert_matches_reference_sql, collect_by_key, collect_tuples


def contains(ring, position):
    x, y = position
    crossings = (
        (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay)
        for (ax, ay), (bx, by) in zip(ring, ring[1:])
    )
    return sum(crossings) % 2 == 1


# Case name -> (layer role, geometry, CRS, expected problem).
CASES = {
    "square with a hole": (
        "corridor",
        polygon(square(0, 0, 4), square(1, 1, 9)),
        "",
        None,
    ),
    "heights may differ": (
        "corridor",
        polygon([[0, 0, 5], [1, 0], [1, 1], [0, 0, 7]]),
        "",
        None,
    ),
    "touching is no crossing": (
        "corridor",
        polygon([[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]),
        "",
        None,
    ),
    "all positions equal": ("corridor", polygon([[1, 1]] * 4), "", None),
    "mercator point": ("facility", point(-12_000_000, 7_000_000), "EPSG:3857", None),
    "no geometry": ("facility", None, "LOCAL:7", "null_geometry"),
    "point as corridor": ("corridor", point(), "", "wrong_type"),
    "untyped": ("facility", {"coordinates": [1, 2]}, "", "wrong_type"),
    "no positions": ("corridor", polygon([]), "LOCAL:7", "empty_geometry"),
    "local system": ("facility", point(1), "LOCAL:7", "unknown_crs"),
    "one number": ("facility", point(1), "", "bad_position"),
    "swapped axes": ("facility", point(50, -110), "", "bad_position"),
    "too shallow": ("corridor", polygon(*square(0, 0, 1)), "", "bad_position"),
    "text for a number": (
        "corridor",
        polygon([[0, 0], ["1", 0], [1, 1], [0, 0]]),
        "",
        "bad_position",
    ),
    "open ring": ("corridor", polygon(square(0, 0, 1)[:-1]), "", "bad_ring"),
    "empty hole": ("corridor", polygon(square(0, 0, 1), []), "", "bad_ring"),
    "bow tie": (
        "corridor",
        polygon([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]),
        "",
        "self_crossing",
    ),
}


@pytest.fixture(scope="module")
def problems(spark, tmp_path_factory):
    folder = InputFolderBuilder(tmp_path_factory.mktemp("input"))
    output_dir = str(tmp_path_factory.mktemp("output"))
    layer_ids = {
        case: folder.layer(1, role, [geometry], crs)
        for case, (role, geometry, crs, _) in CASES.items()
    }
    problem_by_layer = collect_by_key(
        maps.validate_geometry(spark, folder.save(), output_dir), "layer_id", "problem"
    )
    quarantined = collect_by_key(
        Outputs(spark, output_dir).table("quarantine/geometry").latest(),
        "layer_id",
        "geometry",
    )
    return {
        case: (problem_by_layer[layer_id], quarantined.get(layer_id))
        for case, layer_id in layer_ids.items()
    }


@pytest.mark.parametrize("case", CASES)
def test_reports_first_validation_problem_per_feature(case, problems):
    _, geometry, _, expected = CASES[case]
    problem, quarantined = problems[case]
    assert problem == expected
    assert json.loads(quarantined or "null") == (geometry if expected else None)


def test_grid_index_detects_all_self_intersections(spark, folder):
    rng = random.Random(5)
    polygons = []
    for _ in range(300):
        angles = sorted(
            rng.uniform(0, rng.choice([0.3, 6.28])) for _ in range(rng.randint(4, 60))
        )
        ring = [
            [round(math.cos(angle) * 4096) / 256, round(math.sin(angle) * 4096) / 256]
            for angle in angles
        ]
        ring[rng.randrange(len(ring))] = [rng.randint(-20, 20), rng.randint(-20, 20)]
        polygons.append(polygon([*ring, ring[0]]))
    folder.layer(1, "corridor", polygons)
    validated_df = maps.validate_geometry(spark, folder.save())
    assert 30 < validated_df.filter("valid").count() < 270
    assert_matches_reference_sql(validated_df, "validate_geometry", str(folder.path))


def test_reads_only_well_formed_feature_collections(spark, folder, output_dir):
    geometries = [point(1, 2), polygon(square(0, 0, 1))]
    geometry_collection = {
        "type": "GeometryCollection",
        "bbox": [0, 0, 1, 1],
        "geometries": geometries,
    }
    valid_layer_id = folder.layer(1, "corridor", [geometry_collection])
    geojson = folder.tables["geo_layers"][0]["geojson"]
    malformed_docs = [
        None,
        geojson[:-1],
        geojson + "}",
        geojson + ',"error":"timeout"',
        geojson.replace("1, 2", "1, NaN"),
    ]
    malformed_docs += [
        '{"features": []}',
        '{"type": "FeatureCollection", "features": {}}',
    ]
    malformed_layer_ids = [folder.layer(1, "corridor", doc) for doc in malformed_docs]
    features_df = maps.read_geojson_features(spark, folder.save(), output_dir)
    assert collect_by_key(features_df, "layer_id", "position_count") == {
        valid_layer_id: 6
    }
    report_df = (
        Outputs(spark, output_dir).table("reports/unreadable_layers", "json").latest()
    )
    assert (
        sorted(collect_by_key(report_df, "layer_id", "provider")) == malformed_layer_ids
    )


def test_layer_exceeding_variant_size_limit_is_fully_read_across_partitions(spark):
    feature = json.dumps(
        {"properties": {"NOTE": "x" * 100_000}, "geometry": point(1, 2)}
    )
    repeated_features = F.repeat(
        F.lit(f"{feature},"), F.col("layer_id").cast("int") + 1400
    )
    geojson = F.concat(
        F.lit('{"type": "FeatureCollection", "features": ['),
        repeated_features,
        F.lit(f"{feature}]}}"),
    )
    layer_df = (
        spark.range(1, numPartitions=1).toDF("layer_id").withColumn("geojson", geojson)
    )
    features_df = layer_features(open_layers(layer_df)).withColumn(
        "task", F.spark_partition_id()
    )
    assert features_df.selectExpr(
        "sum(position_count)", "count(DISTINCT task) > 1"
    ).first() == (1401, True)


def test_self_intersection_check_handles_skewed_edge_lengths(spark, folder):
    zigzag_vertices = [[step * 1e-6, step % 2 * 1e-6] for step in range(40_000)]
    for corner in ([50, -50], [0.01, 50]):
        folder.layer(
            1,
            "corridor",
            [polygon([*zigzag_vertices, corner, [0.02, -1], [-50, 50], [0, 0]])],
        )
    assert collect_by_key(
        maps.validate_geometry(spark, folder.save()), "layer_id", "problem"
    ) == {1: None, 2: "self_crossing"}


def test_curated_corridors_preserve_source_geometry(spark, data_dir):
    geojson_by_layer = {
        layer["layer_id"]: layer["geojson"]
        for layer in plain_readers.table(data_dir, "geo_layers")
    }
    curated_df = maps.curate_corridors(spark, data_dir)
    for layer_id, feature_no, geometry in collect_tuples(
        curated_df.select("layer_id", "feature_no", "geometry")
    ):
        assert (
            json.loads(geometry or "null")
            == json.loads(geojson_by_layer[layer_id])["features"][feature_no - 1][
                "geometry"
            ]
        )


def test_corridors_are_standardized_to_wgs84_multipolygons(spark, folder):
    ring = square(-110, 50, 1)
    mercator_ring = [
        [6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y))), 9]
        for x, y in ring
    ]
    folder.layer(1, "corridor", [polygon(mercator_ring)], "EPSG:3857")
    geometry = json.loads(
        maps.standardize_corridors(spark, folder.save()).first().geometry
    )
    assert geometry["type"] == "MultiPolygon"
    np.testing.assert_allclose(geometry["coordinates"], [[ring]])


def test_point_in_polygon_excludes_holes_and_other_pipelines_corridors(spark, folder):
    mapped_feed_id = folder.line()
    unmapped_feed_id = folder.line()
    key_points = {
        "in both": ("50.5", "-109.5"),
        "in the hole": ("51.5", "-108.5"),
        "beside": ("80", "-108.5"),
    }
    folder.deliver(
        mapped_feed_id,
        [
            flow_row(key_point=name, latitude=y, longitude=x)
            for name, (y, x) in key_points.items()
        ],
    )
    folder.deliver(
        unmapped_feed_id,
        [flow_row(key_point="foreign", latitude="50.5", longitude="-109.5")],
    )
    overlapping = {
        "type": "MultiPolygon",
        "coordinates": [[square(-109.501, 50.499, 0.002)], [square(-140, 20, 31)]],
    }
    folder.layer(
        mapped_feed_id,
        "corridor",
        [polygon(square(-110, 50, 3), square(-109, 51, 1)), overlapping],
    )
    containment_df = maps.key_points_in_corridor(spark, folder.save())
    assert collect_by_key(
        containment_df, "key_point_standard", "status", "containing_features"
    ) == {
        "in_both": ("inside", 2),
        "in_the_hole": ("outside", 0),
        "beside": ("outside", 0),
        "foreign": ("no_corridor", 0),
    }


def test_map_points_are_written_as_geojson_partitioned_by_month(
    spark, folder, output_dir
):
    folder.deliver(
        folder.line(), [flow_row(7), flow_row(8), flow_row(8, product="domestic light")]
    )
    maps.flow_map_points(spark, folder.save(), output_dir)
    (feature,) = spark.read.json(
        f"{output_dir}/geo/flow_points/load=1/month=2026-08-01"
    ).collect()
    assert (feature.type, feature.geometry.type, feature.geometry.coordinates) == (
        "Feature",
        "Point",
        [-97.5, 49.5],
    )
    assert (feature.properties.throughput_m3_d, feature.properties.main_product) == (
        20_000,
        "domestic_heavy",
    )


@pytest.mark.parametrize("turn", [0.001, 1.5, 4.5])
@pytest.mark.parametrize("first_position", [0, 17])
def test_centerline_follows_axis_of_curved_corridor(turn, first_position):
    angles = np.linspace(0, turn, 60)
    radius = 1 / turn
    half_width = 0.005
    normals = np.column_stack([np.sin(angles), np.cos(angles)])
    ring = np.vstack(
        [normals * (radius + half_width), normals[::-1] * (radius - half_width)]
    ) - [0, radius]
    ring = np.roll(ring, first_position, axis=0)
    centerline = compute_centerline(np.vstack([ring, ring[:1]]))
    assert (
        np.abs(np.hypot(*(centerline + [0, radius]).T) - radius).max() < half_width / 4
    )
    assert np.hypot(*np.diff(centerline, axis=0).T).sum() == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("width", [2e-4, 1e-7])
def test_centerline_stays_inside_long_narrow_corridor(width):
    opposite_side = [
        [2, 1 + width],
        [1 - width, 1 + width],
        [1 - width, width],
        [0, width],
    ]
    ring = [[0, 0], [1, 0], [1, 1], [2, 1], *opposite_side, [0, 0]]
    centerline = compute_centerline(np.array(ring))
    assert np.hypot(*np.diff(centerline, axis=0).T).sum() == pytest.approx(
        3, abs=4 * width
    )
    assert all(
        contains(ring, position)
        for start, end in zip(centerline, centerline[1:])
        for position in np.linspace(start, end, 500)
    )


@pytest.mark.parametrize(
    "ring", [[[1, 1]] * 4, [[0, 0], [1, 0], [2, 0], [0, 0]], square(0, 89, 1)]
)
def test_degenerate_corridors_produce_finite_centerline(ring):
    centerline = compute_centerline(np.array(ring, dtype=float))
    assert len(centerline) >= 2 and np.isfinite(centerline).all()


def test_generated_centerlines_stay_inside_their_corridors(spark, data_dir):
    corridors = collect_by_key(
        maps.standardize_corridors(spark, data_dir),
        "layer_id * 1000 + feature_no",
        "geometry",
    )
    centerlines_df = maps.corridor_centerlines(spark, data_dir)
    centerlines = collect_by_key(
        centerlines_df, "layer_id * 1000 + feature_no", "geometry"
    )
    assert centerlines.keys() == corridors.keys()
    assert set(
        collect_tuples(centerlines_df.select("geometry_method", "accuracy_class"))
    ) == {("derived_centerline", "derived")}
    for feature_key, geometry in centerlines.items():
        polygons = json.loads(corridors[feature_key])["coordinates"]
        for line, (exterior_ring, *_) in zip(
            json.loads(geometry)["coordinates"], polygons, strict=True
        ):
            midpoints = (np.array(line[1:]) + line[:-1]) / 2
            assert all(contains(exterior_ring, midpoint) for midpoint in midpoints)
