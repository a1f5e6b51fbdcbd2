"""Test tile areas against the shoelace formula and schematic routes against a brute-force minimum spanning tree. All shapes are synthetic."""

import json
import math
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random

import pytest

from linefill.geo.tiles import TILE_KEY, TILE_EXTENT, build_tile_records
from linefill.operators.spanning import spanning_tree_edges
from linefill.plans import maps
from tests.building import flow_row, point, polygon, square
from tests.comparing import assert_matches_reference_sql, collect_by_key, collect_tuples


def project_to_tile_units(ring, zoom, tile_x, tile_y):
    for longitude, latitude in ring:
        mercator_y = (
            0.5
            - math.atanh(math.sin(math.radians(max(min(latitude, 85.05), -85.05))))
            / math.tau
        )
        yield ((longitude + 180) / 360 * 2**zoom - tile_x) * TILE_EXTENT, (
            mercator_y * 2**zoom - tile_y
        ) * TILE_EXTENT


def area_in_tile(ring):
    """Return the ring's intersection area with the tile. Edges are split at the tile bounds so they stay straight when clamped."""
    clamped = []
    for start, end in pairwise(ring):
        crossings = {
            (bound - a) / (b - a)
            for a, b in zip(start, end)
            if a != b
            for bound in (0, TILE_EXTENT)
        }
        for t in sorted(t for t in crossings | {0, 1} if 0 <= t <= 1):
            clamped.append(
                [min(max(a + t * (b - a), 0), TILE_EXTENT) for a, b in zip(start, end)]
            )
    return (
        abs(
            sum(
                x * next_y - y * next_x
                for (x, y), (next_x, next_y) in pairwise(clamped)
            )
        )
        / 2
    )


def test_clipped_corridor_area_matches_reference_in_each_tile(
    spark, folder, output_dir
):
    horseshoe = [
        [-170, -60],
        [100, -70],
        [120, 89],
        [80, 70],
        [70, -40],
        [-120, -30],
        [-140, 75],
        [-170, -60],
    ]
    circle = [
        [10 + math.cos(step / 100), 20 + math.sin(step / 100)]
        for step in (*range(628), 0)
    ]
    shapes = [
        [[horseshoe]],
        [[square(-80, -80, 160), square(-50, -50, 100)]],
        [[square(0, 0, 45)], [], [circle]],
        [[square(-100, 50, 0.01)]],
    ]
    geometries = [
        {"type": "MultiPolygon", "coordinates": polygons} for polygons in shapes
    ]
    folder.layer(
        folder.line(), "corridor", [*geometries, polygon(square(0, 0, 1)[:-1])]
    )
    tile_features_df = maps.publish_map_tiles(
        spark, folder.save(), output_dir, deepest_zoom=6
    )
    actual = {
        row[:4]: row[4:]
        for row in collect_tuples(
            tile_features_df.select(*TILE_KEY, "feature_no", "area", "geometry")
        )
    }
    tiles = [
        (zoom, *tile_xy)
        for zoom in range(4)
        for tile_xy in product(range(2**zoom), repeat=2)
    ]
    for tile, (feature_no, polygons) in product(
        [*tiles, *((6, x, 28) for x in range(64))], enumerate(shapes, 1)
    ):
        signed_rings = (
            (ring, -1 if ring_index else 1)
            for rings in polygons
            for ring_index, ring in enumerate(rings)
        )
        expected = sum(
            sign * area_in_tile(project_to_tile_units(ring, *tile))
            for ring, sign in signed_rings
        )
        if expected < 1e-4:
            assert (*tile, feature_no) not in actual
            continue
        area, geometry = actual[*tile, feature_no]
        clipped_polygons = json.loads(geometry)["coordinates"]
        assert area == pytest.approx(expected, rel=1e-6)
        assert sum(
            area_in_tile(outer) - sum(map(area_in_tile, holes))
            for outer, *holes in clipped_polygons
        ) == pytest.approx(area, rel=1e-3, abs=1)
    for feature_no in range(1, 5):
        max_zoom_area = sum(
            area
            for key, (area, _) in actual.items()
            if (key[0], key[3]) == (6, feature_no)
        )
        assert max_zoom_area == pytest.approx(actual[0, 0, 0, feature_no][0] * 4**6)
    assert {key[3] for key in actual} == {1, 2, 3, 4}

    records_df = spark.read.parquet(f"{output_dir}/geo/tiles")
    assert sorted(collect_tuples(records_df.select(*TILE_KEY))) == sorted(
        {key[:3] for key in actual}
    )
    root_features = json.loads(records_df.filter("zoom = 0").first().geojson)[
        "features"
    ]
    assert [feature["properties"]["source_name"] for feature in root_features] == [
        "Atlas"
    ] * 4
    parts = [
        json.loads(row.geojson)["features"]
        for row in build_tile_records(
            tile_features_df.filter("zoom = 0"), 500
        ).collect()
    ]
    assert len(parts) > 1 and sorted(map(str, sum(parts, []))) == sorted(
        map(str, root_features)
    )


def test_facility_on_tile_boundary_is_assigned_to_east_or_south_tile_if_present(
    spark, folder
):
    folder.layer(
        folder.line(),
        "facility",
        [point(0, 0), point(180, -90), point(-180, 90), point(181, 0)],
    )
    tile_features_df = maps.publish_map_tiles(
        spark, folder.save(), deepest_zoom=2
    ).filter("zoom = 2")
    tiles_by_feature = collect_by_key(
        tile_features_df, "feature_no", "tile_x", "tile_y", "area"
    )
    assert tiles_by_feature == {1: (2, 2, None), 2: (3, 3, None), 3: (0, 0, None)}
    assert json.loads(
        collect_by_key(tile_features_df, "feature_no", "geometry")[1]
    ) == point(0, 0)


def test_generated_layers_preserve_facilities_and_area_at_every_zoom(spark, data_dir):
    input_dir = str(Path(data_dir).with_name("sf0.001"))
    tile_features_df = maps.publish_map_tiles(spark, input_dir)
    facilities_df = tile_features_df.filter("area IS NULL").drop(
        "geometry_role", "area", "geometry"
    )
    assert_matches_reference_sql(facilities_df, "facility_tiles", input_dir)
    area_by_zoom = collect_by_key(
        tile_features_df.groupBy("zoom").sum("area"),
        "zoom",
        "`sum(area)` / pow(4, zoom)",
    )
    assert area_by_zoom == pytest.approx(dict.fromkeys(range(13), area_by_zoom[0]))


def brute_force_spanning_tree(coordinates):
    def haversine_metres(src, dst):
        (src_lat, src_lon), (dst_lat, dst_lon) = (
            map(math.radians, coordinates[name]) for name in (src, dst)
        )
        lon_term = (
            math.cos(src_lat)
            * math.cos(dst_lat)
            * math.sin((dst_lon - src_lon) / 2) ** 2
        )
        return round(
            12_742_000
            * math.asin(math.sqrt(math.sin((dst_lat - src_lat) / 2) ** 2 + lon_term))
        )

    components = {name: {name} for name in coordinates}
    for src, dst in sorted(
        combinations(sorted(coordinates), 2), key=lambda edge: haversine_metres(*edge)
    ):
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
            yield src, dst


def test_spanning_tree_matches_brute_force_for_line_with_many_points(spark):
    rng = Random(0)
    scattered = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(120)]
    evenly_spaced = [
        (3.0 * row, 170.0 + 2 * column) for row in range(-2, 3) for column in range(6)
    ]
    near_duplicates = [(50 + step * 3e-6, -100.0) for step in range(4)] * 15
    points_by_line = {}
    for line, positions in enumerate(
        [scattered + evenly_spaced + near_duplicates, near_duplicates, scattered[:1]]
    ):
        points_by_line[line] = {
            f"p{i}": lat_lon
            for i, lat_lon in enumerate(rng.sample(positions, len(positions)))
        }
    rows = [
        (line, name, *lat_lon)
        for line, coordinates in points_by_line.items()
        for name, lat_lon in coordinates.items()
    ]
    points_df = spark.createDataFrame(
        rows, "line long, point string, latitude double, longitude double"
    )
    edges_df = spanning_tree_edges(points_df, "line", "point", cell_points=12).select(
        "line", "first.name", "second.name"
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (n, *edge)
        for n in points_by_line
        for edge in brute_force_spanning_tree(points_by_line[n])
    )


def test_routes_exclude_placeholder_coordinates_and_order_endpoints_by_name(
    spark, folder, output_dir
):
    coordinates = {
        "West": ("50", "-110"),
        "East": ("50", "-100"),
        "Nowhere": ("0", "0"),
    }
    rows = [
        flow_row(key_point=name, latitude=lat, longitude=lon)
        for name, (lat, lon) in coordinates.items()
    ]
    folder.deliver(folder.line(), rows)
    (edge,) = maps.schematic_routes(spark, folder.save(), output_dir).collect()
    assert (edge.from_key_point, edge.to_key_point, edge.has_corridor) == (
        "east",
        "west",
        False,
    )
    assert json.loads(edge.geometry) == {
        "type": "LineString",
        "coordinates": [[-100, 50], [-110, 50]],
    }
    assert (
        spark.read.parquet(f"{output_dir}/geo/schematic_routes").first().geometry_method
        == "schematic"
    )
