"""Test the generic operators against brute-force implementations, using random rows with a hot key."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linefill.operators.graph import connected_components, nearest_sources
from linefill.operators.ordered import forward_fill, with_previous
from linefill.operators.proximity import cluster_by_distance, nearest_within
from linefill.operators.slices import join_by_slice
from tests.comparing import collect_by_key, collect_tuples


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    cos_lat_product = math.cos(lat_a) * math.cos(lat_b)
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + cos_lat_product * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def random_positions(seed, count, degrees):
    """Generate coordinates near 52N 110W, the North Pole and both sides of the antimeridian, with some duplicates."""
    rng = random.Random(seed)
    positions = []
    for _ in range(count):
        positions.append((52 + rng.random() * degrees, -110 + rng.random() * degrees))
        positions.append((90 - rng.random() * degrees, rng.uniform(-180, 180)))
        positions.append(
            (
                10 + rng.random() * degrees,
                rng.choice([-1, 1]) * (180 - rng.random() * degrees / 2),
            )
        )
    return positions + positions[:20]


def groups_from_labels(labels):
    groups = defaultdict(set)
    for member, label in labels.items():
        groups[label].add(member)
    return sorted(map(sorted, groups.values()))


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return groups_from_labels(labels)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lag_and_forward_fill_cross_block_boundaries(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (position, rng.choice("aaab"), rng.choice([None] * 9 + [position]))
        for position in range(0, 900, 3)
    ]
    expected_previous = {}
    expected_filled = {}
    last_seen = {}
    for position, group, value in rows:
        expected_previous[position] = last_seen.get(group)
        expected_filled[position] = last_seen[group] = (
            last_seen.get(group) if value is None else value
        )

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "position int, feed string, value int"
    )
    window_kwargs = {
        "by": ["feed"],
        "order": ["position"],
        "block": F.expr(f"position DIV {block_size}"),
    }
    assert (
        collect_by_key(
            with_previous(df, "value", "before", **window_kwargs), "position", "before"
        )
        == expected_previous
    )
    assert (
        collect_by_key(forward_fill(df, "value", **window_kwargs), "position", "value")
        == expected_filled
    )


@pytest.mark.parametrize("listed", [1, 1000])
def test_join_by_slice_matches_each_row_once(spark, monkeypatch, listed):
    monkeypatch.setattr("linefill.operators.slices.LARGEST_DELIVERIES", listed)
    row_keys = [(1, row_number) for row_number in range(2, 60)] + [
        (2, -5),
        (2, 2),
        (2, 10**15),
        (3, 2),
    ]
    rows_df = spark.createDataFrame(row_keys, "delivery_id bigint, row_number bigint")
    deliveries_df = spark.createDataFrame(
        [(1, 58), (2, 3), (4, 0)], "delivery_id bigint, delivered_rows bigint"
    )
    joined_df = join_by_slice(rows_df, deliveries_df, rows_per_slice=2)
    assert (
        sorted(collect_tuples(joined_df.select("delivery_id", "row_number")))
        == row_keys[:-1]
    )


@pytest.mark.parametrize("task_edges", [0, 40])
def test_connected_components_handles_chain_star_and_isolated_nodes(spark, task_edges):
    chain = [(n, n + 1) for n in range(150)]
    star = [(200, n) for n in range(201, 260)]
    edges = [*chain, *star, (300, 300), (301, 302), (302, 301)]
    nodes_df = spark.range(305).toDF("node")
    result_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "node bigint, other bigint"), task_edges
    )
    assert groups_from_labels(
        collect_by_key(result_df, "node", "component")
    ) == reference_connected_components(range(305), edges)


def test_nearest_sources_picks_fewest_hops_and_breaks_ties_by_lowest_id(spark):
    chain = [(node + step, node) for node in range(1, 7) for step in (0, 1)]
    memberships_df = spark.createDataFrame(
        [*chain, (20, 20), (21, 20)], "node bigint, circle bigint"
    )
    result_df = nearest_sources(
        spark.createDataFrame([(7,), (1,), (1,)], "node bigint"), memberships_df
    )
    expected = {
        1: (0, 1),
        2: (1, 1),
        3: (2, 1),
        4: (3, 1),
        5: (2, 7),
        6: (1, 7),
        7: (0, 7),
    }
    assert collect_by_key(result_df, "node", "hops", "source") == expected


def test_nearest_sources_bounds_plan_size_on_long_chains_and_cycles(spark):
    chain = [(node + step, node) for node in range(1000) for step in (0, 1)]
    branch = [(2000, 500)]
    cycle = [
        (3000 + (node + step) % 5, 3000 + node) for node in range(5) for step in (0, 1)
    ]
    memberships_df = spark.createDataFrame(
        [*chain, *branch, *cycle], "node bigint, circle bigint"
    )
    result_df = nearest_sources(
        spark.createDataFrame([(0,)], "node bigint"), memberships_df
    )
    assert collect_by_key(result_df, "node", "hops") == {
        node: node for node in range(1001)
    } | {2000: 501}
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 2


def dense_positions(seed, count, latitude, degrees):
    """Generate distinct coordinates within a small bounding box."""
    rng = random.Random(seed)
    return [
        (latitude + rng.random() * degrees, -110 + rng.random() * degrees)
        for _ in range(count)
    ]


def numbered(spark, positions, id_column):
    rows = [(index, *position) for index, position in enumerate(positions)]
    return spark.createDataFrame(
        rows, f"{id_column} int, latitude double, longitude double"
    )


NEAREST_CASES = {
    "pole and date line": (
        random_positions(1, 60, 0.9),
        random_positions(2, 25, 0.9)
        + random_positions(1, 3, 0.9)
        + random_positions(1, 9, 0.905),
    ),
    "crowds within crowds": (
        dense_positions(1, 100, 52, 0.002) + dense_positions(2, 100, 51.8, 0.4),
        dense_positions(3, 1500, 52, 0.002)
        + dense_positions(4, 200, 52, 0.05)
        + dense_positions(1, 5, 52, 0.002) * 2,
    ),
}
CHAIN_CASES = {
    "pole and date line": random_positions(3, 90, 0.06)
    + random_positions(4, 30, 0.004),
    "crowds barely in and out of reach": (
        dense_positions(1, 150, 52, 0.0005)
        + dense_positions(2, 150, 52.00497, 0.0005)
        + dense_positions(3, 150, 52.00998, 0.0005)
    ),
}


@pytest.mark.parametrize("case", NEAREST_CASES)
def test_nearest_within_matches_brute_force(spark, case):
    points, sites = NEAREST_CASES[case]
    expected = {}
    for point_id, point in enumerate(points):
        distance, site_id = min(
            (haversine_km(point, position), site_id)
            for site_id, position in enumerate(sites)
        )
        expected[point_id] = site_id if distance <= 10 else None

    result_df = nearest_within(
        numbered(spark, points, "point"),
        numbered(spark, sites, "site_no"),
        10,
        ["site_no"],
    )
    assert None in expected.values()
    assert collect_by_key(result_df, "point", "site_no") == expected


@pytest.mark.parametrize("case", CHAIN_CASES)
def test_cluster_by_distance_matches_brute_force(spark, case):
    points = CHAIN_CASES[case]
    edges = [
        (a, b)
        for a in range(len(points))
        for b in range(a)
        if haversine_km(points[a], points[b]) <= 0.5
    ]
    expected = reference_connected_components(range(len(points)), edges)
    assert len(expected) > 1
    assert (
        groups_from_labels(
            collect_by_key(
                cluster_by_distance(numbered(spark, points, "point"), 0.5),
                "point",
                "component",
            )
        )
        == expected
    )
