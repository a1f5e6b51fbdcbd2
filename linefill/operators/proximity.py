"""Exact distance joins between rows with ``latitude`` and ``longitude``.

Positions are indexed in an Earth-centred 3D grid of cubic cells. A chord is never longer than its arc, so no match
within the radius is missed, and neither the poles nor the antimeridian need special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.functions.coordinates import EARTH_RADIUS_KM, distance_km
from linefill.operators.graph import connected_components
from linefill.operators.keys import union_by_name
from linefill.storage.scratch import materialize

POSITION_COLUMNS = ["latitude", "longitude"]
# A cell with more sites than this is subdivided before any points are joined to them.
DENSE_CELL_THRESHOLD = 64

# SQL expressions for Earth-centred Cartesian coordinates, in kilometres.
CARTESIAN_AXES = {
    "x": f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_KM}D * sin(radians(latitude))",
}
# Upper bound on the distance between two positions in a cell, as a multiple of its side: sqrt(3), rounded up.
_CUBE_DIAGONAL_FACTOR = 1.75
_SUBCELLS_PER_SIDE = 4
_MIN_SIDE_KM = 1e-6
# A cell's three indices are packed into one bigint to form its graph node ID.
_BITS_PER_AXIS = 21
# Wraps the other join side's coordinates in a struct, so that their names don't collide with the point's own.
_POSITION_STRUCT = "struct(latitude, longitude)"


def nearest_within(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    site_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``distance_km`` and ``site_columns`` of each point's nearest site within ``radius_km``, or nulls if none.

    Only sites that match the point on the ``by`` columns are considered, and ties go to the lowest ``site_columns``.
    Positions are deduplicated on both sides. Dense cells are subdivided recursively, and a point probes only the
    subcells that could contain its nearest site, which avoids a cross join within dense cells.
    """
    position_keys = [*by, *POSITION_COLUMNS]
    cell_keys = [*by, "cube"]
    side_km = _cell_side_for_radius(radius_km)
    probes = _explode_neighbor_cells(
        points.select(*position_keys).distinct(), radius_km
    )
    sites = sites.groupBy(*position_keys).agg(
        F.expr(f"min(struct({', '.join(site_columns)})) AS site")
    )
    sites = materialize(sites.withColumn("cube", _grid_cell(side_km)))
    candidates = []
    while side_km > _MIN_SIDE_KM:
        dense_cells = materialize(
            sites.groupBy(*cell_keys).count().filter(f"count > {DENSE_CELL_THRESHOLD}")
        )
        if dense_cells.isEmpty():
            break
        candidates.append(
            _join_within_cell(
                probes, sites.join(dense_cells, cell_keys, "left_anti"), cell_keys
            )
        )
        side_km /= _SUBCELLS_PER_SIDE
        sites = materialize(
            sites.join(dense_cells, cell_keys, "left_semi").withColumn(
                "part", _grid_cell(side_km)
            )
        )
        probes = materialize(
            _candidate_subcells(
                probes, sites, by, radius_km, _CUBE_DIAGONAL_FACTOR * side_km
            )
        )
        sites = sites.drop("cube").withColumnRenamed("part", "cube")

    nearest = (
        union_by_name([*candidates, _join_within_cell(probes, sites, cell_keys)])
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(*position_keys)
        .agg(F.expr("min(struct(distance_km, site)) AS nearest"))
        .select(*position_keys, "nearest.distance_km", "nearest.site.*")
    )
    return points.join(materialize(nearest), position_keys, "left")


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``component`` ID by single-linkage clustering, where points at most ``radius_km`` apart are connected.

    Cells are small enough that all points in a cell are connected, so only edges between cells are needed, and each
    cell has a bounded number of neighbours. Most edges are found by checking one representative point per cell; its
    other points are searched only when that check is inconclusive.
    """
    side_km = radius_km / _CUBE_DIAGONAL_FACTOR
    if 2 * EARTH_RADIUS_KM / side_km >= 2**_BITS_PER_AXIS:
        raise ValueError(f"Steps of {radius_km} km are too short for the grid.")
    indices = (
        f"floor(({coord} + {EARTH_RADIUS_KM}D) / {side_km}D)"
        for coord in CARTESIAN_AXES.values()
    )
    node_id = " + ".join(
        f"shiftleft({index}, {_BITS_PER_AXIS * dim})"
        for dim, index in enumerate(indices)
    )
    positions = materialize(
        points.select(*POSITION_COLUMNS)
        .distinct()
        .selectExpr("*", f"{node_id} AS node")
    )

    members = positions.selectExpr(*POSITION_COLUMNS, "node AS other", "true AS linked")
    representatives = (
        members.groupBy("other")
        .agg(
            F.expr(f"min({_POSITION_STRUCT}) AS chosen"),
            F.expr("count(*) > 1 AS has_more"),
        )
        .select("other", "has_more", "chosen.*")
        .withColumn("cube", _grid_cell(_cell_side_for_radius(2 * radius_km)))
    )
    candidates = _join_within_cell(
        _explode_neighbor_cells(positions, 2 * radius_km), representatives, ["cube"]
    ).drop("cube")
    candidates = materialize(
        candidates.filter(f"node < other AND distance_km <= {2 * radius_km}D")
    )

    edges = candidates.filter(F.col("distance_km") <= radius_km)
    unresolved = materialize(
        candidates.filter("has_more")
        .join(edges, ["node", "other"], "left_anti")
        .drop("distance_km")
    )
    if not unresolved.isEmpty():
        edges = union_by_name(
            [
                edges,
                nearest_within(
                    unresolved, members, radius_km, ["linked"], by=["other"]
                ).filter("linked"),
            ]
        )
    return points.join(
        connected_components(positions, edges).drop("node"), POSITION_COLUMNS
    )


def _cell_side_for_radius(radius_km: float) -> float:
    """Return the cell side at which a ``radius_km`` search spans two cells per axis, with a margin for rounding."""
    return 2.000002 * radius_km


def _grid_cell(side_km: float) -> Column:
    return F.struct(
        *(
            F.expr(f"floor({coord} / {side_km}D)").alias(axis)
            for axis, coord in CARTESIAN_AXES.items()
        )
    )


def _explode_neighbor_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Explode each point into one row per cell (``cube``) that may contain a position within ``radius_km``."""
    for axis, coord in CARTESIAN_AXES.items():
        lower_index = f"floor({coord} / {_cell_side_for_radius(radius_km)}D - 0.5D)"
        points = points.selectExpr(
            "*", f"explode(array({lower_index}, {lower_index} + 1)) AS {axis}"
        )
    return points.withColumn("cube", F.struct(*CARTESIAN_AXES)).drop(*CARTESIAN_AXES)


def _join_within_cell(
    probes: DataFrame, targets: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Join each probe to the ``targets`` in its cell and add their ``distance_km``."""
    nested_targets = targets.withColumn("there", F.expr(_POSITION_STRUCT)).drop(
        *POSITION_COLUMNS
    )
    distance = distance_km(*POSITION_COLUMNS, "there.latitude", "there.longitude")
    return (
        probes.join(nested_targets, list(cell_keys))
        .withColumn("distance_km", distance)
        .drop("there")
    )


def _candidate_subcells(
    probes: DataFrame,
    sites: DataFrame,
    by: Sequence[str],
    radius_km: float,
    diagonal_km: float,
) -> DataFrame:
    """Reassign each probe from its cell to every subcell (``part``) that could contain its nearest site.

    The distance is computed to one sample site per subcell; no other site in it can be more than ``diagonal_km`` closer.
    """
    samples = sites.groupBy(*by, "cube", "part").agg(
        F.expr(f"min({_POSITION_STRUCT}) AS sample")
    )
    upper_bound = F.least(
        F.min("distance_km").over(Window.partitionBy(*by, *POSITION_COLUMNS)),
        F.lit(radius_km),
    )
    return (
        _join_within_cell(
            probes, samples.select(*by, "cube", "part", "sample.*"), [*by, "cube"]
        )
        .withColumn("to_beat", upper_bound)
        .filter(F.col("distance_km") - diagonal_km <= F.col("to_beat"))
        .selectExpr(*by, *POSITION_COLUMNS, "part AS cube")
    )
