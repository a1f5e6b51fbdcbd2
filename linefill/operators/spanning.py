"""Exact minimum spanning trees (MSTs) of groups of geographic points, without all-pairs distances for large groups.

A group that fits in one *cell* is solved in a single task. Larger groups are recursively split into an octree, and
each cell keeps as *partners* only the cells that an MST edge could reach. No edge connects two cells if another point
is closer to every point in both than the cells are to each other. The local MSTs of the partner pairs contain every
edge of the global MST, and few others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.functions.coordinates import EARTH_RADIUS_KM
from linefill.operators.graph import minimum_spanning_forest
from linefill.operators.proximity import CARTESIAN_AXES, POSITION_COLUMNS
from linefill.operators.skew import broadcast_or_salted_join, task_count
from linefill.storage.scratch import materialize

MAX_CELL_POINTS = 256
# Edge weights are rounded to whole metres, so only a difference of more than one metre guarantees their order.
_DISTANCE_MARGIN_KM = 0.00101
_MIN_SIDE_KM = 1e-12


def spanning_tree_edges(
    points: DataFrame, by: str, name_col: str, cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return the MST edges of each ``by`` group as endpoints ``first`` and ``second``, each with a ``name`` and position.

    Edges are ordered by great-circle distance in whole metres, with ties broken by the smaller name (that of ``first``)
    and then the larger. Names must be unique within a group, and null sorts first. Any number of points may share a
    position.
    """
    vertices = points.selectExpr(
        f"{by} AS tree", f"{name_col} AS name", *POSITION_COLUMNS
    )
    vertices = vertices.withColumn("point", F.struct("name", *POSITION_COLUMNS))
    sites = materialize(
        vertices.groupBy("tree", *POSITION_COLUMNS).agg(F.min("point").alias("site"))
    )
    large_groups = materialize(
        sites.groupBy("tree").count().filter(F.col("count") > cell_points)
    )
    small_group_sites = broadcast_or_salted_join(
        sites, large_groups, ["tree"], "left_anti"
    )
    edges = _local_spanning_trees(
        small_group_sites.selectExpr("tree", "site", "0 AS pair")
    )
    if not large_groups.isEmpty():
        paired_sites = _explode_cell_pairs(
            broadcast_or_salted_join(sites, large_groups, ["tree"], "left_semi"),
            cell_points,
        )
        endpoints = (
            f"struct(tree, {end}.name) AS {alias}"
            for end, alias in (("first", "node"), ("second", "other"))
        )
        candidates = (
            _local_spanning_trees(paired_sites)
            .distinct()
            .selectExpr(*endpoints, "struct(*) AS link")
        )
        edges = edges.unionByName(minimum_spanning_forest(candidates).select("link.*"))
    edges = materialize(edges)

    # Attach the remaining points at each site as leaves of the smallest-named point that is zero metres away.
    colocated = (
        edges.filter("metres = 0")
        .groupBy("tree", F.expr("second AS site"))
        .agg(F.min("first").alias("nearer"))
    )
    parents = materialize(sites.join(colocated, ["tree", "site"], "left"))
    leaves = broadcast_or_salted_join(
        vertices, parents, ["tree", *POSITION_COLUMNS]
    ).filter("point != site")
    leaf_edges = leaves.selectExpr(
        "tree", "coalesce(nearer, site) AS first", "point AS second"
    )
    return edges.drop("metres").unionByName(leaf_edges).withColumnRenamed("tree", by)


def _explode_cell_pairs(sites: DataFrame, cell_points: int) -> DataFrame:
    """Explode each site into one row per partner ``pair`` that includes its cell. Each cell is also its own partner."""
    site_cells = sites.selectExpr(
        "tree",
        "site",
        *(f"{coord} AS {axis}" for axis, coord in CARTESIAN_AXES.items()),
    )
    site_cells = site_cells.selectExpr("*", "'' AS cell", "true AS is_crowded")
    pairs, side_km = (
        site_cells.selectExpr("tree", "cell", "cell AS partner").distinct(),
        4 * EARTH_RADIUS_KM,
    )
    bbox = [
        f"array({', '.join(f'{bound}({axis})' for axis in CARTESIAN_AXES)}) AS {bound}"
        for bound in ("min", "max")
    ]
    cell_summary = F.expr(
        f"struct({', '.join(bbox)}, min(array({', '.join(CARTESIAN_AXES)})) AS sample) AS outline"
    )
    while side_km > _MIN_SIDE_KM:
        side_km /= 2
        octant = " || ".join(
            f"pmod(floor({axis} / {side_km}D), 2)" for axis in CARTESIAN_AXES
        )
        subdivided = site_cells.selectExpr(
            "* EXCEPT (cell, is_crowded)",
            "cell AS parent",
            f"IF(is_crowded, cell || {octant}, cell) AS cell",
        )
        is_dense = F.expr(f"count(*) > {cell_points} AS is_crowded")
        cells = materialize(
            subdivided.groupBy("tree", "parent", "cell").agg(is_dense, cell_summary)
        )
        pairs = materialize(_refine_cell_pairs(pairs, cells))
        site_cells = materialize(
            broadcast_or_salted_join(
                subdivided.drop("parent"),
                cells.drop("parent", "outline"),
                ["tree", "cell"],
            )
        )
        if cells.filter("is_crowded").isEmpty():
            break
    memberships = pairs.selectExpr(
        "tree", "cell", "least(cell, partner) || '+' || greatest(cell, partner) AS pair"
    )
    return site_cells.join(memberships, ["tree", "cell"]).select("tree", "site", "pair")


def _refine_cell_pairs(parent_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the pairs of ``cells``, in both directions, whose parents were partners and which neither cell prunes."""
    left_cells = cells.select("tree", "parent", "cell", "outline")
    right_cells = left_cells.toDF(
        "tree", "partner_parent", "partner", "partner_outline"
    )
    candidates = parent_pairs.toDF("tree", "parent", "partner_parent").join(
        left_cells, ["tree", "parent"]
    )
    return (
        candidates.join(right_cells, ["tree", "partner_parent"])
        .groupBy("tree", "cell")
        .applyInArrow(_prune_neighbor_cells, parent_pairs.schema)
        .groupBy(
            "tree", F.expr("array_distinct(sort_array(array(cell, partner))) AS ends")
        )
        .count()
        .filter("count = size(ends)")
        .selectExpr(
            "tree", "inline(arrays_zip(ends, reverse(ends))) AS (cell, partner)"
        )
    )


def _prune_neighbor_cells(partners: pa.Table) -> pa.Table:
    """Drop a cell's partner if any partner's sample point is closer to both cells than they are to each other."""
    cell_box = partners["outline"][0].as_py()
    partner_boxes = partners["partner_outline"].to_pylist()
    lows, highs, samples = (
        np.array([box[field] for box in partner_boxes])
        for field in ("min", "max", "sample")
    )

    def max_distances(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.linalg.norm(np.maximum(samples - low, high - samples), axis=1)

    box_distances = np.linalg.norm(
        np.maximum(lows - cell_box["max"], cell_box["min"] - highs).clip(0), axis=1
    )
    max_to_cell = max_distances(cell_box["min"], cell_box["max"])
    upper_bounds = np.array(
        [
            np.maximum(max_to_cell, max_distances(low, high)).min()
            for low, high in zip(lows, highs)
        ]
    )
    return partners.select(["tree", "cell", "partner"]).filter(
        upper_bounds + _DISTANCE_MARGIN_KM > box_distances
    )


def _local_spanning_trees(members: DataFrame) -> DataFrame:
    schema = members.selectExpr(
        "0L AS metres", "site AS first", "site AS second", "tree"
    ).schema
    return (
        members.repartition(task_count(members), "tree", "pair")
        .groupBy("tree", "pair")
        .applyInArrow(_prim_mst, schema)
    )


def _prim_mst(members: pa.Table) -> pa.Table:
    sites = members["site"].combine_chunks().sort(by="name", null_placement="at_start")
    latitudes, longitudes = (
        np.radians(sites.field(name).to_numpy()) for name in POSITION_COLUMNS
    )
    n, current = len(sites), 0
    unvisited, best_edges, mst_edges = (
        np.arange(1, n),
        np.full(n - 1, np.iinfo(np.int64).max),
        [],
    )
    while len(unvisited):
        hav_lat, hav_lon = (
            np.sin((angles[unvisited] - angles[current]) / 2) ** 2
            for angles in (latitudes, longitudes)
        )
        haversine = (
            hav_lat
            + np.cos(latitudes[unvisited]) * np.cos(latitudes[current]) * hav_lon
        ).clip(max=1)
        metres = (2000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) + 0.5).astype(
            np.int64
        )
        # Pack each edge's distance and both endpoint indices into a single integer sort key.
        best_edges = np.minimum(
            best_edges,
            (metres * n + unvisited.clip(max=current)) * n
            + unvisited.clip(min=current),
        )
        nearest = best_edges.argmin()
        mst_edges.append(best_edges[nearest])
        current, unvisited, best_edges = (
            unvisited[nearest],
            np.delete(unvisited, nearest),
            np.delete(best_edges, nearest),
        )
    metres, endpoints = np.divmod(np.array(mst_edges, np.int64), n * n)
    first, second = map(sites.take, np.divmod(endpoints, n))
    return pa.table(
        {
            "metres": metres,
            "first": first,
            "second": second,
            "tree": members["tree"][1:],
        }
    )
