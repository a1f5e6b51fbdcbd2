"""Validation and standardization of map features.

Every geometry is normalized to ``polygons``: a list of polygons, each a list of rings, each a list of positions. A
Polygon becomes a one-element list, and a Point becomes a single ring with one position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.functions.coordinates import (
    DEGREES_CRS,
    MERCATOR_CRS,
    position_in_degrees,
)
from linefill.functions.text import normalize_whitespace_or_null
from linefill.operators.projection import with_columns_once
from linefill.sources.geojson import FEATURE_KEY, JSON_NUMBER
from linefill.storage.scratch import materialize

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def _list_pattern(item: str) -> str:
    return rf"\[(?:{item},?)*+\]"


# Geometry type -> (regex for its coordinate nesting, with P for a position; extra brackets to reach ``polygons``).
_NESTING = {
    "Point": ("P", 3),
    "Polygon": (_list_pattern(_list_pattern("P")), 1),
    "MultiPolygon": (_list_pattern(_list_pattern(_list_pattern("P"))), 0),
}
_VALIDATION_ERROR_EXPR = f"""
    CASE WHEN geometry IS NULL THEN 'null_geometry'
         WHEN IF(geometry_role = 'corridor', geometry_type IN ('Polygon', 'MultiPolygon'), geometry_type = 'Point')
              IS NOT TRUE THEN 'wrong_type'
         WHEN position_count = 0 THEN 'empty_geometry'
         WHEN source_crs NOT IN ('{DEGREES_CRS}', '{MERCATOR_CRS}') THEN 'unknown_crs'
         WHEN polygons IS NULL OR exists(flatten(flatten(polygons)), p -> abs(p[0]) > 180 OR abs(p[1]) > 90)
              THEN 'bad_position'
         WHEN geometry_role = 'corridor' AND exists(flatten(source_polygons), ring ->
              size(ring) < 4 OR slice(get(ring, 0), 1, 2) != slice(try_element_at(ring, -1), 1, 2)) THEN 'bad_ring'
    END"""


def check_geometries(features: DataFrame) -> DataFrame:
    """Add ``source_polygons``, ``polygons`` in degrees, and the first row-level validation error as ``problem``."""
    structure = (
        rf"regexp_replace(coordinates, r'\[{JSON_NUMBER}(?:,{JSON_NUMBER})++\]', 'P')"
    )
    cases = " ".join(
        rf"WHEN geometry_type = '{name}' AND {structure} RLIKE r'^{pattern}\z' "
        f"THEN concat('{'[' * depth}', coordinates, '{']' * depth}')"
        for name, (pattern, depth) in _NESTING.items()
    )
    parsed = with_columns_once(
        features,
        {"source_polygons": F.from_json(F.expr(f"CASE {cases} END"), POLYGONS_TYPE)},
    )

    def ring_to_degrees(ring: Column) -> Column:
        return F.transform(
            ring, lambda position: position_in_degrees(position, "source_crs")
        )

    polygons = F.transform(
        "source_polygons", lambda rings: F.transform(rings, ring_to_degrees)
    )
    return with_columns_once(parsed, {"polygons": polygons}).withColumn(
        "problem", F.expr(_VALIDATION_ERROR_EXPR)
    )


def validate_features(features: DataFrame) -> DataFrame:
    """Run ``check_geometries``, then flag corridors with self-intersecting rings."""
    checked = materialize(check_geometries(features).drop("coordinates"))
    invalid = _find_self_intersections(
        checked.filter("problem IS NULL AND geometry_role = 'corridor'")
    )
    return (
        checked.join(
            materialize(invalid.selectExpr("*", "'self_crossing' AS crossing")),
            list(FEATURE_KEY),
            "left",
        )
        .withColumn("problem", F.coalesce("problem", "crossing"))
        .drop("crossing")
    )


def get_valid_corridors(features: DataFrame) -> DataFrame:
    """Return the corridor features that pass validation, with their ``polygons`` in degrees."""
    return validate_features(features.filter("geometry_role = 'corridor'")).filter(
        "problem IS NULL"
    )


def get_valid_facilities(features: DataFrame) -> DataFrame:
    """Return the facility features that pass validation, with normalized attributes and coordinates in degrees."""
    return (
        check_geometries(features.filter("geometry_role = 'facility'"))
        .filter("problem IS NULL")
        .withColumns(
            {
                "name": normalize_whitespace_or_null("name"),
                "facility_type": normalize_whitespace_or_null("feature_type"),
                "project_status": normalize_whitespace_or_null("status"),
                "longitude": F.expr("get(flatten(flatten(flatten(polygons))), 0)"),
                "latitude": F.expr("get(flatten(flatten(flatten(polygons))), 1)"),
            }
        )
    )


def bounding_box_exprs(positions: str) -> list[str]:
    """Return SQL expressions for the four bounding box columns of an array of positions."""
    return [
        f"array_{bound}(transform({positions}, p -> p[{index}])) AS {bound}_{axis}"
        for bound in ("min", "max")
        for index, axis in enumerate(("longitude", "latitude"))
    ]


def _find_self_intersections(features: DataFrame) -> DataFrame:
    """Return the keys of features in which two edges of a ring intersect at a point interior to both.

    This is a spatial self-join on a hierarchical grid. Each edge's ``home`` level is the finest grid whose cells are
    wide enough to fit it, and the edge is replicated to the coarser levels used by other edges of its ring. At each
    level it overlaps at most four cells and is compared only with the edges there whose ``home`` is that level, so a
    few long edges never force all the short ones to be compared with each other.
    """
    # Cell widths are powers of two, so dividing coordinates by them is exact in floating point.
    width = (
        "pow(4, floor(log(4, greatest(abs(b[0] - a[0]), abs(b[1] - a[1]), 1e-9))) + 1)"
    )
    edges = f"""
        zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (a, b) -> struct(
            a[0] AS ax, a[1] AS ay, b[0] AS bx, b[1] AS by, {width} AS home))"""
    grid_edges = (
        features.selectExpr(
            *FEATURE_KEY, "posexplode(flatten(source_polygons)) AS (ring_no, ring)"
        )
        .selectExpr(*FEATURE_KEY, "ring_no", f"{edges} AS edges")
        .selectExpr("*", "array_distinct(edges.home) AS widths")
        .selectExpr("* EXCEPT (edges)", "inline_outer(edges)")
        .filter("ax != bx OR ay != by")
        .selectExpr("* EXCEPT (widths)", "explode(widths) AS width")
        .filter("width >= home")
    )
    for axis in "xy":
        cells = f"sequence(floor(least(a{axis}, b{axis}) / width), floor(greatest(a{axis}, b{axis}) / width))"
        grid_edges = grid_edges.selectExpr("*", f"explode({cells}) AS cell_{axis}")

    cell_key = [*FEATURE_KEY, "ring_no", "width", "cell_x", "cell_y"]
    left = grid_edges.selectExpr(*cell_key, "ax", "ay", "bx", "by")
    home_level_edges = grid_edges.filter("width = home").select(left.columns)
    right = home_level_edges.toDF(
        *(f"other_{name}" for name in cell_key), "cx", "cy", "dx", "dy"
    )
    same_cell = " AND ".join(f"{name} = other_{name}" for name in cell_key)

    def orient(start: str, end: str, point: str) -> str:
        return f"sign(({end}x - {start}x) * ({point}y - {start}y) - ({end}y - {start}y) * ({point}x - {start}x))"

    intersects = f"{orient(*'abc')} * {orient(*'abd')} < 0 AND {orient(*'cda')} * {orient(*'cdb')} < 0"
    # Force a sort-merge join: Spark can't estimate the row count after the explodes and might broadcast this side.
    intersecting = left.join(
        right.hint("merge"), F.expr(f"{same_cell} AND {intersects}"), "left_semi"
    )
    return intersecting.select(*FEATURE_KEY).distinct()
