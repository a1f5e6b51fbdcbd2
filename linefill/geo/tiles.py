"""Web map tiles: features clipped to the Web Mercator tile grid at each zoom level.

Corridors are clipped recursively from each tile into its four children, so a geometry is never tested against a tile
whose parent it doesn't intersect. The pieces are repartitioned every few zoom levels, so one huge corridor is spread
across tasks.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linefill.geo.shapes import POLYGONS_TYPE
from linefill.operators.keys import union_by_name
from linefill.operators.sizing import tasks_for_bytes, total
from linefill.operators.skew import broadcast_or_salted_join, task_count
from linefill.sources.geojson import FEATURE_KEY
from linefill.storage.scratch import materialize

TILE_KEY = ("zoom", "tile_x", "tile_y")
TILE_EXTENT = 4096
MAX_ZOOM = 12
MAX_LATITUDE = 85.05
# A tile with more GeoJSON than this, as expected at the lowest zoom levels, is split across multiple records.
MAX_RECORD_BYTES = 16 << 20

_ZOOMS_PER_PASS = 6
_PIECES_PER_BATCH = 500
_PIECE_SCHEMA = (
    "zoom int, tile_x int, tile_y int, layer_id bigint, feature_no int, area double, geometry string, "
    f"polygons {POLYGONS_TYPE}"
)
# Areas below this many square tile units may be floating-point error.
_AREA_EPSILON = 1e-6

# A list of polygons, each an outer ring followed by its holes. A ring is an array of positions with no closing vertex.
Shape = list[list[np.ndarray]]


def assign_facilities_to_tiles(
    facilities: DataFrame, deepest_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Assign each point one ``TILE_KEY`` and tile-local ``geometry`` per zoom. Points on a border go east or south."""
    x, y = (
        f"{coord} * pow(2, zoom)"
        for coord in _normalized_mercator_exprs("longitude", "latitude")
    )
    position = f"array((x - tile_x) * {TILE_EXTENT}, (y - tile_y) * {TILE_EXTENT})"
    return (
        facilities.selectExpr("*", f"explode(sequence(0, {deepest_zoom})) AS zoom")
        .selectExpr(*FEATURE_KEY, "zoom", f"{x} AS x", f"{y} AS y")
        .selectExpr(
            "*",
            *(
                f"least(int({axis}), shiftleft(1, zoom) - 1) AS tile_{axis}"
                for axis in "xy"
            ),
        )
        .selectExpr(
            *TILE_KEY,
            *FEATURE_KEY,
            f"to_json(struct('Point' AS type, {position} AS coordinates)) AS geometry",
        )
    )


def clip_corridors_to_tiles(
    corridors: DataFrame, deepest_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Clip each corridor to the tiles it overlaps, returning the exact ``area`` and simplified ``geometry`` in each."""
    x, y = (
        f"{coord} * {TILE_EXTENT}"
        for coord in _normalized_mercator_exprs("p[0]", "p[1]")
    )
    ring = f"transform(slice(ring, 2, size(ring)), p -> array({x}, {y}))"
    projected = (
        f"transform(polygons, rings -> transform(rings, ring -> {ring})) AS polygons"
    )
    pending = corridors.selectExpr(
        *(f"0 AS {name}" for name in TILE_KEY), *FEATURE_KEY, projected
    )
    pieces = []
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))
    for until in range(
        deepest_zoom % _ZOOMS_PER_PASS + 1, deepest_zoom + 2, _ZOOMS_PER_PASS
    ):
        shuffled = pending.repartition(task_count(pending), *TILE_KEY, *FEATURE_KEY)
        clipped = materialize(
            shuffled.mapInArrow(
                partial(_clip_batches, schema, until, deepest_zoom), _PIECE_SCHEMA
            )
        )
        pieces.append(clipped.where("polygons IS NULL").drop("polygons"))
        pending = clipped.where("polygons IS NOT NULL").drop("area", "geometry")
    return union_by_name(pieces)


def build_tile_records(
    pieces: DataFrame, record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Aggregate each tile into a ``geojson`` FeatureCollection, using the pieces' other columns as properties.

    A tile larger than ``record_bytes`` is hash-partitioned into several ``parts``, numbered from 0 in ``part``.

    The output is sorted by ``TILE_KEY``. Range partitioning is applied to the features before aggregation to avoid
    skew: the few tiles at low zoom levels hold as many features as the many tiles at high ones.
    """
    properties = ", ".join(
        name for name in pieces.columns if name not in (*TILE_KEY, "geometry")
    )
    feature = f"""'{{"type":"Feature","properties":' || to_json(struct({properties})) || ',"geometry":' || geometry"""
    features = materialize(
        pieces.selectExpr(*TILE_KEY, *FEATURE_KEY, f"{feature} || '}}' AS feature")
    )
    sizes = materialize(
        features.groupBy(*TILE_KEY).agg(F.expr("sum(octet_length(feature)) AS bytes"))
    )
    oversized = sizes.selectExpr(
        *TILE_KEY, f"ceil(bytes / {record_bytes}) AS parts"
    ).where("parts > 1")
    features_json = f"array_join(sort_array(collect_list(struct({', '.join(FEATURE_KEY)}, feature))).feature, ',')"
    return (
        broadcast_or_salted_join(features, materialize(oversized), TILE_KEY, "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64(*FEATURE_KEY), "parts"))
        .repartitionByRange(
            tasks_for_bytes(features, total(sizes, "bytes")), *TILE_KEY, "part"
        )
        .groupBy(*TILE_KEY, "part", "parts")
        .agg(
            F.expr(
                f"""'{{"type":"FeatureCollection","features":[' || {features_json} || ']}}' AS geojson"""
            )
        )
        .sortWithinPartitions(*TILE_KEY, "part")
    )


def _normalized_mercator_exprs(longitude: str, latitude: str) -> tuple[str, str]:
    """Return SQL expressions for Web Mercator x (eastward) and y (southward), normalized to [0, 1]."""
    clamped = f"greatest(least({latitude}, {MAX_LATITUDE}D), -{MAX_LATITUDE}D)"
    return (
        f"(({longitude} + 180) / 360)",
        f"((1 - asinh(tan(radians({clamped}))) / pi()) / 2)",
    )


def _clip_batches(
    schema: pa.Schema, until: int, deepest_zoom: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield finished pieces for zoom levels below ``until``, and the ``polygons`` at ``until`` for the next pass."""

    def subdivide(
        zoom: int, x: int, y: int, key: list[int], shape: Shape
    ) -> Iterator[tuple]:
        if not (
            shape := _filter_visible_rings(
                shape, _AREA_EPSILON / 4 ** (deepest_zoom - zoom)
            )
        ):
            return
        if zoom == until:
            yield zoom, x, y, *key, None, None, [
                [ring.tolist() for ring in rings] for rings in shape
            ]
            return
        if (
            area := sum(
                _ring_area(outer) - sum(map(_ring_area, holes))
                for outer, *holes in shape
            )
        ) > _AREA_EPSILON:
            geometry = {
                "type": "MultiPolygon",
                "coordinates": [list(map(_simplify_ring, rings)) for rings in shape],
            }
            yield zoom, x, y, *key, area, json.dumps(geometry, separators=",:"), None
        for dx in range(2 if zoom < deepest_zoom else 0):
            half = _clip_to_half_tile(shape, 0, dx)
            for dy in (0, 1):
                yield from subdivide(
                    zoom + 1,
                    2 * x + dx,
                    2 * y + dy,
                    key,
                    _clip_to_half_tile(half, 1, dy),
                )

    def iter_pieces() -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_struct_array():
                zoom, x, y, *key, polygons = row.as_py().values()
                yield from subdivide(
                    zoom,
                    x,
                    y,
                    key,
                    [list(map(np.array, rings)) for rings in polygons if rings],
                )

    for rows in batched(iter_pieces(), _PIECES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _clip_to_half_tile(shape: Shape, axis: int, side: int) -> Shape:
    """Clip a shape to half a tile (Sutherland and Hodgman, 1974) and rescale it to a full tile along ``axis``."""

    def clip_ring(ring: np.ndarray) -> np.ndarray:
        offsets = ring[:, axis] - TILE_EXTENT / 2
        inside = offsets >= 0 if side else offsets <= 0
        if inside.any() and not inside.all():
            starts = np.flatnonzero(inside != np.roll(inside, -1))
            edges = ring[(starts + 1) % len(ring)] - ring[starts]
            crossings = (
                ring[starts] - edges * (offsets[starts] / edges[:, axis])[:, None]
            )
            crossings[:, axis] = TILE_EXTENT / 2
            ring = np.insert(ring, starts + 1, crossings, axis=0)
            inside = np.insert(inside, starts + 1, True)
        clipped = ring[inside]
        clipped[:, axis] = 2 * clipped[:, axis] - side * TILE_EXTENT
        return clipped

    return [list(map(clip_ring, rings)) for rings in shape]


def _filter_visible_rings(shape: Shape, min_area: float) -> Shape:
    """Drop rings no larger than ``min_area``, and polygons with a hole that covers the whole tile."""
    return [
        [outer, *(hole for hole in holes if _ring_area(hole) > min_area)]
        for outer, *holes in shape
        if _ring_area(outer) > min_area
        and all(_ring_area(hole) < TILE_EXTENT**2 - _AREA_EPSILON for hole in holes)
    ]


def _ring_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[:1]).T
    return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _simplify_ring(ring: np.ndarray) -> list[list[float]]:
    """Drop vertices in the same unit cell as both neighbours, keeping at least three, and close the ring."""
    cells = np.floor(np.concatenate([ring[-1:], ring, ring[:1]]))
    cell_changed = (cells[1:] != cells[:-1]).any(axis=1)
    keep_mask = cell_changed[1:] | cell_changed[:-1]
    keep_mask[:: len(ring) // 3] = True
    positions = ring[keep_mask].round(3).tolist()
    return [*positions, positions[0]]
