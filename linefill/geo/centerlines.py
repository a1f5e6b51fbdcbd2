"""Corridor centerlines for rendering and length measurement. They are derived and never replace the source geometry.

A corridor is a long, narrow polygon. Its outer ring is split at the two ends, each source vertex is connected to the
opposite side by the shortest cross-section that intersects no other, and the centerline runs through the midpoints of
the cross-sections. Cost scales with the vertex count, regardless of corridor width. Holes are ignored, and for a
branching corridor only the path between its two sharpest ends is found.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from linefill.functions.coordinates import DEGREES_CRS, distance_km
from linefill.sources.geojson import FEATURE_KEY

# Simplification keeps a vertex only if it deviates by more than this fraction of the corridor's width.
_SIMPLIFY_TOLERANCE = 0.02


def derive_centerlines(corridors_df: DataFrame) -> DataFrame:
    """Derive a GeoJSON MultiLineString (one line per polygon) and its ``length_km`` for each corridor feature."""

    def compute_length_km(line: Column) -> Column:
        segment_lengths = F.zip_with(
            F.slice(line, 1, F.size(line) - 1),
            F.slice(line, 2, F.size(line)),
            lambda start, end: distance_km(start[1], start[0], end[1], end[0]),
        )
        return F.aggregate(
            segment_lengths, F.lit(0.0), lambda acc, length: acc + length
        )

    return (
        corridors_df.withColumn("lines", _compute_centerlines_batch("polygons"))
        .withColumn(
            "length_km",
            F.aggregate(
                "lines", F.lit(0.0), lambda acc, line: acc + compute_length_km(line)
            ),
        )
        .selectExpr(
            *FEATURE_KEY,
            "feed_id",
            "source_object_id",
            "'centerline' AS geometry_role",
            "'derived_centerline' AS geometry_method",
            "'derived' AS accuracy_class",
            f"'{DEGREES_CRS}' AS crs",
            "size(lines) AS line_count",
            "length_km",
            "to_json(named_struct('type', 'MultiLineString', 'coordinates', lines)) AS geometry",
        )
    )


def compute_centerline(ring: np.ndarray) -> np.ndarray:
    """Compute the centerline of a closed ring of ``[longitude, latitude]`` vertices."""
    origin = ring[0]
    scale = np.array([max(math.cos(math.radians(ring[:, 1].mean())), 1e-6), 1.0])
    projected = (ring - origin) * scale
    arc_lengths = np.concatenate(
        [[0.0], np.cumsum(np.hypot(*np.diff(projected, axis=0).T))]
    )
    perimeter = arc_lengths[-1]
    if perimeter == 0:
        return ring[:2]

    def interpolate(distances: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.interp(distances % perimeter, arc_lengths, axis)
                for axis in projected.T
            ]
        )

    doubled_area = abs(
        np.dot(projected[:-1, 0], projected[1:, 1])
        - np.dot(projected[1:, 0], projected[:-1, 1])
    )
    width = max(doubled_area / perimeter, perimeter * 1e-12)

    # The ring doubles back at a corridor end, so points at equal offsets before and after it are close together.
    # Candidate ends are vertices, edge midpoints, and points half a width from a vertex.
    candidates = (
        np.concatenate(
            [
                arc_lengths,
                (arc_lengths[:-1] + arc_lengths[1:]) / 2,
                arc_lengths + width / 2,
                arc_lengths - width / 2,
            ]
        )
        % perimeter
    )
    offsets = np.linspace(0, min(4 * width, perimeter / 4), 9)[1:]
    separation = sum(
        np.hypot(
            *(interpolate(candidates + offset) - interpolate(candidates - offset)).T
        )
        ** 2
        for offset in offsets
    )
    start = candidates[np.argmin(separation)]
    from_start = (candidates - start) % perimeter
    from_halfway = np.abs(from_start - perimeter / 2)
    end_offset = from_start[
        np.argmin(
            np.where(
                from_halfway <= max(perimeter / 4, from_halfway.min()),
                separation,
                np.inf,
            )
        )
    ]

    def extract_side(first: float, last: float) -> np.ndarray:
        margin = min(width, (last - first) / 3)
        vertex_offsets = (arc_lengths - start) % perimeter
        inner_offsets = np.unique(
            vertex_offsets[
                (vertex_offsets > first + margin) & (vertex_offsets < last - margin)
            ]
        )
        return interpolate(
            start + np.concatenate([[first + margin], inner_offsets, [last - margin]])
        ) @ [1, 1j]

    midpoints = _cross_section_midpoints(
        extract_side(0, end_offset).tolist(),
        extract_side(end_offset, perimeter)[::-1].tolist(),
    )
    return (
        _simplify_line(
            np.column_stack([midpoints.real, midpoints.imag]),
            _SIMPLIFY_TOLERANCE * width,
        )
        / scale
        + origin
    )


def _cross_section_midpoints(left: list[complex], right: list[complex]) -> np.ndarray:
    """Return the midpoints of the cross-sections between two sides.

    Traverses both sides from their common start, advancing to whichever next vertex gives the shorter cross-section.
    """
    sections, i, j = [(left[0], right[0])], 1, 1
    while i < len(left) and j < len(right):
        left_point, right_point = sections[-1]
        left_candidate = (
            left[i],
            _nearest_point_on_segment(right_point, right[j], left[i]),
        )
        right_candidate = (
            _nearest_point_on_segment(left_point, left[i], right[j]),
            right[j],
        )
        if abs(left_candidate[0] - left_candidate[1]) <= abs(
            right_candidate[0] - right_candidate[1]
        ):
            sections.append(left_candidate)
            i += 1
        else:
            sections.append(right_candidate)
            j += 1
    return np.mean([*sections, (left[-1], right[-1])], axis=1)


def _nearest_point_on_segment(start: complex, end: complex, point: complex) -> complex:
    return (
        start
        if start == end
        else start
        + (end - start) * min(max(((point - start) / (end - start)).real, 0), 1)
    )


def _simplify_line(line: np.ndarray, tolerance: float) -> np.ndarray:
    """Drop vertices that deviate by at most ``tolerance``, using the Douglas-Peucker algorithm (1973)."""
    kept_indices = [0, len(line) - 1]
    stack = [(0, len(line) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        chord = line[last] - line[first]
        offsets = line[first + 1 : last] - line[first]
        projections = np.clip(offsets @ chord / max(chord @ chord, 1e-300), 0, 1)
        deviations = np.hypot(*(offsets - np.outer(projections, chord)).T)
        if deviations.max() > tolerance:
            kept_indices.append(first + 1 + int(deviations.argmax()))
            stack += [(first, kept_indices[-1]), (kept_indices[-1], last)]
    return line[sorted(kept_indices)]


@F.arrow_udf(ArrayType(ArrayType(ArrayType(DoubleType()))))
def _compute_centerlines_batch(shapes: pa.Array) -> pa.Array:
    lines = [
        [
            compute_centerline(np.array(rings[0])).tolist()
            for rings in shape.as_py()
            if rings
        ]
        for shape in shapes
    ]
    return pa.array(lines, pa.list_(pa.list_(pa.list_(pa.float64()))))
