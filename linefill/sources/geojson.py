"""Parse GeoJSON feature collections stored as text. Geometry is kept as JSON text to support mixed geometry types.

Each layer is split into one JSON string per feature; these are then repartitioned and parsed individually. Large layers
are split in parallel, as described in ``json_blocks``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.functions.coordinates import DEGREES_CRS
from linefill.functions.json_values import parse_json_fields, parse_json_strict
from linefill.operators.projection import with_columns_once
from linefill.operators.skew import broadcast_or_salted_join
from linefill.operators.slices import repartition_by_key_slice
from linefill.sources.byte_ranges import split_by_size
from linefill.sources.json_blocks import read_in_blocks
from linefill.storage.scratch import materialize

# Matches a number in the compact JSON that Spark writes.
JSON_NUMBER = r"-?[0-9][0-9.eE+-]*+"
FEATURE_KEY = ("layer_id", "feature_no")
_FEATURES_PER_SLICE = 100


def open_layers(
    geo_layers: DataFrame, stored_ranges: DataFrame | None = None
) -> DataFrame:
    """Parse each layer's ``source_crs`` and ``features``. The latter is null unless it is a valid FeatureCollection.

    A large layer produces one row per block of features, offset by ``features_before``; see ``first_block_per_layer``.
    """
    small_layers, ranges = split_by_size(
        geo_layers, "layer_id", "geojson", stored_ranges
    )
    document = parse_json_strict(
        "geojson", "type string, crs string, features array<string>"
    )
    blocks = with_columns_once(small_layers, {"geojson": document}).selectExpr(
        "* EXCEPT (geojson)",
        "geojson.type",
        "geojson.crs",
        "geojson.features",
        "0L AS block_no",
        "0L AS items_before",
    )
    if ranges is not None:
        large_layer_blocks = read_in_blocks(
            ranges, "layer_id", ("type", "crs"), "features"
        )
        blocks = blocks.unionByName(
            broadcast_or_salted_join(
                large_layer_blocks,
                materialize(geo_layers.drop("geojson")),
                ["layer_id"],
            )
        )
    return blocks.selectExpr(
        "* EXCEPT (type, crs, features, items_before)",
        "items_before AS features_before",
        "IF(type = 'FeatureCollection', features, NULL) AS features",
        f"coalesce(get_json_object(crs, '$.properties.name'), '{DEGREES_CRS}') AS source_crs",
    )


def first_block_per_layer(blocks: DataFrame) -> DataFrame:
    """Return the first block of each parsed layer, which has all layer metadata but not the later blocks' features."""
    return blocks.filter("block_no = 0")


def layer_features(layers: DataFrame) -> DataFrame:
    """Explode parsed layers into one row per feature, with ``properties``, ``geometry`` and ``coordinates`` as JSON."""
    return _parse_features(
        layers.selectExpr(
            "* EXCEPT (features)", "posexplode(features) AS (index, feature)"
        )
    )


def geometry_types(layers: DataFrame) -> DataFrame:
    """Summarize each parsed layer: whether it is readable, its feature count and its geometry types."""
    blocks = layers.selectExpr(
        "layer_id", "features_before", "features", "features IS NOT NULL AS readable"
    )
    raw_features = blocks.selectExpr(
        "* EXCEPT (features)", "posexplode_outer(features) AS (index, feature)"
    )
    return (
        _parse_features(raw_features)
        .groupBy("layer_id", "readable", "geometry_type")
        .agg(
            F.expr("count(feature_no) AS features"),
            F.expr("min(feature_no) AS first_feature"),
        )
        .groupBy("layer_id", "readable")
        .agg(
            F.expr("sum(features) AS feature_count"),
            F.expr("count(geometry_type) AS type_count"),
            F.expr(
                "min_by(geometry_type, first_feature) FILTER (WHERE geometry_type IS NOT NULL) AS geometry_type"
            ),
        )
        .selectExpr("*", "type_count > 1 AS mixed")
    )


def _parse_features(raw_features: DataFrame) -> DataFrame:
    indexed = raw_features.withColumn(
        "index", F.expr("int(features_before + index)")
    ).drop("features_before", "block_no")
    repartitioned = repartition_by_key_slice(
        indexed, "layer_id", "index", _FEATURES_PER_SLICE
    )
    parsed = with_columns_once(
        repartitioned,
        {"feature": parse_json_fields("feature", "properties string, geometry string")},
    )
    nested_columns = {
        "known": parse_json_fields(
            "feature.properties",
            "OBJECTID_1 variant, NAME string, TYPE string, STATUS string",
        ),
        "shape": parse_json_fields(
            "feature.geometry", "type string, coordinates string, geometries string"
        ),
    }
    position_pattern = rf"\[{JSON_NUMBER}(?:,{JSON_NUMBER})*+\]"
    return (
        with_columns_once(parsed, nested_columns)
        .selectExpr(
            "*",
            "index + 1 AS feature_no",
            "try_variant_get(known.OBJECTID_1, '$', 'bigint') AS source_object_id",
            "known.NAME AS name",
            "known.TYPE AS feature_type",
            "known.STATUS AS status",
            "shape.type AS geometry_type",
            "feature.properties",
            "feature.geometry",
            """IF(contains(feature.geometry, '"coordinates":"'), NULL, shape.coordinates) AS coordinates""",
        )
        .selectExpr(
            "* EXCEPT (index, feature, known, shape)",
            f"bigint(regexp_count(coalesce(coordinates, shape.geometries, ''), r'{position_pattern}')) AS position_count",
        )
    )
