"""Geospatial jobs that curate map layers and match reported key points to them."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.analytics.catalog import build_pipeline_catalog
from linefill.facts.flow import IS_EXPORT_OR_MIXED
from linefill.facts.published import (
    get_current_product_flows,
    get_current_product_flows_and_capacity,
    build_flow_and_capacity,
)
from linefill.functions.coordinates import DEGREES_CRS, distance_km
from linefill.functions.labels import with_line_names
from linefill.geo import locations, shapes, tiles
from linefill.geo.centerlines import derive_centerlines
from linefill.geo.layer_store import LayerStore
from linefill.geo.locations import LOCATION_KEY
from linefill.operators.keys import union_by_name
from linefill.operators.proximity import POSITION_COLUMNS, nearest_within
from linefill.operators.skew import broadcast_or_salted_join
from linefill.operators.spanning import spanning_tree_edges
from linefill.session import run_concurrently
from linefill.sources.geojson import (
    FEATURE_KEY,
    geometry_types,
    layer_features,
    first_block_per_layer,
    open_layers,
)
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import throughput

# Maximum distance for matching a key point to a facility.
FACILITY_RADIUS_KM = 10


def read_geojson_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every map layer into one row per feature, for any geometry type, and report unreadable layers."""
    layers_df = _load_layers(Inputs(spark, input_dir))
    unreadable_df = (
        first_block_per_layer(layers_df)
        .filter("features IS NULL")
        .select("layer_id", "feed_id", "provider")
    )
    Outputs(spark, output_dir).table("reports/unreadable_layers", "json").write(
        unreadable_df
    )
    return layer_features(layers_df).select(
        *FEATURE_KEY,
        "feed_id",
        "source_object_id",
        "name",
        "source_crs",
        "geometry_type",
        "position_count",
    )


def layer_geometry_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each map layer is readable and contains a single geometry type."""
    return geometry_types(_load_layers(Inputs(spark, input_dir)))


def validate_geometry(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feature's first validation error, and quarantine invalid features with their source geometry."""
    validated_df = shapes.validate_features(_load_features(Inputs(spark, input_dir)))
    invalid_df = validated_df.filter("problem IS NOT NULL").select(
        *FEATURE_KEY, "feed_id", "problem", "source_crs", "geometry"
    )
    Outputs(spark, output_dir).table("quarantine/geometry").write(invalid_df)
    return validated_df.selectExpr(*FEATURE_KEY, "problem", "problem IS NULL AS valid")


def curate_corridors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each source corridor to its pipeline and record its provenance, leaving the geometry unchanged."""
    inputs = Inputs(spark, input_dir)
    corridors_df = _with_line_names(
        _load_features(inputs).filter("geometry_role = 'corridor'"), inputs
    ).selectExpr(
        *FEATURE_KEY,
        "pipeline_id",
        "pipeline_name",
        "provider AS source_name",
        "source_object_id",
        "source_crs",
        "geometry_role",
        "'source_vector' AS geometry_method",
        "'authoritative' AS accuracy_class",
        "geometry",
    )
    return _stored(corridors_df, Outputs(spark, output_dir), "source_corridors")


def standardize_corridors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid corridors as multipolygons in degrees with bounding boxes, separately from the source geometry."""
    corridors_df = (
        shapes.get_valid_corridors(_load_features(Inputs(spark, input_dir)))
        .selectExpr("*", "flatten(flatten(polygons)) AS positions")
        .selectExpr(
            *FEATURE_KEY,
            "feed_id",
            "source_crs",
            f"'{DEGREES_CRS}' AS crs",
            "size(polygons) AS polygon_count",
            "aggregate(polygons, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS hole_count",
            "CAST(size(positions) AS bigint) AS position_count",
            *shapes.bounding_box_exprs("positions"),
            "to_json(named_struct('type', 'MultiPolygon', 'coordinates', polygons)) AS geometry",
        )
    )
    return _stored(corridors_df, Outputs(spark, output_dir), "standard_corridors")


def corridor_centerlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a centerline for each valid corridor, stored separately from the source geometry and marked as derived."""
    centerlines_df = derive_centerlines(
        shapes.get_valid_corridors(_load_features(Inputs(spark, input_dir)))
    )
    return _stored(centerlines_df, Outputs(spark, output_dir), "centerlines")


def curate_facilities(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the facility table: valid points in degrees, with their source attributes and pipeline ID."""
    inputs = Inputs(spark, input_dir)
    facilities_df = _with_line_names(
        shapes.get_valid_facilities(_load_features(inputs)), inputs
    ).selectExpr(
        *FEATURE_KEY,
        "feed_id",
        "pipeline_id",
        "provider AS source_name",
        "source_object_id",
        "name",
        "facility_type",
        "project_status",
        "longitude",
        "latitude",
    )
    return _stored(facilities_df, Outputs(spark, output_dir), "facilities")


def refresh_layers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    run_type: str = "forced",
    retrieved_at: datetime | None = None,
) -> DataFrame:
    """Record the input layers in the ledger as one run, validate them and publish them as GeoParquet tables.

    Returns one row per layer. A layer's latest retrieval takes precedence regardless of run order, and rerunning
    the same run is idempotent. ``run_id`` defaults to a random UUID and ``retrieved_at`` to the current time.
    """
    inputs = Inputs(spark, input_dir)
    store = LayerStore(Outputs(spark, output_dir))
    run_metadata = (
        run_id or str(uuid.uuid4()),
        run_type,
        retrieved_at or datetime.now(UTC),
    )
    store.record(inputs["geo_layers"], inputs.or_none("file_ranges"), *run_metadata)
    store.publish(inputs["feed_contracts"])
    status_expr = "CASE WHEN missing THEN 'file_missing' WHEN readable THEN 'published' ELSE 'file_unreadable' END AS status"
    layers_df = inputs["geo_layers"].selectExpr(
        "* EXCEPT (geojson)", "geojson IS NULL AS missing"
    )
    return (
        _with_line_names(layers_df, inputs)
        .join(store.summary(), "layer_id", "left")
        .fillna(0)
        .selectExpr(
            "layer_id",
            "pipeline_id",
            "provider AS source_name",
            status_expr,
            "retrievals",
            "run_id",
            "run_type",
            "date_retrieved_utc",
            "published_features",
            "quarantined_features",
            "position_count",
        )
    )


def publish_map_tiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    deepest_zoom: int = tiles.MAX_ZOOM,
) -> DataFrame:
    """Split all valid corridors and facilities into web map tiles, so that clients load only the visible area.

    Overwrites ``geo/tiles`` with one feature collection per tile, sorted by zoom level and tile position. Each
    feature includes its pipeline and source. Returns one row per tile and feature, with coordinates in tile units
    from the north-west corner.
    """
    inputs = Inputs(spark, input_dir)
    features_df = _load_features(inputs)
    tiled_dfs = run_concurrently(
        spark,
        lambda: tiles.clip_corridors_to_tiles(
            shapes.get_valid_corridors(features_df), deepest_zoom
        ),
        lambda: materialize(
            tiles.assign_facilities_to_tiles(
                shapes.get_valid_facilities(features_df), deepest_zoom
            )
        ),
    )
    layers_df = materialize(
        _with_line_names(inputs["geo_layers"].drop("geojson"), inputs)
    )
    tile_features_df = broadcast_or_salted_join(
        union_by_name(tiled_dfs), layers_df, ["layer_id"]
    ).selectExpr(
        *tiles.TILE_KEY,
        *FEATURE_KEY,
        "geometry_role",
        "pipeline_id",
        "provider AS source_name",
        "area",
        "geometry",
    )
    Outputs(spark, output_dir).export("geo/tiles", "parquet").replace(
        tiles.build_tile_records(tile_features_df)
    )
    return tile_features_df


def line_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pipeline catalog: each pipeline's ID, map and reporting coverage, and system utilization."""
    inputs = Inputs(spark, input_dir)
    deliveries_df = throughput.current_deliveries(inputs)
    (flow_df, capacity_df), features_df = run_concurrently(
        spark,
        lambda: build_flow_and_capacity(inputs, deliveries_df),
        lambda: shapes.validate_features(_load_features(inputs)),
    )
    valid_df = features_df.filter("problem IS NULL")
    catalog_df = materialize(
        build_pipeline_catalog(
            inputs["feed_contracts"], deliveries_df, flow_df, capacity_df, valid_df
        )
    )
    Outputs(spark, output_dir).export("geo/lines", "parquet").replace(catalog_df)
    return catalog_df


def key_point_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location table of reported key points, flagging duplicates and implausible coordinates."""
    flagged_df = locations.flag_suspect_locations(
        _load_locations(Inputs(spark, input_dir))
    )
    return _stored(flagged_df, Outputs(spark, output_dir), "locations")


def schematic_routes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Connect each pipeline's key points with a minimum spanning tree, so it can be drawn without a corridor.

    Edges are stored separately from all other geometry and labelled schematic: they do not represent the physical
    route and have no flow values. Locations at (0, 0) are placeholders and are excluded.
    """
    inputs = Inputs(spark, input_dir)
    edges_df, mapped_feeds_df = run_concurrently(
        spark,
        lambda: spanning_tree_edges(
            _load_locations(inputs).filter("latitude != 0 OR longitude != 0"),
            *LOCATION_KEY,
        ),
        lambda: shapes.get_valid_corridors(_load_features(inputs))
        .selectExpr("feed_id", "true AS mapped")
        .distinct(),
    )
    pipelines_df = materialize(
        with_line_names(inputs["feed_contracts"]).join(
            mapped_feeds_df, "feed_id", "left"
        )
    )
    length_km = distance_km(
        "first.latitude", "first.longitude", "second.latitude", "second.longitude"
    )
    endpoints_expr = "transform(array(first, second), place -> array(place.longitude, place.latitude))"
    joined_df = broadcast_or_salted_join(
        edges_df.withColumn("to_key_point", F.col("second.name")),
        pipelines_df,
        ["feed_id"],
    )
    routes_df = joined_df.withColumn("length_km", length_km).selectExpr(
        "feed_id",
        "first.name AS from_key_point",
        "to_key_point",
        "line_id AS pipeline_id",
        "length_km",
        "mapped IS NOT NULL AS has_corridor",
        "'schematic' AS geometry_method",
        "'approximate' AS accuracy_class",
        f"to_json(named_struct('type', 'LineString', 'coordinates', {endpoints_expr})) AS geometry",
    )
    return _stored(routes_df, Outputs(spark, output_dir), "schematic_routes")


def key_points_in_corridor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each reported key point lies inside its own pipeline's mapped corridor."""
    inputs = Inputs(spark, input_dir)
    return locations.locate_in_corridors(
        *run_concurrently(
            spark,
            lambda: _load_locations(inputs),
            lambda: shapes.get_valid_corridors(_load_features(inputs)),
        )
    )


def nearest_facility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each reported key point to the nearest mapped facility of any pipeline, keeping unmatched key points."""
    inputs = Inputs(spark, input_dir)
    facilities_df = shapes.get_valid_facilities(_load_features(inputs)).selectExpr(
        *POSITION_COLUMNS,
        *FEATURE_KEY,
        "name AS facility_name",
        "feed_id AS facility_feed_id",
    )
    facility_columns = [*FEATURE_KEY, "facility_name", "facility_feed_id"]
    return nearest_within(
        _load_locations(inputs), facilities_df, FACILITY_RADIUS_KM, facility_columns
    ).selectExpr(
        *LOCATION_KEY,
        *FEATURE_KEY,
        "facility_name",
        "distance_km",
        "facility_feed_id = feed_id AS same_line",
    )


def flow_map_points(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly flow map points and write them as newline-delimited GeoJSON, partitioned by month."""
    flows_df, capacity_df = get_current_product_flows_and_capacity(
        Inputs(spark, input_dir)
    )
    points_df = materialize(
        locations.build_map_points(
            flows_df, locations.build_key_point_locations(flows_df), capacity_df
        )
    )
    property_columns = ", ".join(
        name for name in points_df.columns if name not in POSITION_COLUMNS
    )
    features_df = points_df.hint("rebalance", "date").selectExpr(
        "'Feature' AS type",
        "named_struct('type', 'Point', 'coordinates', array(longitude, latitude)) AS geometry",
        f"struct({property_columns}) AS properties",
        "date AS month",
    )
    Outputs(spark, output_dir).table("geo/flow_points", "json", ("month",)).write(
        features_df
    )
    return points_df


def match_shared_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster nearby key points into hubs, across pipelines and name variants."""
    return locations.assign_hubs(_load_locations(Inputs(spark, input_dir)))


def transfers_to_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a schematic graph of pipelines that share hubs, with each one's distance to an exporting pipeline."""
    flows_df = get_current_product_flows(Inputs(spark, input_dir)).selectExpr(
        *LOCATION_KEY,
        *POSITION_COLUMNS,
        "key_point_original",
        f"throughput_m3_d > 0 AND {IS_EXPORT_OR_MIXED} AS exports",
    )
    flows_df = materialize(flows_df)
    return locations.build_transfer_network(
        locations.build_key_point_locations(flows_df), flows_df.filter("exports")
    )


def _load_layers(inputs: Inputs) -> DataFrame:
    return open_layers(inputs["geo_layers"], inputs.or_none("file_ranges"))


def _load_features(inputs: Inputs) -> DataFrame:
    return layer_features(_load_layers(inputs))


def _load_locations(inputs: Inputs) -> DataFrame:
    return locations.build_key_point_locations(get_current_product_flows(inputs))


def _with_line_names(features: DataFrame, inputs: Inputs) -> DataFrame:
    pipelines_df = with_line_names(inputs["feed_contracts"])
    return features.join(
        pipelines_df.selectExpr(
            "feed_id", "line_id AS pipeline_id", "line_name AS pipeline_name"
        ),
        "feed_id",
    )


def _stored(rows: DataFrame, outputs: Outputs, name: str) -> DataFrame:
    table = outputs.table(f"geo/{name}")
    table.write(rows)
    return table.latest(rows.schema)
