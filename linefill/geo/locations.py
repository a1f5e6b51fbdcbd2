"""Key-point locations and the data derived from them: corridor matches, hubs, networks and monthly map points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.facts.capacity import UTILIZATION
from linefill.functions.coordinates import distance_km
from linefill.functions.text import slugify
from linefill.geo.shapes import bounding_box_exprs
from linefill.operators.graph import connected_components, nearest_sources
from linefill.operators.keys import join_null_safe, with_group_aggregates
from linefill.operators.proximity import POSITION_COLUMNS, cluster_by_distance
from linefill.session import run_concurrently
from linefill.sources.geojson import FEATURE_KEY
from linefill.storage.scratch import materialize

LOCATION_KEY = ("feed_id", "key_point_standard")
# A location is implausible if any reported position is further than this from its most frequent one.
MAX_SHIFT_KM = 1
# Locations within this distance of each other are linked into the same hub.
HUB_LINK_DISTANCE_KM = 0.5
# Cell widths, in degrees, of the grids used for the point-in-polygon join. The last one covers the globe.
_CELL_DEGREES = (1 / 256, 1 / 32, 1 / 4, 2, 16, 512)


def build_key_point_locations(product_flows_df: DataFrame) -> DataFrame:
    """Build one row per feed and key point with its most frequent position and spelling, and its position spread."""
    observations_df = product_flows_df.groupBy(
        *LOCATION_KEY, *POSITION_COLUMNS, "key_point_original"
    ).agg(F.expr("count(*) AS seen"))
    location_window = Window.partitionBy(*LOCATION_KEY)
    frequencies_df = observations_df.withColumns(
        {
            "at_position": F.sum("seen").over(
                location_window.orderBy(*POSITION_COLUMNS).rangeBetween(0, 0)
            ),
            "so_spelled": F.sum("seen").over(
                location_window.orderBy("key_point_original").rangeBetween(0, 0)
            ),
        }
    )
    return materialize(
        frequencies_df.withColumn(
            "chosen",
            F.expr("min(struct(-at_position, latitude, longitude))").over(
                location_window
            ),
        )
        .withColumn(
            "position_no",
            F.dense_rank().over(location_window.orderBy(*POSITION_COLUMNS)),
        )
        .withColumn(
            "shift_km",
            distance_km(*POSITION_COLUMNS, "chosen.latitude", "chosen.longitude"),
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            F.expr(
                "min_by(key_point_original, struct(-so_spelled, key_point_original)) AS key_point_original"
            ),
            F.expr("min(chosen.latitude) AS latitude"),
            F.expr("min(chosen.longitude) AS longitude"),
            F.expr("sum(seen) AS observations"),
            F.expr("CAST(max(position_no) AS bigint) AS position_count"),
            F.expr("max(shift_km) AS max_shift_km"),
        )
    )


def flag_suspect_locations(locations_df: DataFrame) -> DataFrame:
    """Flag locations whose position is ``implausible`` or a ``duplicate`` of another in the same feed."""
    return with_group_aggregates(
        locations_df, ["feed_id", *POSITION_COLUMNS], "count(*) > 1 AS duplicate"
    ).selectExpr(
        *locations_df.columns,
        f"max_shift_km > {MAX_SHIFT_KM} OR latitude = 0 AND longitude = 0 AS implausible",
        "duplicate",
    )


def locate_in_corridors(locations_df: DataFrame, corridors_df: DataFrame) -> DataFrame:
    """Match each location to the corridor features of its own feed that contain it, if any.

    A feed may have very many points and polygons, so they are joined on grid cell. Each polygon is indexed in the
    finest grid whose cells are at least as large as its bounding box, so it overlaps at most four cells. Each point
    probes one cell per grid.
    """
    widths_expr = f"array({', '.join(f'{width}D' for width in _CELL_DEGREES)})"
    extent_expr = "greatest(max_longitude - min_longitude, max_latitude - min_latitude)"
    polygons_df = (
        corridors_df.selectExpr("feed_id", *FEATURE_KEY, "explode(polygons) AS rings")
        .selectExpr("*", *bounding_box_exprs("get(rings, 0)"))
        .selectExpr(
            "*",
            f"array_min(filter({widths_expr}, width -> width >= {extent_expr})) AS width",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(min_longitude / width), floor(max_longitude / width))) AS cell_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(min_latitude / width), floor(max_latitude / width))) AS cell_y",
        )
    )
    points_df = locations_df.selectExpr(
        *LOCATION_KEY, *POSITION_COLUMNS, f"explode({widths_expr}) AS width"
    ).selectExpr(
        "*", "floor(longitude / width) AS cell_x", "floor(latitude / width) AS cell_y"
    )
    # Ray casting: a point is inside a ring if an eastward ray from it crosses an odd number of edges.
    in_ring = """
        aggregate(sequence(1, size(ring) - 1), false, (inside, i) -> inside != (
            (ring[i][1] > latitude) != (ring[i - 1][1] > latitude)
            AND longitude < ring[i][0]
                + (ring[i - 1][0] - ring[i][0]) * (latitude - ring[i][1]) / (ring[i - 1][1] - ring[i][1])))"""
    in_bbox = "longitude BETWEEN min_longitude AND max_longitude AND latitude BETWEEN min_latitude AND max_latitude"
    in_outer_ring_only = (
        f"array_min(transform(rings, (ring, ring_no) -> {in_ring} = (ring_no = 0)))"
    )
    matches_df = (
        points_df.join(polygons_df, ["feed_id", "width", "cell_x", "cell_y"])
        .filter(f"IF({in_bbox}, {in_outer_ring_only}, false)")
        .select(*LOCATION_KEY, *FEATURE_KEY)
        .distinct()
        .groupBy(*LOCATION_KEY)
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("min(struct(layer_id, feature_no)) AS lowest"),
        )
    )
    corridor_feeds_df = materialize(
        corridors_df.selectExpr("feed_id", "true AS mapped").distinct()
    )
    return join_null_safe(
        locations_df.join(corridor_feeds_df, "feed_id", "left"),
        matches_df,
        LOCATION_KEY,
        "left",
    ).selectExpr(
        *LOCATION_KEY,
        "CASE WHEN hits > 0 THEN 'inside' WHEN mapped THEN 'outside' ELSE 'no_corridor' END AS status",
        "coalesce(hits, 0) AS containing_features",
        "lowest.*",
    )


def assign_hubs(locations_df: DataFrame) -> DataFrame:
    """Assign each location to a hub: a connected component of nearby locations, identified by its smallest key."""
    clustered_df = materialize(
        cluster_by_distance(
            locations_df.select(*LOCATION_KEY, *POSITION_COLUMNS), HUB_LINK_DISTANCE_KM
        )
    )
    hub_stats_df = with_group_aggregates(
        clustered_df,
        ["component"],
        "min(struct(feed_id AS hub_feed_id, key_point_standard AS hub_key_point)) AS smallest",
        "count(*) AS hub_locations",
        "count(DISTINCT feed_id) AS hub_feeds",
    )
    return hub_stats_df.select(
        *LOCATION_KEY, "smallest.*", "hub_locations", "hub_feeds"
    )


def build_transfer_network(
    locations_df: DataFrame, exporting_feeds_df: DataFrame
) -> DataFrame:
    """Find each feed's network of shared hubs and its minimum number of transfers to an exporting feed.

    The network is inferred from key-point proximity and does not imply physical connections.
    """
    clustered_df = cluster_by_distance(
        locations_df.select("feed_id", *POSITION_COLUMNS), HUB_LINK_DISTANCE_KM
    )
    memberships_df = materialize(
        clustered_df.selectExpr("feed_id AS node", "component AS circle").distinct()
    )
    # Linking each feed to its hub's lowest feed id gives the same connected components as linking all pairs.
    edges_df = with_group_aggregates(
        memberships_df, ["circle"], "min(node) AS other", "count(*) > 1 AS shared"
    ).filter("shared")
    edges_df = materialize(edges_df)
    components_df, routes_df = run_concurrently(
        locations_df.sparkSession,
        lambda: materialize(
            connected_components(memberships_df.select("node").distinct(), edges_df)
        ),
        lambda: nearest_sources(
            exporting_feeds_df.selectExpr("feed_id AS node"),
            edges_df.select("node", "circle"),
        ),
    )
    return (
        with_group_aggregates(
            components_df,
            ["component"],
            "min(node) AS network_id",
            "count(*) AS network_feeds",
        )
        .join(routes_df, "node", "left")
        .selectExpr(
            "node AS feed_id",
            "network_id",
            "network_feeds",
            "hops AS transfers",
            "source AS export_feed_id",
        )
    )


def build_map_points(
    product_flows_df: DataFrame, locations_df: DataFrame, capacity_df: DataFrame
) -> DataFrame:
    """Aggregate monthly throughput per location. Capacity is included only if it was reported for that key point."""
    point_month_key = [*LOCATION_KEY, "date"]
    monthly_df = (
        product_flows_df.groupBy(*point_month_key, "product")
        .agg(F.expr("sum(throughput_m3_d) AS product_m3_d"))
        .groupBy(*point_month_key)
        .agg(
            F.expr("sum(product_m3_d) AS throughput_m3_d"),
            F.expr(
                "min_by(product, struct(-round(product_m3_d, 3), product)) AS main_product"
            ),
        )
    )
    point_capacity_df = (
        capacity_df.filter("capacity_scope = 'key_point'")
        .withColumn("key_point_standard", slugify("capacity_basis_standard"))
        .groupBy(*point_month_key)
        .agg(
            F.expr(
                "min_by(available_capacity_m3_d, capacity_basis_original) AS point_capacity_m3_d"
            )
        )
    )
    system_utilization_df = capacity_df.filter("capacity_scope = 'system'").selectExpr(
        "feed_id", "date", f"{UTILIZATION} AS line_utilization"
    )
    return (
        join_null_safe(
            monthly_df.join(point_capacity_df, point_month_key, "left"),
            locations_df.select(*LOCATION_KEY, *POSITION_COLUMNS),
            LOCATION_KEY,
        )
        .join(system_utilization_df, ["feed_id", "date"], "left")
        .select(
            *point_month_key,
            *POSITION_COLUMNS,
            "throughput_m3_d",
            "main_product",
            "point_capacity_m3_d",
            "line_utilization",
        )
    )
