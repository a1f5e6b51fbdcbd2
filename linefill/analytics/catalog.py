"""Catalog of pipeline metadata, listed under the pipeline id shared by the flow, capacity and geometry data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.facts.capacity import UTILIZATION
from linefill.facts.flow import IS_PRODUCT_FLOW
from linefill.functions.labels import with_line_names


def build_pipeline_catalog(
    contracts_df: DataFrame,
    deliveries_df: DataFrame,
    flow_df: DataFrame,
    capacity_df: DataFrame,
    features_df: DataFrame,
) -> DataFrame:
    """Build one catalog row per contract from the current deliveries, their published tables and valid map features.

    Feeds that share a pipeline id are flagged, not merged. Key point capacity is never used as system capacity.
    """
    pipelines_df = with_line_names(contracts_df).selectExpr(
        "feed_id", "line_id AS pipeline_id", "line_name", "company"
    )
    shared_id_flags_df = pipelines_df.groupBy("pipeline_id").agg(
        F.expr("count(*) > 1 AS id_shared")
    )
    flow_stats_df = (
        flow_df.groupBy("feed_id", "key_point_standard")
        .agg(
            F.expr(f"bool_or({IS_PRODUCT_FLOW}) AS located"),
            F.expr("min(date) AS first"),
            F.expr("max(date) AS latest"),
        )
        .groupBy("feed_id")
        .agg(
            F.expr("count_if(located) AS locations"),
            F.expr("min(first) AS first_month"),
            F.expr("max(latest) AS latest_month"),
        )
    )
    feature_stats_df = features_df.groupBy("feed_id").agg(
        F.expr("count_if(geometry_role = 'corridor') AS corridors"),
        F.expr("count_if(geometry_role = 'facility') AS facilities"),
        F.expr("array_join(sort_array(collect_set(provider)), ', ') AS attribution"),
    )
    latest_utilization = F.expr(
        f"max(struct(date AS system_month, {UTILIZATION} AS system_utilization)) AS system"
    )
    system_stats_df = (
        capacity_df.filter("capacity_scope = 'system'")
        .groupBy("feed_id")
        .agg(latest_utilization)
    )
    catalog_df = pipelines_df.join(shared_id_flags_df, "pipeline_id")
    for lookup_df in (
        flow_stats_df,
        feature_stats_df,
        system_stats_df,
        deliveries_df.select("feed_id", "retrieved_at"),
    ):
        catalog_df = catalog_df.join(lookup_df, "feed_id", "left")
    return catalog_df.fillna(0, ["locations", "corridors", "facilities"]).selectExpr(
        "feed_id",
        "pipeline_id",
        "line_name AS pipeline_name",
        "company",
        "id_shared",
        "locations",
        "corridors",
        "facilities",
        "attribution",
        "first_month",
        "latest_month",
        "retrieved_at AS date_retrieved_utc",
        "system.*",
    )
