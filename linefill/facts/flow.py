"""Flow observations: monthly throughput per key point and product."""

from functools import cache

from pyspark.sql import Column, DataFrame

from linefill.functions.labels import (
    MIXED_TRADE,
    standardize_key_point,
    standardize_product,
    standardize_trade_type,
)
from linefill.functions.numbers import (
    BARRELS_PER_CUBIC_METRE,
    CUBIC_METRES_PER_SOURCE_UNIT,
)

STAGED_COLUMNS = (
    "delivery_id",
    "row_number",
    "feed_id",
    "date",
    "pipeline_name",
    "key_point",
    "latitude",
    "longitude",
    "direction_of_flow",
    "trade_type",
    "product",
    "throughput_m3_d",
    "throughput_barrels_d",
)
# Feed contract columns required by ``standardize_flow``.
NAMING_COLUMNS = ("line_id", "alias_label", "alias_name")
# Identifies an observation across the deliveries of a feed.
NATURAL_KEY = ("date", "key_point", "product", "direction_of_flow", "trade_type")

# Benchmark-point feeds also report measured summary rows at real key points. These are published as flows, so sums
# over the flow table must filter to product flows to avoid double counting.
IS_FLOW = """
    IF(report_style = 'benchmark_point',
       key_point_label != 'system' AND throughput_number IS NOT NULL,
       NOT is_helper)"""
IS_PRODUCT_FLOW = "product != 'total'"
IS_EXPORT_OR_MIXED = f"trade_type_standard IN ('export', '{MIXED_TRADE}')"

_RATE_EXPRS = (
    f"throughput_number * {CUBIC_METRES_PER_SOURCE_UNIT} AS throughput_m3_d",
    f"throughput_number * {BARRELS_PER_CUBIC_METRE} * {CUBIC_METRES_PER_SOURCE_UNIT} AS throughput_barrels_d",
)


def stage_flow(accepted_df: DataFrame) -> DataFrame:
    """Select the flow observations from accepted throughput rows, in cubic metres and barrels per day.

    Returns ``STAGED_COLUMNS`` followed by the reported ``throughput_number`` and ``NAMING_COLUMNS``. Including the
    naming columns lets ``standardize_flow`` avoid a join on the skewed ``feed_id``.
    """
    return accepted_df.filter(IS_FLOW).selectExpr(
        "delivery_id",
        "row_number",
        "feed_id",
        "date",
        "line_name AS pipeline_name",
        "nullif(key_point_label, '') AS key_point",
        "latitude_number AS latitude",
        "longitude_number AS longitude",
        "nullif(direction_label, '') AS direction_of_flow",
        "nullif(trade_type_label, '') AS trade_type",
        "nullif(product_label, '') AS product",
        *_RATE_EXPRS,
        "throughput_number",
        *NAMING_COLUMNS,
    )


def drop_rate_columns(staged_df: DataFrame) -> DataFrame:
    """Drop the derived rates and naming columns to reduce storage and shuffle size, keeping the reported value."""
    return staged_df.drop("throughput_m3_d", "throughput_barrels_d", *NAMING_COLUMNS)


def restore_rate_columns(compact_df: DataFrame) -> DataFrame:
    """Recompute the rates removed by ``drop_rate_columns`` and select ``STAGED_COLUMNS``."""
    return compact_df.selectExpr("*", *_RATE_EXPRS).select(*STAGED_COLUMNS)


def standardize_flow(staged_df: DataFrame) -> DataFrame:
    """Convert staged flow to the published schema, with stable identifiers alongside the original source labels."""
    return staged_df.withColumns(_standard_label_columns()).selectExpr(
        "feed_id",
        "delivery_id",
        "row_number",
        "date",
        "line_id AS pipeline_id",
        "key_point_standard",
        "trade_type_standard",
        "pipeline_name",
        "key_point AS key_point_original",
        "trade_type AS trade_type_original",
        "product",
        "direction_of_flow",
        "latitude",
        "longitude",
        "throughput_m3_d",
        "throughput_barrels_d",
    )


@cache
def _standard_label_columns() -> dict[str, Column]:
    return {
        "key_point_standard": standardize_key_point("key_point"),
        "trade_type_standard": standardize_trade_type("trade_type"),
        "product": standardize_product("product"),
    }
