"""Fact tables built from workbooks: production by oil type, rail exports, and lineage metadata for both."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.functions.numbers import BARRELS_PER_CUBIC_METRE

# Transport constraint category of each published western oil type.
CONSTRAINT_CATEGORIES = {
    "sk_light": "unconstrained",
    "sk_heavy": "constrained",
    "ab_conv_light": "unconstrained",
    "ab_conv_heavy": "constrained",
    "ab_upgraded": "semi_constrained",
    "ab_non_upgraded": "semi_constrained",
    "ab_cond": "support",
}
# Alternative mapping that groups raw bitumen with heavy oil, since both must be diluted to flow.
BITUMEN_AS_HEAVY_CATEGORIES = CONSTRAINT_CATEGORIES | {"ab_non_upgraded": "constrained"}


def build_production_facts(
    accepted_df: DataFrame, categories: Mapping[str, str] = CONSTRAINT_CATEGORIES
) -> DataFrame:
    """Unpivot accepted production rows to one row per month and reported oil type in ``categories``."""
    stack_args = ", ".join(
        f"'{oil_type}', {oil_type}_number, '{category}'"
        for oil_type, category in categories.items()
    )
    key_columns = ("feed_id", "delivery_id", "month")
    return (
        accepted_df.selectExpr(
            *key_columns,
            f"stack({len(categories)}, {stack_args}) AS (oil_type, m3_per_day, category)",
        )
        .filter("m3_per_day IS NOT NULL")
        .selectExpr(
            *key_columns,
            "oil_type",
            "m3_per_day",
            f"m3_per_day * {BARRELS_PER_CUBIC_METRE} AS barrels_per_day",
            "category AS constraint_category",
        )
    )


def build_rail_facts(
    accepted_df: DataFrame, validation_results_df: DataFrame
) -> DataFrame:
    """Build dated rail export facts for the deliveries in ``validation_results_df``.

    Barrels are recomputed from cubic metres because the sheet's values are rounded.
    """
    return accepted_df.join(
        validation_results_df.select("delivery_id", "report_date"), "delivery_id"
    ).selectExpr(
        "feed_id",
        "delivery_id",
        "date",
        "volume_number AS volume_m3_per_day",
        f"volume_number * {BARRELS_PER_CUBIC_METRE} AS volume_barrels_per_day",
        "report_date AS source_last_updated",
    )


def source_metadata(validation_results_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Build one lineage row per workbook in ``validation_results_df``, with its run, report date and latest month."""
    return validation_results_df.join(
        feeds_df.select("feed_id", "source_name"), "feed_id"
    ).select(
        "delivery_id",
        "source_name",
        "raw_filename",
        "run_id",
        "run_type",
        F.col("retrieved_at").alias("date_retrieved_utc"),
        "report_date",
        "report_label",
        "report_sheet",
        "latest_data_month",
        "assumed",
    )
