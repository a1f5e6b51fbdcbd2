"""Monthly pipeline capacity and utilization.

The three reporting styles differ only in which rows supply each value:

===============  ======================  =====================  ========================
style            throughput summed over  capacity and reason    (un)committed volumes
===============  ======================  =====================  ========================
benchmark_point  the benchmark point     first summed row       sum of the summed rows
total_row        each key point          first summed row       the ``total`` row
system_row       the whole system        the ``system`` row     the ``system`` row
===============  ======================  =====================  ========================

Each row is flagged with the values it supplies, so a single aggregation handles all styles without a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.facts.flow import IS_FLOW
from linefill.functions.labels import (
    standardize_capacity_basis,
    standardize_reason,
    with_line_names,
)
from linefill.functions.numbers import (
    BARRELS_PER_CUBIC_METRE,
    CUBIC_METRES_PER_SOURCE_UNIT,
)
from linefill.functions.text import normalize_whitespace_or_null

UTILIZATION = "reported_available_capacity_utilization"
# Near capacity means at least 95% utilization. Rounding keeps floating-point summation order from changing the result.
IS_NEAR_CAPACITY = f"round({UTILIZATION}, 6) >= 0.95"

QUANTITIES = (
    "total_throughput",
    "committed_volume",
    "uncommitted_volume",
    "available_capacity",
)
QUANTITY_COLUMNS = tuple(
    f"{name}_{unit}" for name in QUANTITIES for unit in ("m3_d", "barrels_d")
)

# For benchmark-point feeds, rows at other key points do not affect capacity and can be filtered out before validation.
IS_CAPACITY_RELEVANT = (
    "report_style != 'benchmark_point' OR key_point_label = benchmark_point"
)
CAPACITY_BASIS = "IF(report_style = 'system_row', 'system', key_point_label)"

_GROUP_KEY = ("delivery_id", "feed_id", "date", "capacity_basis", "capacity_scope")
_IS_SUMMARY = """
    CASE report_style WHEN 'total_row' THEN product_label = 'total' WHEN 'system_row' THEN is_helper ELSE false END"""
_IS_SUMMED = f"""
    {IS_FLOW} AND NOT is_helper AND (
        report_style != 'benchmark_point'
        OR key_point_label <=> benchmark_point AND available_capacity_number IS NOT NULL)"""


def aggregate_capacity_groups(accepted_df: DataFrame) -> DataFrame:
    """Aggregate accepted throughput rows to one row per delivery, month and key point or system."""
    flagged_df = (
        accepted_df.selectExpr(
            "*",
            f"{_IS_SUMMED} AS is_summed",
            f"{_IS_SUMMARY} AS is_summary",
            f"{CAPACITY_BASIS} AS capacity_basis",
            "IF(report_style = 'system_row', 'system', 'key_point') AS capacity_scope",
        )
        .filter("is_summed OR is_summary")
        .selectExpr(
            "*",
            "IF(IF(report_style = 'system_row', is_summary, is_summed), row_number, NULL) AS capacity_rank",
            "IF(report_style = 'benchmark_point', is_summed, is_summary) AS states_volumes",
            "IF(report_style = 'benchmark_point', NULL, reason_for_variance) AS reason",
        )
    )
    m3_per_unit = CUBIC_METRES_PER_SOURCE_UNIT
    agg_exprs = [
        "min(row_number) AS position",
        "count_if(is_summed) AS summed_rows",
        "count_if(is_summary) AS helper_rows",
        "min(row_number) FILTER (WHERE is_summary) AS first_row_number",
        "max(row_number) FILTER (WHERE is_summary) AS last_row_number",
        f"sum(throughput_number * {m3_per_unit}) FILTER (WHERE is_summed) AS total_throughput_m3_d",
        f"sum(committed_volume_number * {m3_per_unit}) FILTER (WHERE states_volumes) AS committed_volume_m3_d",
        f"sum(uncommitted_volume_number * {m3_per_unit}) FILTER (WHERE states_volumes) AS uncommitted_volume_m3_d",
        f"min_by(available_capacity_number * {m3_per_unit}, capacity_rank) AS available_capacity_m3_d",
        "min_by(reason, capacity_rank) AS reason",
    ]
    return flagged_df.groupBy(*_GROUP_KEY).agg(*map(F.expr, agg_exprs))


def compute_capacity_figures(groups_df: DataFrame) -> DataFrame:
    """Compute the capacity figures for each valid group.

    Groups with no summed rows, systems without a summary row and months with conflicting summary rows are excluded.
    """
    return (
        groups_df.filter(
            "summed_rows > 0 AND helper_rows BETWEEN IF(capacity_scope = 'system', 1, 0) AND 1"
        )
        .withColumn("reason_for_variance", normalize_whitespace_or_null("reason"))
        .selectExpr(
            "*",
            *(
                f"{name}_m3_d * {BARRELS_PER_CUBIC_METRE} AS {name}_barrels_d"
                for name in QUANTITIES
            ),
        )
        .selectExpr(
            *_GROUP_KEY,
            *QUANTITY_COLUMNS,
            "reason_for_variance",
            f"try_divide(total_throughput_m3_d, available_capacity_m3_d) AS {UTILIZATION}",
        )
    )


def find_conflicting_summaries(groups_df: DataFrame) -> DataFrame:
    """Return groups with more than one summary row, e.g. when the same date appears in two formats."""
    return groups_df.filter("helper_rows > 1").selectExpr(
        "delivery_id",
        "date",
        "capacity_basis",
        "helper_rows",
        "first_row_number",
        "last_row_number",
    )


def stage_capacity(accepted_df: DataFrame) -> DataFrame:
    """Compute capacity figures from accepted throughput rows, in cubic metres and barrels per day."""
    return compute_capacity_figures(aggregate_capacity_groups(accepted_df))


def standardize_capacity(staged_df: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Convert staged capacity to the published schema.

    Adds the pipeline id and name, standardizes the capacity basis and removes boilerplate from variance reasons.
    """
    return staged_df.join(with_line_names(contracts_df), "feed_id").select(
        "feed_id",
        "delivery_id",
        "date",
        F.expr("line_id AS pipeline_id"),
        standardize_capacity_basis("capacity_basis").alias("capacity_basis_standard"),
        F.expr("line_name AS pipeline_name"),
        F.expr("capacity_basis AS capacity_basis_original"),
        "capacity_scope",
        *QUANTITY_COLUMNS,
        UTILIZATION,
        standardize_reason("reason_for_variance").alias("reason_for_variance"),
    )
