"""Analytics jobs that run on each feed's current delivery."""

from pyspark.sql import DataFrame, SparkSession

from linefill.analytics import basins, flows, utilization
from linefill.facts.published import (
    get_current_capacity,
    get_current_product_flows,
    get_current_production,
    get_current_rail,
)
from linefill.session import run_concurrently
from linefill.sources.tables import Inputs


def missing_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps in published flow series caused by unreported or quarantined months."""
    return flows.find_missing_months(
        get_current_product_flows(Inputs(spark, input_dir))
    )


def flow_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag accepted flow values that are outliers within their series, such as misplaced decimal points."""
    return flows.detect_outliers(get_current_product_flows(Inputs(spark, input_dir)))


def annual_flow_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate daily rates into annual volumes per key point and product, with subtotals."""
    return flows.aggregate_annual_volumes(
        get_current_product_flows(Inputs(spark, input_dir))
    )


def top_key_points(spark: SparkSession, input_dir: str, places: int = 10) -> DataFrame:
    """Rank the busiest key points per year and product across all pipelines."""
    return flows.get_top_key_points(
        get_current_product_flows(Inputs(spark, input_dir)), places
    )


def reconcile_committed_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report where committed plus uncommitted volume doesn't match total throughput, without correcting either."""
    return utilization.reconcile_volumes(get_current_capacity(Inputs(spark, input_dir)))


def constrained_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a pipeline ran near capacity."""
    return utilization.find_high_utilization_streaks(
        get_current_capacity(Inputs(spark, input_dir))
    )


def utilization_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pipeline's utilization with its trailing twelve-month level, prior-year value and spare capacity."""
    return utilization.compute_utilization_trend(
        get_current_capacity(Inputs(spark, input_dir))
    )


def variance_cause_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the operator-reported causes of capacity variances, with the utilization in those months."""
    return utilization.summarize_variance_causes(
        get_current_capacity(Inputs(spark, input_dir))
    )


def production_constraint_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the transport-constrained share of monthly production and each class's year-over-year growth."""
    return basins.compute_constraint_shares(
        get_current_production(Inputs(spark, input_dir))
    )


def basin_takeaway_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each basin's monthly production with pipeline throughput, capacity and rail exports."""
    inputs = Inputs(spark, input_dir)
    tables = run_concurrently(
        spark,
        lambda: get_current_production(inputs),
        lambda: get_current_capacity(inputs),
        lambda: get_current_rail(inputs),
    )
    return basins.compute_takeaway_balance(*tables, inputs["feeds"])


def rail_utilization_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate rail exports with pipeline utilization per basin, at lags of zero to three months."""
    return basins.compute_rail_correlation(basin_takeaway_balance(spark, input_dir))


def exports_by_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each basin's annual export volume between pipeline and rail, reporting mixed trade separately."""
    inputs = Inputs(spark, input_dir)
    tables = run_concurrently(
        spark,
        lambda: get_current_product_flows(inputs),
        lambda: get_current_rail(inputs),
    )
    return basins.aggregate_exports_by_mode(*tables, inputs["feeds"])
