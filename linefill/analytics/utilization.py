"""Utilization trends, high-utilization streaks, variance causes and reconciliation checks for the capacity table."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linefill.facts.capacity import IS_NEAR_CAPACITY, UTILIZATION
from linefill.functions.dates import days_in_month, month_index

CAPACITY_SERIES_KEY = ("feed_id", "capacity_basis_original")
# Sources round their volumes, so committed plus uncommitted may differ from the total by this many m3 per day.
ROUNDING_TOLERANCE = 100


def monthly_series_window() -> WindowSpec:
    """Return a window over each capacity series, ordered by month.

    Range frames count calendar months rather than rows, so missing months never extend a frame.
    """
    return Window.partitionBy(*CAPACITY_SERIES_KEY).orderBy(month_index("date"))


def reconcile_volumes(capacity_df: DataFrame) -> DataFrame:
    """Compare committed plus uncommitted volume with total throughput, for rows that report both volumes."""
    return (
        capacity_df.selectExpr(
            "feed_id",
            "date",
            "capacity_basis_original",
            "total_throughput_m3_d",
            "committed_volume_m3_d + uncommitted_volume_m3_d AS split_m3_d",
        )
        .filter("split_m3_d IS NOT NULL")
        .selectExpr(
            "*", "round(split_m3_d - total_throughput_m3_d, 3) AS difference_m3_d"
        )
        .selectExpr("*", f"abs(difference_m3_d) > {ROUNDING_TOLERANCE} AS warning")
    )


def find_high_utilization_streaks(capacity_df: DataFrame) -> DataFrame:
    """Return each maximal streak of consecutive calendar months in which a series was near capacity."""
    return (
        capacity_df.withColumn(
            "series_end", F.max("date").over(Window.partitionBy(*CAPACITY_SERIES_KEY))
        )
        .filter(IS_NEAR_CAPACITY)
        # Gaps and islands: month index minus row number is constant within a streak, so it serves as the streak id.
        .withColumn(
            "spell", month_index("date") - F.row_number().over(monthly_series_window())
        )
        .groupBy(*CAPACITY_SERIES_KEY, "spell")
        .agg(
            F.expr("min(date) AS first_month"),
            F.expr("max(date) AS last_month"),
            F.expr("CAST(count(*) AS int) AS months"),
            F.expr(f"max({UTILIZATION}) AS peak_utilization"),
            F.expr("max(date) = max(series_end) AS ongoing"),
        )
        .drop("spell")
    )


def compute_utilization_trend(capacity_df: DataFrame) -> DataFrame:
    """Return monthly utilization and spare capacity, with year-ago and trailing 12-month utilization."""
    trailing_window = monthly_series_window().rangeBetween(-11, 0)
    days_with_capacity = F.when(
        F.col("available_capacity_m3_d") > 0, days_in_month("date")
    )
    trailing_throughput = F.sum(
        F.col("total_throughput_m3_d") * days_with_capacity
    ).over(trailing_window)
    trailing_capacity = F.sum(
        F.col("available_capacity_m3_d") * days_with_capacity
    ).over(trailing_window)
    return capacity_df.select(
        *CAPACITY_SERIES_KEY,
        "date",
        F.col(UTILIZATION).alias("utilization"),
        F.expr(
            "round(available_capacity_m3_d - total_throughput_m3_d, 3) AS spare_m3_d"
        ),
        F.max(UTILIZATION)
        .over(monthly_series_window().rangeBetween(-12, -12))
        .alias("utilization_year_ago"),
        F.count(days_with_capacity)
        .over(trailing_window)
        .cast("int")
        .alias("months_used"),
        F.try_divide(trailing_throughput, trailing_capacity).alias("utilization_12m"),
    )


def summarize_variance_causes(capacity_df: DataFrame) -> DataFrame:
    """Split the comma-separated variance reasons and report the frequency and mean utilization of each cause."""
    causes_expr = (
        "array_distinct(array_remove(split(trim(reason_for_variance), ' *, *'), ''))"
    )
    return (
        capacity_df.selectExpr("*", f"explode({causes_expr}) AS cause")
        .groupBy("cause")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count(DISTINCT feed_id) AS feed_count"),
            F.expr("min(date) AS first_month"),
            F.expr("max(date) AS latest_month"),
            F.expr(f"avg({UTILIZATION}) AS mean_utilization"),
        )
    )
