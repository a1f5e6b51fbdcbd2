"""Basin-level comparisons of production, pipeline capacity and rail exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.facts.flow import IS_EXPORT_OR_MIXED
from linefill.functions.dates import days_in_month, month_index
from linefill.functions.labels import MIXED_TRADE
from linefill.operators.keys import union_by_name

MAX_LAG_MONTHS = 3


def compute_takeaway_balance(
    production_df: DataFrame,
    capacity_df: DataFrame,
    rail_df: DataFrame,
    feeds_df: DataFrame,
) -> DataFrame:
    """Aggregate production, pipeline throughput, pipeline capacity and rail volume per basin and month.

    The three tables are unioned rather than joined to avoid join fan-out.
    """
    measures_df = union_by_name(
        [
            production_df.select(
                "feed_id", "month", "m3_per_day", "constraint_category"
            ),
            capacity_df.selectExpr(
                "feed_id",
                "date AS month",
                "total_throughput_m3_d",
                "available_capacity_m3_d",
            ),
            rail_df.selectExpr("feed_id", "date AS month", "volume_m3_per_day"),
        ]
    )
    capacity_filter = "FILTER (WHERE available_capacity_m3_d > 0)"
    return (
        measures_df.join(feeds_df.select("feed_id", "basin_id"), "feed_id")
        .groupBy("basin_id", "month")
        .agg(
            F.expr("sum(m3_per_day) AS production_m3_d"),
            F.expr(
                "sum(m3_per_day) FILTER (WHERE constraint_category = 'constrained') AS constrained_m3_d"
            ),
            F.expr(f"sum(total_throughput_m3_d) {capacity_filter} AS throughput_m3_d"),
            F.expr(f"sum(available_capacity_m3_d) {capacity_filter} AS capacity_m3_d"),
            F.expr(
                "count(DISTINCT IF(available_capacity_m3_d > 0, feed_id, NULL)) AS lines_reporting"
            ),
            F.expr("sum(volume_m3_per_day) AS rail_m3_d"),
        )
        .selectExpr(
            "* EXCEPT (rail_m3_d)",
            "try_divide(throughput_m3_d, capacity_m3_d) AS utilization",
            "rail_m3_d",
            "try_divide(rail_m3_d, rail_m3_d + throughput_m3_d) AS rail_share",
        )
    )


def lagged_utilization(months: int) -> Column:
    """Return the basin's utilization exactly ``months`` calendar months earlier, for use on a takeaway balance."""
    basin_window = Window.partitionBy("basin_id").orderBy(month_index("month"))
    return F.max("utilization").over(basin_window.rangeBetween(-months, -months))


def compute_rail_correlation(balance_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between rail exports and lagged pipeline utilization per basin and lag."""
    utilization_by_lag = F.array(
        *(lagged_utilization(lag) for lag in range(MAX_LAG_MONTHS + 1))
    )
    has_variance = "min(rail) < max(rail) AND min(earlier) < max(earlier)"
    pearson_expr = (
        "try_divide(covar_pop(rail, earlier), stddev_pop(rail) * stddev_pop(earlier))"
    )
    return (
        balance_df.withColumn("by_lag", utilization_by_lag)
        .selectExpr(
            "basin_id", "rail_m3_d", "posexplode(by_lag) AS (lag_months, lagged)"
        )
        .selectExpr(
            "*",
            "nvl2(lagged, rail_m3_d, NULL) AS rail",
            "nvl2(rail_m3_d, lagged, NULL) AS earlier",
        )
        .groupBy("basin_id", "lag_months")
        .agg(
            F.expr("count(rail) AS pair_count"),
            F.expr(
                f"IF(count(rail) >= 3 AND {has_variance}, {pearson_expr}, NULL) AS correlation"
            ),
        )
    )


def aggregate_exports_by_mode(
    product_flows_df: DataFrame, rail_df: DataFrame, feeds_df: DataFrame
) -> DataFrame:
    """Sum pipeline and rail export volumes per basin and year. Mixed trade is never counted as export."""
    pipeline_exports_df = product_flows_df.filter(IS_EXPORT_OR_MIXED).selectExpr(
        "feed_id", "date", "trade_type_standard AS mode", "throughput_m3_d AS m3_d"
    )
    rail_exports_df = rail_df.selectExpr(
        "feed_id", "date", "'rail' AS mode", "volume_m3_per_day AS m3_d"
    )
    mode_cols = {
        "export": "line_export_m3",
        MIXED_TRADE: "line_mixed_m3",
        "rail": "rail_m3",
    }
    return (
        union_by_name([pipeline_exports_df, rail_exports_df])
        .groupBy("feed_id", F.year("date").alias("year"), "mode")
        .agg(F.sum(F.col("m3_d") * days_in_month("date")).alias("volume"))
        .join(feeds_df.select("feed_id", "basin_id"), "feed_id")
        .groupBy("basin_id", "year")
        .agg(
            *(
                F.expr(f"sum(volume) FILTER (WHERE mode = '{mode}') AS {name}")
                for mode, name in mode_cols.items()
            )
        )
        .selectExpr("*", "try_divide(rail_m3, rail_m3 + line_export_m3) AS rail_share")
    )


def compute_constraint_shares(production_df: DataFrame) -> DataFrame:
    """Compute each constraint category's share of a feed's monthly production and its year-over-year ratio."""
    monthly_total = F.sum("m3_per_day").over(Window.partitionBy("feed_id", "month"))
    category_window = Window.partitionBy("feed_id", "constraint_category").orderBy(
        month_index("month")
    )
    year_ago_rate = F.max("m3_per_day").over(category_window.rangeBetween(-12, -12))
    return (
        production_df.groupBy("feed_id", "month", "constraint_category")
        .agg(F.expr("sum(m3_per_day) AS m3_per_day"))
        .withColumn("share", F.try_divide("m3_per_day", monthly_total))
        .withColumn("ratio_to_year_ago", F.try_divide("m3_per_day", year_ago_rate))
    )
