"""Forecast many monthly time series at once from median estimates of level, damped trend and seasonality.

Medians are robust to misplaced decimal points and outages, and tolerate gaps in the history. All steps are window
functions over the same series key, so they share one shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.functions.dates import month_index

# A series is forecast only if it has at least MIN_RECENT_VALUES in the RECENT_MONTHS before the forecast starts.
MIN_RECENT_VALUES = 24
RECENT_MONTHS = 36
# Number of most recent values used to estimate the level.
LEVEL_WINDOW_SIZE = 9
# Each forecast month adds this fraction of the previous month's growth.
TREND_DAMPING = 0.9


def forecast_series(
    observations: DataFrame,
    series_key: Sequence[str],
    first_month: date,
    horizon_months: int,
) -> DataFrame:
    """Forecast each series for ``horizon_months`` from ``first_month``. Expects one ``m3_d`` per series and ``month``.

    Each output row also includes the actual value, if known, and the historical mean as a baseline.
    """
    series_window = Window.partitionBy(*series_key)
    ordered_window = series_window.orderBy("ahead")
    season_window = Window.partitionBy(*series_key, "season")
    fitted = (
        observations.withColumn(
            "ahead", month_index("month") - month_index(F.lit(first_month))
        )
        .selectExpr(
            "*", "IF(ahead < 0, m3_d, NULL) AS past", "pmod(ahead, 12) AS season"
        )
        # Year-over-year differences capture the trend and cancel out seasonality.
        .withColumn(
            "yearly_change",
            F.col("past") - F.max("past").over(ordered_window.rangeBetween(-12, -12)),
        )
        .withColumn(
            "recency", F.count("past").over(series_window.orderBy(F.desc("ahead")))
        )
        .withColumn(
            "slope",
            F.coalesce(F.median("yearly_change").over(series_window) / 12, F.lit(0.0)),
        )
        .selectExpr("*", "past - slope * (ahead + 1) AS detrended")
        .withColumn(
            "swing",
            F.median("detrended").over(season_window)
            - F.median("detrended").over(series_window),
        )
        .withColumn("years", F.count("past").over(season_window))
        # A seasonal effect estimated from only a few years is noisy, so shrink it towards zero.
        .selectExpr("*", "swing * years / (years + 1) AS seasonal")
    )
    seasons_sql = ", ".join(
        f"coalesce(max(seasonal) FILTER (WHERE season = {season}), 0)"
        for season in range(12)
    )
    actuals_sql = ", ".join(
        f"max(m3_d) FILTER (WHERE ahead = {ahead})" for ahead in range(horizon_months)
    )
    damped_trend_sql = f"slope * {TREND_DAMPING}D * (1 - pow({TREND_DAMPING}D, ahead + 1)) / (1 - {TREND_DAMPING}D)"
    return (
        fitted.groupBy(*series_key)
        .agg(
            F.expr(f"count_if(ahead BETWEEN -{RECENT_MONTHS} AND -1) AS recent_values"),
            F.expr("avg(past) AS baseline_m3_d"),
            F.expr(
                f"median(detrended - seasonal) FILTER (WHERE recency <= {LEVEL_WINDOW_SIZE}) AS level"
            ),
            F.expr("max(slope) AS slope"),
            F.expr(f"array({seasons_sql}) AS seasons"),
            F.expr(f"array({actuals_sql}) AS actuals"),
        )
        .filter(f"recent_values >= {MIN_RECENT_VALUES}")
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual_m3_d)")
        .selectExpr(
            *series_key,
            f"add_months(DATE'{first_month:%Y-%m}-01', ahead) AS month",
            "actual_m3_d",
            "baseline_m3_d",
            f"greatest(level + {damped_trend_sql} + seasons[ahead % 12], 0) AS forecast_m3_d",
        )
    )
