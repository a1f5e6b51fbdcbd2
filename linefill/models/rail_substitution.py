"""Estimate how much extra oil moves by rail as pipeline utilization rises, with one least-squares fit per basin."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.analytics.basins import lagged_utilization

MIN_TRAINING_MONTHS = 24
# Relative tolerances below which a variance or determinant is only rounding error, so the fit has no unique solution.
_ZERO_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def fit_rail_substitution(balance: DataFrame, test_start: date) -> DataFrame:
    """Regress rail exports on current and previous month utilization, and evaluate on months from ``test_start`` on.

    With only two predictors, the normal equations are solved in closed form from centred moments.
    """
    examples = (
        balance.withColumn("previous", lagged_utilization(1))
        .withColumn("trains", F.col("month") < test_start)
        .selectExpr(
            "basin_id", "utilization AS now", "previous", "rail_m3_d AS rail", "trains"
        )
        .dropna()
    )
    train_current, train_previous, train_rail = (
        f"IF(trains, {name}, NULL)" for name in ("now", "previous", "rail")
    )
    moments = {
        "mean_now": f"avg({train_current})",
        "mean_previous": f"avg({train_previous})",
        "mean_rail": f"avg({train_rail})",
        "var_now": f"var_pop({train_current})",
        "var_previous": f"var_pop({train_previous})",
        "now_previous": f"covar_pop({train_current}, {train_previous})",
        "now_rail": f"covar_pop({train_current}, {train_rail})",
        "previous_rail": f"covar_pop({train_previous}, {train_rail})",
    }
    determinant = "var_now * var_previous - now_previous * now_previous"
    has_unique_solution = f"""
        var_now > {_ZERO_VARIANCE_TOLERANCE} * mean_now * mean_now
        AND var_previous > {_ZERO_VARIANCE_TOLERANCE} * mean_previous * mean_previous
        AND {determinant} > {_COLLINEARITY_TOLERANCE} * var_now * var_previous"""
    basin_window = Window.partitionBy("basin_id")
    return (
        examples.withColumns(
            {name: F.expr(sql).over(basin_window) for name, sql in moments.items()}
        )
        .selectExpr(
            "*", f"IF({has_unique_solution}, {determinant}, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(now_rail * var_previous - previous_rail * now_previous) / determinant AS slope_now",
            "(previous_rail * var_now - now_rail * now_previous) / determinant AS slope_previous",
        )
        .selectExpr(
            "*",
            "mean_rail - slope_now * mean_now - slope_previous * mean_previous AS intercept",
        )
        .selectExpr(
            "*",
            "rail - (intercept + slope_now * now + slope_previous * previous) AS error",
        )
        .groupBy("basin_id")
        .agg(
            F.expr("count_if(trains) AS train_months"),
            F.expr("count_if(NOT trains) AS test_months"),
            *(
                F.max(name).alias(name)
                for name in ("intercept", "slope_now", "slope_previous")
            ),
            F.expr(
                f"1 - try_divide(avg(error * error) FILTER (WHERE trains), var_pop({train_rail})) AS r_squared"
            ),
            F.expr("avg(abs(error)) FILTER (WHERE NOT trains) AS test_mae"),
        )
        .filter(f"train_months >= {MIN_TRAINING_MONTHS}")
    )
