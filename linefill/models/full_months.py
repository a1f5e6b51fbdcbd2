"""Predict whether a pipeline will run near capacity next month, using one logistic regression for all pipelines."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.analytics.utilization import CAPACITY_SERIES_KEY, monthly_series_window
from linefill.facts.capacity import IS_NEAR_CAPACITY, UTILIZATION

# Utilization is clipped to this range in the features, so that a misplaced decimal point can't distort the fit.
UTILIZATION_RANGE = (0.5, 1.2)
REGULARIZATION = 1e-3
# Features and probabilities are rounded so that they don't depend on Spark's floating-point summation order.
_DECIMALS = 6


def build_examples(capacity: DataFrame) -> DataFrame:
    """Build one example per series and month that also has the prior month's utilization. Features never look ahead."""
    lower_bound, upper_bound = UTILIZATION_RANGE

    def aggregate_over_lags(agg_sql: str, max_lag: int, min_lag: int = 1) -> Column:
        return F.expr(agg_sql).over(
            monthly_series_window().rangeBetween(-max_lag, -min_lag)
        )

    lag_features = {
        "last_month": aggregate_over_lags("max(level)", 1),
        "last_quarter": aggregate_over_lags("avg(level)", 3),
        "last_year": aggregate_over_lags("avg(level)", 12),
        "full_share": aggregate_over_lags("avg(CAST(is_full AS double))", 12),
        "season_one_year_ago": aggregate_over_lags("avg(level)", 13, 11)
        - aggregate_over_lags("avg(level)", 18, 7),
        "season_two_years_ago": aggregate_over_lags("avg(level)", 25, 23)
        - aggregate_over_lags("avg(level)", 30, 19),
    }
    feature_exprs = [
        *(f"coalesce({name}, 0)" for name in lag_features),
        "sin(month(date) * pi() / 6)",
        "cos(month(date) * pi() / 6)",
    ]
    return (
        capacity.filter(f"{UTILIZATION} IS NOT NULL")
        .selectExpr(
            *CAPACITY_SERIES_KEY,
            "date",
            f"{IS_NEAR_CAPACITY} AS is_full",
            f"round(least(greatest({UTILIZATION}, {lower_bound}), {upper_bound}), {_DECIMALS}) AS level",
        )
        .withColumns(lag_features)
        .filter("last_month IS NOT NULL")
        .selectExpr(
            *CAPACITY_SERIES_KEY,
            "date",
            "is_full",
            f"array({', '.join(feature_exprs)}) AS features",
        )
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model with label smoothing, so that training also works when only one class is present."""
    smoothing = 1e-4
    smoothed_labels_sql = f"stack(2, double(is_full), {1 - smoothing}D, double(NOT is_full), {smoothing}D) AS (label, weight)"
    weighted_examples = examples.selectExpr("features", smoothed_labels_sql)
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=REGULARIZATION
    )
    return estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("features"))
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the examples with their features replaced by the predicted ``probability`` of running near capacity."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    return scored.select(
        *CAPACITY_SERIES_KEY, "date", "is_full", probability.alias("probability")
    )
