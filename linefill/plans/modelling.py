"""Forecasting, prediction and clustering jobs that return model output alongside reported actuals."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.facts.published import (
    get_current_capacity,
    get_current_product_flows,
    get_current_production,
)
from linefill.geo.locations import LOCATION_KEY
from linefill.models import full_months
from linefill.models.forecast import forecast_series
from linefill.models.rail_substitution import fit_rail_substitution
from linefill.models.seasonal_clusters import cluster_profiles, seasonal_profiles
from linefill.plans.analysis import basin_takeaway_balance
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize


def forecast_production(
    spark: SparkSession,
    input_dir: str,
    first_month: date = date(2026, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast production for every source and oil type, training only on data before ``first_month``."""
    series_df = get_current_production(Inputs(spark, input_dir)).withColumnRenamed(
        "m3_per_day", "m3_d"
    )
    return forecast_series(series_df, ["feed_id", "oil_type"], first_month, months)


def forecast_flow(
    spark: SparkSession,
    input_dir: str,
    first_month: date = date(2026, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast throughput at every key point, training only on data before ``first_month``."""
    flows_df = get_current_product_flows(Inputs(spark, input_dir)).repartition(
        *LOCATION_KEY
    )
    series_df = flows_df.groupBy(*LOCATION_KEY, F.col("date").alias("month")).agg(
        F.expr("sum(throughput_m3_d) AS m3_d")
    )
    return forecast_series(series_df, LOCATION_KEY, first_month, months)


def rail_substitution_model(
    spark: SparkSession, input_dir: str, test_from: date = date(2025, 7, 1)
) -> DataFrame:
    """Model per basin how rail volume rises with pipeline utilization, and evaluate on later months."""
    return fit_rail_substitution(basin_takeaway_balance(spark, input_dir), test_from)


def predict_full_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict whether a pipeline runs near capacity in each month from ``test_from``, scoring with the saved model.

    If the training set is empty, no model is trained or saved and every probability is 0.5.
    """
    examples_df = materialize(
        full_months.build_examples(get_current_capacity(Inputs(spark, input_dir)))
    )
    train_df = examples_df.filter(F.col("date") < test_from)
    test_df = examples_df.filter(F.col("date") >= test_from)
    if train_df.isEmpty():
        return test_df.drop("features").withColumn("probability", F.lit(0.5))
    model_store = Outputs(spark, output_dir).table("models/full_months")
    model_path = model_store.folder(model_store.next_load())
    full_months.train(train_df).save(model_path)
    return full_months.score(LogisticRegressionModel.load(model_path), test_df)


def cluster_seasonal_profiles(
    spark: SparkSession, input_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster key points by their seasonal flow profile."""
    return cluster_profiles(
        seasonal_profiles(get_current_product_flows(Inputs(spark, input_dir))), clusters
    )
