"""Test model accuracy on held-out data, absence of data leakage, and independence from partitioning."""

from collections import defaultdict
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from linefill.facts.capacity import UTILIZATION
from linefill.models import full_months
from linefill.models.forecast import forecast_series
from linefill.models.rail_substitution import fit_rail_substitution
from linefill.models.seasonal_clusters import cluster_profiles
from linefill.plans import modelling
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_by_key,
    collect_tuples,
)


def month(offset):
    """Return the first day of the month ``offset`` months after January 2021."""
    return date(2021 + offset // 12, offset % 12 + 1, 1)


def monthly_sums(table):
    sums = defaultdict(lambda: defaultdict(float))
    for feed_id, label, day, value in collect_tuples(table):
        sums[feed_id, label][day] += value
    return sums


@pytest.fixture(scope="module")
def point_sums(data_dir):
    flows = run_reference_sql("product_flows", data_dir)
    return monthly_sums(
        flows.select(["feed_id", "key_point_standard", "date", "throughput_m3_d"])
    )


def assert_good_forecasts(forecasts, series, max_error_ratio):
    expected = []
    for key, values in series.items():
        if sum(2023 <= day.year <= 2025 for day in values) >= 24:
            mean = float(
                np.mean([value for day, value in values.items() if day.year < 2026])
            )
            expected += [
                (*key, month(offset), values.get(month(offset)), mean)
                for offset in range(60, 66)
            ]
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row[-1] < np.inf for row in forecasts)
    actual, baseline, forecast = np.array(
        [row[-3:] for row in forecasts if row[-3] is not None]
    ).T
    assert (
        np.abs(forecast - actual).sum()
        <= max_error_ratio * np.abs(baseline - actual).sum()
    )


def test_flow_forecasts_outperform_mean_baseline(spark, data_dir, point_sums):
    assert_good_forecasts(
        collect_tuples(modelling.forecast_flow(spark, data_dir)), point_sums, 0.75
    )


def test_production_forecasts_outperform_mean_baseline(spark, data_dir):
    production = run_reference_sql("unstamped_production_monthly", data_dir).select(
        ["feed_id", "oil_type", "month", "m3_per_day"]
    )
    assert_good_forecasts(
        collect_tuples(modelling.forecast_production(spark, data_dir)),
        monthly_sums(production),
        0.6,
    )


def test_forecasts_ignore_future_data_outliers_and_gaps(spark):
    def seasonal_value(offset):
        return 1000.0 + 2 * offset + 100 * (offset % 12 < 3)

    series = {
        "clean": {offset: seasonal_value(offset) for offset in range(66)},
        "other future": {
            offset: seasonal_value(offset) * (9 if offset >= 60 else 1)
            for offset in range(70)
        },
        "dirty": {
            offset: seasonal_value(offset) * (100 if offset == 58 else 1)
            for offset in range(60)
            if offset % 7
        },
        "falling to zero": {
            offset: max(580.0 - 10 * offset, 0.0) for offset in range(60)
        },
        "too short": {offset: 5.0 for offset in range(37, 66)},
    }
    rows = [
        (name, month(offset), value)
        for name, values in series.items()
        for offset, value in values.items()
    ]
    series_df = spark.createDataFrame(rows, "name string, month date, m3_d double")
    forecasts = defaultdict(list)
    for row in (
        forecast_series(series_df, ["name"], month(60), 6).orderBy("month").collect()
    ):
        forecasts[row.name].append(row.forecast_m3_d)
    assert forecasts["other future"] == forecasts["clean"]
    assert forecasts["dirty"] == pytest.approx(
        [seasonal_value(offset) for offset in range(60, 66)], rel=0.03
    )
    assert max(forecasts["falling to zero"]) == 0
    assert "too short" not in forecasts


def test_rail_regression_recovers_coefficients_and_returns_null_when_collinear(spark):
    utilization = np.random.default_rng(1).uniform(0.5, 1, 60)
    rail = (
        100
        + 50 * utilization
        - 20 * np.roll(utilization, 1)
        + 7 * (np.arange(60) >= 54)
    )
    basins = {
        1: utilization,
        2: np.full(60, 0.1 + 0.2),
        3: np.linspace(0.5, 1, 60),
        4: utilization[:24],
    }
    rows = [
        (basin, month(n), float(level), float(rail[n]))
        for basin, levels in basins.items()
        for n, level in enumerate(levels)
    ]
    balance_df = spark.createDataFrame(
        rows, "basin_id bigint, month date, utilization double, rail_m3_d double"
    )
    fits_df = fit_rail_substitution(balance_df, month(54))
    null_fit = (53, 6, None, None, None, None, None)
    assert collect_by_key(fits_df, *fits_df.columns) == {
        1: pytest.approx((53, 6, 100, 50, -20, 1, 7)),
        2: null_fit,
        3: null_fit,
    }


def test_full_month_classifier_outperforms_base_rate(spark, data_dir, output_dir):
    capacity = run_reference_sql("unstamped_capacity_monthly", data_dir)
    rows = collect_tuples(
        capacity.select(["feed_id", "capacity_basis_original", "date", UTILIZATION])
    )
    labels = {
        (feed, basis, day): round(level, 6) >= 0.95
        for feed, basis, day, level in rows
        if level is not None
    }
    examples = {
        (feed, basis, day): is_full
        for (feed, basis, day), is_full in labels.items()
        if (feed, basis, date.fromordinal(day.toordinal() - 1).replace(day=1)) in labels
    }
    base_rate = np.mean(
        [is_full for key, is_full in examples.items() if key[2].year < 2025]
    )

    predictions = collect_tuples(
        modelling.predict_full_months(spark, data_dir, output_dir)
    )
    held_out = {key: value for key, value in examples.items() if key[2].year >= 2025}
    assert {row[:3]: row[3] for row in predictions} == held_out
    outcome, probability = np.array([row[3:] for row in predictions]).T
    assert np.mean((probability - outcome) ** 2) <= 0.85 * np.mean(
        (base_rate - outcome) ** 2
    )
    assert Path(output_dir, "models/full_months/load=1/metadata").is_dir()


def test_features_use_only_past_data_and_training_handles_single_class(spark):
    rows = [
        (feed, "system", month(n), 0.6 + n % 5 / 20 if n < 30 or feed == 1 else 1.0)
        for feed in (1, 2)
        for n in range(36)
    ]
    schema = f"feed_id bigint, capacity_basis_original string, date date, {UTILIZATION} double"
    capacity_df = spark.createDataFrame(rows, schema)
    examples_df = full_months.build_examples(capacity_df)
    features = collect_by_key(
        examples_df.filter(F.col("date") == month(30)), "feed_id", "features"
    )
    assert features[1] == features[2]
    never_full_df = examples_df.filter("feed_id = 1")
    assert (
        full_months.score(full_months.train(never_full_df), never_full_df)
        .agg(F.max("probability"))
        .first()[0]
        < 0.01
    )


def test_seasonal_clusters_are_compact_and_deterministic(spark, data_dir, point_sums):
    profiles = {}
    for key, sums in point_sums.items():
        by_month = [
            [value for day, value in sums.items() if day.month == month_number]
            for month_number in range(1, 13)
        ]
        if (
            min(map(len, by_month)) >= 3
            and (medians := np.array(list(map(np.median, by_month)))).mean() > 0
        ):
            profiles[key] = medians / medians.mean()

    result = sorted(
        collect_tuples(modelling.cluster_seasonal_profiles(spark, data_dir))
    )
    assert [row[:2] for row in result] == sorted(profiles)
    points = np.array([profiles[row[:2]] for row in result])
    seasonal_range, cluster, distance = np.array([row[2:] for row in result]).T
    centroid_distances = {
        label: np.linalg.norm(points - points[cluster == label].mean(axis=0), axis=1)
        for label in set(cluster)
    }
    np.testing.assert_allclose(seasonal_range, np.ptp(points, axis=1))
    np.testing.assert_allclose(
        distance,
        [centroid_distances[label][index] for index, label in enumerate(cluster)],
        atol=1e-9,
    )
    assert (distance <= np.min(list(centroid_distances.values()), axis=0) + 0.01).all()
    assert (distance**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2

    rows = [(*key, profile.tolist()) for key, profile in reversed(profiles.items())]
    reordered_df = spark.createDataFrame(
        rows, "feed_id bigint, key_point_standard string, profile array<double>"
    )
    assert_same_rows(
        collect_tuples(cluster_profiles(reordered_df.repartition(7), 4)), result
    )


def test_clustering_random_profiles_matches_brute_force_optimum(spark):
    points = np.random.default_rng(3).normal(1, 0.2, (9, 12))
    assignments = (
        np.array(list(product(range(3), repeat=len(points))))[:, None]
        == np.arange(3)[:, None]
    )
    explained = ((assignments @ points) ** 2).sum(axis=2) / np.maximum(
        assignments.sum(axis=2), 1
    )
    min_inertia = (points**2).sum() - explained.sum(axis=1).max()
    rows = [
        (feed_id, "point", profile) for feed_id, profile in enumerate(points.tolist())
    ]
    profiles_df = spark.createDataFrame(
        rows, "feed_id bigint, key_point_standard string, profile array<double>"
    )
    assert cluster_profiles(profiles_df, 3).selectExpr(
        "sum(distance * distance)"
    ).first()[0] == pytest.approx(min_inertia)


def test_centroids_use_all_profiles_in_large_input(spark):
    noisy_profile_expr = "transform(sequence(0, 11), month -> IF(month = id % 3, 2D, 1D) + hash(id, month) / 1e10) AS profile"
    ids_df = spark.range(0, 3000, numPartitions=4)
    profiles_df = ids_df.selectExpr(
        "id AS feed_id", "'p' AS key_point_standard", noisy_profile_expr
    )
    points = np.array([profile for *_, profile in sorted(collect_tuples(profiles_df))])
    *_, cluster, distance = map(
        np.array, zip(*sorted(collect_tuples(cluster_profiles(profiles_df, 3))))
    )
    assert (cluster.reshape(-1, 3) == cluster[:3]).all()
    np.testing.assert_allclose(
        distance[::3], np.linalg.norm(points[::3] - points[::3].mean(axis=0), axis=1)
    )


def test_rare_profiles_in_large_input_get_separate_clusters(spark):
    points_df = spark.range(1500).selectExpr(
        "id AS feed_id", "'p' AS key_point_standard"
    )
    rare_ids = [
        row.feed_id
        for row in points_df.orderBy(F.xxhash64(*points_df.columns).desc()).take(2)
    ]
    peak_month_expr = (
        f"CASE feed_id WHEN {rare_ids[0]} THEN 0 WHEN {rare_ids[1]} THEN 6 END"
    )
    profile_expr = f"transform(sequence(0, 11), month -> coalesce(12 * double(month = {peak_month_expr}), 1D)) AS profile"
    result = collect_tuples(
        cluster_profiles(points_df.selectExpr("*", profile_expr), 4)
    )
    assert len(result) == 1500 and len({cluster for *_, cluster, _ in result}) == 3
    assert max(distance for *_, distance in result) == 0
