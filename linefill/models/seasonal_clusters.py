"""Cluster key points by their seasonal flow profile using k-means."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.geo.locations import LOCATION_KEY
from linefill.storage.scratch import materialize

# A key point gets a profile only if every calendar month was reported in at least this many years.
MIN_YEARS = 3
# k-means can converge to a poor local optimum, so the initial centroids come from the best of many trials.
NUM_TRIALS = 300
# All trials run this many iterations. After each further iteration, the half with the highest cost is dropped.
_STEPS_BEFORE_HALVING = 3
# Iterate until no centroid moves further than this. A larger move cuts the cost by at least its square, so the loop ends.
_CONVERGENCE_TOLERANCE = 1e-4
_PROFILE_BATCH_SIZE = 256
# Trials quantize values to integers at this scale. Doubles sum those exactly, so summation order doesn't matter.
_QUANTIZATION_SCALE = 1 << 20


def seasonal_profiles(product_flows: DataFrame) -> DataFrame:
    """Compute each key point's median flow per calendar month, normalized by the mean of the twelve medians."""
    medians_sql = ", ".join(
        f"median(m3_d) FILTER (WHERE month(date) = {month})" for month in range(1, 13)
    )
    year_counts_sql = ", ".join(
        f"count_if(month(date) = {month})" for month in range(1, 13)
    )
    return (
        product_flows.repartition(*LOCATION_KEY)
        .groupBy(*LOCATION_KEY, "date")
        .agg(F.expr("sum(throughput_m3_d) AS m3_d"))
        .groupBy(*LOCATION_KEY)
        .agg(
            F.expr(f"array({medians_sql}) AS medians"),
            F.expr(f"least({year_counts_sql}) AS years"),
        )
        .selectExpr(
            "*",
            "aggregate(medians, 0D, (total, median) -> total + median) / 12 AS mean",
        )
        .filter(f"years >= {MIN_YEARS} AND mean > 0")
        .selectExpr(
            *LOCATION_KEY, "transform(medians, median -> median / mean) AS profile"
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Return each key point's ``cluster``, ``distance`` to its centroid and profile ``swing`` (max minus min).

    Every k-means trial and iteration runs distributed over all profiles; only aggregates are collected to the driver.
    Sums are exact, so the clustering doesn't depend on row order or partitioning.
    """
    profiles = profiles.repartition(
        profiles.sparkSession.sparkContext.defaultParallelism, *LOCATION_KEY
    )
    profiles = materialize(
        profiles.selectExpr("*", "array_max(profile) - array_min(profile) AS swing")
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            *LOCATION_KEY, "swing", "0 AS cluster", "0D AS distance"
        )

    centroids = _select_initial_centroids(profiles, num_clusters)
    mean_profile = F.array(
        *(
            F.avg(F.col("profile")[month].cast("decimal(24,14)")).cast("double")
            for month in range(12)
        )
    )
    max_shift = np.inf
    while max_shift > _CONVERGENCE_TOLERANCE:
        nearest = F.array_min(
            F.array(
                *(
                    F.struct(_distance_to_centroid(centroid), F.lit(i))
                    for i, centroid in enumerate(centroids)
                )
            )
        )
        assigned = profiles.withColumn("cluster", nearest["col2"])
        means = dict(assigned.groupBy("cluster").agg(mean_profile).collect())
        previous_centroids, centroids = centroids, np.array(
            [means.get(i, centroid) for i, centroid in enumerate(centroids)]
        )
        max_shift = np.linalg.norm(centroids - previous_centroids, axis=1).max()
    distance = F.array(*map(_distance_to_centroid, centroids))[F.col("cluster")]
    return assigned.select(
        *LOCATION_KEY, "swing", "cluster", distance.alias("distance")
    )


def _distance_to_centroid(centre: np.ndarray) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow(profile[{month}] - {value}D, 2)' for month, value in enumerate(centre))})"
    )


def _select_initial_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Pick the best centroids from ``NUM_TRIALS`` k-means runs by successive halving. Each scan updates all trials."""
    seeded_profiles = profiles.select("profile", F.xxhash64(*LOCATION_KEY).alias("lot"))
    centroids = _kmeans_plus_plus_init(seeded_profiles, num_clusters)
    for _ in range(_STEPS_BEFORE_HALVING):
        centroids, _ = _kmeans_step(seeded_profiles, centroids)
    while len(centroids) > 1:
        centroids, costs = _kmeans_step(seeded_profiles, centroids)
        centroids = centroids[np.argsort(costs, kind="stable")[: len(centroids) // 2]]
    return centroids[0]


def _kmeans_step(
    seeded_profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trial's updated centroids and their cost, omitting a constant term shared by all trials."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*centroids.shape[:2], 13))
        for points, _, squared_distances in _iter_batch_distances(batches, centroids):
            is_member = squared_distances.argmin(axis=2)[..., None] == np.arange(
                centroids.shape[1]
            )
            totals += np.tensordot(
                is_member,
                np.column_stack(
                    [np.rint(points * _QUANTIZATION_SCALE), np.ones(len(points))]
                ),
                (0, 0),
            )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    aggregated = (
        seeded_profiles.mapInArrow(compute_partial_sums, "place long, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    sums, counts = np.split(
        aggregated.sort_by("place")[1].to_numpy().reshape(*centroids.shape[:2], 13),
        [12],
        axis=2,
    )
    means = np.where(counts > 0, sums / _QUANTIZATION_SCALE / counts.clip(1), centroids)
    return means, -(counts * means**2).sum(axis=(1, 2))


def _kmeans_plus_plus_init(seeded_profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Choose each trial's initial centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Each profile draws an exponential variate seeded by its ``lot`` column. Taking the largest ratio of squared distance
    (to the nearest centroid so far) to variate samples a profile with probability proportional to that squared
    distance. Returns fewer centroids if there are too few distinct profiles.
    """
    centroids = np.empty((NUM_TRIALS, 0, 12))

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for points, seeds, squared_distances in _iter_batch_distances(
            batches, centroids
        ):
            variates = [
                np.random.default_rng([seed, centroids.shape[1]]).exponential(
                    size=NUM_TRIALS
                )
                for seed in seeds
            ]
            priorities = (
                squared_distances.min(axis=2) if centroids.size else 1
            ) / np.array(variates)
            best_points = points[priorities.argmax(axis=0)].tolist()
            yield pa.record_batch(
                {
                    "trial": np.arange(NUM_TRIALS),
                    "speed": priorities.max(axis=0),
                    "profile": best_points,
                }
            )

    for _ in range(num_clusters):
        candidates = seeded_profiles.mapInArrow(
            sample_candidates, "trial long, speed double, profile array<double>"
        ).filter("speed > 0")
        if not (
            sampled := sorted(
                candidates.groupBy("trial")
                .agg(F.expr("max(struct(speed, profile)).profile"))
                .collect()
            )
        ):
            break
        centroids = np.hstack([centroids, [[profile] for _, profile in sampled]])
    return centroids


def _iter_batch_distances(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield small chunks of profiles with their random seeds and their squared distances by trial and cluster."""
    for batch in batches:
        for offset in range(0, len(batch), _PROFILE_BATCH_SIZE):
            chunk = batch.slice(offset, _PROFILE_BATCH_SIZE)
            points = chunk["profile"].flatten().to_numpy().reshape(-1, 12)
            yield points, chunk["lot"].to_numpy().view(np.uint64), (
                (points[:, None, None] - centroids) ** 2
            ).sum(axis=3)
