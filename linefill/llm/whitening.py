"""PCA whitening of embeddings that processes each distinct vector only once.

Vectors are deduplicated first, and each distinct vector is weighted either by its count or by one. The mean comes from
an exact integer sum. Each task then centres its vectors and computes a partial weighted covariance matrix; only the sum
of these matrices is collected. The distinct vectors are whitened and joined back to the input rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.llm.documents import sha256
from linefill.llm.vectors import (
    GridVectors,
    as_lists,
    as_matrix,
    pad_vectors,
    quantize_embeddings,
    sum_over_batches,
    unpack_vectors,
)
from linefill.operators.skew import salted_join
from linefill.storage.scratch import materialize

_MODEL_SCHEMA = "weight long, sums array<long>, axes array<array<double>>, variances array<double>, total double, scale long"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: total ``weight``, weighted ``sums`` per dimension, and the top principal components.

    ``axes`` holds one unit eigenvector per column, in descending order of ``variances``, each signed so that its
    largest-magnitude entry is positive. Values are in quantized units of ``1 / scale``.
    """

    weight: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    scale: int = 1

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by ``save``."""
        weight, *arrays, total_variance, scale = spark.read.parquet(path).first()
        return cls(weight, *map(np.array, arrays), total_variance, scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        arrays = (array.tolist() for array in (self.sums, self.axes, self.variances))
        spark.createDataFrame(
            [(self.weight, *arrays, self.total_variance, self.scale)], _MODEL_SCHEMA
        ).write.parquet(path)

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``vec_id`` and ``whitened`` coordinates of new embeddings, in one scan without a shuffle.

        Edge cases are handled as in ``whiten``, except that a vector with more dimensions than the model fails the job.
        """

        @F.arrow_udf("array<double>")
        def whiten_udf(x: pa.Array) -> pa.Array:
            return as_lists(self.apply(as_matrix(x, len(self.sums))))

        vectors = pad_vectors(
            quantize_embeddings(embeddings, self.scale, "vec_id"), len(self.sums)
        )
        return vectors.select("vec_id", whiten_udf("x").alias("whitened"))

    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio, or zeros if the total variance is zero."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, project and scale quantized row vectors. Zero-variance components are always zero."""
        std_devs = np.where(self.variances > 0, np.sqrt(self.variances), np.inf)
        return (vectors - self.sums / max(self.weight, 1)) @ self.axes / std_devs

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each row's exact squared distance from the mean times ``weight ** 2``, or null on int64 overflow."""
        int_offsets, float_offsets = (
            vectors.astype(dtype) * self.weight - self.sums
            for dtype in (np.int64, float)
        )
        # int64 wraps on overflow. An overflowed sum below 1.5 * 2**63 is negative; the float estimate catches the rest.
        exact = np.einsum("ij,ij->i", int_offsets, int_offsets)
        return pa.array(
            exact,
            mask=(exact < 0)
            | (np.einsum("ij,ij->i", float_offsets, float_offsets) > 1.5 * 2**63),
        )


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened ``rows``, the model (``fit``), and the max absolute error of their covariance from the identity."""

    rows: DataFrame
    fit: Whitening
    identity_error: float


def whiten(
    embeddings: DataFrame,
    num_components: int,
    scale: int = 256,
    count_copies: bool = False,
) -> WhiteningResult:
    """Decorrelate embeddings and scale their top ``num_components`` principal components to unit variance.

    Reads only ``vec_id`` and ``embedding``. The output rows contain ``vec_id``, ``x`` (the entries multiplied by
    ``scale`` and floored), the number of ``copies`` of that ``x``, its ``whitened`` coordinates and its ``deviation``
    (see ``Whitening.deviations``). Each distinct vector has weight one in the fit, or is weighted by its count if
    ``count_copies`` is set. Duplicates may make up any fraction of the rows.

    Vectors that are null or contain null or non-finite entries are dropped, and short vectors are zero-padded. Null and
    duplicate ids pass through. The number of components is capped at the number of dimensions. Zero-variance components
    are zero, and the choice of axes among equal variances is arbitrary. The full covariance matrix must fit in memory.
    Empty input gives empty output.
    """
    vectors = GridVectors.of(embeddings, scale, "vec_id")
    digest = sha256(F.col("x")).alias("digest")
    weight = F.col("count") if count_copies else F.lit(1).cast("long")
    distinct_vectors = materialize(vectors.rows.groupBy("x").count()).withColumn(
        "weight", weight
    )
    model = fit_whitening(distinct_vectors, vectors.dimensions, num_components, scale)

    @F.arrow_udf("whitened array<double>, deviation long")
    def whiten_with_deviation(x: pa.Array) -> pa.Array:
        matrix = as_matrix(x, len(model.sums))
        columns = [as_lists(model.apply(matrix)), model.deviations(matrix)]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    results = distinct_vectors.select(
        digest, "count", "weight", whiten_with_deviation("x").alias("found")
    )
    results = materialize(results.selectExpr("* EXCEPT (found)", "found.*"))
    origin = np.zeros(len(model.variances))
    whitened_covariance = _covariance(
        results.selectExpr("whitened AS x", "weight"), origin
    )
    rows = salted_join(
        vectors.rows.select("*", digest),
        results,
        ["digest"],
        ["vec_id"],
        counts=results,
    )
    identity_error = float(np.abs(whitened_covariance - np.eye(len(origin))).max())
    rows = rows.withColumn("x", unpack_vectors("x", vectors.dimensions))
    return WhiteningResult(
        rows.selectExpr("vec_id", "x", "count AS copies", "whitened", "deviation"),
        model,
        identity_error,
    )


def fit_whitening(
    weighted_vectors: DataFrame, dimensions: int, num_components: int, scale: int = 1
) -> Whitening:
    """Fit the top principal components of the packed quantized vectors ``x``, weighted by the integer ``weight``."""
    if num_components < 1:
        raise ValueError("At least one component is needed.")

    def compute_weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch["weight"].to_numpy().astype(np.int64)
        return np.append(
            np.einsum("i,ij->j", weights, as_matrix(batch["x"], dimensions)),
            weights.sum(),
        )

    weighted_vectors = weighted_vectors.select("x", "weight")
    *sums, total_weight = sum_over_batches(
        weighted_vectors, compute_weighted_sums, np.zeros(dimensions + 1, np.int64)
    ).tolist()
    covariance = _covariance(weighted_vectors, np.array(sums) / max(total_weight, 1))

    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:num_components]
    axes = axes[:, ::-1][:, :num_components]
    tolerance = variances[0] * dimensions * np.finfo(float).eps
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    thresholded_variances = np.where(variances > tolerance, variances, 0)
    return Whitening(
        total_weight,
        np.array(sums),
        axes * signs,
        thresholded_variances,
        float(np.trace(covariance)),
        scale,
    )


def _covariance(weighted_vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Compute the covariance of ``x`` weighted by ``weight``, using moments about a ``centre`` at or near the mean."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones so that the same product also yields the total weight and the residual mean.
        centred = np.column_stack(
            [as_matrix(batch["x"], len(centre)) - centre, np.ones(len(batch))]
        )
        return (centred.T * batch["weight"].to_numpy()) @ centred

    moments = sum_over_batches(
        weighted_vectors, compute_moments, np.zeros((len(centre) + 1,) * 2)
    )
    moments /= moments[-1, -1] or 1
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
