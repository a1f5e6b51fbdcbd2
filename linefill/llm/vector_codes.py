"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

Each subspace has its own codebook, trained on all rows with Lloyd's algorithm (k-means). Each iteration is one scan:
tasks find the nearest centroids with Orchard's algorithm and emit only per-centroid sums, so no vectors are shuffled or
collected except the initial centroids. Integer arithmetic makes results independent of row order and partitioning.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.llm.orchard import Codebook, NearestNeighborResult
from linefill.llm.vectors import (
    GridVectors,
    as_lists,
    as_matrix,
    pad_vectors,
    quantize_embeddings,
    sum_over_batches,
    unpack_vectors,
)

MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer. ``codebooks`` is indexed by (subspace, centroid, component), in units of ``1 / scale``."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Quantizer":
        """Load a quantizer written by ``save``."""
        shape, components, scale = spark.read.parquet(path).first()
        return cls(np.array(components, np.int64).reshape(shape), scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the quantizer as a single-row Parquet table. ``path`` must not already exist."""
        row = (list(self.codebooks.shape), self.codebooks.ravel().tolist(), self.scale)
        spark.createDataFrame(
            [row], "shape array<int>, components array<long>, scale long"
        ).write.parquet(path)

    def encode(
        self, embeddings: DataFrame, keep: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new embeddings with the trained codebooks, in one scan without a shuffle.

        Edge cases are handled as in ``compress_embeddings``, except that a vector with more dimensions than the
        codebooks cover fails the job.
        """
        parts, num_centroids, subvector_dim = self.codebooks.shape
        if not num_centroids:
            raise ValueError("The codebooks were trained on no vectors.")
        vectors = quantize_embeddings(
            embeddings.select("embedding", F.struct(*keep).alias("kept")),
            self.scale,
            "kept",
        )
        return _flatten_kept_columns(
            _encode_vectors(pad_vectors(vectors, parts * subvector_dim), self.codebooks)
        )

    def sha256(self) -> str:
        """Return a fingerprint linking codes to their codebooks: the hash of the comma-joined decimal components."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate embedding from ``code``, which must not be null."""
        parts, _, subvector_dim = self.codebooks.shape

        @F.arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), parts
            )
            return as_lists(
                self.codebooks[np.arange(parts), centroid_ids].reshape(
                    len(codes), parts * subvector_dim
                )
                / self.scale
            )

        return decoded(code)


@dataclass(frozen=True)
class CompressionResult:
    """The encoded ``rows`` and the ``quantizer`` that decodes them."""

    rows: DataFrame
    quantizer: Quantizer


def compress_embeddings(
    embeddings: DataFrame,
    parts: int = 8,
    num_centroids: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = ("vec_id",),
) -> CompressionResult:
    """Train a product quantizer and encode each embedding as the nearest centroids of its ``parts`` equal subvectors.

    Reads ``vec_id``, ``embedding`` and the ``keep`` columns. Embeddings are multiplied by ``scale`` and floored. The
    output has the ``keep`` columns, ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error);
    ``keep`` columns with either of those names are replaced. Codebooks are initialized from the vectors with the
    smallest ids. Each round moves a centroid to the floored mean of its assigned subvectors, or leaves it unchanged if
    it has none. Ties go to the lower centroid index.

    Vectors that are null or contain null or non-finite elements are dropped. Short vectors are zero-padded to a common
    length divisible by ``parts``. Elements are clipped so that squared distances cannot overflow, to about 95 million
    quantization steps for 64 dimensions. Null ids sort last, and equal ids are ordered by vector. Duplicate rows are
    each counted. With fewer vectors than ``num_centroids`` the codebooks are smaller. Empty input produces empty output.
    """
    if not 1 <= num_centroids <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"A codebook must have 1 to {MAX_CODEBOOK_SIZE} entries.")
    input_df = embeddings.select("vec_id", "embedding", F.struct(*keep).alias("kept"))
    vectors = GridVectors.of(input_df, scale, "vec_id", "kept", multiple=parts)
    codebooks = _split_subvectors(_first_vectors(vectors, num_centroids), parts)
    if not codebooks.size:
        return CompressionResult(
            _flatten_kept_columns(_with_empty_codes(vectors.rows)),
            Quantizer(codebooks, scale),
        )
    for _ in range(rounds):
        codebooks = _update_codebooks(vectors.rows, codebooks)
    return CompressionResult(
        _flatten_kept_columns(_encode_vectors(vectors.rows, codebooks)),
        Quantizer(codebooks, scale),
    )


def _first_vectors(vectors: GridVectors, count: int) -> np.ndarray:
    """Return the first ``count`` vectors by id, then by value. Only rows with the smallest ids are unpacked to sort."""
    by_id = F.asc_nulls_last("vec_id")
    first_ids = (
        vectors.rows.select("vec_id").orderBy(by_id).limit(count).toDF("first_id")
    )
    candidates = vectors.rows.join(
        F.broadcast(first_ids), F.expr("vec_id <=> first_id"), "left_semi"
    )
    rows = (
        candidates.select("vec_id", unpack_vectors("x", vectors.dimensions).alias("x"))
        .orderBy(by_id, "x")
        .take(count)
    )
    return np.array([row.x for row in rows], np.int64).reshape(-1, vectors.dimensions)


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Clip vectors to prevent overflow and split them into an array indexed by (subspace, row, component)."""
    count, dimensions = vectors.shape
    max_value = math.isqrt(np.iinfo(np.int64).max // (16 * dimensions))
    subvectors = vectors.clip(-max_value, max_value).reshape(
        count, parts, dimensions // parts
    )
    return np.ascontiguousarray(subvectors.swapaxes(0, 1), np.int64)


def _find_nearest_centroids(
    batch: pa.RecordBatch, indexes: Sequence[Codebook]
) -> Iterator[tuple[np.ndarray, NearestNeighborResult]]:
    vectors = as_matrix(batch["x"], sum(index.entries.shape[1] for index in indexes))
    return (
        (points, index.nearest(points))
        for index, points in zip(indexes, _split_subvectors(vectors, len(indexes)))
    )


def _update_codebooks(df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    indexes = list(map(Codebook, codebooks))
    shape = np.add(codebooks.shape, (0, 0, 1))

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(shape, np.int64)
        for subspace_totals, (points, matches) in zip(
            totals, _find_nearest_centroids(batch, indexes)
        ):
            for total, values in zip(subspace_totals.T, [*points.T, 1]):
                np.add.at(total, matches.entries, values)
        return totals

    sums, counts = np.split(
        sum_over_batches(
            df.select("x"), compute_sums_and_counts, np.zeros(shape, np.int64)
        ),
        [-1],
        2,
    )
    return np.where(counts > 0, sums // counts.clip(1), codebooks)


def _encode_vectors(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    indexes = list(map(Codebook, codebooks))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centroid_ids, squared_distances, _ = np.array(
                [matches for _, matches in _find_nearest_centroids(batch, indexes)]
            ).swapaxes(0, 1)
            codes = pa.array(
                [code.tobytes() for code in centroid_ids.T.astype(np.uint8)],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "code": codes,
                    "error": squared_distances.sum(axis=0),
                }
            )

    return df.select("kept", "x").mapInArrow(
        encode_partition, _with_empty_codes(df).schema
    )


def _with_empty_codes(df: DataFrame) -> DataFrame:
    return df.selectExpr("kept", "X'' AS code", "0L AS error")


def _flatten_kept_columns(encoded_df: DataFrame) -> DataFrame:
    kept_columns = (
        name
        for name in encoded_df.schema["kept"].dataType.names
        if name not in ("code", "error")
    )
    return encoded_df.select(
        *(F.col("kept")[name].alias(name) for name in kept_columns), "code", "error"
    )
