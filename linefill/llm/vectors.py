"""Shared conventions and utilities for embedding operators.

Vectors that are null or contain a null, NaN or infinite element are dropped. Shorter vectors are zero-padded to match
the longest. Elements are quantized to integers, so sums and comparisons are exact in any order. Quantized vectors are
packed into bytes, which Spark stores, groups and hashes as a single value rather than element by element.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.storage.scratch import materialize

ELEMENT_DTYPE = np.dtype("<i4")
# Quantized elements are clipped to this magnitude.
MAX_QUANTIZED_VALUE = np.iinfo(ELEMENT_DTYPE).max


@dataclass(frozen=True)
class GridVectors:
    """Materialized ``rows`` whose column ``x`` holds packed integer vectors of length ``dimensions``."""

    rows: DataFrame
    dimensions: int

    @classmethod
    def of(
        cls, embeddings: DataFrame, scale: int, *keep: str, multiple: int = 1
    ) -> "GridVectors":
        """Materialize the ``keep`` columns and each valid ``embedding``, multiplied by ``scale`` and floored.

        Vectors are zero-padded to a common length divisible by ``multiple``.
        """
        df = materialize(quantize_embeddings(embeddings, scale, *keep))
        length_expr = f"length(x) DIV {ELEMENT_DTYPE.itemsize}"
        min_length, max_length = df.selectExpr(
            f"min({length_expr})", f"max({length_expr})"
        ).first()
        dimensions = -(-(max_length or 1) // multiple) * multiple
        return cls(
            df if min_length == dimensions else pad_vectors(df, dimensions), dimensions
        )


def quantize_embeddings(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and each valid ``embedding``, multiplied by ``scale``, floored and packed as ``x``."""

    def quantize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = batch["embedding"]
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        offsets = np.append(
            0, pc.list_value_length(vectors).fill_null(0).to_numpy().cumsum()
        )
        invalid_indices = np.flatnonzero(~np.isfinite(values))
        is_valid = np.array(vectors.is_valid())
        (
            values[invalid_indices],
            is_valid[offsets.searchsorted(invalid_indices, "right") - 1],
        ) = (0, False)
        quantized = np.floor(
            (scale * values).clip(-MAX_QUANTIZED_VALUE, MAX_QUANTIZED_VALUE)
        ).astype(ELEMENT_DTYPE)
        buffers = [
            None,
            pa.py_buffer(offsets * ELEMENT_DTYPE.itemsize),
            pa.py_buffer(quantized),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers).cast(
            pa.binary()
        )
        return (
            batch.drop_columns("embedding").append_column("x", packed).filter(is_valid)
        )

    schema = embeddings.selectExpr(*keep, "X'' AS x").schema
    return embeddings.select(*keep, "embedding").mapInArrow(
        lambda batches: map(quantize_batch, batches), schema
    )


def pad_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad the packed vectors in ``x`` to ``dimensions`` elements. A longer vector fails the job."""
    num_bytes = dimensions * ELEMENT_DTYPE.itemsize
    length_error = F.raise_error(f"An embedding has more than {dimensions} dimensions.")
    return df.withColumn(
        "x",
        F.when(F.length("x") > num_bytes, length_error).otherwise(
            F.expr(f"rpad(x, {num_bytes}, X'00')")
        ),
    )


def as_matrix(vectors: pa.BinaryArray | pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert equal-length packed vectors or lists to a matrix with one row per vector."""
    if isinstance(vectors, pa.ListArray):
        return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vectors)], vectors),
        pa.scalar(b"", vectors.type),
    )
    return np.frombuffer(joined[0].as_buffer(), ELEMENT_DTYPE).reshape(
        len(vectors), dimensions
    )


def unpack_vectors(column: str, dimensions: int) -> Column:
    """Unpack a column of packed vectors into integer arrays."""

    @F.arrow_udf("array<int>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return as_lists(as_matrix(vectors, dimensions))

    return unpack(column)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum the long or double arrays that ``batch_fn`` returns for all batches of ``df``.

    Each task sums its own batches and Spark aggregates the partial sums element-wise, so only the total is collected.
    """
    shape, dtype = zero.shape, zero.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape, dtype)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(
        sum_partition, f"place long, value {'long' if dtype == np.int64 else 'double'}"
    )
    indices, values = (
        column.to_numpy()
        for column in partial_sums.groupBy("place").sum("value").toArrow().columns
    )
    total = zero.copy()
    total.flat[indices] += values
    return total
