"""Test packed quantized vectors against element-wise quantization."""

import math
from collections import Counter
from random import Random

import pytest

from linefill.llm.vectors import MAX_QUANTIZED_VALUE, GridVectors, unpack_vectors
from tests.llm.corpus import collect_multiset


@pytest.mark.parametrize("entry_type", ["float", "double"])
def test_packing_matches_elementwise_quantization_for_edge_cases(spark, entry_type):
    def quantize(vector):
        quantized = [
            math.floor(max(min(256 * value, MAX_QUANTIZED_VALUE), -MAX_QUANTIZED_VALUE))
            for value in vector
        ]
        return str(quantized + [0] * (8 - len(quantized)))

    rng, values = (
        Random(0),
        [0.0, -0.0, 1.0, -(2.0**-30), 255 / 65536, -7.25, 2.0**100, -(2.0**100)] * 4,
    )
    values += [None, math.nan, math.inf, -math.inf]
    rows = [
        (n % 500 or None, rng.choices(values, k=n % 7) if n % 11 else None)
        for n in range(600)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    embeddings_df = session.createDataFrame(
        rows, f"vec_id long, embedding array<{entry_type}>"
    )

    vectors = GridVectors.of(embeddings_df, 256, "vec_id", multiple=4)
    valid_rows = (
        row
        for row in rows
        if row[1] is not None
        and all(e is not None and math.isfinite(e) for e in row[1])
    )
    actual = collect_multiset(
        vectors.rows.withColumn("x", unpack_vectors("x", vectors.dimensions)),
        "vec_id",
        "string(x)",
    )
    assert actual == Counter(
        (vec_id, quantize(vector)) for vec_id, vector in valid_rows
    )
