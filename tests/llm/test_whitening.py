"""Test whitening against a singular value decomposition of the full matrix."""

import numpy as np
import pytest

from linefill.llm import queries
from linefill.llm.whitening import Whitening, whiten
from tests.llm.corpus import (
    INVALID_VECTORS,
    assert_matches_reference_sql,
    collect_multiset,
    make_embeddings_df,
    read_parquet_rows,
)


def reference_svd_whitening(vectors, training_vectors, num_components):
    _, singular_values, axes = np.linalg.svd(
        training_vectors - training_vectors.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - training_vectors.mean(axis=0))
        @ axes[:num_components].T
        / singular_values[:num_components]
        * len(training_vectors) ** 0.5
    )
    return whitened, singular_values[:num_components] ** 2 / (singular_values**2).sum()


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-7
    )


@pytest.mark.parametrize("count_copies", [False, True])
def test_duplicate_weighting_matches_svd_with_large_mean_offset(spark, count_copies):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 30_000)
        .astype(np.float32)
        .tolist()
    )
    rows = [
        *enumerate(vectors + vectors[:1] * 600),
        (None, vectors[1]),
        (2, vectors[2]),
        (2, vectors[3]),
    ]
    result = whiten(
        make_embeddings_df(spark, rows + INVALID_VECTORS).repartition(5),
        4,
        count_copies=count_copies,
    )

    actual = result.rows.collect()
    quantized_rows = [
        (vec_id, [int(np.floor(256 * value)) for value in vector])
        for vec_id, vector in rows
    ]
    assert sorted(str((row.vec_id, row.x)) for row in actual) == sorted(
        map(str, quantized_rows)
    )
    assert {row.copies for row in actual} == {1, 2, 601}
    quantized = np.array([row.x for row in actual], float)
    expected, explained_variance_ratio = reference_svd_whitening(
        quantized, quantized if count_copies else np.unique(quantized, axis=0), 4
    )
    assert_equal_up_to_signs(np.array([row.whitened for row in actual]), expected)
    np.testing.assert_allclose(result.fit.explained(), explained_variance_ratio)
    assert result.identity_error < 1e-9


def test_short_vectors_are_padded_and_zero_variance_components_are_zero(spark):
    result = whiten(
        make_embeddings_df(spark, [(1, [2, 0]), (2, [2]), (3, []), (4, [-0.0, 0.001])]),
        4,
    )
    coordinates = collect_multiset(
        result.rows, "vec_id", "size(whitened)", "whitened[0]", "whitened[1]"
    )
    assert set(coordinates) == {
        (1, 2, 1, 0),
        (2, 2, 1, 0),
        (3, 2, -1, 0),
        (4, 2, -1, 0),
    }
    assert (
        result.fit.weight,
        result.fit.explained().tolist(),
        result.identity_error,
    ) == (2, [1, 0], 1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, [0.5])], {(1, 0, 0, 0)}),
        ([(1, [3e38]), (2, [-3e38])], {(1, None, 1, 1), (2, None, -1, 1)}),
        ([], set()),
    ],
)
def test_handles_single_vector_extreme_values_and_no_valid_vectors(
    spark, tmp_path, rows, expected
):
    make_embeddings_df(spark, rows + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.embedding_whitening(spark, str(tmp_path))
    assert (
        set(
            collect_multiset(
                result_df, "vec_id", "deviation", "round(whitened, 9)", "explained"
            )
        )
        == expected
    )


def test_saved_model_whitens_new_embeddings(spark, tmp_path):
    quantized = np.random.default_rng(0).integers(-500, 500, (120, 5)) * np.arange(1, 6)
    quantized[-1, 2:] = 0
    rows = list(enumerate((quantized / 256).tolist()))
    whiten(make_embeddings_df(spark, rows[:80]), 3).fit.save(spark, f"{tmp_path}/fit")
    model = Whitening.load(spark, f"{tmp_path}/fit")

    new_df = make_embeddings_df(
        spark, [*rows[:-1], (119, rows[-1][1][:2]), *INVALID_VECTORS]
    )
    actual = [row.whitened for row in sorted(model.transform(new_df).collect())]
    assert_equal_up_to_signs(
        np.array(actual), reference_svd_whitening(quantized, quantized[:80], 3)[0]
    )
    assert model.transform(make_embeddings_df(spark, [])).isEmpty()


def test_deviations_are_exact_within_int64_and_null_on_overflow():
    values = [
        0,
        -5,
        1_012_333_500,
        1_012_333_501,
        1_431_655_767,
        2**31 - 1,
        -(2**31) + 1,
    ]
    for weight in (3, 2**32, 2**40):
        model = Whitening(weight, np.array([1, 0]), np.eye(2), np.ones(2), 2)
        exact_deviations = [(weight * value - 1) ** 2 for value in values]
        actual = model.deviations(np.array([[value, 0] for value in values], np.int32))
        assert actual.to_pylist() == [
            deviation if deviation < 2**63 else None for deviation in exact_deviations
        ]


def test_query_whitens_every_embedding(spark, data_dir):
    _, vectors = zip(
        *sorted(read_parquet_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    quantized = np.floor(256 * np.array(vectors))
    expected, explained_variance_ratio = reference_svd_whitening(
        quantized, np.unique(quantized, axis=0), 4
    )
    result_df = queries.embedding_whitening(spark, data_dir)
    result_pdf = result_df.toPandas().sort_values(["vec_id", "component"])
    assert_equal_up_to_signs(result_pdf.whitened.to_numpy().reshape(-1, 4), expected)
    np.testing.assert_allclose(
        result_pdf.explained, np.tile(explained_variance_ratio, len(quantized))
    )
    assert result_pdf.identity_error.max() < 1e-9
    assert_matches_reference_sql(
        result_df.where("component = 4").select("vec_id", "n", "deviation"),
        "vector_deviations",
        data_dir,
    )
