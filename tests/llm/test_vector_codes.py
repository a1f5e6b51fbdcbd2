"""Test Orchard's nearest-neighbour search and codebook training against brute-force distance computation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from linefill.llm import queries
from linefill.llm.orchard import Codebook
from linefill.llm.vector_codes import Quantizer, compress_embeddings
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    INVALID_VECTORS,
    assert_matches_reference_sql,
    collect_multiset,
    make_embeddings_df,
)


def pairwise_squared_distances(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def brute_force_quantize(rows, num_subspaces, entries, num_iterations):
    quantized = np.floor(4096 * np.array([vector for _, vector in rows])).astype(
        np.int64
    )
    order = sorted(
        range(len(rows)),
        key=lambda i: (rows[i][0] is None, rows[i][0] or 0, quantized[i].tolist()),
    )
    codebooks, squared_distances = [], []
    for points in np.split(quantized, num_subspaces, axis=1):
        codebook = points[order[:entries]]
        for _ in range(num_iterations):
            assignments = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for code in set(assignments):
                codebook[code] = (
                    points[assignments == code].sum(axis=0)
                    // (assignments == code).sum()
                )
        codebooks.append(codebook.tolist())
        squared_distances.append(pairwise_squared_distances(points, codebook))
    codes = np.argmin(squared_distances, axis=2).T.tolist()
    errors = np.min(squared_distances, axis=2).sum(axis=0)
    return (
        Counter(zip((vec_id for vec_id, _ in rows), map(bytes, codes), errors)),
        codebooks,
    )


@pytest.mark.parametrize(
    ("span", "width", "entries"),
    [(2, 1, 9), (3, 2, 16), (9, 1, 4), (500, 8, 256), (5, 3, 1)],
)
def test_search_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    span, width, entries
):
    rng = np.random.default_rng(span)
    for _ in range(10):
        points, codebook = (
            rng.integers(-span, span, (count, width)) for count in (200, entries)
        )
        matches = Codebook(codebook).nearest(points)
        squared_distances = pairwise_squared_distances(points, codebook)
        assert (matches.entries == squared_distances.argmin(axis=1)).all() and (
            matches.squares == squared_distances.min(axis=1)
        ).all()


def test_search_prunes_distance_computations_for_points_near_entries():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-4000, 4000, (256, 4))
    points = codebook[rng.integers(256, size=1000)] + rng.integers(-100, 100, (1000, 4))
    assert Codebook(codebook).nearest(points).measured.mean() < 256 / 8


@pytest.mark.parametrize("count", [3, 400])
def test_codes_match_brute_force_for_edge_cases_and_skewed_input(spark, count):
    vectors = (np.random.default_rng(count).integers(-9, 9, (count, 6)) / 8192).tolist()
    rows = [
        *enumerate(vectors[:1] * 2 + vectors + vectors[:1] * count),
        (None, vectors[1]),
        (0, vectors[2]),
    ]
    compressed = compress_embeddings(
        make_embeddings_df(spark, rows + INVALID_VECTORS).repartition(5),
        parts=3,
        rounds=3,
    )
    assert (
        collect_multiset(compressed.rows),
        compressed.quantizer.codebooks.tolist(),
    ) == brute_force_quantize(rows, 3, 16, 3)


def test_round_trip_pads_short_vectors_and_clips_large_values(spark):
    rows = [(1, [0.5, -0.25, 1]), (2, [2]), (3, []), (4, [3e38, -3e38])]
    compressed = compress_embeddings(
        make_embeddings_df(spark, rows), parts=2, rounds=1, keep=("vec_id", "x", "code")
    )
    assert compressed.rows.columns == ["vec_id", "x", "code", "error"]
    decoded = collect_by_key(
        compressed.rows.withColumn("back", compressed.quantizer.decode("code")),
        "vec_id",
        "back",
    )
    max_value = decoded[4][0]
    assert (
        decoded
        == {
            1: [0.5, -0.25, 1, 0],
            2: [2, 0, 0, 0],
            3: [0] * 4,
            4: [max_value, -max_value, 0, 0],
        }
        and max_value > 90_000
    )


def test_saved_quantizer_encodes_new_embeddings(spark, tmp_path):
    vectors = np.random.default_rng(0).integers(-4096, 4096, (300, 6))
    vectors[-1, 2:] = 0
    rows = list(enumerate((vectors / 4096).tolist()))
    trained = compress_embeddings(
        make_embeddings_df(spark, rows[:100]), parts=3, rounds=1
    ).quantizer
    trained.save(spark, f"{tmp_path}/quantizer")
    quantizer = Quantizer.load(spark, f"{tmp_path}/quantizer")
    assert quantizer.sha256() == trained.sha256()

    new_df = make_embeddings_df(
        spark, [*rows[:-1], (299, rows[-1][1][:2]), *INVALID_VECTORS]
    )
    squared_distances = np.array(
        list(
            map(
                pairwise_squared_distances,
                np.split(vectors, 3, axis=1),
                trained.codebooks,
            )
        )
    )
    codes = map(bytes, squared_distances.argmin(axis=2).T.tolist())
    errors = squared_distances.min(axis=2).sum(axis=0)
    assert collect_multiset(quantizer.encode(new_df)) == Counter(
        zip(range(300), codes, errors)
    )
    assert quantizer.encode(make_embeddings_df(spark, [])).isEmpty()
    with pytest.raises(SparkRuntimeException, match="more than 6 dimensions"):
        quantizer.encode(make_embeddings_df(spark, [(1, [0.5] * 7)])).collect()


def test_label_error_treats_null_labels_as_one_group(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(60, 8)).tolist()
    rows = [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(vectors)
    ]
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_pdf = queries.vector_codes(spark, str(tmp_path)).toPandas()
    assert (
        len(result_pdf) == 60
        and (
            result_pdf.label_error
            == result_pdf.groupby(result_pdf.vec_id % 3).error.transform("sum")
        ).all()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(
        queries.vector_codes(spark, data_dir), "vector_codes", data_dir
    )
