"""Tests for the language ID model's gradients and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from linefill.llm import queries
from linefill.llm.gru import PADDING, ByteTagger
from linefill.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    read_parquet_rows,
)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger.untrained(3, 2, rng, np.float64)
    symbols = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 0] = PADDING

    def compute_loss():
        return -np.log(
            tagger.probabilities(symbols)[:, labels, np.arange(3)][symbols != PADDING]
        ).mean()

    for weights, gradient in zip(tagger.weights(), tagger.gradients(symbols, labels)):
        for index in np.ndindex(weights[..., :4].shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    tagger = ByteTagger.untrained(4, 3, np.random.default_rng(0))
    windows = np.array([[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]]).T
    baseline, left_changed, right_changed = tagger.probabilities(windows)[1].T
    assert not np.allclose(baseline, left_changed) and not np.allclose(
        baseline, right_changed
    )
    np.testing.assert_allclose(
        tagger.probabilities(windows[:3])[1, :, 0], baseline, rtol=1e-5
    )


def test_pooling_matches_byte_by_byte_reference():
    def run_gru(direction, window):
        state = np.zeros(4)
        for byte in window:
            input_proj, hidden_proj = (
                np.split(tagger.inputs[direction][:, byte], 3),
                tagger.recurrent[direction] @ state,
            )
            update, reset = (
                (softsign(input_proj[gate] + np.split(hidden_proj, 3)[gate]) + 1) / 2
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * softsign(
                input_proj[2] + reset * np.split(hidden_proj, 3)[2]
            )
            yield tagger.outputs[direction] @ state

    def softsign(values):
        return values / (1 + abs(values))

    def mean_pool(text):
        windows = [
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        logits = [
            np.add(list(run_gru(0, window)), list(run_gru(1, window[::-1]))[::-1])
            for window in windows
        ]
        exp_logits = np.exp(np.concatenate(logits) + tagger.bias.T)
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)

    rng = np.random.default_rng(0)
    tagger = ByteTagger.untrained(4, 3, rng, np.float64)
    texts = [rng.bytes(size) for size in (1, 64, 65, 300)]
    np.testing.assert_allclose(
        LanguageModel("abc", tagger).pooled(texts), list(map(mean_pool, texts))
    )


def test_tie_resolves_to_first_language(spark):
    tagger = ByteTagger.untrained(2, 2, np.random.default_rng(0))
    tagger.outputs[:] = 0
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "word")]), LanguageModel(["aa", "bb"], tagger)
    )
    assert list(collect_multiset(predictions_df)) == [(1, "aa", 0.5)]


def test_training_sample_keeps_all_distinct_texts_despite_duplicate_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("linefill.llm.language_id._train", lambda excerpts, _: excerpts)
    skewed_df = spark.range(300_030).selectExpr(
        "'hot' AS lang", "'word ' || least(id, 30) AS text"
    )
    (excerpts,) = fit_language_model(skewed_df).tagger
    assert len(excerpts) == len(set(excerpts)) == 31


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_parquet_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = collect_by_key(
        queries.language_id(spark, data_dir), "doc_id", "held_out", "lang_pred", "score"
    )
    assert predictions.keys() == labels.keys() and all(
        0 <= score <= 1 for *_, score in predictions.values()
    )
    held_out_ids = [
        doc_id for doc_id, (is_held_out, *_) in predictions.items() if is_held_out
    ]
    assert set(held_out_ids) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        >= 0.98
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    # Two synthetic languages.
    training_rows = [(1, "aba bab " * 30, "ab"), (2, "жук зуж " * 30, "zh")]
    training_rows += [(3, "aba", None), (4, None, "none"), (5, "12", "no")]
    model = fit_language_model(
        make_documents_df(spark, training_rows, "lang"), TrainingConfig(steps=40)
    )
    assert model.languages == ["ab", "zh"]
    rows = [
        (1, "aba " * 2000 + "жук " * 20_000),
        (2, "b"),
        (3, "12 + 3!"),
        *EDGE_CASE_ROWS,
    ]
    predictions = collect_multiset(
        identify_languages(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score > 0",
    )
    assert predictions.total() == len(rows)
    assert {(1, "zh", True), (2, "ab", True)} <= predictions.keys()
    assert {
        doc_id for doc_id, *prediction in predictions if prediction == ["und", False]
    } == {3, 9001, 9002, 9003, None}


def test_all_texts_are_undetermined_without_training_data(spark):
    docs_df = make_documents_df(spark, [(1, "aba", None)], "lang")
    assert list(
        collect_multiset(identify_languages(docs_df, fit_language_model(docs_df)))
    ) == [(1, "und", 0)]
