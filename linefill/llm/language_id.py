"""Language identification: a recurrent network classifies each byte, and probabilities are mean-pooled per document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.llm.documents import text_or_empty
from linefill.llm.gru import PADDING, ByteTagger
from linefill.llm.steps import hash_sample_filter, split_batches_by_bytes

UNDETERMINED = "und"
# Each text is split into consecutive windows of this many bytes, which the network processes in batches.
WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and size limits for the training sample, the only data collected to the driver."""

    documents_per_language: int = 1000
    max_documents: int = 20_000
    excerpt_bytes: int = 1024
    units: int = 8
    steps: int = 200
    windows_per_step: int = 96
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained tagger and its languages in label order. ``tagger`` is None if there are no languages."""

    languages: Sequence[str]
    tagger: ByteTagger | None

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each language's mean probability over the bytes of each text, or zeros for an empty text."""
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        symbols = np.full(window_counts.sum() * WINDOW_BYTES, PADDING, np.uint16)
        for text, start in zip(
            texts, (np.cumsum(window_counts) - window_counts) * WINDOW_BYTES
        ):
            symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
        windows = symbols.reshape(-1, WINDOW_BYTES)

        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probabilities = self.tagger.probabilities(
                np.ascontiguousarray(windows[batch_slice].T, np.intp)
            )
            np.add.at(
                totals,
                text_indices[batch_slice],
                probabilities.sum(axis=0, dtype=np.float64).T,
            )
        return totals / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a seeded sample of ``text`` excerpts labelled by ``lang``, with balanced classes.

    Rows with no language or no letters are ignored, and duplicate texts count once.
    The sample is independent of row order.
    """
    size = config.excerpt_bytes
    valid_df = labelled_df.filter(_has_letter()).select(
        "lang", "text", F.xxhash64(F.lit(config.seed), "text").alias("lot")
    )
    counts = valid_df.select("lang", "lot").distinct().groupBy("lang").count()
    excerpts = (
        valid_df.join(
            F.broadcast(
                counts.orderBy(F.desc("count"), "lang").limit(config.max_documents)
            ),
            "lang",
        )
        .filter(hash_sample_filter(config.documents_per_language, F.col("count")))
        .select("lang", "lot", F.col("text").cast("binary"))
        .withColumn(
            "text",
            F.expr(
                f"substring(text, 1 + pmod(lot, greatest(length(text) - {size}, 0) + 1), {size})"
            ),
        )
        .distinct()
    )
    sample = (
        excerpts.withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("turn") <= config.documents_per_language)
        .orderBy("turn", "lang")
        .limit(config.max_documents)
        .collect()
    )
    by_language: dict[str, list[bytes]] = {}
    for row in sample:
        by_language.setdefault(row.lang, []).append(bytes(row.text))
    return LanguageModel(
        list(by_language),
        _train(list(by_language.values()), config) if sample else None,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Reads only ``doc_id`` and ``text``; predictions depend on the text alone. Returns one row per input row with
    ``doc_id``, ``lang_pred`` and its mean probability as ``score``. Ties go to the language that sorts first. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Null and
    duplicate ids pass through, memory use is proportional to text size, and empty input gives empty output.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            scores = np.zeros((len(batch), len(labels)))
            if model.tagger:
                scores[:, 1:] = model.pooled(batch["text"].to_pylist()).clip(max=1)
            predictions = pa.array(labels[scores.argmax(axis=1)], pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": scores.max(axis=1),
                }
            )

    texts = docs.select(
        "doc_id",
        F.when(_has_letter(), F.col("text")).otherwise("").cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        predict, texts.selectExpr("doc_id", "'' AS lang_pred", "0D AS score").schema
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _train(excerpts: Sequence[Sequence[bytes]], config: TrainingConfig) -> ByteTagger:
    rng = np.random.default_rng(config.seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(excerpts), size=config.windows_per_step)
        symbols = np.full((WINDOW_BYTES, len(labels)), PADDING)
        for column, (label, (excerpt_frac, offset_frac)) in enumerate(
            zip(labels, rng.random((len(labels), 2)))
        ):
            text = excerpts[label][int(excerpt_frac * len(excerpts[label]))]
            start = int(offset_frac * max(len(text) - WINDOW_BYTES + 1, 1))
            window = np.frombuffer(text[start : start + WINDOW_BYTES], np.uint8)
            symbols[: len(window), column] = window
        return symbols, labels

    tagger = ByteTagger.untrained(config.units, len(excerpts), rng)
    tagger.train(next_batch, config.steps)
    return tagger
