"""Document quality filtering, implemented with DataFrame functions only.

In addition to two base rules on length and repetition, each document is scored by the mean log-likelihood ratio of its
hashed word unigrams and bigrams under trusted text versus the raw corpus (the importance weight of Xie et al., 2023).
The composition of the corpus shifts all scores, so the score threshold is also learned from the trusted text.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import text_hash, text_or_empty, words
from linefill.operators.projection import with_columns_once
from linefill.operators.skew import split_by_bloom_filter
from linefill.storage.scratch import materialize, scratch_scope

NUM_BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Cross-validation: each trusted text is scored by a model fitted without its fold's labels. The threshold is a low
# quantile of those scores, minus a margin in nats per n-gram.
NUM_FOLDS = 5
TRUSTED_QUANTILE = 0.02
SCORE_MARGIN = 0.05
# Additive smoothing of each bucket's observed and expected counts, so that rare n-grams get near-zero weights.
PRIOR_COUNT = 5
MAX_BROADCAST_IDS = 1_000_000

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Weights are integers in thousandths of a nat, so that sums don't depend on summation order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramRatios:
    """Log ratio of trusted to raw probability for each of the ``NUM_BUCKETS`` buckets, in thousandths of a nat.

    ``min_score`` is the learned score threshold, in nats per n-gram.
    """

    weights: Sequence[int]
    min_score: float

    def score(self, ngrams: Column) -> Column:
        """Return the mean log-likelihood ratio of an array of n-gram hashes, or zero if it is empty."""
        weights = F.from_json(
            F.lit(json.dumps(list(self.weights), separators=(",", ":"))),
            "array<bigint>",
        )
        return _mean_weight(weights, ngrams) / _UNITS_PER_NAT


def fit_ngram_ratios(docs: DataFrame, trusted_ids: DataFrame) -> NgramRatios:
    """Fit the n-gram weights and score threshold on ``docs``, trusting rows whose ``doc_id`` is in ``trusted_ids``.

    Duplicate texts count once, and are trusted if any copy is. One weight per bucket is collected to the driver. A null
    id is never trusted. With no trusted text, or no text at all, every weight is zero and every score passes.
    """
    with scratch_scope():
        texts = _deduplicate_texts(docs, trusted_ids)
        texts = texts.select(
            "text",
            F.when(F.col("trusted"), F.pmod(text_hash(), F.lit(NUM_FOLDS))).alias(
                "fold"
            ),
        )
        models = materialize(_fit_weights(texts))
        ((weights,),) = models.filter("fold IS NULL").select("weights").collect()
        return NgramRatios(
            tuple(weights),
            _compute_score_threshold(texts.filter("fold IS NOT NULL"), models),
        )


def evaluate_quality(
    docs: DataFrame, ratios: NgramRatios, min_score: float | None = None
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for each document, without a shuffle.

    Reads ``doc_id`` and ``text``. Returns one row per input row, with ``doc_id`` and:
    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once in the text;
    - ``base_failed``: the text has fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of them repeat;
    - ``score``, and ``kept``: no base rule failed and the score is at least ``min_score`` (default: the model's).

    A null or empty text has zero counts and score, and fails. A long text costs one sort of its words. Ids are not
    used, so null and duplicate ids pass through. Empty input returns an empty result.
    """
    return _with_quality_metrics(docs.select("doc_id", "text"), ratios, min_score)


def filter_quality(
    docs: DataFrame, ratios: NgramRatios, min_score: float | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    scored = _with_quality_metrics(
        docs.select(F.struct("*").alias("row"), "text"), ratios, min_score
    )
    return (
        with_columns_once(scored.select("row", "kept"), {"kept": F.col("kept")})
        .filter("kept")
        .select("row.*")
    )


def _deduplicate_texts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with ``trusted``. Only duplicate candidates, found by hash, are compared."""
    docs = docs.select("doc_id", "text", text_hash())
    duplicate_hashes = materialize(
        docs.groupBy("text_hash").count().filter("count > 1").drop("count")
    )
    candidates, unique = (
        _with_trusted_flag(part, trusted_ids)
        for part in split_by_bloom_filter(docs, duplicate_hashes, ["text_hash"])
    )
    deduplicated = materialize(
        candidates.groupBy("text").agg(F.expr("max(trusted) AS trusted"))
    )
    return unique.select(deduplicated.columns).union(deduplicated)


def _fit_weights(texts: DataFrame) -> DataFrame:
    """Fit bucket ``weights`` with each ``fold``'s labels held out. The row with a null fold uses all labels."""
    target_exprs = [
        "count(fold)",
        *(f"count_if(fold != {fold})" for fold in range(NUM_FOLDS)),
    ]
    counts = (
        _with_ngrams(texts)
        .select("fold", F.explode(F.concat("unigrams", "bigrams")).alias("ngram"))
        .groupBy(_bucket(F.col("ngram")).alias("bucket"))
        .agg(
            F.expr("count(*) AS raw"),
            *(F.expr(f"{sql} AS target_{i}") for i, sql in enumerate(target_exprs)),
        )
    )

    def weight_sql(target: str) -> str:
        expected = f"raw * (sum({target}) OVER () / sum(raw) OVER ())"
        return f"int(round({_UNITS_PER_NAT} * ln(({target} + {PRIOR_COUNT}) / ({expected} + {PRIOR_COUNT}))))"

    buckets = texts.sparkSession.range(NUM_BUCKETS).selectExpr("int(id) AS bucket")
    bucket_weights = counts.selectExpr(
        "bucket",
        *(
            f"{weight_sql(f'target_{i}')} AS weight_{i}"
            for i in range(len(target_exprs))
        ),
    )
    stack_args = ", ".join(
        f"{fold}, buckets.weight_{i}"
        for i, fold in enumerate(["int(NULL)", *range(NUM_FOLDS)])
    )
    return (
        buckets.join(bucket_weights, "bucket", "left")
        .fillna(0)
        .selectExpr("sort_array(collect_list(struct(*))) AS buckets")
        .selectExpr(f"stack({len(target_exprs)}, {stack_args}) AS (fold, weights)")
    )


def _compute_score_threshold(trusted_texts: DataFrame, models: DataFrame) -> float:
    """Return the ``TRUSTED_QUANTILE`` of the held-out scores of ``trusted_texts``, minus ``SCORE_MARGIN``.

    Scores are floored to thousandths, so the quantile needs little memory and doesn't depend on partitioning.
    Texts shorter than ``MIN_WORDS`` have high-variance scores, so they are only used if there are no others.
    """
    score = _mean_weight(F.col("weights"), F.concat("unigrams", "bigrams"))
    quantile_sql = f"percentile(score, {TRUSTED_QUANTILE})"
    (quantile,) = (
        _with_ngrams(trusted_texts)
        .join(F.broadcast(models), "fold")
        .select(F.size("words").alias("n_words"), F.floor(score).alias("score"))
        .selectExpr(
            f"coalesce({quantile_sql} FILTER (WHERE n_words >= {MIN_WORDS}), {quantile_sql})"
        )
        .first()
    )
    return -math.inf if quantile is None else quantile / _UNITS_PER_NAT - SCORE_MARGIN


def _mean_weight(weights: Column, ngrams: Column) -> Column:
    total = F.aggregate(
        ngrams, F.expr("0L"), lambda acc, ngram: acc + weights[_bucket(ngram)]
    )
    return total / F.greatest(F.size(ngrams), F.lit(1))


def _with_trusted_flag(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add ``trusted`` (true or null). If there are too many ids to broadcast, shuffle only Bloom filter matches."""
    ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        return docs.join(F.broadcast(ids), "doc_id", "left")
    candidates, unmatched = split_by_bloom_filter(docs, ids, ["doc_id"])
    return candidates.join(ids, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add the text's ``words`` and the hashes of its ``unigrams`` and ``bigrams``."""
    df = with_columns_once(df, {"words": words()})
    df = with_columns_once(
        df, {"unigrams": F.expr("transform(words, word -> hash(word))")}
    )
    return with_columns_once(df, {"bigrams": _extend_ngrams("unigrams")})


def _extend_ngrams(ngrams_col: str) -> Column:
    """Return the (n+1)-gram hashes formed by prepending the preceding word to each n-gram in ``ngrams_col``."""
    count = f"greatest(size({ngrams_col}) - 1, 0)"
    return F.expr(
        f"zip_with(slice(unigrams, 1, {count}), slice({ngrams_col}, 2, {count}), (x, y) -> x ^ (y >>> 8))"
    )


def _bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(NUM_BUCKETS - 1)


def _with_quality_metrics(
    df: DataFrame, ratios: NgramRatios, min_score: float | None
) -> DataFrame:
    min_score = ratios.min_score if min_score is None else min_score
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("repeated"),
    }
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        _with_repeated_words(_with_ngrams(df))
        .withColumn(
            "lines",
            F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")),
        )
        .withColumns({name: value.cast("long") for name, value in counts.items()})
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {too_repetitive}"))
        .withColumn("score", ratios.score(F.concat("unigrams", "bigrams")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
        .select(*df.drop("text").columns, *counts, "base_failed", "kept", "score")
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``repeated``, the number of words covered by trigrams that occur more than once.

    Trigram hashes are packed with their positions and sorted to find the few duplicate candidates. The candidates are
    then sorted and compared by their words to rule out hash collisions.
    """
    packed = "transform(trigrams, (hashed, i) -> (bigint(hashed) << 32) | i)"
    same_hash = " OR ".join(
        f"(own ^ get(packed, k {sign} 1)) >> 32 = 0" for sign in "+-"
    )
    candidates = f"filter(packed, (own, k) -> {same_hash})"
    positions = f"transform({candidates}, own -> int(own & {2**31 - 1}))"
    trigram_texts = f"transform({positions}, i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS run, i))"
    duplicates = "filter(spelled, (own, k) -> own.run = get(spelled, k + 1).run OR own.run = get(spelled, k - 1).run)"
    steps = {
        "trigrams": _extend_ngrams("bigrams"),
        "packed": F.expr(
            f"sort_array(if(size(array_distinct(trigrams)) < size(trigrams), {packed}, array()))"
        ),
        "spelled": F.expr(f"sort_array({trigram_texts})"),
    }
    for name, value in steps.items():
        df = with_columns_once(df, {name: value})
    covered_positions = (
        f"flatten(transform({duplicates}, own -> array(own.i, own.i + 1, own.i + 2)))"
    )
    return df.withColumn(
        "repeated", F.expr(f"size(array_distinct({covered_positions}))")
    )
