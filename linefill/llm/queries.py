"""Queries that run each operator with its production parameters on a full table from an input directory."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.llm import warc
from linefill.llm.documents import read_table, word_count
from linefill.llm.exact_dedup import find_exact_duplicates
from linefill.llm.language_id import fit_language_model, identify_languages
from linefill.llm.main_text import extract_main_text, fit_extractor
from linefill.llm.minmax_hash import find_near_duplicates
from linefill.llm.mixing import MixPlan, plan_mix
from linefill.llm.packing import build_sequences, pack_pieces
from linefill.llm.quality import NgramRatios, fit_ngram_ratios, evaluate_quality
from linefill.llm.sharding import assign_shards
from linefill.llm.substring_dedup import remove_duplicate_substrings
from linefill.llm.token_counts import count_tokens
from linefill.llm.tokens import tokenize
from linefill.llm.vector_codes import compress_embeddings
from linefill.llm.whitening import whiten
from linefill.operators.skew import broadcast_or_salted_join
from linefill.storage.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 8
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
TOKENIZER_FILENAME = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
WHITENED_COMPONENTS = 4


def load_reference_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL from the ``sql`` directory. It expects views named after the tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file's path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def fit_quality_model(docs: DataFrame, input_dir: str) -> NgramRatios:
    """Fit the quality model on ``docs``, trusting those that ``labels`` marks as good and does not mark as toxic."""
    labels = read_table(docs.sparkSession, input_dir, "labels")
    return fit_ngram_ratios(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan the mix of ``docs`` by their single ``source``, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    source_weight = F.lit(list(SOURCE_WEIGHTS))[F.col("place") % len(SOURCE_WEIGHTS)]
    return plan_mix(docs, F.array("source"), source_weight, MIX_BUDGET, MAX_EPOCHS)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token ids replaced by their CRC-32."""
    pieces = tokenize(
        docs, resolve_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and pack the token ids into sequences."""
    return build_sequences(
        docs, resolve_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )


def near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, similarity 0.75) and whether it is kept."""
    return find_near_duplicates(read_table(spark, input_dir, "documents")).drop(
        "text_hash"
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how much of each document duplicates 50 or more bytes of an earlier one, and the SHA-256 of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of words sampled from it."""
    docs = read_table(spark, input_dir, "documents")
    mix = plan_source_mix(docs)
    sampled = mix.draws(
        docs, "doc_id", F.array("source").alias("pattern"), word_count().alias("size")
    )
    return mix.beside(
        sampled, mix.sources.withColumn("pattern", F.array("source")), "doc_id"
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * size(draws) AS taken"
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training so that accuracy can be measured."""
    docs = read_table(spark, input_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and whether it is kept."""
    return find_exact_duplicates(read_table(spark, input_dir, "documents")).drop(
        "text_hash"
    )


def sharding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot. ``law`` names the balancing criterion, bytes; the shard count is fixed."""
    return assign_shards(
        read_table(spark, input_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its quality score, and whether it is kept."""
    docs = read_table(spark, input_dir, "documents")
    return evaluate_quality(docs, fit_quality_model(docs, input_dir))


def sequence_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens. Only documents longer than that are split."""
    return build_packed_pieces(read_table(spark, input_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, by default in a scratch directory, then read back and describe every record."""
    output_dir = archive_dir or scratch_folder(spark)
    index = warc.write_archive(read_table(spark, input_dir, "pages"), output_dir)
    return warc.describe_records(warc.read_records(index, output_dir))


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_table(spark, input_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, input_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_whitening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's top four whitened components, one per row, fitted on the ``n`` distinct vectors.

    ``deviation`` is the vector's exact squared distance from the mean, multiplied by ``n`` squared. It is null if it
    overflows a long, which for unit vectors happens from about twelve million distinct vectors.
    """
    result = whiten(read_table(spark, input_dir, "embeddings"), WHITENED_COMPONENTS)
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(result.fit.weight).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(result.fit.explained())[F.col("pos")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code in hex, its error, its label's total error, and the codebook fingerprint."""
    compressed = compress_embeddings(
        read_table(spark, input_dir, "embeddings"), keep=("vec_id", "label")
    )
    # Wrap the label in an array to make the join key null-safe.
    encoded = materialize(compressed.rows).withColumn("label", F.array("label"))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    fingerprint = f"'{compressed.quantizer.sha256()}' AS codebooks_sha256"
    return broadcast_or_salted_join(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "translate(hex(code), 'ABCDEF', 'abcdef') AS code",
        "error",
        "label_error",
        fingerprint,
    )
