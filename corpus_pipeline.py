"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Every stage processes full texts of any length and returns an empty result for empty input. All stages except the last
preserve every input column, regardless of its name.
"""

from pyspark.sql import DataFrame, SparkSession

from linefill.llm.documents import filter_kept_documents, read_table
from linefill.llm.exact_dedup import find_exact_duplicates
from linefill.llm.minmax_hash import find_near_duplicates
from linefill.llm.quality import filter_quality
from linefill.llm.queries import (
    plan_source_mix,
    build_training_sequences,
    fit_quality_model,
)
from linefill.llm.steps import materialize_and_clean_up
from linefill.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and that the quality model rates as similar to trusted ones.

    Null and empty texts are dropped. Only the text is evaluated, so null ids and duplicate rows pass through.
    """
    return filter_quality(docs, fit_quality_model(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id in each group.

    Null and empty texts form a single group. A null id is kept only if no document in its group has an id. Duplicate
    rows are reduced to one.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar texts, keeping the document with the smallest id in each group.

    Null texts and texts without words never match other texts and are kept. Null ids sort last. Duplicate rows are
    reduced to one.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero, one or two times under the same id.

    A null source is treated as a regular source, and null or empty texts have zero weight. Duplicate rows are sampled
    the same number of times.
    """
    return plan_source_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning token ids and the position of each chunk of each document copy.

    Duplicate rows get distinct copy numbers and are packed separately. A null or empty text yields only the end token,
    texts longer than a sequence are split, and null ids pass through.
    """
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@materialize_and_clean_up
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
