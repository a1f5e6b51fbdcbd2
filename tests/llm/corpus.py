"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linefill.llm.queries import TOKENIZER_FILENAME, load_reference_sql
from linefill.llm.tokens import TOKEN_DTYPE
from tests.comparing import collect_tuples

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row rank size kept lot pattern node digest text_hash value words score shard slot group offset length piece "
    "draws doc payload count _salt _word _own x weight code error pre_token pieces rare n_tokens"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# Null, empty and very long texts, null IDs, duplicate rows, and one ID shared by two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "Ünï\N{NO-BREAK SPACE}cödé 😀 \x00 İ"),
    (9005, random_text(901, 30_000)),
    (9006, random_text(902, 80)),
    (9006, random_text(902, 80)),
    (9007, random_text(903, 80)),
    (9007, random_text(904, 80)),
    (None, random_text(903, 80)),
    (None, random_text(905, 80)),
    (None, None),
    (-5, random_text(906, 60)),
]

INVALID_VECTORS = [
    (901, None),
    (902, [1, None]),
    (903, [math.nan, 1]),
    (904, [1, math.inf]),
    (-905, [-math.inf]),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and the string ``extra_columns``, plus ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(page_id, html, url)`` tuples."""
    return make_documents_df(spark, rows, "url").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and an optional ``label``, plus ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float32())),
            ("label", pa.int32()),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def tokenizer_path(filename: str = TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def unpack_sequence(sequence: Row) -> Iterable[tuple]:
    """Return the document ID, copy index, piece index and token IDs of each piece in a training sequence."""
    token_chunks = np.split(
        np.frombuffer(sequence.ids, TOKEN_DTYPE), np.cumsum(sequence.lengths)[:-1]
    )
    return zip(
        sequence.doc_ids,
        sequence.copies,
        sequence.pieces,
        (chunk.tobytes() for chunk in token_chunks),
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def collect_multiset(df: DataFrame, *exprs: str) -> Counter:
    """Collect the rows, or the given SQL expressions over them, into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df.selectExpr(*exprs) if exprs else df))


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(load_reference_sql(query_name))
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())
