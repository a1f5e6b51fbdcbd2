"""Document conventions and helpers shared by the operators.

Null text is treated as empty. Where the smallest id takes precedence, a null ``doc_id`` sorts last. Ids need not be
unique: ``text_hash`` in a result distinguishes rows that share an id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.operators.skew import split_by_bloom_filter
from linefill.storage.scratch import materialize

NULL_ID_RANK = 2**63 - 1
ROW_KEY = ["rank", "text_hash"]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a directory, from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words() -> Column:
    """Split ``text`` into words on ASCII whitespace. A regular expression takes three times as long."""
    normalized = text_or_empty()
    for char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def word_count() -> Column:
    """Count the ``words`` in ``text``."""
    return F.size(words()).cast("long")


def sha256(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column."""
    return F.unhex(F.sha2(value, 256))


def id_rank(col_name: str = "doc_id") -> Column:
    """Convert an id column to the non-null sort key ``rank``, in which null ids sort last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(NULL_ID_RANK)).alias("rank")


def text_hash() -> Column:
    """Return the ``text_hash`` column, which only needs to distinguish texts that share an id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, that an operator's ``results`` flag as ``kept``.

    Rows are deduplicated on id and text. Rows that the Bloom filter proves to be kept and unique are never shuffled.
    """
    counts = results.groupBy(id_rank(), "text_hash").agg(
        F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS copies")
    )
    flagged = materialize(counts.filter("NOT kept OR copies > 1"))
    rows = docs.select(F.struct("*").alias("row"), id_rank(), text_hash())
    candidates, passthrough = split_by_bloom_filter(rows, flagged, ["rank"])
    deduplicated = candidates.groupBy(*ROW_KEY).agg(
        F.expr("min_by(row, xxhash64(CAST(row AS string))) AS row")
    )
    retained = deduplicated.join(flagged.filter("NOT kept"), ROW_KEY, "left_anti")
    return passthrough.select("row.*").union(retained.select("row.*"))
