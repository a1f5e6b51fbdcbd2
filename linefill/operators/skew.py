"""Salted joins for skewed keys, and Bloom filters that drop non-matching rows before the shuffle.

Both rely on a summary of bounded size, which is the only data this module explicitly broadcasts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 256
# A key outside the N most frequent holds at most 1/N of the rows, so it can't be hot.
MAX_HOT_KEYS = 20_000
# Maximum Bloom filter size in 64-bit words. Sized for three million keys; beyond that the false positive rate rises.
BLOOM_FILTER_WORDS = 1 << 19
# Maximum uncompressed size of a broadcast table, as a multiple of the threshold that Spark applies to on-disk bytes.
MAX_UNCOMPRESSED_FACTOR = 16
# Skip measuring a table that would fit even at this compression ratio.
_MAX_COMPRESSION_RATIO = 1000
# Per-row hash table overhead, excluding the row's fields.
_HASH_ENTRY_BYTES = 48
_FIXED_WIDTH_TYPES = ("bigint", "int", "double", "boolean", "date", "timestamp")


def task_count(df: DataFrame) -> int:
    """Return the minimum number of tasks to use for a shuffle in this session."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: measured for a stored table, but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within both the session's auto-broadcast threshold and the uncompressed size limit."""
    return estimated_bytes(df) <= _broadcast_threshold(df) and fits_uncompressed(df)


def fits_uncompressed(df: DataFrame) -> bool:
    """Return whether a hash table of ``df`` fits in ``MAX_UNCOMPRESSED_FACTOR`` times the broadcast threshold.

    Parquet encodes a sequential ID or repeated string in under a byte, so a small file can still exhaust driver memory.
    """
    disk_bytes = estimated_bytes(df)
    max_bytes = _broadcast_threshold(df) * MAX_UNCOMPRESSED_FACTOR
    return disk_bytes * _MAX_COMPRESSION_RATIO <= max_bytes or (
        disk_bytes <= max_bytes and _uncompressed_bytes(df) <= max_bytes
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``lookup`` with few rows per key, using a broadcast join if it is small enough and salting otherwise.

    Inner and semi joins prefilter non-matching rows before the shuffle.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys)
    if is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    if how in ("inner", "left_semi"):
        df = bloom_prefilter(df, lookup, keys)
    # Floating-point sums can differ between task attempts, so doubles must not determine a row's partition.
    salt_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if dtype in ("bigint", "int", "date", "string")
    ]
    return salted_join(df, lookup, keys, salt_cols, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to spread them across tasks.

    ``lookup`` should have few rows per key; its hot-key rows are replicated once per salt. The salt is a hash of
    ``salt_cols``, so it is deterministic across task retries. The key columns of ``df`` are read twice unless
    ``counts`` provides each key's ``count``.
    """
    key_hash = _hash_key(keys, df)
    counts = (
        df.groupBy(key_hash.alias("_hot")).count()
        if counts is None
        else counts.withColumn("_hot", key_hash)
    )
    counts = counts.filter(F.col("count") > ROWS_PER_SALT)
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * task_count(df))
    )
    hot_keys = F.broadcast(
        counts.orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .select("_hot", num_salts.alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        return side.join(hot_keys, key_hash == F.col("_hot"), "left").selectExpr(
            "* EXCEPT (_hot, _salts)", f"{salt} AS _salt"
        )

    salted_df = add_salt(
        df, f"pmod(xxhash64({', '.join(salt_cols)}), coalesce(_salts, 1))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other_df`` and rows whose key definitely isn't.

    Uses a blocked Bloom filter with three bits per key. The first result may contain false positives, so it still
    needs an exact join.
    """
    key_hash = _hash_key(keys, df)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``, plus a few false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, other_df, keys)[0]


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _uncompressed_bytes(df: DataFrame) -> int:
    variable_width_cols = [
        f"`{name}`" for name, dtype in df.dtypes if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = (
        F.octet_length(F.struct(*variable_width_cols).cast("string"))
        + 8 * len(df.columns)
        + _HASH_ENTRY_BYTES
    )
    return df.select(row_bytes.alias("bytes")).agg(F.sum("bytes")).first()[0] or 0


def _hash_key(keys: Sequence[str], reference_df: DataFrame) -> Column:
    return F.xxhash64(
        *(F.col(name).cast(reference_df.schema[name].dataType) for name in keys)
    )
