"""Split large text files into byte ranges so that a single file can be parsed into records in parallel.

Whether a byte ends a record depends on all preceding bytes, but only through a small parser state, such as being inside
quotes. Each range is therefore scanned once for every possible start state. A prefix scan over the results determines
each range's actual start state and hence its first record boundary (``cut``). The bytes between two consecutive
boundaries form a *block*, which can be parsed independently.

Two session settings control the file size threshold for splitting and the range size. Neither affects results.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.operators.ordered import with_previous
from linefill.operators.sizing import tasks_for_bytes
from linefill.operators.skew import (
    broadcast_or_salted_join,
    is_broadcastable,
    task_count,
)
from linefill.storage.scratch import materialize

WHOLE_FILE_BYTES_KEY = "spark.linefill.wholeFileBytes"
RANGE_BYTES_KEY = "spark.linefill.rangeBytes"
# Spark reads batches of 4,096 rows, so a range must be far smaller than a task's memory.
_DEFAULTS = {WHOLE_FILE_BYTES_KEY: 16 << 20, RANGE_BYTES_KEY: 32 << 10}
# Number of consecutive ranges of a file that are read or scanned together by one task.
RANGES_PER_SPLIT = 1024


def get_size_setting(spark: SparkSession, conf_key: str) -> int:
    """Return the value of ``WHOLE_FILE_BYTES_KEY`` (max file size parsed by a single task) or ``RANGE_BYTES_KEY``."""
    # A byte-order mark must fit in the first range.
    return max(int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key]))), 3)


def read_ranges(files: DataFrame) -> DataFrame:
    """Read files, given by ``content_id``, ``uri`` and ``length``, into rows of the ``file_ranges`` table.

    Each task reads only its own splits via ``pyarrow.fs``, so files can be arbitrarily large.
    """
    range_size = get_size_setting(files.sparkSession, RANGE_BYTES_KEY)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content_id, uri, first_range_no in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with file_system.open_input_file(path) as file:
                data = file.read_at(
                    range_size * RANGES_PER_SPLIT, first_range_no * range_size
                )
            ranges = [
                data[start : start + range_size]
                for start in range(0, len(data), range_size)
            ]
            range_numbers = range(first_range_no, first_range_no + len(ranges))
            yield pa.record_batch(
                {
                    "content_id": [content_id] * len(ranges),
                    "range_no": range_numbers,
                    "bytes": ranges,
                }
            )

    split_starts = f"explode(sequence(0, (length - 1) DIV {range_size}, {RANGES_PER_SPLIT})) AS first"
    splits = files.selectExpr("content_id", "uri", split_starts).repartition(
        task_count(files), "content_id", "first"
    )
    return splits.mapInArrow(
        read_splits, "content_id bigint, range_no bigint, bytes binary"
    )


def split_by_size(
    files: DataFrame, key: str, content_col: str, stored_ranges: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files small enough for a single task, and the byte ranges of the rest (None if there are none).

    Ranges have the columns ``key``, ``range_no`` and ``bytes``. A file's content is either inline in ``content_col``
    or, if it has a ``content_id``, in ``stored_ranges``.
    """
    max_bytes, range_size = (
        get_size_setting(files.sparkSession, name)
        for name in (WHOLE_FILE_BYTES_KEY, RANGE_BYTES_KEY)
    )
    is_large_inline = f"coalesce(octet_length({content_col}) > {max_bytes}, false)"
    is_large = (
        is_large_inline
        if stored_ranges is None
        else f"({is_large_inline} OR content_id IS NOT NULL)"
    )
    if files.filter(is_large).isEmpty():
        return files, None
    # Bind the content to a lambda variable first so that it isn't copied for every range.
    slices_expr = f"transform(sequence(1, length(whole), {range_size}), start -> substring(whole, start, {range_size}))"
    explode_expr = f"posexplode(transform(array(binary({content_col})), whole -> {slices_expr})[0]) AS (range_no, bytes)"
    ranges = (
        files.filter(is_large_inline)
        .selectExpr(key, explode_expr)
        .repartition(task_count(files), key, "range_no")
    )
    ranges = materialize(ranges).selectExpr(
        key, "bigint(range_no) AS range_no", "bytes"
    )
    return files.filter(f"NOT {is_large}"), (
        ranges
        if stored_ranges is None
        else ranges.union(select_stored_ranges(files, key, stored_ranges))
    )


def assemble_blocks(ranges: DataFrame, boundaries: DataFrame, key: str) -> DataFrame:
    """Reassemble byte ranges into blocks that run from one record boundary to the next.

    Each block has its ``text`` (null if not valid UTF-8) and an ``is_last`` flag marking the end of its file.
    ``boundaries`` holds the offset ``cut`` for every range, null if the range has no boundary. ``block_no`` is the
    number of the range in which the block starts; the first range always starts a block.
    """
    block_starts = boundaries.withColumn("cut", F.expr("IF(range_no = 0, 0, cut)"))
    block_starts = materialize(
        block_starts.selectExpr(
            key, "range_no", "cut", "IF(cut IS NULL, NULL, range_no) AS opened"
        )
    )
    split_no = F.expr(f"range_no DIV {RANGES_PER_SPLIT}")
    range_metadata = with_previous(
        block_starts,
        "opened",
        "continued",
        by=[key],
        order=["range_no"],
        block=split_no,
    )
    fragments_expr = """
        stack(2, continued, substring(bytes, 1, coalesce(cut, length(bytes))), cut IS NULL,
                 opened, substring(bytes, cut + 1), true) AS (block_no, bytes, runs_on)"""
    text_expr = "array_join(sort_array(collect_list(struct(range_no, string(bytes) AS text))).text, '')"
    return (
        join_chunk_metadata(ranges, materialize(range_metadata), [key, "range_no"])
        .selectExpr(key, "range_no", fragments_expr)
        .filter("block_no IS NOT NULL")
        .repartition(_tasks_for_chunks(block_starts), key, "block_no")
        .groupBy(key, "block_no")
        .agg(
            F.expr(f"try_validate_utf8({text_expr}) AS text"),
            F.expr("bool_and(runs_on) AS is_last"),
        )
    )


def join_chunk_metadata(
    chunks: DataFrame, metadata: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each range or block to its row of the materialized ``metadata``, using a hash join to avoid sorting content."""
    if is_broadcastable(metadata):
        return chunks.join(F.broadcast(metadata), join_keys)
    return chunks.repartition(_tasks_for_chunks(metadata), *join_keys).join(
        metadata.hint("shuffle_hash"), join_keys
    )


def select_stored_ranges(
    files: DataFrame, key: str, stored_ranges: DataFrame
) -> DataFrame:
    """Return ``key``, ``range_no`` and ``bytes`` for the files whose ``content_id`` is in ``stored_ranges``."""
    file_keys = materialize(
        files.filter("content_id IS NOT NULL").select(key, "content_id")
    )
    return broadcast_or_salted_join(stored_ranges, file_keys, ["content_id"]).select(
        key, "range_no", "bytes"
    )


def _tasks_for_chunks(metadata: DataFrame) -> int:
    return tasks_for_bytes(
        metadata,
        metadata.count() * get_size_setting(metadata.sparkSession, RANGE_BYTES_KEY),
    )
