"""Partition counts that scale with the data, so that the amount each task sorts or collects stays bounded.

Spark sizes scans and shuffles by compressed bytes. The source text compresses so well that a single task could
otherwise receive tens of millions of rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.skew import task_count

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 64 << 20


def total(df: DataFrame, column: str) -> int:
    """Return the sum of a count or size column, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def tasks_for_rows(df: DataFrame, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` narrow rows."""
    return max(task_count(df), math.ceil(row_count / ROWS_PER_TASK))


def tasks_for_bytes(df: DataFrame, size_bytes: int) -> int:
    """Return the number of tasks to use for wide rows with a total uncompressed size of ``size_bytes``."""
    return max(task_count(df), math.ceil(size_bytes / BYTES_PER_TASK))
