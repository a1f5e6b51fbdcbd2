"""Shared operator utilities: size-bounded batches and samples, prefix sums, and cleanup of intermediate data."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefill.operators.skew import task_count
from linefill.storage.scratch import materialize, scratch_scope

BATCH_BYTES = 4 << 20
_STEP_SETTINGS = {
    # Delete a step's shuffle files as soon as its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Only ASCII letters are ever lowercased, and ICU's case tables take many seconds to load in every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def materialize_and_clean_up(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result, then delete its intermediate tables and shuffle files.

    Peak disk usage is then that of the largest step rather than of all steps or the whole pipeline. The operator runs
    in a separate session with the caller's configuration, so the caller's session is never modified.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        step_docs = _rebind_to_session(docs, _create_step_session(docs.sparkSession))
        with scratch_scope():
            return _rebind_to_session(
                caller_context.run(materialize, operator(step_docs, *args, **kwargs)),
                docs.sparkSession,
            )

    return wrapper


def _create_step_session(caller_session: SparkSession) -> SparkSession:
    """Return a session with the caller's configuration, using ``_STEP_SETTINGS`` as defaults for unset keys."""
    caller_conf = caller_session.conf.getAll
    if _STEP_SETTINGS.keys() <= caller_conf.keys():
        return caller_session
    step_session = caller_session.newSession()
    for name, value in (
        _STEP_SETTINGS | caller_conf
    ).items() - step_session.conf.getAll.items():
        step_session.conf.set(name, value)
    return step_session


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan, bound to another session of the same application."""
    if df.sparkSession is session:
        return df
    # Dropping a view uncaches its plan, so add a no-op filter to make it differ from the caller's plan.
    df.filter("true").createGlobalTempView(view := f"linefill_{uuid.uuid4().hex}")
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of the non-null ``column``, plus one value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Higher-order functions otherwise copy a binary column per element."""
    return F.transform(F.array(value), func)[0]


def split_into_chunks(data: Column, size: int, overlap: int = 0) -> Column:
    """Split binary data into one or more chunks that start every ``size`` bytes and overlap by ``overlap`` bytes."""

    def to_chunks(value: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(value) - overlap, F.lit(1)), F.lit(size)
        )
        return F.transform(
            starts, lambda start: F.substring(value, start, size + overlap)
        )

    return evaluate_once(data, to_chunks)


def hash_sample_filter(sample_size: int, row_count: Column) -> Column:
    """Return a pre-shuffle filter on the 64-bit hash ``lot`` that keeps about ``2 * sample_size`` of ``row_count`` rows."""
    return F.pmod("lot", F.greatest(row_count, F.lit(1))) < 2 * sample_size


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, amount: Column, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``: the sum of ``amount`` over the preceding rows with the same non-null ``key``.

    Rows are ordered by ``lot``, a uniformly distributed 64-bit hash, then by the tie-breaker columns ``ties``. The sum
    is computed within hash ranges and offset by the totals of preceding ranges, so no single task processes all the
    rows of a key. ``df`` is scanned twice.
    """
    range_bits = (8 * task_count(df)).bit_length()
    bucketed = df.withColumn("_range", F.shiftright("lot", 64 - range_bits))
    range_totals = bucketed.groupBy(key, "_range").agg(F.sum(amount).alias("_total"))
    range_offset = F.sum("_total").over(
        Window.partitionBy(key).orderBy("_range")
    ) - F.col("_total")
    running_window = (
        Window.partitionBy(key, "_range")
        .orderBy("lot", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(
            range_totals.select(key, "_range", range_offset.alias("_base")),
            [key, "_range"],
        )
        .withColumn(
            "total_before", F.col("_base") + F.sum(amount).over(running_window) - amount
        )
        .drop("_range", "_base")
    )
