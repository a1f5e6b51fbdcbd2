"""SparkSession configuration and helpers for running independent Spark actions concurrently.

Jobs never modify the session passed to them, and these settings do not affect results.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

JOB_SETTINGS = {
    # Split the skewed partition of a hot feed or delivery even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so skip whole-stage codegen for stages that would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let identical stages reuse one compiled class regardless of their position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Source text compresses about 30x, so one megabyte of Parquet or shuffle data justifies several tasks.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
    # JVM case mappings are sufficient for labels; the ICU mappings take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Avoid a sort when writing to a few partition directories, such as those for accepted and rejected rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A refresh compiles several hundred classes, and every streaming micro-batch reuses the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` without overriding values already set on the session.

    In local mode, the number of shuffle partitions defaults to one per core.
    """
    sc = spark.sparkContext
    local_settings = (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for name, value in (JOB_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the web UI disabled. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("linefill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_job_settings(spark)
    return spark


@contextmanager
def with_concurrent_writers(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session with concurrent output writers, avoiding the per-task sort on partitioned writes.

    If the current session doesn't allow enough writers, a clone is used so that the original is left unchanged.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(conf_key)) >= int(JOB_SETTINGS[conf_key]):
        yield rows
        return
    yield _rebind_to_session(
        rows, _clone_session(spark, {conf_key: JOB_SETTINGS[conf_key]})
    )


def with_shuffle_partitions(
    rows: DataFrame, num_partitions: int, persist_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``persist_fn`` to ``rows`` in a cloned session with ``num_partitions`` shuffle partitions.

    ``repartition`` could also set the count, but it would prevent partial aggregation before the shuffle.
    """
    spark = rows.sparkSession
    return _rebind_to_session(
        persist_fn(
            _rebind_to_session(
                rows,
                _clone_session(
                    spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
                ),
            )
        ),
        spark,
    )


def read_many_folders(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with file listing limited to one task per core, instead of Spark's one task per directory."""
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return _rebind_to_session(
        read_fn(_clone_session(spark, listing_settings).read), spark
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"linefill_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)
