"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from linefill.session import is_local

# On ``file:`` paths, Hadoop would otherwise write a checksum for each file and spawn four processes to set permissions.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Collecting statistics for all columns accounts for a fifth of the write cost.
WITHOUT_STATISTICS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Scratch tables are read in full and only by the job that wrote them, so they need no statistics or success marker.
_SCRATCH_WRITE_OPTIONS = {
    **WITHOUT_STATISTICS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_paths: ContextVar[list[tuple[JavaObject, JavaObject]] | None] = ContextVar(
    "made_in_scope", default=None
)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any file system that Spark can read."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified URI that ``pyarrow.fs`` can resolve on any node."""
    fs, jvm_path = hadoop_path(spark, path)
    return (
        fs.makeQualified(jvm_path).toUri().toASCIIString().replace("s3a://", "s3://", 1)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """A path that nothing else uses, below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out: on a cluster, no executor could read another's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linefill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/linefill-{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing ``scratch_scope``, or else the application, ends."""
    scratch_dir = new_shared_folder(spark, "scratch")
    fs, path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    _register_for_cleanup(fs, path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table with the same lifetime as a ``scratch_folder``, and read it back.

    The table survives executor loss, and its known size lets Spark decide whether it is small enough to broadcast.
    """
    spark = rows.sparkSession
    scratch_dir = new_shared_folder(spark, "scratch")
    rows.write.options(**NO_CHECKSUM_OPTIONS, **_SCRATCH_WRITE_OPTIONS).parquet(
        scratch_dir
    )
    _register_for_cleanup(*hadoop_path(spark, scratch_dir))
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def _register_for_cleanup(fs: JavaObject, path: JavaObject) -> None:
    if (cleanup_paths := _scoped_paths.get()) is None:
        fs.deleteOnExit(path)
    else:
        cleanup_paths.append((fs, path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories that were created inside the block.

    DataFrames built inside the block can't be used after it exits.
    """
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for fs, path in cleanup_paths:
            fs.delete(path, True)
