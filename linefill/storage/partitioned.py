"""Partitioned exports for downstream tools. Rows are upserted by key, rewriting only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linefill.operators.sizing import tasks_for_rows
from linefill.operators.skew import broadcast_or_salted_join
from linefill.session import read_many_folders
from linefill.storage.scratch import hadoop_path, move, path_exists
from linefill.storage.tables import FORMAT_OPTIONS, StoredTable

_SUCCESS_MARKER = "_SUCCESS"
# Feeds whose IDs differ only in this many low-order bits belong to the same block.
FEED_BLOCK_BITS = 10


def bucket_in_feed_block(key: str, num_buckets: int) -> str:
    """Return SQL for a partition value that hashes ``key`` into one of ``num_buckets`` buckets per feed block.

    Adding feeds therefore creates more buckets rather than larger ones, and existing rows never need rebucketing.
    """
    return f"shiftright(feed_id, {FEED_BLOCK_BITS}) * {num_buckets} + pmod(xxhash64({key}), {num_buckets})"


@dataclass(frozen=True)
class PartitionedExport:
    """An export at ``path``, partitioned like ``editions``. Partition values must be non-null and need no escaping.

    Works like Spark's dynamic partition overwrite, except that nothing is deleted: new partitions are staged in
    ``editions`` and swapped with the old ones. Direct readers never see duplicate rows, and see all rows whenever
    ``_SUCCESS`` is present. An interrupted swap is completed by the next job.
    """

    path: str
    editions: StoredTable
    key: str
    order: tuple[str, ...]

    def read(
        self, schema: StructType | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all rows, or only those in the given partition subdirectories."""
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in partitions]
        )
        file_format = self.editions.file_format
        options = {
            **FORMAT_OPTIONS[file_format],
            "basePath": self.path,
            "pathGlobFilter": f"*.{file_format}",
        }
        return read_many_folders(
            self.editions.spark,
            lambda reader: reader.load(paths, file_format, schema, **options),
        )

    def rows_of(self, keys_df: DataFrame, schema: StructType | str) -> DataFrame:
        """Read the rows matching ``keys_df``. Any leading partition columns it has are used to prune the listing."""
        return broadcast_or_salted_join(
            self.read(schema, self._partitions_for(keys_df)),
            keys_df,
            [self.key],
            "left_semi",
        )

    def finish(self) -> None:
        """Publish any versions that an interrupted job left staged."""
        for pending_load_id in self.editions.loads():
            self._swap_in(pending_load_id)

    def replace(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``rows`` and keep all others. Unchanged partitions are skipped."""
        self.finish()
        if not path_exists(rows.sparkSession, self.path):
            self._swap_in(self._write(rows))
            return
        if changed_partitions := self._differing(
            self.rows_of(keys_df, rows.schema).select(rows.columns), rows
        ):
            existing = [
                name
                for name in changed_partitions
                if path_exists(rows.sparkSession, f"{self.path}/{name}")
            ]
            retained_df = broadcast_or_salted_join(
                self.read(rows.schema, existing), keys_df, [self.key], "left_anti"
            )
            updates_df = rows.filter(self.editions.subfolder().isin(changed_partitions))
            self._swap_in(self._write(updates_df.unionByName(retained_df), existing))

    def _write(self, rows: DataFrame, replaced_partitions: Collection[str] = ()) -> int:
        """Stage a version and return its load ID.

        Empty directories in the preceding load act as tombstones for the existing partitions to be replaced.
        """
        load_id = self.editions.next_load() + 1
        for name in replaced_partitions:
            fs, tombstone = hadoop_path(
                rows.sparkSession, f"{self.editions.folder(load_id - 1)}/{name}"
            )
            fs.mkdirs(tombstone)
        self.editions.write(self._in_file_order(rows), load_id)
        return load_id

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort ``rows`` for writing.

        With one directory per key, write cost depends on file count rather than data size, so the task count is set
        explicitly. A large key then spans several files, which are in sort order when listed by name.
        """
        partition_by = self.editions.partition_by
        if partition_by == (self.key,):
            partitioned_df = rows.repartitionByRange(
                tasks_for_rows(rows, rows.count()), *partition_by, *self.order
            )
        else:
            partitioned_df = rows.hint("rebalance", *partition_by)
        return partitioned_df.sortWithinPartitions(*partition_by, *self.order)

    def _swap_in(self, load_id: int) -> None:
        """Archive the replaced partitions, then move the staged version into place, ``_SUCCESS`` marker last."""
        spark = self.editions.spark
        staging_dir = self.editions.folder(load_id)
        if not path_exists(spark, self.path):
            move(spark, staging_dir, self.path)
            return
        for name in (
            _SUCCESS_MARKER,
            *sorted(self._partitions_in(self.editions.folder(load_id - 1))),
        ):
            if path_exists(spark, f"{self.path}/{name}") and not path_exists(
                spark, f"{staging_dir}/replaced/{name}"
            ):
                move(spark, f"{self.path}/{name}", f"{staging_dir}/replaced/{name}")
        for name in (*sorted(self._partitions_in(staging_dir)), _SUCCESS_MARKER):
            move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")

    def _differing(self, old_df: DataFrame, new_df: DataFrame) -> set[str]:
        """Return the partitions in which the sum of row hashes differs between ``old_df`` and ``new_df``."""
        # CSV doesn't distinguish null from an empty string.
        values_sql = ", ".join(
            f"coalesce(string(`{name}`), '')" for name in new_df.columns
        )
        columns = self.editions.partition_by
        row_hash = f"CAST(xxhash64({values_sql}) AS decimal(28))"
        hashes_df = old_df.selectExpr(*columns, f"-{row_hash} AS term").union(
            new_df.selectExpr(*columns, row_hash)
        )
        return self._partitions_of(
            hashes_df.groupBy(*columns)
            .agg(F.expr("sum(term) AS rest"))
            .filter("rest != 0")
        )

    def _partitions_for(self, keys_df: DataFrame) -> set[str]:
        """Return the existing partitions that match ``keys_df`` on whichever leading partition columns it has."""
        if not (
            depth := len(
                list(
                    takewhile(keys_df.columns.__contains__, self.editions.partition_by)
                )
            )
        ):
            return self._partitions_in(self.path)
        prefixes = self._partitions_of(keys_df, depth)
        return {
            name
            for prefix in prefixes
            for name in self._partitions_in(f"{self.path}/{prefix}", depth)
        }

    def _partitions_of(self, rows: DataFrame, depth: int | None = None) -> set[str]:
        return {
            name
            for (name,) in rows.select(self.editions.subfolder(depth))
            .distinct()
            .collect()
        }

    def _partitions_in(self, directory: str, depth: int = 0) -> set[str]:
        """List the partitions under a directory that is ``depth`` levels below its table root."""
        level_globs = [f"{name}=*" for name in self.editions.partition_by]
        fs, pattern = hadoop_path(
            self.editions.spark, "/".join([directory, *level_globs[depth:]])
        )
        paths = (status.getPath().toString() for status in fs.globStatus(pattern) or ())
        return {"/".join(path.split("/")[-len(level_globs) :]) for path in paths}
