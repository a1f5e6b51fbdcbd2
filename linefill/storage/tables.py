"""Stored tables that stay consistent when jobs are interrupted or rerun.

Every write goes to a new ``load=N`` directory and is complete once Spark adds the ``_SUCCESS`` marker. Nothing is
overwritten or deleted, so readers always see the last complete state. Concurrent writers to a table are not supported.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linefill.operators.keys import join_null_safe, latest_per_key, find_new_rows
from linefill.operators.skew import broadcast_or_salted_join
from linefill.session import run_concurrently
from linefill.storage.scratch import (
    NO_CHECKSUM_OPTIONS,
    WITHOUT_STATISTICS,
    hadoop_path,
    materialize,
)

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {**_UTC_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    # Use RFC 4180 quoting and preserve surrounding whitespace, which Spark would otherwise trim.
    "csv": {
        **_UTC_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Above this many loads, readers prune fully superseded loads before scanning.
SMALL_LOAD_COUNT = 3

Schema = StructType | str | None


@dataclass(frozen=True)
class StoredTable:
    """A directory of numbered loads. Use ``latest`` for overwrite semantics and ``read`` for append-only semantics.

    If ``searched_by`` is set, Parquet statistics are written only for those columns.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = field(default=(), kw_only=True)

    def loads(self) -> list[int]:
        """Return the IDs of the complete loads, oldest first."""
        return self._numbered("/_SUCCESS")

    def next_load(self) -> int:
        """Return an ID greater than that of every existing load, including incomplete ones."""
        return max(self._numbered(""), default=0) + 1

    def folder(self, load_id: int) -> str:
        """Return the directory of a load."""
        return f"{self.path}/load={load_id}"

    def subfolder(self, depth: int | None = None) -> Column:
        """Return each row's partition path within a load, up to ``depth`` levels.

        Partition values must be numbers or strings that need no escaping.
        """
        return F.concat_ws(
            "/", *(F.expr(f"'{name}=' || {name}") for name in self.partition_by[:depth])
        )

    def write(self, df: DataFrame, load_id: int | None = None) -> None:
        """Write ``df`` as a new load."""
        stats_options = {
            f"parquet.column.statistics.enabled#{name}": "true"
            for name in self.searched_by
        }
        df.write.save(
            self.folder(load_id or self.next_load()),
            self.file_format,
            partitionBy=list(self.partition_by),
            **FORMAT_OPTIONS[self.file_format],
            **NO_CHECKSUM_OPTIONS,
            **(WITHOUT_STATISTICS | stats_options if stats_options else {}),
        )

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key isn't already stored, so that reruns are idempotent."""
        if (
            new_df := (
                find_new_rows(df, self.read(df.schema), key_columns)
                if self.loads()
                else df
            )
        ) is not None:
            self.write(new_df)

    def scan(self, load_ids: Sequence[int], schema: Schema = None) -> DataFrame:
        """Read the given loads, with the load ID in the ``load`` column."""
        if not load_ids:
            raise FileNotFoundError(f"No complete load in {self.path}")
        load_dirs = [self.folder(load_id) for load_id in load_ids]
        options = {
            **FORMAT_OPTIONS[self.file_format],
            "basePath": self.path,
            "pathGlobFilter": f"*.{self.file_format}",
        }
        return self.spark.read.load(load_dirs, self.file_format, schema, **options)

    def read(self, schema: Schema = None) -> DataFrame:
        """Read all complete loads."""
        return self.scan(self.loads(), schema).drop("load")

    def latest(self, schema: Schema = None) -> DataFrame:
        """Read the latest complete load."""
        return self.scan(self.loads()[-1:], schema).drop("load")

    def _numbered(self, suffix: str) -> list[int]:
        fs, pattern = hadoop_path(self.spark, f"{self.path}/load=*{suffix}")
        paths = (status.getPath().toString() for status in fs.globStatus(pattern) or ())
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )


@dataclass(frozen=True)
class Manifest:
    """An append-only commit log that maps each key, such as a feed, to the load holding its rows in a set of tables.

    After writing the tables, each load commits one *entry* per key it covers. A key's current rows come from the latest
    load with an entry for it, even if that load has no rows for the key. Uncommitted loads are never visible.
    """

    log: StoredTable
    key: tuple[str, ...]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.log.loads())

    def entries(self, schema: Schema = None) -> DataFrame:
        """Return the latest entry for each key, including its ``load`` column."""
        return latest_per_key(
            self.log.scan(self.log.loads(), schema), self.key, ["load"]
        )

    def read(
        self,
        table: StoredTable,
        schema: Schema = None,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of ``table``, optionally restricted to the keys and loads in ``entries``."""
        committed_load_ids = self.log.loads()
        load_ids = sorted(set(committed_load_ids) & set(table.loads()))
        if len(committed_load_ids) <= 1 and entries is None:
            return table.scan(load_ids, schema).drop("load")
        keys_df = (self.entries() if entries is None else entries).select(
            *self.key, "load"
        )
        if len(load_ids) > SMALL_LOAD_COUNT:
            keys_df = materialize(keys_df)
            referenced_load_ids = {
                load_id for (load_id,) in keys_df.select("load").distinct().collect()
            }
            load_ids = sorted(referenced_load_ids & set(load_ids)) or load_ids[-1:]
        df = table.scan(load_ids, schema)
        return broadcast_or_salted_join(
            df, keys_df, [*self.key, "load"], "left_semi"
        ).select(df.drop("load").columns)

    def next_load(self, tables: Collection[StoredTable]) -> int:
        """Return a load ID that neither the manifest nor any of ``tables`` has used."""
        return max(table.next_load() for table in (self.log, *tables))

    def stage(
        self, tables: Mapping[StoredTable, DataFrame], load_id: int | None = None
    ) -> int:
        """Write the tables under a new load ID and return it. The load is invisible to readers until ``commit``."""
        load_id = load_id or self.next_load(tables)
        run_concurrently(
            self.log.spark,
            *(partial(table.write, df, load_id) for table, df in tables.items()),
        )
        return load_id

    def commit(self, load_id: int, entries: DataFrame) -> None:
        """Make a staged load current for the keys in ``entries``."""
        self.log.write(entries, load_id)

    def replace(
        self,
        entries: DataFrame,
        tables: Mapping[StoredTable, DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Replace the rows for the keys in ``entries`` and keep all others. ``load_id`` may be partially staged."""
        self.commit(self.stage(tables, load_id), entries)

    def changed(self, entries: DataFrame) -> DataFrame | None:
        """Return the entries that are new or differ from the committed ones, or None if there is nothing to commit."""
        if not self.exists():
            return entries
        changed_df = materialize(
            join_null_safe(
                entries, self.entries(entries.schema), entries.columns, "left_anti"
            )
        )
        return None if changed_df.isEmpty() else changed_df

    def update(
        self,
        entries: DataFrame,
        tables: Mapping[StoredTable, DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Like ``replace``, but only for new or changed entries, so that a rerun writes nothing."""
        if (changed_df := self.changed(entries)) is None:
            return
        if changed_df is not entries:
            tables = {
                table: broadcast_or_salted_join(
                    df, changed_df, self.key, "left_semi"
                ).select(df.columns)
                for table, df in tables.items()
            }
        self.replace(changed_df, tables, load_id)
