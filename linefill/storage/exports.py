"""Exports for downstream tools, published at a fixed path that contains only the current rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from linefill.storage.scratch import hadoop_path, move
from linefill.storage.tables import FORMAT_OPTIONS, Schema, StoredTable


@dataclass(frozen=True)
class VersionedExport:
    """An export at ``path``. Each version is staged in ``editions`` and moved into place only once it is complete.

    Nothing is deleted: the previous version is archived in ``editions``. Unrelated files in ``path`` are left in place.
    """

    path: str
    editions: StoredTable

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the export with ``rows``, which may be read from the export itself."""
        spark = self.editions.spark
        load_id = self.editions.next_load()
        self.editions.write(rows, load_id)
        staging = self.editions.folder(load_id)
        archive = self.editions.folder(load_id + 1)
        fs, export_path = hadoop_path(spark, self.path)
        if not fs.exists(export_path):
            moves = [(staging, self.path)]
        elif len(spark_files := self._written_files(self.path)) == len(
            fs.listStatus(export_path)
        ):
            moves = [(self.path, archive), (staging, self.path)]
        else:
            moves = [
                (f"{self.path}/{name}", f"{archive}/{name}") for name in spark_files
            ]
            moves += [
                (f"{staging}/{name}", f"{self.path}/{name}")
                for name in reversed(self._written_files(staging))
            ]
        for source, target in moves:
            move(spark, source, target)

    def read(self, schema: Schema) -> DataFrame:
        """Read the current version of the export."""
        file_format = self.editions.file_format
        options = {**FORMAT_OPTIONS[file_format], "pathGlobFilter": "part-*"}
        return self.editions.spark.read.load(self.path, file_format, schema, **options)

    def edition(self) -> str:
        """Return a version token that changes on every ``replace``, or an empty string if no version is complete."""
        file_names = self._written_files(self.path)
        return file_names[-1] if "_SUCCESS" in file_names else ""

    def _written_files(self, directory: str) -> list[str]:
        """List the names of the files Spark wrote to a directory, with the ``_SUCCESS`` marker first."""
        fs, pattern = hadoop_path(
            self.editions.spark, f"{directory}/{{_SUCCESS,part-[0-9]*}}"
        )
        return sorted(
            status.getPath().getName() for status in fs.globStatus(pattern) or ()
        )
