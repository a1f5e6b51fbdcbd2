"""Access to the tables in a job's output directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.storage.exports import VersionedExport
from linefill.storage.partitioned import PartitionedExport
from linefill.storage.scratch import new_shared_folder
from linefill.storage.tables import Manifest, StoredTable


class Outputs:
    """Provides the stored tables under one directory and a single transform timestamp for the run.

    If ``folder`` is omitted, a new directory under ``spark.checkpoint.dir`` is used, which is convenient for test runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        transformed_at: datetime | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_shared_folder(spark, "output")
        self.transformed_at = transformed_at or datetime.now(UTC)

    def below(self, name: str) -> "Outputs":
        """Return the outputs of the same run, rooted at the subdirectory ``name``."""
        return Outputs(self.spark, f"{self.folder}/{name}", self.transformed_at)

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
        searched_by: tuple[str, ...] = (),
    ) -> StoredTable:
        """Return the stored table in the subdirectory ``name``."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            file_format,
            partition_by,
            searched_by=searched_by,
        )

    def manifest(self, name: str, *key_columns: str) -> Manifest:
        """Return the manifest in the subdirectory ``name``, which replaces rows by ``key_columns``."""
        return Manifest(self.table(name), key_columns)

    def export(self, name: str, file_format: str = "csv") -> VersionedExport:
        """Return the export in the subdirectory ``name``, which is fully overwritten on each write."""
        return VersionedExport(
            f"{self.folder}/{name}", self.table(f"superseded/{name}", file_format)
        )

    def partitioned_export(
        self,
        name: str,
        file_format: str,
        partition_by: tuple[str, ...],
        key: str,
        sort_by: tuple[str, ...],
    ) -> PartitionedExport:
        """Return the export in the subdirectory ``name``, upserted by ``key`` with each file sorted by ``sort_by``."""
        versions_table = self.table(f"superseded/{name}", file_format, partition_by)
        return PartitionedExport(f"{self.folder}/{name}", versions_table, key, sort_by)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the run's transform timestamp as ``date_transformed``."""
        return df.withColumn("date_transformed", F.lit(self.transformed_at))
