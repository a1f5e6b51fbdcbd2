"""Insert-only change data capture: copies an input table's new rows to an append-only journal for streaming reads.

Spark's file source tracks progress by file name only. It would process a rewritten table twice and miss an overwritten
file, so streams never read input tables directly. A row is new if its key has not been captured before, regardless of
which file contains it. Later updates and deletes of captured rows are not propagated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.keys import find_new_rows
from linefill.operators.skew import estimated_bytes
from linefill.sources.tables import KEYS, SCHEMAS, Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import NO_CHECKSUM_OPTIONS, materialize, path_exists

# Maximum bytes of Parquet per micro-batch.
BATCH_BYTES = 8 << 30


@dataclass(frozen=True)
class Journal:
    """Append-only journal of the input table ``name``, stored in ``outputs``. Subclasses may override the batching."""

    inputs: Inputs
    outputs: Outputs
    name: str

    def capture(self) -> DataFrame:
        """Append the new rows unsorted and return the journal stream, with micro-batches limited by ``BATCH_BYTES``."""
        if (rows := self.new_rows()) is not None:
            self.append(rows)
        return self.stream(maxBytesPerTrigger=BATCH_BYTES)

    def capture_in_order(self) -> Iterator[DataFrame]:
        """Append the new rows in ascending ranges of their numeric key, yielding the stream after each range.

        Files are unordered, so the caller must let the stream catch up before requesting the next range.
        """
        if (rows := self.new_rows()) is None:
            yield self.stream()
            return
        (key,), num_ranges = KEYS[self.name], self.stretches(rows)
        if num_ranges == 1:
            self.append(rows)
            yield self.stream()
            return
        bounds = rows.approxQuantile(
            key, [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
        )
        range_index = F.size(
            F.filter(
                F.lit(bounds).cast("array<double>"), lambda bound: F.col(key) > bound
            )
        )
        for index in range(len(bounds) + 1):
            self.append(rows.filter(range_index == index))
            yield self.stream()

    def stretches(self, rows: DataFrame) -> int:
        """Estimate the number of micro-batches needed for ``rows``."""
        return max(math.ceil(estimated_bytes(rows) / BATCH_BYTES), 1)

    def new_rows(self) -> DataFrame | None:
        """Return the rows not yet captured, or None if the journal exists and is up to date."""
        table = self.inputs[self.name]
        spark = self.inputs.spark
        if not path_exists(spark, self._folder):
            return table
        uncaptured_rows = find_new_rows(
            table,
            spark.read.schema(SCHEMAS[self.name]).parquet(self._folder),
            KEYS[self.name],
        )
        return None if uncaptured_rows is None else materialize(uncaptured_rows)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the journal."""
        rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(self._folder, mode="append")

    def stream(self, **options: int) -> DataFrame:
        """Return a stream of all captured rows, passing ``options`` to Spark's file source."""
        return (
            self.inputs.spark.readStream.schema(SCHEMAS[self.name])
            .options(**options)
            .parquet(self._folder)
        )

    @property
    def _folder(self) -> str:
        return f"{self.outputs.folder}/journal"
