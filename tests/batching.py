"""Test helper that makes streams process even very small inputs in multiple micro-batches."""

from pyspark.sql import DataFrame

from linefill.sources.tables import KEYS
from linefill.streaming.journal import Journal


class TwoBatchMixin(Journal):
    def capture(self) -> DataFrame:
        if (rows := self.new_rows()) is not None:
            self.append(rows.repartitionByRange(2, *KEYS[self.name]))
        return self.stream(maxFilesPerTrigger=1)

    def stretches(self, rows: DataFrame) -> int:
        return 2
