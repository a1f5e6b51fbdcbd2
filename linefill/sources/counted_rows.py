"""The ledger's row tables, partitioned so that jobs on current data can skip historical rows.

Rows are partitioned by ``load`` and by whether their delivery was already ``superseded`` at load time. A workbook
counts as superseded once it is no longer among the latest few of its feed.

Each table has a companion table of row counts per delivery and partition. Jobs screen deliveries using those counts,
then read only the partitions of the selected deliveries. The partition layout does not affect results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linefill.operators.ordered import with_previous
from linefill.storage.scratch import move
from linefill.storage.tables import StoredTable

PARTITION_COLUMNS = ("load", "superseded")
_COUNTS_SCHEMA = "superseded string, delivery_id bigint, row_count bigint"
# Maximum number of rows in a Parquet page, the smallest unit that a scan can skip.
PAGE_ROWS = 20_000
# Each excluded gap adds to the predicate evaluated on every scanned row. This limit does not affect results.
MOST_GAPS = 32


@dataclass(frozen=True)
class CountedRows:
    """A table's ``rows`` and their ``counts``, both including ``PARTITION_COLUMNS`` and covering the same loads."""

    rows: DataFrame
    counts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: str) -> "CountedRows | None":
        """Open the table at ``path``, or return None unless it was written entirely by ``append_with_counts``."""
        data_table, counts_table = _data_and_count_tables(spark, path)
        if not (loads := data_table.loads()) or not set(loads) <= set(
            counts_table.loads()
        ):
            return None
        return cls(
            data_table.scan(loads, f"{schema}, load int, superseded string"),
            counts_table.scan(loads, _COUNTS_SCHEMA),
        )

    def may_hold(self, deliveries: DataFrame) -> Column:
        """Build a pushdown predicate that prunes partitions and Parquet pages unrelated to ``deliveries``.

        Collects one id range per partition to the driver. In an old load, the last deliveries of two inactive feeds
        may span almost the whole partition, so the gaps with the most rows are excluded from the ranges.
        """
        wanted_ids = deliveries.selectExpr("delivery_id", "delivery_id AS wanted_id")
        marked = self.counts.join(wanted_ids, "delivery_id", "left")
        other_row_count = F.expr(
            "sum(IF(wanted_id IS NULL, row_count, 0)) AS other_rows"
        )
        partition_stats = marked.groupBy(*PARTITION_COLUMNS).agg(
            F.min("wanted_id").alias("first"), F.max("wanted_id"), other_row_count
        )
        id_ranges = sorted(partition_stats.filter("first IS NOT NULL").collect())
        predicates = {
            (
                load,
                superseded,
            ): f"load = {load} AND superseded = '{superseded}' AND delivery_id BETWEEN {min_id} AND {max_id}"
            for load, superseded, min_id, max_id, _ in id_ranges
        }
        if any(id_range.other_rows >= PAGE_ROWS for id_range in id_ranges):
            for gap in _largest_delivery_gaps(marked, other_row_count):
                predicates[
                    gap.load, gap.superseded
                ] += f" AND (delivery_id <= {gap.after} OR delivery_id >= {gap.before})"
        return F.expr(" OR ".join(predicates.values()) or "false")


def append_with_counts(rows: DataFrame, path: str, staging_path: str) -> None:
    """Append rows with a boolean ``superseded`` column to the table at ``path``.

    The rows become visible atomically, after their counts have been written.
    """
    spark = rows.sparkSession
    staging_table, (data_table, counts_table) = StoredTable(
        spark, staging_path, partition_by=("superseded",)
    ), _data_and_count_tables(spark, path)
    staging_load = staging_table.next_load()
    load = max(data_table.next_load(), counts_table.next_load())
    staging_table.write(
        rows.sortWithinPartitions("superseded", "delivery_id", "row_no"), staging_load
    )
    staged_rows = staging_table.scan(
        [staging_load], "delivery_id bigint, superseded string"
    )
    counts_table.write(
        staged_rows.groupBy("superseded", "delivery_id").agg(
            F.expr("count(*) AS row_count")
        ),
        load,
    )
    move(spark, staging_table.folder(staging_load), data_table.folder(load))


def _largest_delivery_gaps(marked: DataFrame, other_row_count: Column) -> list[Row]:
    """Return the runs of unwanted deliveries with the most rows, each identified by the wanted ids on either side."""
    id_bucket = F.expr("delivery_id DIV 65536")
    with_previous_id = with_previous(
        marked,
        "wanted_id",
        "after",
        by=PARTITION_COLUMNS,
        order=["delivery_id"],
        block=id_bucket,
    )
    gaps = (
        with_previous_id.groupBy(*PARTITION_COLUMNS, "after")
        .agg(F.max("wanted_id").alias("before"), other_row_count)
        .dropna()
    )
    return (
        gaps.filter(f"other_rows >= {PAGE_ROWS}")
        .orderBy(F.desc("other_rows"), *PARTITION_COLUMNS, "after")
        .take(MOST_GAPS)
    )


def _data_and_count_tables(
    spark: SparkSession, path: str
) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, path), StoredTable(
        spark, f"{path.removesuffix('.parquet')}_counts.parquet"
    )
