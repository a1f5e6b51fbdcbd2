"""Intermediate CSV files between the two transform stages, partitioned by feed.

The first stage validates rows and converts units; the second only applies a contract's names, aliases and boilerplate
reasons. When those change, the second stage can be rerun from these files alone.
"""

from pyspark.sql import DataFrame

from linefill.facts.capacity import QUANTITY_COLUMNS, UTILIZATION
from linefill.ledger import DELIVERY_ORDER, get_latest_per_feed
from linefill.operators.skew import broadcast_or_salted_join
from linefill.storage.outputs import Outputs

# CSV schemas, in column order. ``feed_id`` is the partition column, so it is stored in the directory name.
STAGED_SCHEMAS = {
    "flow": (
        "delivery_id bigint, row_number bigint, date date, pipeline_name string, key_point string, latitude double, "
        "longitude double, direction_of_flow string, trade_type string, product string, throughput_m3_d double, "
        "throughput_barrels_d double, date_transformed timestamp, feed_id bigint"
    ),
    "capacity": (
        "delivery_id bigint, date date, capacity_basis string, capacity_scope string, "
        + "".join(f"{name} double, " for name in QUANTITY_COLUMNS)
        + f"reason_for_variance string, {UTILIZATION} double, date_transformed timestamp, feed_id bigint"
    ),
}


class StagedFiles:
    """Staged ``flow`` or ``capacity`` rows for all usable deliveries.

    The manifest records each feed's current delivery.
    """

    def __init__(self, outputs: Outputs, name: str):
        self._outputs = outputs
        self._schema = STAGED_SCHEMAS[name]
        self.table = outputs.table(f"staged/{name}/rows", "csv", ("feed_id",))
        self.manifest = outputs.manifest(f"staged/{name}/manifest", "feed_id")

    def write(self, staged_df: DataFrame, deliveries_df: DataFrame) -> None:
        """Overwrite the partitions of the feeds in ``deliveries_df`` with ``staged_df``, adding the transform time."""
        entries_df = get_latest_per_feed(
            deliveries_df.select("feed_id", *DELIVERY_ORDER)
        )
        self.manifest.replace(entries_df, {self.table: self._outputs.stamp(staged_df)})

    def read(self) -> DataFrame:
        """Read the staged rows of all deliveries using the declared schema."""
        return self.manifest.read(self.table, self._schema)

    def read_current(self) -> DataFrame:
        """Read the staged rows of each feed's current delivery."""
        return broadcast_or_salted_join(
            self.read(), self.manifest.entries(), ["delivery_id"], "left_semi"
        )
