"""Persistent tables that are loaded incrementally from deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.facts.published import FACT_MEASURES, summarize_facts
from linefill.ledger import DELIVERY_POSITION
from linefill.operators.skew import broadcast_or_salted_join
from linefill.storage.outputs import Outputs

# The contract fields that determine which rows are accepted and how they are counted.
_CONTRACT_TERMS_EXPR = "to_json(struct(report_style, contract_company, contract_pipeline, key_points, benchmark_point))"


class IncrementalTable:
    """A table built by applying each feed's deliveries in order.

    For each feed, the manifest stores a watermark (the last delivery applied) and a fingerprint of all deliveries up
    to it. If a late ledger entry, late-arriving rows or a corrected contract change that history, the feed is rebuilt
    from its first delivery.
    """

    def __init__(self, outputs: Outputs, name: str):
        self.rows = outputs.table(f"{name}/rows")
        self.manifest = outputs.manifest(f"{name}/manifest", "feed_id")

    def pending(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries left to apply. ``continues`` is true if their feed's stored rows are still valid."""
        if not self.manifest.exists():
            return deliveries.withColumn("continues", F.lit(False))
        stored = self.manifest.entries()
        unchanged = self._entries(deliveries, stored).join(
            stored, ["feed_id", "fingerprint"], "left_semi"
        )
        return (
            deliveries.join(unchanged, "feed_id", "left")
            .filter(f"reached IS NULL OR {DELIVERY_POSITION} > reached")
            .selectExpr(
                "* EXCEPT (reached, fingerprint)", "reached IS NOT NULL AS continues"
            )
        )

    def rows_to_continue(self, pending: DataFrame) -> DataFrame | None:
        """Return the stored rows that the pending deliveries build on, or ``None`` before the first load."""
        feed_ids = pending.filter("continues").select("feed_id").distinct()
        return (
            broadcast_or_salted_join(self.read(), feed_ids, ["feed_id"], "left_semi")
            if self.manifest.exists()
            else None
        )

    def empty_feeds_without(self, deliveries: DataFrame) -> None:
        """Delete the rows of feeds that no longer appear in the usable ``deliveries``."""
        if self.manifest.exists():
            stale = (
                self.manifest.entries()
                .filter("fingerprint IS NOT NULL")
                .join(deliveries, "feed_id", "left_anti")
            )
            if not stale.isEmpty():
                entries = stale.selectExpr(
                    "feed_id", "reached", "bigint(NULL) AS fingerprint"
                )
                self.manifest.replace(entries, {self.rows: self.read().limit(0)})

    def store(self, df: DataFrame, applied: DataFrame, deliveries: DataFrame) -> None:
        """Overwrite the rows and watermarks of the feeds in ``applied``, the processed subset of ``deliveries``."""
        watermarks = applied.groupBy("feed_id").agg(
            F.expr(f"max({DELIVERY_POSITION}) AS reached")
        )
        self.manifest.replace(self._entries(deliveries, watermarks), {self.rows: df})

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        return self.manifest.read(self.rows)

    @staticmethod
    def _entries(deliveries: DataFrame, watermarks: DataFrame) -> DataFrame:
        return (
            deliveries.join(watermarks.select("feed_id", "reached"), "feed_id")
            .filter(f"{DELIVERY_POSITION} <= reached")
            .groupBy("feed_id", "reached")
            .agg(
                F.expr(
                    f"bit_xor(xxhash64({DELIVERY_POSITION}, delivered_rows, {_CONTRACT_TERMS_EXPR})) AS fingerprint"
                )
            )
        )


class RowCountMismatch(RuntimeError):
    """Raised when a load is not committed because its stored and transformed row counts differ."""


class FactArchive:
    """The four fact tables with the rows of every delivery. Each delivery can be replaced independently."""

    def __init__(self, outputs: Outputs):
        self.tables = {
            name: outputs.table(
                f"archive/{name}", searched_by=("delivery_id", "feed_id", month_col)
            )
            for name, (month_col, _) in FACT_MEASURES.items()
        }
        self.manifest = outputs.manifest("archive/manifest", "delivery_id")

    def load(self, deliveries: DataFrame, facts: dict[str, DataFrame]) -> None:
        """Stage the facts of ``deliveries`` and commit them atomically, only if the row counts read back match."""
        load_id = self.manifest.stage(
            {self.tables[name]: df for name, df in facts.items()}
        )
        staged = {
            name: self.tables[name].scan([load_id], df.schema)
            for name, df in facts.items()
        }
        key = ["delivery_id", "fact_table"]
        staged_counts = summarize_facts(staged).selectExpr(
            *key, "fact_rows AS stored_rows"
        )
        compared = (
            summarize_facts(facts)
            .select(*key, "fact_rows")
            .join(staged_counts, key, "full")
        )
        if mismatch := compared.filter("NOT fact_rows <=> stored_rows").first():
            raise RowCountMismatch(f"Load {load_id} was not committed: {mismatch}")
        self.manifest.commit(
            load_id, deliveries.select("delivery_id", "feed_id", "run_id")
        )

    def read(self) -> dict[str, DataFrame]:
        """Read each fact table as of the last committed load."""
        return {name: self.manifest.read(table) for name, table in self.tables.items()}
