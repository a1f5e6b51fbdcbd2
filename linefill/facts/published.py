"""Build the four fact tables in their published schema directly from the inputs, without writing output tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.facts.capacity import (
    IS_CAPACITY_RELEVANT,
    stage_capacity,
    standardize_capacity,
)
from linefill.facts.flow import IS_PRODUCT_FLOW, stage_flow, standardize_flow
from linefill.facts.workbooks import build_production_facts, build_rail_facts
from linefill.ledger import get_current_deliveries
from linefill.operators.keys import union_by_name
from linefill.session import run_concurrently
from linefill.sources.tables import Inputs
from linefill.storage.scratch import materialize
from linefill.validation import production, rail, throughput
from linefill.validation.result import ValidationResult
from linefill.validation.throughput import RowWriter

# Fact table -> (month column, measure column in cubic metres per day).
FACT_MEASURES = {
    "flow": ("date", "throughput_m3_d"),
    "capacity": ("date", "total_throughput_m3_d"),
    "production": ("month", "m3_per_day"),
    "rail": ("date", "volume_m3_per_day"),
}

# Columns of the validated throughput rows that the flow and capacity transforms read.
TRANSFORMED_COLUMNS = (
    "date",
    "is_helper",
    "key_point_label",
    "product_label",
    "direction_label",
    "trade_type_label",
    "latitude_number",
    "longitude_number",
    "throughput_number",
    "reason_for_variance",
    "committed_volume_number",
    "uncommitted_volume_number",
    "available_capacity_number",
    "report_style",
    "benchmark_point",
    "line_name",
    "line_id",
    "alias_label",
    "alias_name",
)
_SOURCE_AND_TRANSFORMED_COLUMNS = tuple(
    dict.fromkeys(throughput.SOURCE_COLUMNS + TRANSFORMED_COLUMNS)
)


def build_staged_flow(inputs: Inputs, deliveries_df: DataFrame) -> DataFrame:
    """Build staged flow for the given screened throughput deliveries."""
    return stage_flow(throughput.accepted_rows(inputs, deliveries_df))


def build_staged_capacity(inputs: Inputs, deliveries_df: DataFrame) -> DataFrame:
    """Build staged capacity for the given screened throughput deliveries."""
    return stage_capacity(
        throughput.accepted_rows(inputs, deliveries_df, IS_CAPACITY_RELEVANT)
    )


def get_current_flow(inputs: Inputs) -> DataFrame:
    """Return the flow table. Only rows of current deliveries are validated; superseded snapshots are skipped."""
    return standardize_flow(
        build_staged_flow(inputs, throughput.current_deliveries(inputs))
    )


def get_current_product_flows(inputs: Inputs) -> DataFrame:
    """Return the flow table without summary rows, which would be double counted in a sum."""
    return standardize_flow(
        build_staged_flow(inputs, throughput.current_deliveries(inputs)).filter(
            IS_PRODUCT_FLOW
        )
    )


def get_current_capacity(inputs: Inputs) -> DataFrame:
    """Return the capacity table, built from the current deliveries."""
    return standardize_capacity(
        build_staged_capacity(inputs, throughput.current_deliveries(inputs)),
        inputs["feed_contracts"],
    )


def build_flow_and_capacity(
    inputs: Inputs, deliveries_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the published flow and capacity tables for the given screened deliveries, validating the rows only once."""
    accepted_df = throughput.accepted_rows(inputs, deliveries_df)
    accepted_df = materialize(
        accepted_df.selectExpr(
            "delivery_id", "row_number", "feed_id", *TRANSFORMED_COLUMNS
        )
    )
    capacity_df = standardize_capacity(
        stage_capacity(accepted_df), inputs["feed_contracts"]
    )
    return standardize_flow(stage_flow(accepted_df)), capacity_df


def get_current_product_flows_and_capacity(
    inputs: Inputs,
) -> tuple[DataFrame, DataFrame]:
    """Return the flow table without summary rows, and the capacity table."""
    flow_df, capacity_df = build_flow_and_capacity(
        inputs, throughput.current_deliveries(inputs)
    )
    return flow_df.filter(IS_PRODUCT_FLOW), capacity_df


def get_current_production(inputs: Inputs) -> DataFrame:
    """Return the production table, built from each feed's current workbook."""
    return build_production_facts(
        production.get_accepted_rows(inputs, production.current_deliveries(inputs))
    )


def get_current_rail(inputs: Inputs) -> DataFrame:
    """Return the rail export table, built from each feed's current workbook."""
    validation = rail.validate_recent(inputs)
    return build_rail_facts(
        validation.accepted(), get_current_deliveries(validation.verdicts)
    )


class ValidatedSources(NamedTuple):
    """Validation results for the three source types, used to build fact tables for any set of deliveries."""

    throughput: ValidationResult
    production: ValidationResult
    rail: ValidationResult

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        keep: Sequence[str] = _SOURCE_AND_TRANSFORMED_COLUMNS,
        store: RowWriter | None = None,
        with_digest: bool = True,
    ) -> "ValidatedSources":
        """Validate the three source types concurrently. The options apply only to the large throughput table."""
        validations = run_concurrently(
            inputs.spark,
            lambda: throughput.validate(inputs, keep, store, with_digest),
            lambda: production.validate(inputs),
            lambda: rail.validate(inputs),
        )
        return cls(*validations)

    def workbook_verdicts(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the validation verdicts and report metadata for the workbooks in ``deliveries_df``."""
        return union_by_name([self.production.verdicts, self.rail.verdicts]).join(
            deliveries_df, "delivery_id", "left_semi"
        )

    def facts(
        self, deliveries_df: DataFrame, contracts_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Build each fact table for the given deliveries, which must not have fatal validation errors."""
        accepted_df = self.throughput.accepted(deliveries_df)
        return {
            "flow": standardize_flow(stage_flow(accepted_df)),
            "capacity": standardize_capacity(stage_capacity(accepted_df), contracts_df),
            "production": build_production_facts(
                self.production.accepted(deliveries_df)
            ),
            "rail": build_rail_facts(
                self.rail.accepted(deliveries_df), self.rail.verdicts
            ),
        }


def summarize_facts(facts: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, month range and sum of cubic metres per day for each delivery and ``fact_table``."""
    measure_dfs = (
        facts[name].selectExpr(
            "delivery_id",
            f"'{name}' AS fact_table",
            f"{month_col} AS month",
            f"{measure_col} AS m3_d",
        )
        for name, (month_col, measure_col) in FACT_MEASURES.items()
        if name in facts
    )
    return (
        union_by_name(measure_dfs)
        .groupBy("delivery_id", "fact_table")
        .agg(
            F.expr("count(*) AS fact_rows"),
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS latest_month"),
            F.expr("sum(m3_d) AS sum_m3_d"),
        )
    )
