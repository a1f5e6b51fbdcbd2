"""Jobs that validate one kind of source and export its fact tables as CSV."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.facts import capacity, flow, workbooks
from linefill.facts.exports import export_facts
from linefill.facts.published import get_current_capacity, get_current_flow
from linefill.facts.staged import StagedFiles
from linefill.facts.store import append_lineage
from linefill.functions.labels import with_line_names
from linefill.ledger import filter_after_watermark, get_current_deliveries
from linefill.operators.keys import union_by_name
from linefill.operators.skew import broadcast_or_salted_join
from linefill.operators.slices import repartition_by_feed
from linefill.session import run_concurrently
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import production, rail, throughput


def stage_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_name: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Transform the accepted rows of every delivery into flow observations and stage them as CSV per feed.

    If ``source_name`` is given, only that feed is staged and the staged rows of other feeds are preserved.
    """
    inputs = _filter_to_source(Inputs(spark, input_dir), source_name)
    outputs = Outputs(spark, output_dir, transformed_at)
    return _stage_flow(inputs, outputs)


def stage_capacity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source_name: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Compute the monthly capacity and utilization of every delivery and stage them as CSV per feed.

    Months with conflicting summary rows get no value and are reported. ``source_name`` works as in ``stage_flow``.
    """
    inputs = _filter_to_source(Inputs(spark, input_dir), source_name)
    outputs = Outputs(spark, output_dir, transformed_at)
    return _stage_capacity(inputs, outputs)


def flow_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Publish monthly flow from each feed's current delivery, with both standardized and original labels."""
    flow_df = get_current_flow(Inputs(spark, input_dir))
    return _export_rows(Outputs(spark, output_dir, transformed_at), "flow", flow_df)


def capacity_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Publish each pipeline's monthly utilization, keeping key-point and system capacity separate."""
    capacity_df = get_current_capacity(Inputs(spark, input_dir))
    return _export_rows(
        Outputs(spark, output_dir, transformed_at), "capacity", capacity_df
    )


def flow_from_staged(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Publish the flow table from the staged CSV files, validating only feeds whose current delivery isn't staged."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    staged_df = _ensure_staged(inputs, outputs, "flow", _stage_flow)
    naming_df = with_line_names(inputs["feed_contracts"]).select(
        "feed_id", *flow.NAMING_COLUMNS
    )
    return _export_rows(
        outputs,
        "flow",
        flow.standardize_flow(
            broadcast_or_salted_join(staged_df, naming_df, ["feed_id"])
        ),
    )


def capacity_from_staged(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Publish the capacity table from the staged CSV files, e.g. after a contract's boilerplate reasons change.

    Feeds whose current delivery isn't staged are staged first.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    staged_df = _ensure_staged(inputs, outputs, "capacity", _stage_capacity)
    return _export_rows(
        outputs,
        "capacity",
        capacity.standardize_capacity(staged_df, inputs["feed_contracts"]),
    )


def production_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
    categories: Mapping[str, str] = workbooks.CONSTRAINT_CATEGORIES,
) -> DataFrame:
    """Publish monthly production by oil type with its transport constraint category, and record its lineage."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    deliveries_df = production.current_deliveries(inputs)
    facts_df = workbooks.build_production_facts(
        production.get_accepted_rows(inputs, deliveries_df), categories
    )
    return _export_with_lineage(inputs, outputs, "production", facts_df, deliveries_df)


def rail_exports_monthly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Publish monthly crude-by-rail exports with the source's update date, and record their lineage."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    validation = rail.validate_recent(inputs)
    deliveries_df = get_current_deliveries(validation.verdicts)
    return _export_with_lineage(
        inputs,
        outputs,
        "rail",
        workbooks.build_rail_facts(validation.accepted(), deliveries_df),
        deliveries_df,
    )


def source_metadata(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Record each usable workbook's report date, latest data month and run, appending only new lineage records."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    validation_dfs = run_concurrently(
        spark,
        lambda: production.get_usable_deliveries(inputs),
        lambda: rail.validate(inputs).verdicts,
    )
    return append_lineage(
        inputs, outputs, union_by_name(validation_dfs).filter("NOT fatal")
    )


def _filter_to_source(inputs: Inputs, source_name: str | None) -> Inputs:
    if source_name is None:
        return inputs
    feeds_df = inputs["feeds"].filter(
        (F.col("source_name") == source_name) & (F.col("kind") == "throughput")
    )
    if feeds_df.isEmpty():
        raise ValueError(f"No throughput feed is named {source_name!r}.")
    return inputs.narrowed_to(
        inputs["deliveries"].join(feeds_df, "feed_id", "left_semi")
    )


def _stage_flow(inputs: Inputs, outputs: Outputs) -> DataFrame:
    deliveries_df = throughput.usable_deliveries(inputs)
    flow_df = materialize(
        flow.drop_rate_columns(
            flow.stage_flow(throughput.accepted_rows(inputs, deliveries_df))
        )
    )
    StagedFiles(outputs, "flow").write(
        flow.restore_rate_columns(repartition_by_feed(flow_df)), deliveries_df
    )
    return flow.restore_rate_columns(flow_df)


def _stage_capacity(inputs: Inputs, outputs: Outputs) -> DataFrame:
    deliveries_df = throughput.usable_deliveries(inputs)
    accepted_df = throughput.accepted_rows(
        inputs, deliveries_df, capacity.IS_CAPACITY_RELEVANT
    )
    groups_df = materialize(capacity.aggregate_capacity_groups(accepted_df))
    partitioned_df = repartition_by_feed(groups_df, position="position")
    run_concurrently(
        inputs.spark,
        lambda: StagedFiles(outputs, "capacity").write(
            capacity.compute_capacity_figures(partitioned_df), deliveries_df
        ),
        lambda: outputs.table("reports/competing_helper_rows", "json").write(
            capacity.find_conflicting_summaries(groups_df)
        ),
    )
    return capacity.compute_capacity_figures(groups_df)


def _ensure_staged(
    inputs: Inputs,
    outputs: Outputs,
    name: str,
    stage: Callable[[Inputs, Outputs], DataFrame],
) -> DataFrame:
    """Return the staged rows of every feed's current delivery, first staging any feeds that are missing or stale."""
    staged_files = StagedFiles(outputs, name)
    if not staged_files.manifest.exists():
        stage(inputs, outputs)
        return staged_files.read_current()
    unstaged_df = materialize(
        filter_after_watermark(
            get_current_deliveries(throughput.screen_deliveries(inputs)),
            staged_files.manifest,
        )
    )
    if not unstaged_df.isEmpty():
        stage(
            inputs.narrowed_to(
                inputs["deliveries"].join(unstaged_df, "feed_id", "left_semi")
            ),
            outputs,
        )
    return staged_files.read_current()


def _export_rows(outputs: Outputs, name: str, rows: DataFrame) -> DataFrame:
    rows = outputs.stamp(materialize(rows))
    export_facts(outputs, name, rows)
    return rows


def _export_with_lineage(
    inputs: Inputs,
    outputs: Outputs,
    name: str,
    rows: DataFrame,
    deliveries_df: DataFrame,
) -> DataFrame:
    tasks = (
        lambda: _export_rows(outputs, name, rows),
        lambda: append_lineage(inputs, outputs, deliveries_df),
    )
    return run_concurrently(inputs.spark, *tasks)[0]
