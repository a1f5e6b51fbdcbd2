"""Jobs that track facts across deliveries: change data capture, version history and point-in-time queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.facts.capacity import UTILIZATION
from linefill.facts.flow import IS_PRODUCT_FLOW, NATURAL_KEY
from linefill.facts.published import (
    TRANSFORMED_COLUMNS,
    ValidatedSources,
    build_staged_capacity,
    build_staged_flow,
    summarize_facts,
)
from linefill.facts.workbooks import build_production_facts
from linefill.history import changes
from linefill.history.loads import IncrementalTable, FactArchive
from linefill.ledger import DELIVERY_ORDER, get_latest_per_feed
from linefill.operators.keys import latest_per_key
from linefill.operators.skew import broadcast_or_salted_join
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import production, throughput
from linefill.validation.result import union_verdicts

QUARTERLY_CUTOFFS = (
    date(2025, 10, 1),
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
)


def delivery_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Diff full snapshots into a change feed of the product flows inserted, updated or deleted by each delivery."""
    inputs = Inputs(spark, input_dir)
    deliveries_df = throughput.usable_deliveries(inputs)
    return changes.compute_flow_changes(
        _product_flows(inputs, deliveries_df),
        materialize(changes.pair_consecutive_deliveries(deliveries_df)),
    )


def upsert_flow_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert deliveries into the flow table by natural key, so that revisions overwrite and reruns are idempotent.

    The backlog is merged in ``loads`` batches covering equal intervals of retrieval time. An interrupted job resumes
    after the last completed batch.
    """
    inputs = Inputs(spark, input_dir)
    table = IncrementalTable(Outputs(spark, output_dir), "merged_flow")
    deliveries_df = throughput.usable_deliveries(inputs)
    table.empty_feeds_without(deliveries_df)
    backlog_df = materialize(table.pending(deliveries_df))
    incoming_df = _product_flows(inputs, backlog_df)
    incoming_df = materialize(
        incoming_df.select(
            "feed_id", *NATURAL_KEY, "delivery_id", "row_number", "throughput_m3_d"
        )
    )

    min_micros, max_micros = backlog_df.selectExpr(
        "min(unix_micros(retrieved_at))", "max(unix_micros(retrieved_at))"
    ).first()
    if min_micros is not None:
        cutoffs = sorted(
            {
                min_micros + (max_micros - min_micros) * batch // loads
                for batch in range(1, loads + 1)
            }
        )
    else:
        cutoffs = [] if table.manifest.exists() else [0]
    for cutoff in cutoffs:
        batch_df = materialize(
            table.pending(deliveries_df).filter(
                f"unix_micros(retrieved_at) <= {cutoff}"
            )
        )
        updates_df = broadcast_or_salted_join(
            incoming_df, batch_df.select(*DELIVERY_ORDER), ["delivery_id"]
        )
        table.store(
            changes.upsert_flows(table.rows_to_continue(batch_df), updates_df),
            batch_df,
            deliveries_df,
        )
    return table.read().selectExpr(
        "feed_id",
        *NATURAL_KEY,
        "throughput_m3_d",
        "first_delivery_id",
        "delivery_id AS last_delivery_id",
        "revisions",
    )


def load_facts_by_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Archive the facts of every usable delivery, reload each feed's current delivery, and summarize the archive."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, transformed_at)
    sources = ValidatedSources.of(inputs, keep=TRANSFORMED_COLUMNS, with_digest=False)
    archive = FactArchive(outputs)
    usable_df = materialize(
        union_verdicts(sources)
        .filter("NOT fatal")
        .select("feed_id", *DELIVERY_ORDER, "run_id")
    )
    for deliveries_df in (usable_df, materialize(get_latest_per_feed(usable_df))):
        run_ids_df = deliveries_df.select("delivery_id", "run_id")
        facts = sources.facts(deliveries_df, inputs["feed_contracts"])
        facts_with_run_id = {
            name: broadcast_or_salted_join(df, run_ids_df, ["delivery_id"])
            for name, df in facts.items()
        }
        archive.load(
            deliveries_df,
            {name: outputs.stamp(df) for name, df in facts_with_run_id.items()},
        )
    return (
        summarize_facts(archive.read())
        .join(archive.manifest.entries(), "delivery_id")
        .selectExpr(
            "delivery_id",
            "fact_table",
            "feed_id",
            "run_id",
            "fact_rows AS rows_loaded",
            "first_month",
            "latest_month",
            "sum_m3_d",
        )
    )


def capacity_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of monthly capacity: every published version with its validity period.

    The load is incremental: only unprocessed deliveries and their immediate predecessors are read.
    """
    inputs = Inputs(spark, input_dir)
    table = IncrementalTable(Outputs(spark, output_dir), "capacity_versions")
    deliveries_df = throughput.usable_deliveries(inputs)
    table.empty_feeds_without(deliveries_df)
    pending_df = table.pending(deliveries_df).select("delivery_id", "continues")
    pairs_df = materialize(
        changes.pair_consecutive_deliveries(deliveries_df).join(
            pending_df, "delivery_id"
        )
    )
    if not (table.manifest.exists() and pairs_df.isEmpty()):
        delivery_ids_df = pairs_df.selectExpr(
            "explode(array(delivery_id, previous_delivery_id)) AS delivery_id"
        )
        capacity_df = build_staged_capacity(
            inputs, deliveries_df.join(delivery_ids_df, "delivery_id", "left_semi")
        )
        table.store(
            changes.update_capacity_versions(
                table.rows_to_continue(pairs_df), capacity_df, pairs_df
            ),
            pairs_df,
            deliveries_df,
        )
    return table.read()


def capacity_as_of(
    spark: SparkSession, input_dir: str, cutoffs: Sequence[date] = QUARTERLY_CUTOFFS
) -> DataFrame:
    """Return point-in-time capacity figures as of the start of each cutoff date."""
    inputs = Inputs(spark, input_dir)
    deliveries_df = throughput.usable_deliveries(inputs)
    eligible_df = deliveries_df.withColumn(
        "as_of", F.explode(F.lit(list(cutoffs)))
    ).filter("retrieved_on < as_of")
    latest_df = latest_per_key(
        eligible_df.select("as_of", "feed_id", *DELIVERY_ORDER),
        ["as_of", "feed_id"],
        DELIVERY_ORDER,
    )
    latest_df = materialize(latest_df.select("as_of", "delivery_id"))
    capacity_df = build_staged_capacity(
        inputs, deliveries_df.join(latest_df, "delivery_id", "left_semi")
    )
    return capacity_df.join(latest_df, "delivery_id").selectExpr(
        "as_of",
        "feed_id",
        "delivery_id",
        "date",
        "capacity_basis",
        *changes.VERSIONED_MEASURES,
        UTILIZATION,
    )


def production_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the change in each production estimate between its first and latest publication."""
    inputs = Inputs(spark, input_dir)
    deliveries_df = production.get_usable_deliveries(inputs)
    estimates_df = build_production_facts(
        production.get_accepted_rows(inputs, deliveries_df)
    )
    return changes.compute_production_revisions(
        estimates_df.join(deliveries_df.select(*DELIVERY_ORDER), "delivery_id")
    )


def quarantine_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track whether each quarantined throughput row passed validation in a later delivery, and after how many days."""
    inputs = Inputs(spark, input_dir)
    validated_df = throughput.judge_rows(
        inputs, throughput.usable_deliveries(inputs)
    ).selectExpr(
        "feed_id",
        *throughput.UNIQUE_KEY,
        *DELIVERY_ORDER,
        "retrieved_on",
        "row_number",
        "errors = '' AS accepted",
    )
    return changes.find_reject_resolutions(materialize(validated_df))


def _product_flows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    return build_staged_flow(inputs, deliveries).filter(IS_PRODUCT_FLOW)
