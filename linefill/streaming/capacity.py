"""Streaming capacity table and utilization alerts. Deliveries take precedence by ledger order, not arrival order.

A delivery is validated once, when its ledger entry arrives, so its rows must be complete by then.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.facts.capacity import IS_NEAR_CAPACITY, UTILIZATION
from linefill.facts.published import build_staged_capacity
from linefill.history.changes import CAPACITY_KEY
from linefill.ledger import (
    DELIVERY_ORDER,
    DELIVERY_POSITION,
    filter_after_watermark,
    get_current_deliveries,
    get_latest_per_feed,
)
from linefill.operators.keys import union_by_name
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.streaming.journal import Journal
from linefill.streaming.runner import catch_up
from linefill.validation import throughput


def stream_publish_capacity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Update the capacity table as new ledger entries arrive, skipping fatal and superseded deliveries.

    A delivery atomically replaces all rows of its feed, even if it is empty. Other feeds' rows are not rewritten.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/publish_capacity")
    table = outputs.table("capacity")
    manifest = outputs.manifest("manifest", "feed_id")

    def publish_batch(new_deliveries: DataFrame, _batch_id: int) -> None:
        batch_inputs = inputs.narrowed_to(new_deliveries)
        newer_deliveries = materialize(
            filter_after_watermark(
                get_current_deliveries(throughput.screen_deliveries(batch_inputs)),
                manifest,
            )
        )
        rows = build_staged_capacity(batch_inputs, newer_deliveries).select(
            "feed_id",
            "delivery_id",
            "date",
            "capacity_basis",
            "capacity_scope",
            "total_throughput_m3_d",
            "available_capacity_m3_d",
            UTILIZATION,
        )
        manifest.replace(
            newer_deliveries.select("feed_id", *DELIVERY_ORDER), {table: rows}
        )

    catch_up(journal(inputs, outputs, "deliveries").capture(), outputs, publish_batch)
    return manifest.read(table)


def stream_utilization_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Raise one alert per pipeline and month when a delivery first reports it near capacity, and track when it clears.

    Each alert stores the first and last delivery that triggered it. Aggregating with min and max makes the result
    independent of arrival order and idempotent on replay.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/utilization_alerts")
    table = outputs.table("alerts")
    manifest = outputs.manifest("manifest", "feed_id")

    def update_alerts(new_deliveries: DataFrame, _batch_id: int) -> None:
        batch_inputs = inputs.narrowed_to(new_deliveries)
        usable_deliveries = throughput.usable_deliveries(batch_inputs)
        candidates = usable_deliveries.selectExpr("feed_id", *DELIVERY_ORDER)
        if manifest.exists():
            feeds = usable_deliveries.select("feed_id").distinct()
            candidates = union_by_name(
                [
                    candidates,
                    manifest.entries().drop("load").join(feeds, "feed_id", "left_semi"),
                ]
            )
        current_deliveries = materialize(get_latest_per_feed(candidates))
        observations = _get_alert_observations(
            build_staged_capacity(batch_inputs, usable_deliveries), usable_deliveries
        )
        if manifest.exists():
            observations = union_by_name(
                [
                    observations,
                    manifest.read(table).join(
                        current_deliveries, "feed_id", "left_semi"
                    ),
                ]
            )
        manifest.replace(
            current_deliveries,
            {table: _aggregate_alerts(observations, current_deliveries)},
        )

    catch_up(journal(inputs, outputs, "deliveries").capture(), outputs, update_alerts)
    return manifest.read(table).drop("last_shown")


def _get_alert_observations(capacity: DataFrame, deliveries: DataFrame) -> DataFrame:
    near_capacity = capacity.filter(IS_NEAR_CAPACITY).join(
        deliveries.select(*DELIVERY_ORDER), "delivery_id"
    )
    return near_capacity.selectExpr(
        *CAPACITY_KEY,
        "delivery_id AS first_delivery_id",
        "retrieved_at AS raised_at",
        f"{UTILIZATION} AS utilization",
        f"{DELIVERY_POSITION} AS last_shown",
    )


def _aggregate_alerts(
    observations: DataFrame, current_deliveries: DataFrame
) -> DataFrame:
    return (
        observations.groupBy(*CAPACITY_KEY)
        .agg(
            F.expr("min(struct(raised_at, first_delivery_id, utilization)) AS first"),
            F.expr("max(last_shown) AS last_shown"),
        )
        .join(current_deliveries, "feed_id")
        .selectExpr(
            *CAPACITY_KEY,
            "first.first_delivery_id",
            "first.raised_at",
            "first.utilization",
            "last_shown.delivery_id = delivery_id AS still_full",
            "last_shown",
        )
    )
