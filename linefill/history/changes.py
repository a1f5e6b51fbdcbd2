"""Change data capture between consecutive snapshots of a feed.

Windows in this module are partitioned by observation key, so each window partition holds only about one row per
delivery, regardless of the size of the feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.facts.flow import NATURAL_KEY
from linefill.functions.numbers import CUBIC_METRES_PER_SOURCE_UNIT
from linefill.ledger import DELIVERY_ORDER, DELIVERY_POSITION, with_previous_delivery
from linefill.operators.keys import union_by_name
from linefill.operators.sizing import tasks_for_rows, total
from linefill.operators.skew import broadcast_or_salted_join, bloom_prefilter
from linefill.operators.slices import ROWS_PER_SLICE, SLICE_KEY
from linefill.storage.scratch import materialize
from linefill.validation.throughput import UNIQUE_KEY

CAPACITY_KEY = ("feed_id", "date", "capacity_basis")
VERSIONED_MEASURES = ("total_throughput_m3_d", "available_capacity_m3_d")
# A capacity measure must change by more than this many cubic metres per day to count as revised.
REVISION_TOLERANCE = 0.001


def pair_consecutive_deliveries(deliveries: DataFrame) -> DataFrame:
    """Pair each delivery with its feed's ``previous_delivery_id`` among the given deliveries."""
    return with_previous_delivery(
        deliveries.select("feed_id", *DELIVERY_ORDER),
        "delivery_id",
        "previous_delivery_id",
    )


def compare_snapshots(
    df: DataFrame,
    delivery_pairs: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    tiebreaker: str = "0",
) -> DataFrame:
    """Return the ``old_`` and ``new_`` measures for each delivery pair and each key in either of its snapshots.

    ``delivery_pairs`` comes from ``pair_consecutive_deliveries``. ``in_old`` and ``in_new`` flag which snapshots
    contain the key. Duplicate keys resolve to the row with the lowest ``tiebreaker``. Each row is replicated to the
    two pairs it belongs to, so one aggregation replaces a full outer self-join. A pair is compared in a single task,
    unless it is large enough to be split into slices by key hash.
    """
    pair_cols = ["feed_id", "delivery_id", "previous_delivery_id", "retrieved_at"]
    sides = delivery_pairs.selectExpr(
        *pair_cols,
        "stack(2, delivery_id, true, previous_delivery_id, false) AS (snapshot_id, is_new)",
    )
    snapshots = df.selectExpr(
        "delivery_id AS snapshot_id", *key, *measures, f"{tiebreaker} AS preference"
    )
    snapshots = materialize(snapshots)
    aggregates = ["bool_or(is_new) AS in_new", "bool_or(NOT is_new) AS in_old"]
    for measure in measures:
        aggregates.append(
            f"min_by({measure}, preference) FILTER (WHERE is_new) AS new_{measure}"
        )
        aggregates.append(
            f"min_by({measure}, preference) FILTER (WHERE NOT is_new) AS old_{measure}"
        )
    slices = f"sum(count) OVER (PARTITION BY delivery_id) DIV {ROWS_PER_SLICE} + 1 AS _slices"
    sides = materialize(
        sides.join(snapshots.groupBy("snapshot_id").count(), "snapshot_id").selectExpr(
            "*", slices
        )
    )
    return (
        broadcast_or_salted_join(snapshots, sides, ["snapshot_id"])
        .withColumn("_slice", F.pmod(F.xxhash64(*key), "_slices"))
        .repartition(tasks_for_rows(snapshots, total(sides, "count")), *SLICE_KEY)
        .groupBy(*pair_cols, "_slice", *key)
        .agg(*map(F.expr, aggregates))
        .drop("_slice")
    )


def compute_flow_changes(
    product_flows: DataFrame, delivery_pairs: DataFrame
) -> DataFrame:
    """Return the staged product flows that were inserted, updated or deleted between consecutive deliveries."""
    complete_pairs = delivery_pairs.filter("previous_delivery_id IS NOT NULL")
    compared = compare_snapshots(
        product_flows, complete_pairs, NATURAL_KEY, ["throughput_number"], "row_number"
    )
    return compared.filter(
        "NOT old_throughput_number <=> new_throughput_number"
    ).selectExpr(
        "feed_id",
        "delivery_id",
        "previous_delivery_id",
        *NATURAL_KEY,
        "CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS change",
        f"old_throughput_number * {CUBIC_METRES_PER_SOURCE_UNIT} AS old_m3_d",
        f"new_throughput_number * {CUBIC_METRES_PER_SOURCE_UNIT} AS new_m3_d",
    )


def upsert_flows(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert the staged product flows of later deliveries, which must include ``retrieved_at``, into the flow table.

    New keys are inserted, matching keys updated and absent keys retained. ``revisions`` counts value changes.
    """
    key = ["feed_id", *NATURAL_KEY]
    updates = incoming.selectExpr(
        *key,
        *DELIVERY_ORDER,
        "row_number",
        "throughput_m3_d",
        "delivery_id AS first_delivery_id",
        "0L AS revisions",
    )
    window = Window.partitionBy(*key).orderBy(*DELIVERY_ORDER, "row_number")
    changed = F.col("throughput_m3_d") != F.lag("throughput_m3_d").over(window)
    return (
        union_by_name([updates] if existing is None else [updates, existing])
        .withColumn("before", F.lag("delivery_id").over(window))
        .filter("NOT before <=> delivery_id")
        .withColumns({"changed": changed, "place": F.row_number().over(window)})
        .groupBy(*key)
        .agg(
            *(
                F.expr(f"max_by({name}, place) AS {name}")
                for name in ("throughput_m3_d", *DELIVERY_ORDER)
            ),
            F.expr("min_by(first_delivery_id, place) AS first_delivery_id"),
            F.expr("sum(revisions) + count_if(changed) AS revisions"),
        )
    )


def update_capacity_versions(
    existing: DataFrame | None, capacity: DataFrame, delivery_pairs: DataFrame
) -> DataFrame:
    """Apply consecutive delivery pairs to the SCD Type 2 capacity table. Closed versions pass through unchanged.

    A version opens when a record first appears or is revised, and closes when it is revised again or deleted.
    """
    is_revised = " OR ".join(
        f"coalesce(abs(new_{name} - old_{name}) > {REVISION_TOLERANCE}, NOT new_{name} <=> old_{name})"
        for name in VERSIONED_MEASURES
    )
    events = (
        compare_snapshots(
            capacity, delivery_pairs, CAPACITY_KEY[1:], VERSIONED_MEASURES
        )
        .filter(f"in_new != in_old OR {is_revised}")
        .selectExpr(
            *CAPACITY_KEY,
            "delivery_id",
            "retrieved_at AS valid_from",
            "CAST(NULL AS timestamp) AS valid_to",
            *(f"new_{name} AS {name}" for name in VERSIONED_MEASURES),
            "in_new AS starts",
        )
    )
    window = Window.partitionBy(*CAPACITY_KEY).orderBy("valid_from", "delivery_id")
    return (
        union_by_name(
            [events]
            if existing is None
            else [events, existing.selectExpr("*", "true AS starts")]
        )
        .withColumns(
            {
                "version": F.count_if("starts").over(window).cast("int"),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .filter("starts")
        .selectExpr(
            *CAPACITY_KEY,
            "version",
            "delivery_id",
            *VERSIONED_MEASURES,
            "valid_from",
            "valid_to",
        )
    )


def compute_production_revisions(estimates: DataFrame) -> DataFrame:
    """Summarize the revisions of each production estimate across deliveries. Requires ``retrieved_at``."""
    key = ["feed_id", "month", "oil_type"]
    window = Window.partitionBy(*key).orderBy(*DELIVERY_ORDER)
    return (
        estimates.withColumns(
            {
                "before": F.lag("m3_per_day").over(window),
                "place": F.row_number().over(window),
            }
        )
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS report_count"),
            F.expr("min_by(m3_per_day, place) AS first_m3_per_day"),
            F.expr("max_by(m3_per_day, place) AS latest_m3_per_day"),
            F.expr("count_if(m3_per_day != before) AS revisions"),
        )
        .selectExpr(
            "*", "try_divide(latest_m3_per_day, first_m3_per_day) AS latest_to_first"
        )
    )


def find_reject_resolutions(validated: DataFrame) -> DataFrame:
    """For each rejected throughput row, find the first later delivery with an accepted row for the same unique key.

    ``validated`` must contain the key, the ``DELIVERY_ORDER`` columns, ``retrieved_on`` and ``accepted``. Rejected
    keys are deduplicated before the window, and each rejected row is joined only to its own resolution.
    """
    key = ["feed_id", *UNIQUE_KEY]
    rejected = validated.filter("NOT accepted")
    rejected_keys = rejected.select(*key, *DELIVERY_ORDER).distinct()
    accepted = bloom_prefilter(validated.filter("accepted"), rejected, key)
    accepted = accepted.repartition(tasks_for_rows(validated, validated.count()), *key)
    matches = accepted.join(rejected_keys.hint("merge"), key, "left_semi")
    matches = matches.selectExpr(
        *key, *DELIVERY_ORDER, "struct(delivery_id, row_number, retrieved_on) AS answer"
    )
    newest_first = Window.partitionBy(*key).orderBy(F.expr(DELIVERY_POSITION).desc())
    later_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    resolved = (
        union_by_name([rejected_keys, matches])
        .withColumn("resolved", F.last("answer", ignorenulls=True).over(later_rows))
        .filter("answer IS NULL")
        .select(*key, "delivery_id", "resolved")
    )
    return rejected.join(resolved, [*key, "delivery_id"]).selectExpr(
        "delivery_id",
        "row_number",
        "feed_id",
        "resolved.delivery_id AS resolved_delivery_id",
        "resolved.row_number AS resolved_row_number",
        "datediff(resolved.retrieved_on, retrieved_on) AS days_open",
    )
