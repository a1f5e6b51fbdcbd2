"""Ordering of a feed's deliveries. Each is a full snapshot, so the latest usable one supersedes the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.keys import latest_per_key
from linefill.operators.ordered import with_previous
from linefill.sources.tables import Inputs
from linefill.storage.tables import Manifest
from linefill.vocabulary import RUN_TYPES

DELIVERY_ORDER = ("retrieved_at", "delivery_id")
DELIVERY_POSITION = f"struct({', '.join(DELIVERY_ORDER)})"
# The reason a landed file is rejected from the ledger, or null if it is accepted.
REJECTION_REASON_EXPR = f"""
    CASE WHEN file_bytes IS NULL THEN 'file_missing'
         WHEN run_type IS NULL OR run_type NOT IN {RUN_TYPES} THEN 'unknown_run_type'
    END AS refusal"""


def get_deliveries_by_kind(inputs: Inputs, kind: str) -> DataFrame:
    """Return the ledger entries for feeds of the given ``kind``: ``throughput``, ``production`` or ``rail``."""
    return inputs["deliveries"].join(
        inputs["feeds"].filter(F.col("kind") == kind), "feed_id", "left_semi"
    )


def get_latest_per_feed(deliveries: DataFrame) -> DataFrame:
    """Return the latest of the given deliveries for each feed."""
    return latest_per_key(deliveries, ["feed_id"], DELIVERY_ORDER)


def get_current_deliveries(validation_results: DataFrame) -> DataFrame:
    """Return each feed's current delivery: the latest one that isn't ``fatal``."""
    return get_latest_per_feed(validation_results.filter("NOT fatal"))


def mark_current(validation_results: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag to every delivery."""
    current = get_current_deliveries(
        validation_results.select("feed_id", "fatal", *DELIVERY_ORDER)
    )
    flags = current.selectExpr("delivery_id", "true AS is_current")
    return validation_results.join(flags, "delivery_id", "left").fillna(
        {"is_current": False}
    )


def with_previous_delivery(
    deliveries: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the lag of the non-nullable ``column`` over each feed's given deliveries."""
    hour = F.expr("unix_seconds(retrieved_at) DIV 3600")
    return with_previous(
        deliveries, column, output_col, by=["feed_id"], order=DELIVERY_ORDER, block=hour
    )


def filter_after_watermark(
    deliveries: DataFrame, manifest: Manifest, inclusive: bool = False
) -> DataFrame:
    """Return the deliveries after their feed's watermark in ``manifest``, or at or after it if ``inclusive``."""
    if not manifest.exists():
        return deliveries
    watermarks = manifest.entries().selectExpr(
        "feed_id", f"{DELIVERY_POSITION} AS _stored"
    )
    condition = (
        f"_stored IS NULL OR {DELIVERY_POSITION} {'>=' if inclusive else '>'} _stored"
    )
    return (
        deliveries.join(watermarks, "feed_id", "left").filter(condition).drop("_stored")
    )
