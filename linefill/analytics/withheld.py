"""Impact of quarantined rows on the published capacity figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.facts.capacity import CAPACITY_BASIS, UTILIZATION, stage_capacity
from linefill.functions.numbers import CUBIC_METRES_PER_SOURCE_UNIT
from linefill.validation.throughput import UNIQUE_KEY

_CAPACITY_RECORD_KEY = ["feed_id", "date", "capacity_basis", "delivery_id"]


def compute_withheld_volumes(validated_df: DataFrame) -> DataFrame:
    """Compare the volume of rejected product rows with the figure published without them, per month and capacity basis.

    ``validated_df`` holds both the accepted and rejected rows relevant to capacity. Rows with a duplicate key count as
    one observation, so only the first with a valid throughput contributes to the volume.
    """
    rejected_df = validated_df.filter(
        "errors != '' AND NOT is_helper AND date IS NOT NULL"
    ).withColumns(
        {"date": F.trunc("date", "month"), "capacity_basis": F.expr(CAPACITY_BASIS)}
    )
    withheld_df = (
        rejected_df.groupBy(*_CAPACITY_RECORD_KEY, *UNIQUE_KEY)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(throughput_number >= 0) AS known"),
            F.expr(
                "min_by(throughput_number, row_number) FILTER (WHERE throughput_number >= 0) AS volume"
            ),
        )
        .groupBy(*_CAPACITY_RECORD_KEY)
        .agg(
            F.expr("sum(copies) AS rejected_rows"),
            F.expr("sum(copies - known) AS unknown_rows"),
            F.expr(
                f"coalesce(sum(volume * {CUBIC_METRES_PER_SOURCE_UNIT}), 0) AS withheld_m3_d"
            ),
        )
    )
    return withheld_df.join(
        stage_capacity(validated_df.filter("errors = ''")), _CAPACITY_RECORD_KEY, "left"
    ).selectExpr(
        *withheld_df.columns,
        "total_throughput_m3_d AS published_m3_d",
        f"{UTILIZATION} AS published_utilization",
        "try_divide(total_throughput_m3_d + withheld_m3_d, available_capacity_m3_d) AS restored_utilization",
    )
