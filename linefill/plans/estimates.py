"""Jobs that profile the throughput data with fixed-size sketches, so that only summaries are shuffled."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefill.facts.published import get_current_product_flows
from linefill.functions.text import normalize_whitespace_or_null
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import throughput
from linefill.vocabulary import THROUGHPUT_HEADERS

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent, in at most 8 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_m3_d": 0.5, "p90_m3_d": 0.9, "p99_m3_d": 0.99}
# Tracking this many distinct reasons keeps each count's error within 0.05 percent of the total count.
MAX_TRACKED_REASONS = 8_000
# The target is reasons with a share of at least 0.5 percent. The cutoff is lower by more than the error, so none are missed.
MIN_FREQUENT_SHARE = 0.004
MONTHLY_SKETCHES_PATH = "sketches/observations_by_month"


def approx_flow_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate flow rate quantiles per product and year, for map scales and plausibility limits."""
    return (
        get_current_product_flows(Inputs(spark, input_dir))
        .groupBy("product", F.year("date").alias("year"))
        .agg(
            F.expr("count(*) AS observations"),
            F.percentile_approx(
                "throughput_m3_d", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each feed's raw columns, with approximate distinct counts, for drafting and revising data contracts."""
    raw_df = Inputs(spark, input_dir)["throughput_rows"]
    profile_exprs = ", ".join(
        f"""struct(
            '{field}' AS field,
            count(*) AS row_count,
            count(*) - count({field}_label) AS blank_count,
            max(length({field})) AS max_length,
            hll_sketch_estimate(hll_sketch_agg({field}_label, {SKETCH_BITS})) AS distinct_estimate)"""
        for field in THROUGHPUT_HEADERS
    )
    return (
        raw_df.withColumns(
            {
                f"{field}_label": normalize_whitespace_or_null(field)
                for field in THROUGHPUT_HEADERS
            }
        )
        .groupBy("feed_id")
        .agg(F.expr(f"array({profile_exprs}) AS profiles"))
        .selectExpr("feed_id", "inline(profiles)")
    )


def approx_distinct_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct observations across overlapping snapshots, per retrieval month and cumulatively.

    The monthly sketches are persisted, so that ``observations_between`` can query any range without rescanning the rows.
    """
    inputs = Inputs(spark, input_dir)
    labeled_df = throughput.with_labels(
        throughput.rows_of(inputs, materialize(throughput.screen_deliveries(inputs)))
    )
    observation_hash = f"xxhash64(feed_id, {', '.join(throughput.UNIQUE_KEY)})"
    monthly_df = labeled_df.groupBy(
        F.trunc("retrieved_on", "month").alias("retrieval_month")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg({observation_hash}, {SKETCH_BITS}) AS sketch"),
    )
    sketch_table = Outputs(spark, output_dir).table(MONTHLY_SKETCHES_PATH)
    sketch_table.write(monthly_df)
    # The only unpartitioned window. It is safe because its input is one fixed-size sketch per calendar month.
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy("retrieval_month")
    )
    return sketch_table.latest(monthly_df.schema).select(
        "retrieval_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def observations_between(
    outputs: Outputs, first_month: date, last_month: date
) -> DataFrame:
    """Return one row estimating ``distinct_observations`` for an inclusive range of retrieval months, from stored sketches."""
    sketches = (
        outputs.table(MONTHLY_SKETCHES_PATH)
        .latest()
        .filter(F.col("retrieval_month").between(first_month, last_month))
    )
    return sketches.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_observations"
    )


def approx_frequent_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent variance reasons in all raw rows, as candidates for the contracts' boilerplate lists."""
    raw_df = Inputs(spark, input_dir)["throughput_rows"].filter(
        "reason_for_variance IS NOT NULL"
    )
    top_k_expr = (
        f"approx_top_k(reason, {round(2 / MIN_FREQUENT_SHARE)}, {MAX_TRACKED_REASONS})"
    )
    return (
        raw_df.select(
            normalize_whitespace_or_null("reason_for_variance").alias("reason")
        )
        .filter("reason IS NOT NULL")
        .selectExpr(f"{top_k_expr} AS leaders", "count(*) AS total_reasons")
        .selectExpr("inline(leaders) AS (reason, count_estimate)", "total_reasons")
        .filter(f"count_estimate >= {MIN_FREQUENT_SHARE} * total_reasons")
    )
