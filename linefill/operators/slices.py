"""Salting that splits large deliveries into slices across tasks and leaves small deliveries unsplit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.sizing import tasks_for_rows, total
from linefill.operators.skew import fits_uncompressed, bloom_prefilter, task_count
from linefill.storage.scratch import materialize

ROWS_PER_SLICE = 100_000
# A delivery outside the N largest holds at most 1/N of the rows, so it can't be a hot key.
LARGEST_DELIVERIES = 50_000
SLICE_KEY = ["delivery_id", "_slice"]
_IS_SLICED = f"delivered_rows >= {ROWS_PER_SLICE}"
# Over-partition large deliveries by this factor, so that hash partitioning spreads their slices evenly across tasks.
_SUBDIVISION_FACTOR = 8
# The flagged row numbers of each slice are bucketed into this many lists to keep lookups fast.
_NUM_LISTS = 256


def join_by_slice(
    rows: DataFrame,
    deliveries: DataFrame,
    rows_per_slice: int = ROWS_PER_SLICE,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``delivery_id``, salting the rows of large deliveries across ``SLICE_KEY`` values.

    Each delivery is replicated once per slice, based on ``delivered_rows``, so a typical one isn't replicated at all.
    Slice counts come from a lookup of the largest deliveries, whose bounded size makes it safe to broadcast. An inner
    join prefilters rows of other deliveries, such as superseded ones, before the shuffle. If ``deliveries`` is small
    enough, it is simply broadcast. Either way, ``rows`` is the streamed side of a hash join and is not sorted.
    """
    sliced_df = deliveries.selectExpr(
        "*",
        f"delivered_rows DIV {rows_per_slice} * {_SUBDIVISION_FACTOR} + 1 AS _slices",
    )
    slice_exprs = (
        "* EXCEPT (_slices)",
        "coalesce(pmod(xxhash64(row_number), _slices), 0) AS _slice",
    )
    if fits_uncompressed(deliveries):
        return rows.join(F.broadcast(sliced_df), "delivery_id", how).selectExpr(
            *slice_exprs
        )
    replicated_df = sliced_df.selectExpr(
        "* EXCEPT (_slices)", "explode(sequence(0, _slices - 1)) AS _slice"
    )
    largest_df = sliced_df.filter("_slices > 1").selectExpr("delivery_id", "_slices")
    largest_df = largest_df.orderBy(F.desc("_slices"), "delivery_id").limit(
        LARGEST_DELIVERIES
    )
    prefiltered_df = (
        bloom_prefilter(rows, deliveries, ["delivery_id"]) if how == "inner" else rows
    )
    salted_df = prefiltered_df.join(
        F.broadcast(largest_df), "delivery_id", "left"
    ).selectExpr(*slice_exprs)
    return repartition_by_delivery_slice(salted_df, deliveries).join(
        replicated_df.hint("shuffle_hash"), SLICE_KEY, how
    )


def repartition_by_delivery_slice(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Repartition by ``SLICE_KEY``, sized for ``deliveries``. Spark skips the shuffle if the partitioning already matches."""
    return rows.repartition(
        tasks_for_rows(rows, total(deliveries, "delivered_rows")), *SLICE_KEY
    )


def find_duplicate_keys_by_slice(
    rows: DataFrame, deliveries: DataFrame, keys: Sequence[str], with_last: bool = False
) -> DataFrame:
    """Find duplicate ``keys`` within each delivery of a ``join_by_slice`` result, like ``find_duplicate_keys``.

    Nearly all keys are unique, so map-side aggregation would hold a whole scan task in memory. Keys are counted per
    slice instead. That count is final for a single-slice delivery and pre-aggregates hot keys in the others, whose
    partial counts are then summed in a second stage sized by their row count.

    ``with_last`` adds each key's ``last_row_number``.
    """
    row_number_aggs = {"first_row_number": "min"} | (
        {"last_row_number": "max"} if with_last else {}
    )
    slice_aggs = [
        f"{func}(row_number) AS {name}" for name, func in row_number_aggs.items()
    ]
    delivery_aggs = [
        f"{func}({name}) AS {name}" for name, func in row_number_aggs.items()
    ]
    num_partitions = tasks_for_rows(
        rows, total(deliveries.filter(_IS_SLICED), "delivered_rows")
    )
    return materialize(
        repartition_by_delivery_slice(
            rows.selectExpr(
                *SLICE_KEY, *keys, "row_number", f"{_IS_SLICED} AS is_sliced"
            ),
            deliveries,
        )
        .groupBy(*SLICE_KEY, *keys)
        .agg(
            *map(
                F.expr,
                ("count(*) AS copies", *slice_aggs, "bool_or(is_sliced) AS is_sliced"),
            )
        )
        .filter("copies > 1 OR is_sliced")
        .repartition(num_partitions, "delivery_id", *keys)
        .groupBy("delivery_id", *keys)
        .agg(*map(F.expr, ("coalesce(sum(copies), 0) AS copies", *delivery_aggs)))
        .filter("copies > 1")
    )


def flag_rows_by_slice(
    rows: DataFrame, deliveries: DataFrame, flagged_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to a ``join_by_slice`` result, true for the rows in its subset ``flagged_df``.

    Flagged row numbers are collected per slice. If small enough, they are broadcast to avoid shuffling ``rows``.
    """
    bucket_expr = f"int(pmod(row_number, {_NUM_LISTS}))"
    slice_flags = materialize(
        flagged_df.groupBy(*SLICE_KEY, F.expr(f"{bucket_expr} AS list_no"))
        .agg(F.expr("collect_list(row_number) AS numbers"))
        .groupBy(*SLICE_KEY)
        .agg(
            F.expr("map_from_entries(collect_list(struct(list_no, numbers))) AS _marks")
        )
    )
    flag_expr = f"coalesce(array_contains(try_element_at(_marks, {bucket_expr}), row_number), false) AS {flag_col}"
    if fits_uncompressed(slice_flags):
        joined_df = rows.join(F.broadcast(slice_flags), SLICE_KEY, "left")
    else:
        joined_df = repartition_by_delivery_slice(rows, deliveries).join(
            slice_flags.hint("shuffle_hash"), SLICE_KEY, "left"
        )
    return joined_df.selectExpr("* EXCEPT (_marks)", flag_expr)


def repartition_by_key_slice(
    rows: DataFrame, key: str, position: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Repartition by ``key``, splitting large keys into slices of ``rows_per_slice`` rows.

    The partition count is explicit because the next step's cost scales with files or rows rather than bytes.
    """
    return rows.repartition(
        task_count(rows), key, F.expr(f"{position} DIV {rows_per_slice}")
    )


def repartition_by_feed(rows: DataFrame, position: str = "row_number") -> DataFrame:
    """Repartition materialized rows so that a write partitioned by feed produces few files and sorts without spilling."""
    return rows.repartition(
        tasks_for_rows(rows, rows.count()),
        "feed_id",
        F.expr(f"{position} DIV {ROWS_PER_SLICE}"),
    )
