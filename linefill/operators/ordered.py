"""Order-dependent operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    column: str,
    output_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``output_col`` with the last non-null value of ``column`` in the preceding rows of the same group.

    ``block`` splits each group into blocks and must be non-decreasing along ``order``. Rows are sorted only within
    their block, and one value per block is carried forward to later blocks. ``by`` and ``block`` must be non-null.
    """
    rows = rows.withColumn("_block", block)
    block_keys = [*by, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)

    last_value = F.expr(
        f"max_by({column}, struct({', '.join(order)})) FILTER (WHERE {column} IS NOT NULL) AS _last"
    )
    preceding_blocks = (
        Window.partitionBy(*by).orderBy("_block").rowsBetween(*preceding_frame)
    )
    carry_over_df = (
        rows.groupBy(*block_keys)
        .agg(last_value)
        .select(
            *block_keys,
            F.last("_last", ignorenulls=True)
            .over(preceding_blocks)
            .alias("_inherited"),
        )
    )

    preceding_rows = (
        Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(*preceding_frame)
    )
    return (
        rows.withColumn(
            output_col, F.last(column, ignorenulls=True).over(preceding_rows)
        )
        .join(carry_over_df, block_keys)
        .withColumn(output_col, F.coalesce(output_col, "_inherited"))
        .drop("_block", "_inherited")
    )


def forward_fill(
    rows: DataFrame,
    column: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the group. See ``with_previous``."""
    lagged_df = with_previous(rows, column, "_above", by=by, order=order, block=block)
    return lagged_df.withColumn(column, F.coalesce(column, "_above")).drop("_above")


def with_exclusive_running_sum(
    rows: DataFrame,
    column: str,
    output_col: str,
    *,
    by: str,
    position: str,
    stretch: int,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``column`` over the preceding rows of the same group.

    ``column`` must be non-null, and ``position`` is the row index within a group. Rows are sorted in blocks of size
    ``stretch``, and one total per block is carried forward to later blocks. ``rows`` is read twice.
    """
    rows = rows.selectExpr("*", f"{position} DIV {stretch} AS _stretch")
    block_offsets = (
        rows.groupBy(by, "_stretch")
        .agg(F.expr(f"sum({column}) AS _total"))
        .selectExpr(
            by,
            "_stretch",
            f"sum(_total) OVER (PARTITION BY {by} ORDER BY _stretch) - _total AS _base",
        )
    )
    local_sum = f"sum({column}) OVER (PARTITION BY {by}, _stretch ORDER BY {position}) - {column}"
    return rows.join(block_offsets, [by, "_stretch"]).selectExpr(
        "* EXCEPT (_stretch, _base)", f"_base + {local_sum} AS {output_col}"
    )


def run_state_machine(
    rows: DataFrame, *, by: str, position: str, stretch: int
) -> DataFrame:
    """Run a state machine over each group from state 0, and return the ``reading`` for each row's entry state.

    A row's ``readings`` array holds one struct per possible entry state, with the next state in ``exit``. Each block
    of ``stretch`` rows is composed into a single transition table, and only those tables are carried across blocks.
    """

    def scan_states_sql(initial_state: str) -> str:
        return f"aggregate(steps.exits, array({initial_state}), (seen, exits) -> seen || array(exits[element_at(seen, -1)]))"

    composed_transitions = """
        aggregate(steps.exits, sequence(0, size(steps[0].exits) - 1),
                  (reached, exits) -> transform(reached, state -> exits[state]))"""
    blocks = rows.groupBy(by, F.expr(f"{position} DIV {stretch} AS stretch")).agg(
        F.expr(
            f"sort_array(collect_list(struct({position}, readings, readings.exit AS exits))) AS steps"
        )
    )
    entry_states = (
        blocks.groupBy(by)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(stretch, {composed_transitions} AS exits))) AS steps"
            )
        )
        .selectExpr(
            by,
            f"inline(arrays_zip(steps.stretch, {scan_states_sql('0')})) AS (stretch, first_state)",
        )
    )
    return (
        blocks.join(entry_states, [by, "stretch"])
        .selectExpr(
            by,
            f"inline(arrays_zip(steps, {scan_states_sql('first_state')})) AS (step, state)",
        )
        .filter("step IS NOT NULL")
        .selectExpr(by, f"step.{position}", "step.readings[state] AS reading")
    )
