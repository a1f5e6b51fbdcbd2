"""Key-based deduplication, joins and aggregation. Each operator pre-aggregates hot keys before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.operators.skew import broadcast_or_salted_join
from linefill.storage.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order_by`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _last"
    )
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "_last.*")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Add per-key SQL ``aggregates`` to each row, as a skew-safe alternative to a window. Keys must be non-null.

    The aggregates are materialized before the join. Spark then broadcasts them if they are small enough and otherwise
    splits skewed partitions across tasks, which it can't do for a join that reads directly from an aggregation.
    """
    return df.join(
        materialize(df.groupBy(*keys).agg(*map(F.expr, aggregates))), list(keys)
    )


def skew_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``, using a semi join that tolerates hot keys on both sides."""
    return df.join(
        materialize(other_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the rows whose key isn't in ``existing_df``, or None if there are none.

    For rows that already exist, only the key columns are shuffled.
    """
    if existing_df.isEmpty():
        non_null_df = df.dropna(subset=list(keys))
        return None if non_null_df.isEmpty() else non_null_df
    # Force a sort-merge join: stored keys compress so well that Spark would otherwise broadcast many millions of them.
    new_keys = materialize(
        df.select(*keys).join(
            existing_df.select(*keys).hint("merge"), list(keys), "left_anti"
        )
    )
    return (
        None
        if new_keys.isEmpty()
        else broadcast_or_salted_join(df, new_keys, keys, "left_semi").select(
            df.columns
        )
    )


def min_max_filters(df: DataFrame, *columns: str) -> list[Column]:
    """Build a range predicate for each column from its minimum and maximum in ``df``.

    Unlike a join, these predicates are pushed down to the Parquet scan, which skips row groups outside the range.
    """
    ranges = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).first()
    return [F.col(name).between(*bounds) for name, bounds in zip(columns, ranges)]


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count (``copies``) and ``first_row_number``.

    The result is meant to be joined back to ``df``, so it is materialized. See ``with_group_aggregates`` for why.
    """
    key_counts = df.groupBy(*keys).agg(
        F.expr("count(*) AS copies"), F.expr("min(row_number) AS first_row_number")
    )
    return materialize(key_counts.filter("copies > 1"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in ``groupBy``. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())
