"""Projection helpers that control where expensive columns are evaluated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would re-evaluate each
    regex for every reference. A filter can't be pushed below the generator that produces its columns, so the new
    columns go through a single-row generator. Filters on other columns are still pushed down to the scan.

    The generator also starts a new method in Spark's generated code. That matters for long chains of checks: the
    JVM doesn't JIT-compile methods above 8,000 bytes, and interpreting them is more than twice as slow.
    """
    column_list = ", ".join(columns)
    return df.withColumns(dict(columns)).selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
