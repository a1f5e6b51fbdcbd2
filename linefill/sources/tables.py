"""Input tables and their declared schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.operators.keys import min_max_filters
from linefill.sources.counted_rows import PARTITION_COLUMNS, CountedRows
from linefill.storage.scratch import path_exists
from linefill.vocabulary import PRODUCTION_SHEET, THROUGHPUT_HEADERS


def _text_columns(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "feeds": (
        "feed_id bigint, source_name string, kind string, basin_id bigint, raw_filename string, "
        "file_extensions array<string>"
    ),
    "feed_contracts": (
        "feed_id bigint, report_style string, company string, pipeline_name string, pipeline_id string, "
        "required_headers array<string>, key_points array<string>, benchmark_point string, alias_label string, "
        "alias_name string, stock_reasons array<string>"
    ),
    # ``headers`` is null if the file couldn't be read. ``read_errors`` is optional; when set, it lists the issues
    # reported by the file reader, such as ``file_missing:file``, and replaces the structural checks for that file.
    "deliveries": (
        "delivery_id bigint, feed_id bigint, raw_filename string, retrieved_at timestamp, run_id string, "
        "run_type string, headers array<string>, read_errors string"
    ),
    # ``extra_columns`` is optional; it is a JSON object with the values of any additional source columns.
    "throughput_rows": (
        f"delivery_id bigint, row_no bigint, feed_id bigint, {_text_columns(THROUGHPUT_HEADERS)}, extra_columns string"
    ),
    "production_rows": f"delivery_id bigint, row_no bigint, {_text_columns(PRODUCTION_SHEET.headers)}",
    "rail_rows": (
        "delivery_id bigint, row_no bigint, year_text string, month_name string, volume_m3 string, "
        "volume_bbl string, volume_m3_per_day string, volume_bbl_per_day string"
    ),
    "sheet_cells": "delivery_id bigint, sheet string, row_no bigint, col_no int, cell_text string",
    # ``content_id`` is optional; when set, the inline content is empty and the bytes are stored in ``file_ranges``.
    "landed_files": (
        "file_id bigint, feed_id bigint, raw_filename string, landed_at timestamp, run_id string, run_type string, "
        "file_bytes binary, content_id bigint"
    ),
    "geo_layers": (
        "layer_id bigint, feed_id bigint, geometry_role string, provider string, geojson string, content_id bigint"
    ),
    "file_ranges": "content_id bigint, range_no bigint, bytes binary",
    "landing_pages": "page_id bigint, feed_id bigint, fetched_at timestamp, url string, html string",
    "count_history": "line_id bigint, line_text string",
}
# Tables that hold the contents of delivered files.
ROW_TABLES = ("throughput_rows", "production_rows", "rail_rows", "sheet_cells")
# Primary keys of the tables that are appended to.
KEYS = {
    "deliveries": ("delivery_id",),
    "throughput_rows": ("delivery_id", "row_no"),
    "production_rows": ("delivery_id", "row_no"),
    "rail_rows": ("delivery_id", "row_no"),
    "sheet_cells": ("delivery_id", "sheet", "row_no", "col_no"),
    "landed_files": ("file_id",),
    "count_history": ("line_id",),
}


def source_columns(kind: str) -> tuple[str, ...]:
    """Return the names of the raw string columns of a ``throughput``, ``production`` or ``rail`` row."""
    return tuple(
        column.split()[0]
        for column in SCHEMAS[f"{kind}_rows"].split(", ")
        if column.endswith(" string")
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) WHERE false"
    )


@dataclass(frozen=True)
class Inputs:
    """The tables in an input directory, each stored as ``<name>.parquet`` and read as ``inputs[name]``.

    Each table's file listing is cached, so every pass of a job sees the same snapshot despite concurrent appends.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    filters: Mapping[str, Column] = field(default_factory=dict)
    _listed: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _counted: dict[str, CountedRows | None] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.substitutes[name]
            if name in self.substitutes
            else self._scan(name).drop(*PARTITION_COLUMNS)
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def using(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy with some tables overridden, for example ``landed_files`` with a single batch."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def narrowed_to(self, deliveries_df: DataFrame) -> "Inputs":
        """Return a copy limited to a subset of the ledger, such as one run or feed, with scans pruned accordingly."""
        in_delivery_range, in_feed_range = min_max_filters(
            deliveries_df, "delivery_id", "feed_id"
        )
        range_filters = dict.fromkeys(
            ("production_rows", "rail_rows", "sheet_cells"), in_delivery_range
        )
        range_filters["throughput_rows"] = in_delivery_range & in_feed_range
        filters = {
            name: in_range & self._may_hold(name, deliveries_df)
            for name, in_range in range_filters.items()
        }
        return replace(self.using(deliveries=deliveries_df), filters=filters)

    def has_whole_ledger(self) -> bool:
        """Return whether ``deliveries`` is the full input table rather than a subset or an override."""
        return "deliveries" not in self.substitutes

    def numbered(self, name: str, deliveries_df: DataFrame | None = None) -> DataFrame:
        """Read a row table with ``row_no`` renamed to ``row_number``, pruning by ``deliveries_df`` if given."""
        df = self[name] if deliveries_df is None else self.pruned(name, deliveries_df)
        return df.withColumnRenamed("row_no", "row_number")

    def can_prune(self, name: str) -> bool:
        """Return whether a row table belongs to a stored ledger, which tracks the partitions of each delivery."""
        return self._counted_rows(name) is not None

    def pruned(self, name: str, deliveries_df: DataFrame) -> DataFrame:
        """Read a row table, skipping partitions known to contain none of the given deliveries."""
        if not self.can_prune(name):
            return self[name]
        return (
            self._scan(name)
            .filter(self._may_hold(name, deliveries_df))
            .drop(*PARTITION_COLUMNS)
        )

    def row_counts(self, name: str) -> DataFrame:
        """Return ``delivered_rows`` per delivery in a row table. A stored ledger provides this without a row scan."""
        counted_rows = self._counted_rows(name)
        counts_df = (
            counted_rows.counts
            if counted_rows
            else self[name].selectExpr("delivery_id", "1 AS row_count")
        )
        return counts_df.groupBy("delivery_id").agg(
            F.expr("sum(row_count) AS delivered_rows")
        )

    def or_none(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist."""
        return self[name] if path_exists(self.spark, self.path(name)) else None

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist."""
        return self.empty(name) if (df := self.or_none(name)) is None else df

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return empty_dataframe(self.spark, SCHEMAS[name])

    def _scan(self, name: str) -> DataFrame:
        if name not in self._listed:
            counted_rows = self._counted_rows(name)
            reader = self.spark.read.schema(SCHEMAS[name])
            self._listed.setdefault(
                name,
                counted_rows.rows if counted_rows else reader.parquet(self.path(name)),
            )
        df = self._listed[name]
        return df.filter(self.filters[name]) if name in self.filters else df

    def _counted_rows(self, name: str) -> CountedRows | None:
        if name in self.substitutes or name not in ROW_TABLES:
            return None
        if name not in self._counted:
            self._counted.setdefault(
                name, CountedRows.open(self.spark, self.path(name), SCHEMAS[name])
            )
        return self._counted[name]

    def _may_hold(self, name: str, deliveries_df: DataFrame) -> Column:
        return (
            counted_rows.may_hold(deliveries_df)
            if (counted_rows := self._counted_rows(name))
            else F.lit(True)
        )
