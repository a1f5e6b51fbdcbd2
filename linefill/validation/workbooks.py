"""Shared logic for production and rail workbooks: structure checks and finding each feed's current delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.functions.dates import utc_date
from linefill.functions.headers import header_names
from linefill.ledger import DELIVERY_ORDER, get_deliveries_by_kind
from linefill.operators.skew import broadcast_or_salted_join
from linefill.sources.tables import Inputs
from linefill.storage.scratch import materialize
from linefill.validation.rules import (
    Rule,
    build_issue_list,
    restrict_rules,
    sql_list,
    structure_errors,
)
from linefill.vocabulary import SheetLayout

# Number of recent workbooks to check first per feed. The current delivery is nearly always among them.
RECENT_DELIVERY_LIMIT = 4

_HAS_VALID_STRUCTURE = "structure_errors = ''"


def get_recent_workbooks(inputs: Inputs, kind: str) -> DataFrame:
    """Return the ledger entries for the most recent deliveries of each ``production`` or ``rail`` feed."""
    recency_rank = F.row_number().over(
        Window.partitionBy("feed_id").orderBy(*map(F.desc, DELIVERY_ORDER))
    )
    return (
        get_deliveries_by_kind(inputs, kind)
        .withColumn("age", recency_rank)
        .filter(f"age <= {RECENT_DELIVERY_LIMIT}")
        .drop("age")
    )


def get_recent_inputs(inputs: Inputs, kind: str) -> Inputs:
    """Restrict the inputs to recent workbooks. Detecting fatal errors means reading content, so these are tried first."""
    return _part(inputs, kind, get_recent_workbooks(inputs, kind))


def get_fallback_inputs(
    inputs: Inputs, kind: str, recent_results: DataFrame
) -> Inputs | None:
    """Restrict the inputs to older workbooks of feeds whose recent ones are all fatal. Return None if no feed qualifies."""
    fallback_feeds = (
        recent_results.filter("fatal")
        .groupBy("feed_id")
        .count()
        .filter(f"count = {RECENT_DELIVERY_LIMIT}")
    )
    if fallback_feeds.isEmpty():
        return None
    feed_deliveries = inputs["deliveries"].join(fallback_feeds, "feed_id", "left_semi")
    return _part(
        inputs, kind, feed_deliveries.join(recent_results, "delivery_id", "left_anti")
    )


def filter_by_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The sheet rows that belong to the given deliveries, each with its feed and its day of retrieval."""
    delivery_lookup = deliveries.select(
        "delivery_id", "feed_id", utc_date("retrieved_at").alias("retrieved_on")
    )
    return rows.join(delivery_lookup, "delivery_id")


def get_well_formed_workbooks(inputs: Inputs, layout: SheetLayout) -> DataFrame:
    """Return the deliveries of the layout's kind that are readable and have all required headers."""
    return _with_structure_errors(inputs, layout).filter(_HAS_VALID_STRUCTURE)


def screen_workbooks(
    inputs: Inputs, layout: SheetLayout, *row_aggregates: Column
) -> DataFrame:
    """Return all deliveries of the layout's kind with ``structure_errors``, ``delivered_rows`` and ``row_aggregates``."""
    rows = inputs[f"{layout.kind}_rows"]
    row_stats = rows.groupBy("delivery_id").agg(
        F.expr("count(*) AS delivered_rows"), *row_aggregates
    )
    return (
        _with_structure_errors(inputs, layout)
        .join(row_stats, "delivery_id", "left")
        .fillna({"delivered_rows": 0})
    )


def apply_workbook_rules(
    screened: DataFrame, error_rule: Rule, warning_rule: Rule | None = None
) -> DataFrame:
    """Add ``errors``, ``warnings`` and ``fatal`` using workbook-level rules, which are skipped on a structure error."""
    issue_columns = {
        "errors": F.concat(
            "structure_errors",
            build_issue_list(restrict_rules(_HAS_VALID_STRUCTURE, [error_rule])),
        ),
        "warnings": (
            build_issue_list(restrict_rules(_HAS_VALID_STRUCTURE, [warning_rule]))
            if warning_rule
            else F.lit("")
        ),
    }
    return screened.withColumns(issue_columns).selectExpr("*", "errors != '' AS fatal")


def _part(inputs: Inputs, kind: str, deliveries: DataFrame) -> Inputs:
    table_name = f"{kind}_rows"
    deliveries = materialize(deliveries)
    rows = broadcast_or_salted_join(
        inputs.pruned(table_name, deliveries), deliveries, ["delivery_id"], "left_semi"
    )
    return inputs.using(
        deliveries=deliveries,
        sheet_cells=inputs.pruned("sheet_cells", deliveries),
        **{table_name: rows},
    )


def _with_structure_errors(inputs: Inputs, layout: SheetLayout) -> DataFrame:
    required_sql = f"array{sql_list(layout.headers.values())}"
    missing_sql = f"array_except({required_sql}, names)"
    ordered_missing_sql = (
        f"sort_array({missing_sql})" if layout.kind == "rail" else missing_sql
    )
    missing_headers_rule = Rule(
        "missing_headers", "headers", f"size({missing_sql}) > 0"
    )
    return (
        get_deliveries_by_kind(inputs, layout.kind)
        .withColumn("names", header_names("headers", layout.kind))
        .withColumn("structure_errors", structure_errors([missing_headers_rule]))
        .withColumn(
            "missing_headers", F.expr(f"array_join({ordered_missing_sql}, ', ')")
        )
        .drop("headers", "names")
    )
