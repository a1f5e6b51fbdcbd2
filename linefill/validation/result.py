"""Validation results for all deliveries of one source kind, in a format shared by the three kinds."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.ledger import with_previous_delivery
from linefill.operators.keys import union_by_name
from linefill.operators.skew import broadcast_or_salted_join
from linefill.operators.slices import ROWS_PER_SLICE
from linefill.sources.count_log import last_logged_counts
from linefill.sources.tables import Inputs
from linefill.validation.rules import (
    FIELD_RULES,
    count_issues,
    format_issue_message,
    explode_issues,
    sql_list,
)

EXAMPLE_ROWS_PER_RULE = 3

_LEDGER_COLUMNS = ("delivery_id", "feed_id", "raw_filename", "retrieved_at", "run_id")
_COUNT_COLUMNS = (
    "delivered_rows",
    "total_rows",
    "passed_rows",
    "rejected_rows",
    "row_errors",
    "row_warnings",
)
_VERDICT_COLUMNS = (
    "structure_errors",
    "missing_headers",
    "errors",
    "warnings",
    "fatal",
)


@dataclass(frozen=True)
class ValidationResult:
    """Row-level and delivery-level validation results. Both include the issue lists ``errors`` and ``warnings``.

    ``rows`` holds the raw ``source_columns`` and their parsed values for every delivery without a structure error.
    ``verdicts`` has one row per delivery, with its ledger entry, row counts and ``fatal`` flag.
    """

    kind: str
    source_columns: tuple[str, ...]
    rows: DataFrame
    verdicts: DataFrame

    def accepted(self, deliveries: DataFrame | None = None) -> DataFrame:
        """Return the rows without errors, optionally restricted to ``deliveries``."""
        rows = self.rows.filter("errors = ''")
        return (
            rows
            if deliveries is None
            else broadcast_or_salted_join(
                rows, deliveries, ["delivery_id"], "left_semi"
            )
        )

    def rejected(self) -> DataFrame:
        """Return the rows with at least one error."""
        return self.rows.filter("errors != ''")


def row_digest(source_columns: tuple[str, ...]) -> Column:
    """Hash a row's number, errors and values, so that a rerun can detect unchanged deliveries."""
    values = ", ".join(f"coalesce({name}, '')" for name in source_columns)
    return F.expr(f"xxhash64(row_number, errors, {values}) AS digest")


def add_row_counts(
    deliveries: DataFrame, rows: DataFrame, *extra_aggregates: str
) -> DataFrame:
    """Add counts of validated rows to each of the screened ``deliveries``.

    A delivery with ``structure_errors`` has no validated rows, so its total is ``delivered_rows`` and the other added
    counts are zero.
    """
    count_exprs = {
        "passed_rows": "count_if(errors = '')",
        "rejected_rows": "count_if(errors != '')",
        "row_errors": f"sum({count_issues('errors')})",
        "row_warnings": f"sum({count_issues('warnings')})",
        "digest": "bit_xor(digest)",
    }
    aggregates = [
        *(f"{sql} AS {name}" for name, sql in count_exprs.items()),
        *extra_aggregates,
    ]
    total_expr = "IF(structure_errors = '', passed_rows + rejected_rows, delivered_rows) AS total_rows"
    row_counts = rows.groupBy("delivery_id").agg(*map(F.expr, aggregates))
    return (
        deliveries.join(row_counts, "delivery_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr("*", total_expr)
    )


def union_verdicts(validations: Iterable[ValidationResult]) -> DataFrame:
    """Union verdicts across source kinds into a common schema. A workbook's ``digest`` also covers its report date."""

    def to_common_schema(validation: ValidationResult) -> DataFrame:
        kind_columns = ("duplicate_headers", "digest")
        if validation.kind != "throughput":
            kind_columns = (
                "'' AS duplicate_headers",
                "xxhash64(digest, report_date, report_label) AS digest",
            )
        return validation.verdicts.selectExpr(
            *_LEDGER_COLUMNS,
            *_COUNT_COLUMNS,
            *_VERDICT_COLUMNS,
            *kind_columns,
            "bigint(NULL) AS previous_rows",
        )

    return union_by_name(map(to_common_schema, validations))


def add_row_count_decrease_warning(
    verdicts: DataFrame, inputs: Inputs, stored_counts: DataFrame | None = None
) -> DataFrame:
    """Add the warning ``row_count_decrease`` where a delivery has fewer rows than its feed's ``previous_rows``.

    The previous delivery may be in ``verdicts`` or in the ``stored_counts`` of earlier jobs. A feed's first delivery is
    compared with the last count in the row count log, which predates the ledger.
    """
    all_counts = (
        verdicts
        if stored_counts is None
        else union_by_name(
            [verdicts, stored_counts.join(verdicts, "delivery_id", "left_anti")]
        )
    )
    logged_counts = last_logged_counts(inputs["count_history"]).selectExpr(
        "source_name", "total_rows AS logged_rows"
    )
    warnings_expr = """
        IF(structure_errors = '' AND total_rows < previous_rows,
           concat_ws(',', nullif(warnings, ''), 'row_count_decrease:total_rows'),
           warnings)"""
    return (
        with_previous_delivery(all_counts, "total_rows", "previous_rows")
        .filter("fatal IS NOT NULL")
        .join(
            inputs["feeds"]
            .join(logged_counts, "source_name")
            .select("feed_id", "logged_rows"),
            "feed_id",
            "left",
        )
        .withColumn("previous_rows", F.coalesce("previous_rows", "logged_rows"))
        .withColumn("warnings", F.expr(warnings_expr))
        .selectExpr(*verdicts.columns)
    )


def with_issue_totals(verdicts: DataFrame) -> DataFrame:
    """Add ``warned_rows``, which counts warnings rather than rows, and ``issue_count``."""
    with_warning_count = verdicts.selectExpr(
        "*", f"row_warnings + {count_issues('warnings')} AS warned_rows"
    )
    return with_warning_count.selectExpr(
        "*", f"row_errors + {count_issues('errors')} + warned_rows AS issue_count"
    )


def union_issues(
    validations: Iterable[ValidationResult], verdicts: DataFrame
) -> DataFrame:
    """Return one row per error or warning. Delivery-level issues from ``verdicts`` have a null ``row_number``.

    Where the rule name alone is not specific enough, the offending ``field``, ``headers``, counts or ``difference`` are
    included, both as columns and in the ``message``.
    """
    common_columns = ["delivery_id", "feed_id", "errors", "warnings"]

    def select_row_issues(validation: ValidationResult) -> DataFrame:
        is_production = validation.kind == "production"
        difference_expr = (
            "round(component_sum - canada_total_number, 6)"
            if is_production
            else "double(NULL)"
        )
        detail_exprs = (
            f"{is_production} AS names_field",
            f"{difference_expr} AS difference",
        )
        return validation.rows.selectExpr(*common_columns, "row_number", *detail_exprs)

    delivery_issues = verdicts.select(
        *common_columns,
        "duplicate_headers",
        "missing_headers",
        "previous_rows",
        "total_rows",
    )
    issue_lists = union_by_name(
        [*map(select_row_issues, validations), delivery_issues]
    ).filter("errors != '' OR warnings != ''")
    issues = explode_issues(issue_lists, "errors", "warnings").selectExpr(
        "delivery_id",
        "row_number",
        "rule",
        f"IF(names_field OR rule IN {sql_list(FIELD_RULES)}, field, '') AS field",
        "feed_id",
        "severity",
        "decode(rule, 'duplicate_headers', duplicate_headers, 'missing_headers', missing_headers) AS headers",
        *(
            f"IF(rule = 'row_count_decrease', {name}, NULL) AS {name}"
            for name in ("previous_rows", "total_rows")
        ),
        "IF(rule = 'canada_total_reconciliation', difference, NULL) AS difference",
    )
    return issues.select("*", format_issue_message())


def count_by_rule(issues: DataFrame) -> DataFrame:
    """Return the issue count, affected row count, first example rows and distinct ``messages`` per delivery and rule.

    Rows are pre-aggregated per slice, so a rule that fails throughout a huge delivery doesn't overload a single task.
    A rule has at most one message per field or per month.
    """
    group_columns = ["delivery_id", "feed_id", "rule", "severity"]
    example_rows_expr = f"slice(sort_array(flatten(collect_list(examples))), 1, {EXAMPLE_ROWS_PER_RULE})"
    return (
        issues.groupBy(
            *group_columns, F.expr(f"row_number DIV {ROWS_PER_SLICE} AS slice_no")
        )
        .agg(
            F.expr("count(*) AS issues"),
            F.expr("sort_array(collect_set(row_number)) AS row_numbers"),
            F.expr("collect_set(message) AS messages"),
        )
        .selectExpr(
            "*",
            "size(row_numbers) AS rows",
            f"slice(row_numbers, 1, {EXAMPLE_ROWS_PER_RULE}) AS examples",
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(issues) AS issue_count"),
            F.expr("sum(rows) AS row_count"),
            F.expr(
                f"nullif(array_join(CAST({example_rows_expr} AS array<string>), ','), '') AS example_rows"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(messages)))) AS messages"
            ),
        )
    )
