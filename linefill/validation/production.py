"""Validation of production workbooks: one row per month, 20 measures, and a report date on the annual sheet."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.functions.dates import parse_month_label, parse_report_date, utc_date
from linefill.functions.numbers import parse_number
from linefill.ledger import get_current_deliveries
from linefill.operators.keys import find_duplicate_keys, union_by_name
from linefill.operators.projection import with_columns_once
from linefill.sources.tables import Inputs
from linefill.storage.scratch import materialize
from linefill.validation.result import ValidationResult, row_digest, add_row_counts
from linefill.validation.rules import (
    Rule,
    is_non_blank,
    build_issue_list,
    restrict_rules,
    optional_number,
)
from linefill.validation.workbooks import (
    apply_workbook_rules,
    filter_by_deliveries,
    get_fallback_inputs,
    get_recent_inputs,
    screen_workbooks,
    get_well_formed_workbooks,
)
from linefill.vocabulary import (
    ANNUAL_SHEET_SUFFIX,
    PRODUCTION_COMPONENTS,
    PRODUCTION_MEASURES,
    PRODUCTION_SHEET,
)

SOURCE_COLUMNS = tuple(PRODUCTION_SHEET.headers)
# The component sum may differ from the total by this many cubic metres per day without a warning.
TOTAL_TOLERANCE = 1e-6


def _any_non_blank(columns: tuple[str, ...]) -> str:
    return is_non_blank(f"concat_ws('', {', '.join(columns)})")


# Rows with all measures blank are placeholders and are neither accepted nor rejected.
HAS_DATA = _any_non_blank(PRODUCTION_MEASURES)

ERROR_RULES = (
    Rule("month", "month_label", "bad_month"),
    *restrict_rules(
        "NOT bad_month",
        [
            *(
                optional_number("production_metric", measure, ">= 0")
                for measure in PRODUCTION_MEASURES
            ),
            Rule("canada_total", "canada_total", f"NOT {is_non_blank('canada_total')}"),
        ],
    ),
)
RECONCILIATION_RULE = Rule(
    "canada_total_reconciliation",
    "canada_total",
    f"NOT bad_month AND abs(component_sum - canada_total_number) > {TOTAL_TOLERANCE}",
)
REPORT_DATE_RULE = Rule("report_date", "report_date", "problem IS NOT NULL")


def screen_deliveries(inputs: Inputs) -> DataFrame:
    """Return every production delivery with its report metadata, the first metadata ``problem``, and a ``fatal`` flag.

    Measure errors are never fatal, so measures are not parsed here. This lets jobs select deliveries before running
    the more expensive row-level validation.
    """
    data_month = F.when(
        F.expr(_any_non_blank((*PRODUCTION_COMPONENTS, "canada_total"))),
        parse_month_label("month_label"),
    )
    screened = screen_workbooks(
        inputs, PRODUCTION_SHEET, F.max(data_month).alias("latest_data_month")
    )
    with_labels = screened.join(_find_annual_sheets(inputs), "delivery_id", "left")
    problem_expr = """
        CASE WHEN report_sheet IS NULL THEN 'no_sheet'
             WHEN report_label IS NULL THEN 'no_label'
             WHEN report_date IS NULL THEN 'bad_date'
             WHEN latest_data_month IS NULL THEN 'no_months'
             WHEN report_day < latest_data_month THEN 'stale'
        END AS problem"""
    with_metadata = (
        with_columns_once(
            with_labels, {"report_date": parse_report_date("report_label")}
        )
        .withColumn("report_day", utc_date("report_date"))
        .selectExpr("*", problem_expr, "false AS assumed")
    )
    return apply_workbook_rules(with_metadata, REPORT_DATE_RULE)


def get_usable_deliveries(inputs: Inputs) -> DataFrame:
    """Return the screened deliveries that have no fatal errors."""
    return materialize(screen_deliveries(inputs).filter("NOT fatal"))


def current_deliveries(inputs: Inputs) -> DataFrame:
    """Return the latest non-fatal screened delivery for each feed.

    When the stored input supports pruning, older workbooks are read only for feeds whose recent ones are all fatal.
    """
    if not inputs.can_prune("production_rows"):
        return materialize(get_current_deliveries(screen_deliveries(inputs)))
    screened = materialize(screen_deliveries(get_recent_inputs(inputs, "production")))
    if (
        fallback_inputs := get_fallback_inputs(inputs, "production", screened)
    ) is not None:
        screened = union_by_name([screened, screen_deliveries(fallback_inputs)])
    return materialize(get_current_deliveries(screened))


def validate_rows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries' non-placeholder rows with their ``month``, parsed measures, ``errors`` and ``warnings``.

    If a month is duplicated within a delivery, the first row takes precedence, even if it fails another rule.
    """
    rows = filter_by_deliveries(
        inputs.numbered("production_rows", deliveries), deliveries
    )
    with_month = with_columns_once(
        rows.filter(HAS_DATA), {"month": parse_month_label("month_label")}
    )
    key = ["delivery_id", "month"]
    parsed_rows = with_columns_once(
        with_month.join(find_duplicate_keys(with_month, key), key, "left"),
        _parse_measures(),
    )
    derived_columns = {
        "bad_month": F.expr(
            "month IS NULL OR month > retrieved_on OR coalesce(row_number > first_row_number, false)"
        ),
        "component_sum": F.expr(
            " + ".join(f"coalesce({name}_number, 0)" for name in PRODUCTION_COMPONENTS)
        ),
    }
    issue_columns = {
        "errors": build_issue_list(ERROR_RULES),
        "warnings": build_issue_list([RECONCILIATION_RULE]),
    }
    return with_columns_once(
        with_columns_once(parsed_rows, derived_columns), issue_columns
    )


def get_accepted_rows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Return the validated rows that have no errors."""
    return validate_rows(inputs, deliveries).filter("errors = ''")


def validate(inputs: Inputs) -> ValidationResult:
    """Validate every production delivery. The verdicts include each workbook's report metadata."""
    validated_rows = validate_rows(
        inputs, get_well_formed_workbooks(inputs, PRODUCTION_SHEET)
    )
    rows = materialize(validated_rows.select("*", row_digest(SOURCE_COLUMNS)))
    return ValidationResult(
        "production",
        SOURCE_COLUMNS,
        rows,
        materialize(add_row_counts(screen_deliveries(inputs), rows)),
    )


def _find_annual_sheets(inputs: Inputs) -> DataFrame:
    """Find each workbook's ``report_sheet`` (retrieval year, falling back to the previous year) and its A2 label."""
    year = F.year(utc_date("retrieved_at"))
    candidates = (
        inputs["deliveries"]
        .select("delivery_id", F.explode(F.array(year, year - 1)).alias("sheet_year"))
        .selectExpr(
            "*",
            f"format_string('%02d{ANNUAL_SHEET_SUFFIX}', pmod(sheet_year, 100)) AS sheet",
        )
    )
    label_expr = f"IF(row_no = 2 AND col_no = 1 AND {is_non_blank('cell_text')}, cell_text, NULL) AS report_label"
    return (
        inputs["sheet_cells"]
        .filter(F.col("sheet").endswith(ANNUAL_SHEET_SUFFIX))
        .join(candidates, ["delivery_id", "sheet"])
        .groupBy("delivery_id")
        .agg(
            F.expr(
                f"max(struct(sheet_year, sheet AS report_sheet, {label_expr})) AS newest"
            )
        )
        .select("delivery_id", "newest.report_sheet", "newest.report_label")
    )


@cache
def _parse_measures() -> dict[str, Column]:
    return {f"{name}_number": parse_number(name) for name in PRODUCTION_MEASURES}
