"""Validation of rail export workbooks. Each year appears only on its first row, and the update date has no fixed cell."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.functions.dates import (
    contains_update_date,
    parse_month_name,
    parse_update_date,
    utc_date,
    utc_midnight,
)
from linefill.functions.numbers import parse_number
from linefill.functions.text import strip, normalize_whitespace
from linefill.operators.keys import find_duplicate_keys, union_by_name
from linefill.operators.ordered import forward_fill
from linefill.operators.slices import ROWS_PER_SLICE
from linefill.sources.tables import Inputs
from linefill.storage.scratch import materialize
from linefill.validation.result import ValidationResult, row_digest, add_row_counts
from linefill.validation.rules import Rule, is_non_blank
from linefill.validation.workbooks import (
    apply_workbook_rules,
    filter_by_deliveries,
    get_fallback_inputs,
    get_recent_inputs,
    screen_workbooks,
    get_well_formed_workbooks,
)
from linefill.vocabulary import RAIL_SHEET

# An update label contains one of these phrases and appears in the first columns of the data sheet.
UPDATE_PHRASES = ("last updated", "data current as of")
LAST_LABEL_COLUMN = 8
ASSUMED_LABEL = "ASSUMED: the workbook gives no usable update date, so the end of its latest month stands in"
# Rows with a blank volume are neither accepted nor rejected.
HOLDS_DATA = is_non_blank("volume_m3_per_day")

REPORT_DATE_RULE = Rule(
    "report_date", "report_date", "passed_rows = 0 OR stated_day < latest_dated_month"
)
ASSUMED_DATE_RULE = Rule(
    "report_date_assumed", "report_date", "passed_rows > 0 AND assumed"
)


def judge_rows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries' rows that have a daily volume, with their ``date``, ``volume_number`` and first error.

    The year is forward-filled before rows without a volume are dropped, since it may appear on one of them. Invalid
    year text is forward-filled as year 0, so that subsequent rows don't inherit an earlier year.
    """
    year_expr = f"""
        CASE WHEN year_number BETWEEN 1 AND 9999 AND year_number = rint(year_number) THEN CAST(year_number AS int)
             WHEN {is_non_blank("year_text")} THEN 0
        END AS year"""
    rows = (
        inputs.numbered("rail_rows")
        .withColumn("year_number", parse_number("year_text"))
        .selectExpr("*", year_expr)
    )
    block = F.expr(f"row_number DIV {ROWS_PER_SLICE}")
    with_years = forward_fill(
        rows, "year", by=["delivery_id"], order=["row_number"], block=block
    )
    parsed_rows = materialize(
        filter_by_deliveries(with_years, deliveries)
        .filter(HOLDS_DATA)
        .withColumns(
            {
                "month": parse_month_name(normalize_whitespace("month_name")),
                "volume_number": parse_number("volume_m3_per_day"),
            }
        )
        .selectExpr(
            "*", "IF(year > 0 AND month > 0, make_date(year, month, 1), NULL) AS date"
        )
    )
    first_error_expr = """
        CASE WHEN month = 0 THEN 'month:month_name'
             WHEN date IS NULL OR row_number > first_row_number THEN 'year_month:year_text'
             WHEN volume_number IS NULL OR volume_number < 0 THEN 'volume_m3_per_day:volume_m3_per_day'
             ELSE ''
        END AS errors"""
    duplicate_keys = find_duplicate_keys(parsed_rows, ["delivery_id", "date"])
    return parsed_rows.join(duplicate_keys, ["delivery_id", "date"], "left").selectExpr(
        "*", first_error_expr, "'' AS warnings"
    )


def extract_update_labels(inputs: Inputs) -> DataFrame:
    """Return each workbook's update label, if any, and the date parsed from it or from the cell to its right.

    The first label with date-like text or a value to its right is used, even if the date then fails to parse.
    """
    next_cell_window = (
        Window.partitionBy("delivery_id", "row_no").orderBy("col_no").rangeBetween(1, 1)
    )
    return (
        inputs["sheet_cells"]
        .filter(
            f"sheet = '{RAIL_SHEET.sheet}' AND col_no BETWEEN 1 AND {LAST_LABEL_COLUMN}"
        )
        .withColumn("neighbour", F.max("cell_text").over(next_cell_window))
        .filter(
            F.lower(normalize_whitespace("cell_text")).rlike("|".join(UPDATE_PHRASES))
        )
        .withColumn(
            "date_text",
            F.coalesce(
                F.when(contains_update_date("cell_text"), F.col("cell_text")),
                "neighbour",
            ),
        )
        .filter("date_text IS NOT NULL")
        .groupBy("delivery_id")
        .agg(F.expr("min(struct(row_no, col_no, cell_text, date_text)) AS label"))
        .select(
            "delivery_id",
            strip("label.cell_text").alias("report_label"),
            parse_update_date("label.date_text").alias("report_date"),
        )
    )


def validate(inputs: Inputs) -> ValidationResult:
    """Validate every rail delivery. The verdicts include the update date, flagged ``assumed`` if none was found."""
    source_columns = tuple(
        name
        for name in inputs["rail_rows"].columns
        if name not in ("delivery_id", "row_no")
    )
    rows = judge_rows(inputs, get_well_formed_workbooks(inputs, RAIL_SHEET)).select(
        "*", row_digest(source_columns)
    )
    latest_month_exprs = (
        "max(date) AS latest_dated_month",
        "max(date) FILTER (WHERE errors = '') AS latest_data_month",
    )
    with_counts = add_row_counts(
        screen_workbooks(inputs, RAIL_SHEET), rows, *latest_month_exprs
    )
    with_metadata = with_counts.join(
        extract_update_labels(inputs), "delivery_id", "left"
    ).withColumns(
        {
            "assumed": F.expr("report_date IS NULL"),
            "stated_day": utc_date("report_date"),
            "report_date": F.coalesce(
                "report_date", utc_midnight(F.last_day("latest_data_month"))
            ),
            "report_label": F.expr(
                f"IF(report_date IS NULL, '{ASSUMED_LABEL}', report_label)"
            ),
            "report_sheet": F.lit(RAIL_SHEET.sheet),
        }
    )
    verdicts = materialize(
        apply_workbook_rules(with_metadata, REPORT_DATE_RULE, ASSUMED_DATE_RULE)
    )
    return ValidationResult("rail", source_columns, rows, verdicts)


def validate_recent(inputs: Inputs) -> ValidationResult:
    """Like ``validate``, but limited to the history needed to find each feed's current delivery.

    Each feed's recent deliveries are validated first. Older ones are validated only if all the recent ones are fatal.
    """
    recent = validate(get_recent_inputs(inputs, "rail"))
    if (
        fallback_inputs := get_fallback_inputs(inputs, "rail", recent.verdicts)
    ) is None:
        return recent
    older = validate(fallback_inputs)
    return replace(
        recent,
        rows=union_by_name([recent.rows, older.rows]),
        verdicts=union_by_name([recent.verdicts, older.verdicts]),
    )
