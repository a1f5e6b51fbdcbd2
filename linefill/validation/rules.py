"""Validation rules and the issue lists that record each row's rule violations.

An issue list is a string such as ``latitude:latitude,volume_metric:committed_volume``: one ``rule:field`` per issue,
and empty for a valid row. A string adds no overhead for the valid majority and stays within whole-stage codegen.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARNING_RULES = (
    "row_count_decrease",
    "report_date_assumed",
    "canada_total_reconciliation",
)
# Rules on a throughput row's measures. Their issues include the column name.
FIELD_RULES = (
    "latitude",
    "longitude",
    "throughput",
    "volume_metric",
    "capacity_metric",
    "available_capacity",
    "reason_for_variance",
)

MESSAGES = {
    "file_missing": "The file never came.",
    "file_unreadable": "The file could not be read.",
    "duplicate_headers": "A header occurs more than once.",
    "missing_headers": "A required header is absent.",
    "empty_file": "The file holds no data rows.",
    "row_count_decrease": "Fewer rows arrived than in the delivery before.",
    "report_date": "The report date is unusable or older than the data, or there are no usable months.",
    "report_date_assumed": "No update date was found, so the end of the latest month stands in.",
    "date_format": "The date is not a real date written as year-month-day.",
    "month_start": "The date is not the first of its month.",
    "future_date": "The date lies after the day of retrieval.",
    "month_year_type": "Month or year is not an integer.",
    "month_year_range": "Month or year is out of range.",
    "month_year_match": "Month or year disagrees with the date.",
    "company": "The company is not the one in the contract.",
    "pipeline": "The pipeline is not the one in the contract.",
    "key_point": "The contract does not allow this key point.",
    "product": "The product is unknown.",
    "product_helper": "Only a summary row may have a blank or total product.",
    "direction_of_flow": "The direction is unknown.",
    "trade_type": "The trade type is unknown.",
    "latitude": "Latitude is not a number from 0 to 90.",
    "longitude": "Longitude is not a number from -180 to 0.",
    "throughput": "Throughput is not a number of at least 0.",
    "volume_metric": "A stated volume is not a number of at least 0.",
    "capacity_metric": "A stated capacity is not a number above 0.",
    "available_capacity": "This feed must state an available capacity above 0 on every product row.",
    "reason_for_variance": "The variance reason holds nothing but white space.",
    "duplicate_key": "Another row of the delivery has the same key.",
    "month": "The month is unreadable, in the future or repeated.",
    "production_metric": "A stated measure is not a number of at least 0.",
    "canada_total": "The national total is blank.",
    "canada_total_reconciliation": "The components do not add up to the national total.",
    "year_month": "The year is unusable, or the month is repeated.",
    "volume_m3_per_day": "The daily volume is not a number of at least 0.",
}
_MESSAGE_SQL = (
    "CASE rule "
    + " ".join(f"WHEN '{rule}' THEN '{message}'" for rule, message in MESSAGES.items())
    + " END"
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one field. ``broken_when`` is a SQL predicate; the row passes if it evaluates to null."""

    name: str
    field: str
    broken_when: str


def is_non_blank(field: str) -> str:
    """Return a SQL predicate that is true when ``field`` is not blank."""
    return rf"coalesce({field} RLIKE r'(?U)\S', false)"


def required_number(name: str, field: str, constraint: str) -> Rule:
    """Require ``field`` to be a number satisfying ``constraint``. Expects the parsed value in ``<field>_number``."""
    return Rule(name, field, f"NOT coalesce({field}_number {constraint}, false)")


def optional_number(name: str, field: str, constraint: str) -> Rule:
    """Like ``required_number``, but ``field`` may also be blank."""
    return Rule(
        name, field, f"coalesce(NOT {field}_number {constraint}, {is_non_blank(field)})"
    )


def restrict_rules(condition: str, rules: Iterable[Rule]) -> tuple[Rule, ...]:
    """Return the rules restricted to rows that match ``condition``."""
    return tuple(
        Rule(rule.name, rule.field, f"({condition}) AND ({rule.broken_when})")
        for rule in rules
    )


def sql_list(labels: Iterable[str]) -> str:
    """Format constant labels as the value list of a SQL ``IN`` clause."""
    return f"({', '.join(map(repr, labels))})"


def build_issue_list(rules: Iterable[Rule]) -> Column:
    """Build a column that evaluates ``rules`` into each row's issue list."""
    issue_exprs = (
        f"IF({rule.broken_when}, '{rule.name}:{rule.field}', NULL)" for rule in rules
    )
    return F.expr(f"concat_ws(',', {', '.join(issue_exprs)})")


def structure_errors(rules: Iterable[Rule]) -> Column:
    """Build the file-level issue list: ``read_errors`` if set, otherwise the result of ``headers`` and rule checks."""
    unreadable_rule = Rule("file_unreadable", "file", "headers IS NULL")
    return F.coalesce(
        "read_errors",
        build_issue_list(
            [unreadable_rule, *restrict_rules("headers IS NOT NULL", rules)]
        ),
    )


def count_issues(issues_col: str) -> str:
    """Return a SQL expression that counts the issues in ``issues_col``."""
    return f"IF({issues_col} = '', 0, size(split({issues_col}, ',')))"


def rule_names(issues_col: str) -> Column:
    """Return the distinct rule names in an issue list, sorted and comma-separated."""
    return F.expr(
        f"array_join(sort_array(array_distinct(split(regexp_replace({issues_col}, ':[^,]*', ''), ','))), ',')"
    )


def explode_issues(df: DataFrame, *issue_columns: str) -> DataFrame:
    """Explode the issue lists into one row per issue, adding ``rule``, ``field`` and ``severity``."""
    issue_lists_sql = ", ".join(
        f"IF({name} = '', NULL, {name})" for name in issue_columns
    )
    severity_sql = (
        f"IF(rule IN {sql_list(WARNING_RULES)}, 'warning', 'error') AS severity"
    )
    return (
        df.selectExpr("*", f"concat_ws(',', {issue_lists_sql}) AS _issues")
        .selectExpr(
            "*", "explode(IF(_issues = '', NULL, split(_issues, ','))) AS _issue"
        )
        .selectExpr(
            "*",
            "split_part(_issue, ':', 1) AS rule",
            "split_part(_issue, ':', 2) AS field",
        )
        .selectExpr("* EXCEPT (_issues, _issue)", severity_sql)
    )


def format_rule_messages(rules_col: str) -> Column:
    """Concatenate the messages for the ``rule_names`` in ``rules_col``."""
    return F.expr(
        f"array_join(transform(split({rules_col}, ','), rule -> {_MESSAGE_SQL}), ' ') AS explanations"
    )


def format_issue_message() -> Column:
    """Build the message for an issue's ``rule``, followed by any details that are set."""
    details = (
        "'Column: ' || nullif(field, '') || '.'",
        "'Headers: ' || headers || '.'",
        "'The count fell from ' || previous_rows || ' to ' || total_rows || '.'",
        "IF(difference IS NULL, NULL, format_string('Components minus total: %.6f.', difference))",
    )
    return F.expr(f"concat_ws(' ', {_MESSAGE_SQL}, {', '.join(details)}) AS message")
