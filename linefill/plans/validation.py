"""Jobs that validate deliveries, persist the results and report on validation failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.analytics.withheld import compute_withheld_volumes
from linefill.facts.capacity import (
    IS_CAPACITY_RELEVANT,
    aggregate_capacity_groups,
    find_conflicting_summaries,
)
from linefill.facts.published import TRANSFORMED_COLUMNS, ValidatedSources
from linefill.ledger import mark_current
from linefill.operators.skew import broadcast_or_salted_join
from linefill.session import run_concurrently
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import production, rail, throughput
from linefill.validation.quarantine import quarantine_rows, write_quarantine
from linefill.validation.records import ValidationRecords, issues_per_delivery
from linefill.validation.result import (
    union_issues,
    union_verdicts,
    count_by_rule,
    add_row_count_decrease_warning,
)
from linefill.validation.rules import explode_issues, sql_list
from linefill.vocabulary import DIRECTIONS, PRODUCTION_COMPONENTS, PRODUCTS, TRADE_TYPES

# A label is treated as a misspelling if it is within this Levenshtein distance of an allowed value.
MAX_EDIT_DISTANCE = 2
# A component is considered omitted from a total if it matches the shortfall within this tolerance (m3 per day).
OMISSION_TOLERANCE = 1e-4

_COUNT_COLUMNS = (
    "delivery_id",
    "feed_id",
    "total_rows",
    "passed_rows",
    "rejected_rows",
    "warned_rows",
)
_WORKBOOK_REPORT_COLUMNS = (
    *_COUNT_COLUMNS,
    "nullif(split_part(errors, ':', 1), '') AS fatal_rule",
    "fatal",
    "is_current",
)


def validate_throughput(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all throughput deliveries, persist the results, and return row counts and a verdict per delivery."""
    inputs = Inputs(spark, input_dir)
    records = ValidationRecords(Outputs(spark, output_dir))
    verdicts = mark_current(
        records.write([throughput.validate(inputs, store=records.store_judged)], inputs)
    )
    return verdicts.selectExpr(*_COUNT_COLUMNS, "issue_count", "fatal", "is_current")


def validate_production(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all production workbooks, persist the results, and return row counts and a verdict per workbook."""
    inputs = Inputs(spark, input_dir)
    records = ValidationRecords(Outputs(spark, output_dir))
    return mark_current(
        records.write([production.validate(inputs)], inputs)
    ).selectExpr(*_WORKBOOK_REPORT_COLUMNS)


def validate_rail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all rail workbooks, persist the results, and return row counts and a verdict per workbook."""
    inputs = Inputs(spark, input_dir)
    records = ValidationRecords(Outputs(spark, output_dir))
    return mark_current(records.write([rail.validate(inputs)], inputs)).selectExpr(
        *_WORKBOOK_REPORT_COLUMNS
    )


def throughput_date_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the date, month and year errors of all throughput rows in the ledger."""
    issues = throughput.list_issues(Inputs(spark, input_dir), throughput.DATE_RULES)
    return issues.select("delivery_id", "row_number", "rule")


def throughput_label_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the labels of throughput rows that their feed's contract doesn't allow."""
    return _label_issues(Inputs(spark, input_dir)).drop("feed_id")


def throughput_measure_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the coordinate, volume, capacity and variance reason errors of product rows, by column."""
    issues = throughput.list_issues(Inputs(spark, input_dir), throughput.MEASURE_RULES)
    return issues.select("delivery_id", "row_number", "rule", "field")


def throughput_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every throughput row whose unique key is duplicated within its delivery."""
    inputs = Inputs(spark, input_dir)
    deliveries = materialize(throughput.screen_deliveries(inputs))
    rows = throughput.rows_of(inputs, deliveries)
    join_keys = ["delivery_id", *throughput.UNIQUE_KEY]
    row_keys = throughput.with_labels(rows).select(*join_keys, "row_number")
    duplicates = broadcast_or_salted_join(
        row_keys, throughput.find_duplicate_keys(rows, deliveries), join_keys
    )
    return duplicates.selectExpr(
        "delivery_id",
        "row_number",
        "'duplicate_key' AS rule",
        "copies",
        "first_row_number",
    )


def production_row_issues(spark: SparkSession, input_dir: str) -> DataFrame:
    """List production row errors, plus warnings where the components don't sum to the reported total."""
    inputs = Inputs(spark, input_dir)
    issues = explode_issues(
        production.validate_rows(inputs, inputs["deliveries"]), "errors", "warnings"
    )
    difference_expr = "IF(severity = 'warning', round(component_sum - canada_total_number, 6), NULL) AS difference"
    return issues.selectExpr(
        "delivery_id", "row_number", "rule", "field", "severity", difference_expr
    )


def explain_total_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List production totals that differ from the sum of their components, with the likely omitted component."""
    inputs = Inputs(spark, input_dir)
    mismatches = explode_issues(
        production.validate_rows(inputs, inputs["deliveries"]), "warnings"
    )
    when_clauses = " ".join(
        f"WHEN abs({name}_number - (component_sum - canada_total_number)) <= {OMISSION_TOLERANCE} THEN '{name}'"
        for name in PRODUCTION_COMPONENTS
    )
    return mismatches.selectExpr(
        "delivery_id",
        "row_number",
        "month",
        "canada_total_number AS reported_total",
        "component_sum",
        f"CASE {when_clauses} END AS omitted_component",
    )


def rail_row_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each rail row with its first error and its date, derived by forward-filling the year within its sheet."""
    inputs = Inputs(spark, input_dir)
    return rail.judge_rows(inputs, inputs["deliveries"]).selectExpr(
        "delivery_id",
        "row_number",
        "date",
        "volume_number AS volume_m3_per_day",
        "nullif(split_part(errors, ':', 1), '') AS rule",
    )


def check_join_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the months in which multiple accepted helper rows match the same capacity group."""
    inputs = Inputs(spark, input_dir)
    accepted = throughput.accepted_rows(
        inputs, throughput.usable_deliveries(inputs), needed="is_helper"
    )
    return find_conflicting_summaries(aggregate_capacity_groups(accepted))


def quarantine_throughput(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all rejected throughput rows, with their original values and the rules they failed.

    Overwrites the quarantined rows of every delivery in the ledger, clearing them if the delivery is now clean.
    """
    inputs = Inputs(spark, input_dir)
    screened = materialize(throughput.screen_deliveries(inputs))
    rejected = throughput.judge_rows(inputs, screened.filter("NOT fatal")).filter(
        "errors != ''"
    )
    quarantined = materialize(quarantine_rows(rejected, throughput.SOURCE_COLUMNS))
    write_quarantine(
        Outputs(spark, output_dir),
        "throughput",
        quarantined,
        screened,
        whole_ledger=True,
    )
    return quarantined.drop("extra_columns")


def quarantine_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the published monthly totals and utilizations that are understated or missing due to quarantined rows.

    ``restored_utilization`` is the utilization including the withheld volume. Published data is not modified.
    """
    inputs = Inputs(spark, input_dir)
    validated = throughput.judge_rows(
        inputs, throughput.current_deliveries(inputs)
    ).filter(IS_CAPACITY_RELEVANT)
    columns = (
        "delivery_id",
        "row_number",
        "feed_id",
        "errors",
        *throughput.UNIQUE_KEY,
        *TRANSFORMED_COLUMNS,
    )
    return compute_withheld_volumes(
        materialize(validated.select(*dict.fromkeys(columns)))
    )


def validation_issue_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the issues of all sources per delivery and rule, and write both the full issue list and the counts."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    validations = ValidatedSources.of(inputs, keep=(), with_digest=False)
    issues = materialize(
        union_issues(
            validations,
            add_row_count_decrease_warning(union_verdicts(validations), inputs),
        )
    )
    counts = materialize(count_by_rule(issues))
    run_concurrently(
        spark,
        lambda: outputs.table("reports/issues", "json").write(issues),
        lambda: outputs.table("reports/issue_counts", "json").write(
            issues_per_delivery(counts)
        ),
    )
    return counts.drop("messages")


def validation_issue_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all sources, persist the results, and list every issue with a message identifying its cause.

    Delivery-level issues have row number 0. The persisted issue list and reports contain the same messages.
    """
    inputs = Inputs(spark, input_dir)
    records = ValidationRecords(Outputs(spark, output_dir))
    validations = ValidatedSources.of(
        inputs, keep=throughput.SOURCE_COLUMNS, store=records.store_judged
    )
    return union_issues(validations, records.write(validations, inputs)).fillna(
        {"row_number": 0}
    )


def delivery_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date range, row counts and total throughput of each usable delivery's accepted rows."""
    inputs = Inputs(spark, input_dir)
    deliveries = throughput.usable_deliveries(inputs)
    product_filter = "FILTER (WHERE NOT is_helper)"
    aggregates = [
        "count_if(NOT is_helper) AS product_rows",
        "count_if(is_helper) AS helper_rows",
        f"min(date) {product_filter} AS first_month",
        f"max(date) {product_filter} AS latest_month",
        f"count(DISTINCT date) {product_filter} AS month_count",
        f"count(DISTINCT key_point_label) {product_filter} AS key_point_count",
        f"sum(throughput_number) {product_filter} AS throughput_sum",
    ]
    profiles = (
        throughput.accepted_rows(inputs, deliveries)
        .groupBy("delivery_id")
        .agg(*map(F.expr, aggregates))
    )
    return (
        deliveries.select("delivery_id", "feed_id")
        .join(profiles, "delivery_id", "left")
        .fillna(0)
    )


def suggest_label_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the closest allowed value for each invalid label, so that a source or contract can be corrected."""
    inputs = Inputs(spark, input_dir)
    invalid_labels = (
        _label_issues(inputs)
        .filter("label != '' AND rule != 'product_helper'")
        .groupBy("feed_id", "rule", "label")
        .agg(F.expr("count(*) AS issue_count"))
    )
    allowed_values = f"""
        CASE rule WHEN 'company' THEN array(company)
                  WHEN 'pipeline' THEN array(pipeline_name)
                  WHEN 'key_point' THEN key_points
                  WHEN 'product' THEN array{sql_list(PRODUCTS)}
                  WHEN 'direction_of_flow' THEN array{sql_list(DIRECTIONS)}
                  WHEN 'trade_type' THEN array{sql_list(TRADE_TYPES)}
        END"""
    candidates = f"transform({allowed_values}, value -> struct(levenshtein(lower(label), lower(value)) AS distance, value))"
    return (
        invalid_labels.join(inputs["feed_contracts"], "feed_id")
        .selectExpr(
            "*",
            f"array_min(filter({candidates}, option -> option.distance <= {MAX_EDIT_DISTANCE})) AS nearest",
        )
        .selectExpr(
            "feed_id",
            "rule",
            "label",
            "issue_count",
            "nearest.value AS suggestion",
            "nearest.distance",
        )
    )


def _label_issues(inputs: Inputs) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {label}"
        for field, label in throughput.LABEL_COLUMNS.items()
    )
    issues = throughput.list_issues(inputs, throughput.LABEL_RULES)
    return issues.selectExpr(
        "delivery_id",
        "row_number",
        "rule",
        f"CASE field {when_clauses} END AS label",
        "feed_id",
    )
