"""Validation of throughput files against their feed's contract.

A file mixes product rows with *helper rows*, which summarize them. Helper rows must have a valid date, identity and
key, but are exempt from the direction, trade type, coordinate and measure checks.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.functions.dates import parse_iso_date, utc_date
from linefill.functions.labels import with_line_names
from linefill.functions.numbers import parse_integer, parse_number
from linefill.functions.text import is_normalized_ascii, normalize_whitespace
from linefill.ledger import get_current_deliveries
from linefill.operators.projection import with_columns_once
from linefill.operators.sizing import tasks_for_rows, total
from linefill.operators.skew import (
    is_broadcastable,
    fits_uncompressed,
    bloom_prefilter,
    salted_join,
    split_by_bloom_filter,
)
from linefill.operators.slices import (
    SLICE_KEY,
    join_by_slice,
    flag_rows_by_slice,
    find_duplicate_keys_by_slice,
)
from linefill.session import with_shuffle_partitions
from linefill.sources.tables import Inputs
from linefill.storage.scratch import materialize
from linefill.validation.result import ValidationResult, row_digest, add_row_counts
from linefill.validation.rules import (
    Rule,
    is_non_blank,
    build_issue_list,
    explode_issues,
    restrict_rules,
    optional_number,
    required_number,
    sql_list,
    structure_errors,
)
from linefill.vocabulary import (
    DIRECTIONS,
    PRODUCTS,
    THROUGHPUT_HEADERS,
    THROUGHPUT_MEASURES,
    TRADE_TYPES,
)

SOURCE_COLUMNS = (*THROUGHPUT_HEADERS, "extra_columns")
# Must be unique within a delivery. Dates are compared as strings, so 2024-3-1 differs from 2024-03-01.
UNIQUE_KEY = (
    "date_label",
    "pipeline_label",
    "key_point_label",
    "product_label",
    "keyed_trade_type",
)
_DELIVERY_KEY = ["delivery_id", *UNIQUE_KEY]
# Context joined to each row: columns from its delivery and from its feed's contract.
_DELIVERY_CONTEXT_COLUMNS = (
    "delivery_id",
    "feed_id",
    "retrieved_at",
    "retrieved_on",
    "delivered_rows",
)
_CONTRACT_COLUMNS = (
    "report_style",
    "contract_company",
    "contract_pipeline",
    "usual_company",
    "usual_pipeline",
    "key_points",
    "benchmark_point",
    "line_name",
    "line_id",
    "alias_label",
    "alias_name",
)

# Writes the validated rows of the given deliveries and returns a DataFrame that reads them back.
RowWriter = Callable[[DataFrame, DataFrame], DataFrame]

_DUPLICATE_HEADERS_SQL = "array_distinct(filter(headers, header -> size(array_remove(headers, header)) < size(headers) - 1))"
STRUCTURE_RULES = (
    Rule(
        "duplicate_headers", "headers", "size(array_distinct(headers)) < size(headers)"
    ),
    Rule(
        "missing_headers",
        "headers",
        "size(array_except(required_headers, headers)) > 0",
    ),
    Rule("empty_file", "file", "delivered_rows = 0"),
)

_MONTH_YEAR_IN_RANGE = (
    "(month_number BETWEEN 1 AND 12 AND year_number BETWEEN 1000 AND 9999)"
)
_MONTH_YEAR_UNPARSEABLE = "(month_number IS NULL OR year_number IS NULL)"
DATE_RULES = (
    Rule("date_format", "date_text", "date IS NULL"),
    *restrict_rules(
        "date IS NOT NULL",
        [
            Rule("month_start", "date_text", "day(date) != 1"),
            Rule("future_date", "date_text", "date > retrieved_on"),
            Rule("month_year_type", "month_text", _MONTH_YEAR_UNPARSEABLE),
            Rule(
                "month_year_range",
                "month_text",
                f"NOT {_MONTH_YEAR_UNPARSEABLE} AND NOT {_MONTH_YEAR_IN_RANGE}",
            ),
            Rule(
                "month_year_match",
                "month_text",
                f"{_MONTH_YEAR_IN_RANGE} AND (month_number != month(date) OR year_number != year(date))",
            ),
        ],
    ),
)

LABEL_RULES = (
    Rule("company", "company", "company_label != contract_company"),
    Rule("pipeline", "pipeline_name", "pipeline_label != contract_pipeline"),
    Rule(
        "key_point",
        "key_point",
        "NOT IF(key_points IS NULL, key_point_label RLIKE '[A-Za-z0-9]', array_contains(key_points, key_point_label))",
    ),
    Rule(
        "product",
        "product",
        f"product_label != '' AND product_label NOT IN {sql_list(PRODUCTS)}",
    ),
    *restrict_rules(
        "NOT is_helper",
        [
            Rule("product_helper", "product", "product_label IN ('', 'total')"),
            Rule(
                "direction_of_flow",
                "direction_of_flow",
                f"direction_label NOT IN {sql_list(DIRECTIONS)}",
            ),
            Rule(
                "trade_type",
                "trade_type",
                f"trade_type_label NOT IN {sql_list(TRADE_TYPES)}",
            ),
        ],
    ),
)

MEASURE_RULES = restrict_rules(
    "NOT is_helper",
    [
        required_number("latitude", "latitude", "BETWEEN 0 AND 90"),
        required_number("longitude", "longitude", "BETWEEN -180 AND 0"),
        required_number("throughput", "throughput", ">= 0"),
        optional_number("volume_metric", "committed_volume", ">= 0"),
        optional_number("volume_metric", "uncommitted_volume", ">= 0"),
        optional_number("capacity_metric", "nameplate_capacity", "> 0"),
        optional_number("capacity_metric", "available_capacity", "> 0"),
        *restrict_rules(
            "report_style = 'total_row'",
            [required_number("available_capacity", "available_capacity", "> 0")],
        ),
        Rule(
            "reason_for_variance",
            "reason_for_variance",
            f"reason_for_variance != '' AND NOT {is_non_blank('reason_for_variance')}",
        ),
    ],
)

ROW_RULES = (*DATE_RULES, *LABEL_RULES, *MEASURE_RULES)
# Context rules compare a row with its delivery or contract. The rest only need to know whether it is a helper row.
_CONTEXT_RULES = tuple(
    rule
    for rule in ROW_RULES
    if rule.name
    in ("future_date", "company", "pipeline", "key_point", "available_capacity")
)
_CONTEXT_FREE_RULES = tuple(rule for rule in ROW_RULES if rule not in _CONTEXT_RULES)

# A *series* is a delivery's rows for one key point, product and year. Duplicates of a key always share a series.
_SERIES_HASH_SQL = (
    "xxhash64(delivery_id, key_point_label, product_label, year_label) AS series"
)
_YEAR_LABEL_SQL = "substring(date_label, 1, 4) AS year_label"
_IS_HELPER_CANDIDATE = "(key_point_label = 'system' OR product_label IN ('', 'total'))"

# Source column -> the column that holds its normalized text.
LABEL_COLUMNS = {
    "company": "company_label",
    "pipeline_name": "pipeline_label",
    "key_point": "key_point_label",
    "product": "product_label",
    "direction_of_flow": "direction_label",
    "trade_type": "trade_type_label",
}


def with_contract(deliveries: DataFrame, feed_contracts: DataFrame) -> DataFrame:
    """Join throughput deliveries to the contract columns needed to validate and publish their rows."""
    contracts = with_line_names(feed_contracts).withColumns(
        {
            "usual_company": normalize_whitespace("company"),
            "usual_pipeline": normalize_whitespace("pipeline_name"),
        }
    )
    renamed = contracts.withColumnsRenamed(
        {"company": "contract_company", "pipeline_name": "contract_pipeline"}
    )
    return deliveries.join(renamed, "feed_id").withColumn(
        "retrieved_on", utc_date("retrieved_at")
    )


def screen_deliveries(inputs: Inputs) -> DataFrame:
    """Return every throughput delivery with its contract, ``structure_errors`` and ``fatal`` flag.

    Only headers and row counts can cause fatal errors, so this reads no row contents and jobs can filter deliveries
    before the expensive row-level validation.
    """
    return (
        with_contract(inputs["deliveries"], inputs["feed_contracts"])
        .join(inputs.row_counts("throughput_rows"), "delivery_id", "left")
        .fillna({"delivered_rows": 0})
        .withColumn("structure_errors", structure_errors(STRUCTURE_RULES))
        .selectExpr(
            "* EXCEPT (headers, required_headers)",
            "structure_errors != '' AS fatal",
            f"array_join({_DUPLICATE_HEADERS_SQL}, ', ') AS duplicate_headers",
            "array_join(array_except(required_headers, headers), ', ') AS missing_headers",
        )
    )


def usable_deliveries(inputs: Inputs) -> DataFrame:
    """Return the screened deliveries that have no fatal errors."""
    return materialize(screen_deliveries(inputs).filter("NOT fatal"))


def current_deliveries(inputs: Inputs) -> DataFrame:
    """Return each feed's latest screened delivery that has no fatal errors."""
    return materialize(get_current_deliveries(screen_deliveries(inputs)))


def rows_of(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Return the raw rows of the given screened deliveries, joined to their delivery and contract context.

    Every delivery repeats its feed's contract. If that makes the lookup too large to broadcast, deliveries and
    contracts are joined separately, so that a long delivery history doesn't force a shuffle of all rows.
    """
    return _join_rows_with_context(inputs, *_build_context_lookups(deliveries))


def with_labels(rows: DataFrame) -> DataFrame:
    """Add the normalized labels, the ``UNIQUE_KEY`` and ``is_helper`` to rows already joined to their contract."""
    return rows.withColumns(_normalize_labels()).selectExpr("*", *_LABEL_DERIVED_EXPRS)


def with_errors(rows: DataFrame) -> DataFrame:
    """Add the labels, the parsed ``date``, each measure as ``<name>_number``, and ``errors`` from single-row rules."""
    labelled = with_columns_once(rows, _normalize_labels()).selectExpr(
        "*", *_LABEL_DERIVED_EXPRS
    )
    return with_columns_once(
        with_columns_once(labelled, _parse_typed_columns()),
        {"errors": build_issue_list(ROW_RULES)},
    )


def list_issues(inputs: Inputs, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation of ``rules`` across all deliveries in the ledger, even those with invalid headers.

    Only the columns referenced by these rules are read and parsed.
    """
    rows = with_labels(
        rows_of(inputs, materialize(screen_deliveries(inputs)))
    ).withColumns(_parse_typed_columns())
    return explode_issues(
        with_columns_once(rows, {"errors": build_issue_list(rules)}), "errors"
    )


def find_duplicate_keys(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find keys duplicated within a delivery in the output of ``rows_of``. Only key columns are read and shuffled."""
    return find_duplicate_keys_by_slice(
        with_labels(rows), deliveries, UNIQUE_KEY, with_last=True
    )


def judge_rows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Return the screened deliveries' rows with parsed values and ``errors``. Every row with a duplicate key fails."""
    return _apply_row_rules(inputs, rows_of(inputs, deliveries), deliveries)


def validate_source_rows(inputs: Inputs, deliveries: DataFrame) -> DataFrame:
    """Like ``judge_rows``, but return only the ID columns, source columns and ``errors``.

    If the context is too large to broadcast, it is joined to per-series aggregates instead of individual rows. Only
    rows in suspect series are then shuffled for the join. The rest can only fail context-free rules, so they are
    validated without a shuffle.
    """
    columns = ("delivery_id", "row_number", "feed_id", *SOURCE_COLUMNS)
    context, contracts = _build_context_lookups(deliveries)
    if fits_uncompressed(context):
        return _apply_row_rules(
            inputs, _join_rows_with_context(inputs, context, contracts), deliveries
        ).select(*columns, "errors")

    rows = inputs.numbered("throughput_rows", deliveries)
    labelled = with_columns_once(
        rows,
        _normalize_selected_labels("date_label", "key_point_label", "product_label"),
    )
    series_rows = labelled.selectExpr("*", _YEAR_LABEL_SQL).selectExpr(
        "*", _SERIES_HASH_SQL
    )
    suspect_rows, other_rows = split_by_bloom_filter(
        series_rows, _find_suspect_series(rows, deliveries), ["series"]
    )
    staged_rows = materialize(
        suspect_rows.select(*columns).withColumnRenamed("row_number", "row_no")
    )
    suspect_inputs = inputs.using(throughput_rows=staged_rows)
    validated_suspects = _apply_row_rules(
        suspect_inputs,
        _join_rows_with_context(suspect_inputs, context, contracts),
        deliveries,
    )

    derived_columns = _normalize_selected_labels(
        "direction_label", "trade_type_label"
    ) | {"is_helper": F.expr(_IS_HELPER_CANDIDATE)}
    parsed_rows = with_columns_once(
        with_columns_once(other_rows, derived_columns), _parse_typed_columns()
    )
    validated_others = with_columns_once(
        parsed_rows, {"errors": build_issue_list(_CONTEXT_FREE_RULES)}
    )
    return validated_others.select(*columns, "errors").union(
        validated_suspects.select(*columns, "errors")
    )


def accepted_rows(
    inputs: Inputs, deliveries: DataFrame, needed: str | None = None
) -> DataFrame:
    """Return the rows that pass validation.

    ``needed`` is a SQL predicate that filters out unneeded rows before validation. It must reference only the contract
    and the unique key, so that all duplicates of a key are kept or dropped together.
    """
    rows = rows_of(inputs, deliveries)
    if needed:
        rows = (
            with_labels(rows)
            .filter(needed)
            .drop(*_normalize_labels(), "is_helper", "keyed_trade_type")
        )
    return _with_errors_and_duplicate_flag(inputs, rows, deliveries).filter(
        "errors = '' AND NOT is_copy"
    )


def validate(
    inputs: Inputs,
    keep: Sequence[str] = SOURCE_COLUMNS,
    store: RowWriter | None = None,
    with_digest: bool = True,
) -> ValidationResult:
    """Validate every throughput delivery. Output rows hold their issues and the source or derived columns in ``keep``.

    Rows are written once, by ``store`` if given and otherwise to a scratch table. ``digest`` is the only column that
    doesn't compress, so jobs that neither record nor publish the result can leave it null with ``with_digest=False``.
    """
    screened = materialize(screen_deliveries(inputs))
    digest = (
        row_digest(SOURCE_COLUMNS) if with_digest else F.expr("bigint(NULL) AS digest")
    )
    validate_fn = (
        validate_source_rows if set(keep) <= set(SOURCE_COLUMNS) else judge_rows
    )
    validated = validate_fn(inputs, screened.filter("NOT fatal")).select("*", digest)
    id_columns = ["delivery_id", "row_number", "feed_id"]
    rows = validated.selectExpr(
        *id_columns, *keep, "errors", "'' AS warnings", "digest"
    )
    rows = store(rows, screened) if store else materialize(rows)
    delivery_results = add_row_counts(screened, rows).selectExpr(
        "*", "structure_errors AS errors", "'' AS warnings"
    )
    return ValidationResult(
        "throughput", SOURCE_COLUMNS, rows, materialize(delivery_results)
    )


def _build_context_lookups(deliveries: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the per-delivery context lookup, plus a per-feed contract lookup if a separate join is cheaper."""
    context = deliveries.select(*_DELIVERY_CONTEXT_COLUMNS, *_CONTRACT_COLUMNS)
    if not fits_uncompressed(context):
        contracts = materialize(
            context.select("feed_id", *_CONTRACT_COLUMNS).distinct()
        )
        if fits_uncompressed(contracts):
            return context.select(*_DELIVERY_CONTEXT_COLUMNS), contracts
    return context, None


def _join_rows_with_context(
    inputs: Inputs, context: DataFrame, contracts: DataFrame | None
) -> DataFrame:
    rows = join_by_slice(
        inputs.numbered("throughput_rows", context).drop("feed_id"), context
    )
    return rows if contracts is None else rows.join(F.broadcast(contracts), "feed_id")


def _apply_row_rules(
    inputs: Inputs, rows: DataFrame, deliveries: DataFrame
) -> DataFrame:
    errors_sql = (
        "IF(is_copy, concat_ws(',', nullif(errors, ''), 'duplicate_key:key'), errors)"
    )
    return _with_errors_and_duplicate_flag(inputs, rows, deliveries).withColumn(
        "errors", F.expr(errors_sql)
    )


def _find_suspect_series(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find series that repeat a month, match none of the ``deliveries``, or have a row whose result depends on context.

    Rows with the same labels are aggregated to their latest date and minimum capacity, so the aggregate fails one of
    the ``_CONTEXT_RULES`` whenever any of its rows does.
    """
    label_columns = ("company", "pipeline_name", "key_point", "product", "trade_type")
    summaries = (
        with_columns_once(rows, _normalize_selected_labels("date_label"))
        .withColumns(
            {
                "date": parse_iso_date("date_label"),
                "capacity": _parse_typed_columns()["available_capacity_number"],
            }
        )
        .groupBy(
            "delivery_id",
            F.expr("feed_id AS stated_feed_id"),
            *label_columns,
            F.expr(_YEAR_LABEL_SQL),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("bit_or(shiftleft(1, coalesce(month(date), 0))) AS months"),
            F.expr("max(date) AS date"),
            F.expr("min(coalesce(capacity, 0)) AS available_capacity_number"),
        )
        .withColumns(
            _normalize_selected_labels(
                "key_point_label", "product_label", "trade_type_label"
            )
        )
        .selectExpr("*", _SERIES_HASH_SQL)
    )
    context = deliveries.select(*_DELIVERY_CONTEXT_COLUMNS, *_CONTRACT_COLUMNS)
    # Slices are derived from the row number, so substitute the series hash to keep each series in one slice.
    validated_summaries = (
        join_by_slice(
            summaries.withColumn("row_number", F.col("series")), context, how="left"
        )
        .withColumns(_normalize_selected_labels("company_label", "pipeline_label"))
        .selectExpr("*", *_LABEL_DERIVED_EXPRS)
        .withColumn("errors", build_issue_list(_CONTEXT_RULES))
    )
    matches_context = f"coalesce(feed_id = stated_feed_id, false) AND errors = '' AND is_helper = {_IS_HELPER_CANDIDATE}"
    suspect_series = (
        validated_summaries.groupBy(*SLICE_KEY, "series", "keyed_trade_type")
        .agg(
            F.expr(
                f"bool_and({matches_context}) AND sum(row_count) = bit_count(bit_or(months)) AS is_plain"
            )
        )
        .filter("NOT is_plain")
        .select("series")
    )
    return with_shuffle_partitions(
        suspect_series,
        tasks_for_rows(rows, total(deliveries, "delivered_rows")),
        materialize,
    )


def _with_errors_and_duplicate_flag(
    inputs: Inputs, rows: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Apply ``with_errors`` and flag duplicates as ``is_copy``. If there are too many duplicate keys to broadcast, they
    are first resolved to row numbers using only the key columns, so that full rows are never shuffled by key.
    """
    duplicate_keys = find_duplicate_keys(rows, deliveries)
    key_counts = duplicate_keys.select(*_DELIVERY_KEY, "copies")
    if is_broadcastable(key_counts):
        return (
            with_errors(rows)
            .join(key_counts, _DELIVERY_KEY, "left")
            .selectExpr("*", "copies IS NOT NULL AS is_copy")
        )
    return with_errors(
        flag_rows_by_slice(
            rows,
            deliveries,
            _find_duplicate_rows(inputs, deliveries, duplicate_keys),
            "is_copy",
        )
    )


def _find_duplicate_rows(
    inputs: Inputs, deliveries: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return the slice key and row number of every row that has one of the ``duplicate_keys``.

    The first and last row numbers fully identify a pair, so only deliveries with larger duplicate groups are rescanned.
    """
    row_id_columns = (*SLICE_KEY, "row_number")
    first_and_last_sql = (
        "explode(array(first_row_number, last_row_number)) AS row_number"
    )
    pairs = duplicate_keys.filter("copies = 2").selectExpr(
        "delivery_id", first_and_last_sql
    )
    larger_groups = duplicate_keys.filter("copies > 2")
    deliveries_to_scan = materialize(
        deliveries.join(
            larger_groups.select("delivery_id").distinct(), "delivery_id", "left_semi"
        )
    )
    keys = with_labels(rows_of(inputs, deliveries_to_scan)).select(
        *UNIQUE_KEY, *row_id_columns
    )
    keys = materialize(bloom_prefilter(keys, larger_groups, _DELIVERY_KEY))
    group_rows = salted_join(
        keys, larger_groups, _DELIVERY_KEY, ["row_number"], "left_semi"
    )
    return (
        join_by_slice(pairs, deliveries.select(*_DELIVERY_CONTEXT_COLUMNS))
        .select(*row_id_columns)
        .union(group_rows.select(*row_id_columns))
    )


_LABEL_DERIVED_EXPRS = (
    "IF(report_style = 'system_row', key_point_label = 'system', product_label IN ('', 'total')) AS is_helper",
    "IF(report_style = 'benchmark_point', trade_type_label, '') AS keyed_trade_type",
)


@cache
def _normalize_labels() -> dict[str, Column]:
    return {
        "date_label": normalize_whitespace(
            "date_text", is_normalized_ascii("date_text")
        ),
        "company_label": normalize_whitespace(
            "company", F.expr("company = usual_company")
        ),
        "pipeline_label": normalize_whitespace(
            "pipeline_name", F.expr("pipeline_name = usual_pipeline")
        ),
        "key_point_label": normalize_whitespace(
            "key_point", is_normalized_ascii("key_point")
        ),
        "product_label": normalize_whitespace(
            "product", F.expr(f"product IN {sql_list(PRODUCTS)}")
        ),
        "direction_label": normalize_whitespace(
            "direction_of_flow", F.expr(f"direction_of_flow IN {sql_list(DIRECTIONS)}")
        ),
        "trade_type_label": normalize_whitespace(
            "trade_type", F.expr(f"trade_type IN {sql_list(TRADE_TYPES)}")
        ),
    }


def _normalize_selected_labels(*names: str) -> dict[str, Column]:
    return {name: _normalize_labels()[name] for name in names}


@cache
def _parse_typed_columns() -> dict[str, Column]:
    return {
        "date": parse_iso_date("date_text"),
        "month_number": parse_integer("month_text"),
        "year_number": parse_integer("year_text"),
        **{f"{name}_number": parse_number(name) for name in THROUGHPUT_MEASURES},
    }
