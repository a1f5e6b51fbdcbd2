"""Reconciliation audit: verifies that every delivered row is stored once and unchanged, as accepted or quarantined.

Fingerprints of delivered and stored rows are first summed per slice with opposite signs, which avoids shuffling the
rows. Only slices with a non-zero checksum are then compared row by row, in tasks of bounded size.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.operators.keys import union_by_name
from linefill.operators.sizing import tasks_for_rows, total
from linefill.operators.skew import broadcast_or_salted_join
from linefill.operators.slices import ROWS_PER_SLICE
from linefill.sources.tables import Inputs, source_columns
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import production, rail, throughput
from linefill.validation.quarantine import read_quarantine
from linefill.validation.records import ValidationRecords
from linefill.validation.workbooks import get_well_formed_workbooks
from linefill.vocabulary import PRODUCTION_SHEET, RAIL_SHEET, SOURCE_KINDS

# SQL condition for each type of row discrepancy. The first match takes precedence.
PROBLEM_CONDITIONS = {
    "lost": "accepted + quarantined = 0",
    "stray": "delivered = 0",
    "doubled": "accepted + quarantined > delivered",
    "altered": "differs",
}
_ROW_LOCATIONS = ("delivered", "accepted", "quarantined")
_SLICE_KEY = ("delivery_id", "row_slice")


@dataclass(frozen=True)
class Audit:
    """Audit result: ``slices`` holds row counts per slice, and ``findings`` each mismatched row with its ``problem``."""

    slices: DataFrame
    findings: DataFrame

    @classmethod
    def of(cls, inputs: Inputs, outputs: Outputs) -> "Audit":
        """Reconcile the stored records of every source kind with the input rows subject to validation."""
        readers = {
            "accepted": ValidationRecords(outputs).accepted,
            "quarantined": partial(read_quarantine, outputs),
        }
        stored_fingerprints = (
            _fingerprint_rows(read(kind), kind, location)
            for location, read in readers.items()
            for kind in SOURCE_KINDS
        )
        fingerprints = union_by_name(
            [_fingerprint_delivered_rows(inputs), *stored_fingerprints]
        )
        slices = materialize(_aggregate_checksums(fingerprints, *_SLICE_KEY))
        mismatched_slices = materialize(
            slices.filter("differs").selectExpr(
                *_SLICE_KEY, f"{' + '.join(_ROW_LOCATIONS)} AS sightings"
            )
        )
        candidate_rows = broadcast_or_salted_join(
            fingerprints, mismatched_slices, _SLICE_KEY, "left_semi"
        )
        candidate_rows = candidate_rows.repartition(
            tasks_for_rows(candidate_rows, total(mismatched_slices, "sightings")),
            *_SLICE_KEY,
        )
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in PROBLEM_CONDITIONS.items()
        )
        classified_rows = _aggregate_checksums(
            candidate_rows, *_SLICE_KEY, "row_number"
        ).selectExpr("*", f"CASE {when_clauses} END AS problem")
        return cls(
            slices,
            materialize(
                classified_rows.filter("problem IS NOT NULL").drop(
                    "row_slice", "differs"
                )
            ),
        )

    def per_delivery(self, deliveries: DataFrame, reports: DataFrame) -> DataFrame:
        """Return audit counts for each of ``deliveries`` and for any other delivery that has stored rows.

        A delivery is ``intact`` if it has no mismatched rows and its reported counts match the stored counts.
        """
        stored_count_exprs = {
            f"{location}_rows": f"sum({location})" for location in _ROW_LOCATIONS[1:]
        }
        problem_count_exprs = {
            f"{name}_rows": f"count_if(problem = '{name}')"
            for name in PROBLEM_CONDITIONS
        }
        summary = deliveries.select("delivery_id", "feed_id")
        for rows, count_exprs in (
            (self.slices, stored_count_exprs),
            (self.findings, problem_count_exprs),
        ):
            totals = rows.groupBy("delivery_id").agg(
                *(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items())
            )
            summary = summary.join(totals, "delivery_id", "full").fillna(
                0, list(count_exprs)
            )
        matches_report_expr = "accepted_rows <=> passed_rows AND quarantined_rows <=> rejected_rows AS as_reported"
        return (
            summary.join(reports, "delivery_id", "left")
            .selectExpr(*summary.columns, matches_report_expr)
            .selectExpr(
                "*", f"as_reported AND {' + '.join(problem_count_exprs)} = 0 AS intact"
            )
        )


def _fingerprint_delivered_rows(inputs: Inputs) -> DataFrame:
    """Fingerprint the data rows of all structurally valid deliveries."""
    workbooks = (
        get_well_formed_workbooks(inputs, layout)
        for layout in (PRODUCTION_SHEET, RAIL_SHEET)
    )
    well_formed_ids = union_by_name(
        df.select("delivery_id")
        for df in (throughput.usable_deliveries(inputs), *workbooks)
    )
    data_filters = {
        "throughput": "true",
        "production": production.HAS_DATA,
        "rail": rail.HOLDS_DATA,
    }
    rows_by_kind = {
        kind: inputs.numbered(f"{kind}_rows").filter(condition)
        for kind, condition in data_filters.items()
    }
    fingerprints = union_by_name(
        _fingerprint_rows(rows, kind, "delivered")
        for kind, rows in rows_by_kind.items()
    )
    return broadcast_or_salted_join(
        fingerprints, materialize(well_formed_ids), ["delivery_id"], "left_semi"
    )


def _fingerprint_rows(rows: DataFrame, kind: str, location: str) -> DataFrame:
    # CSV doesn't distinguish null from an empty string.
    values = ", ".join(f"coalesce({name}, '')" for name in source_columns(kind))
    return rows.selectExpr(
        "delivery_id",
        "row_number",
        f"row_number DIV {ROWS_PER_SLICE} AS row_slice",
        f"{_ROW_LOCATIONS.index(location)} AS place",
        f"xxhash64(row_number, {values}) AS fingerprint",
    )


def _aggregate_checksums(fingerprints: DataFrame, *key: str) -> DataFrame:
    """Compare checksums per key, summing the 32-bit halves separately to stay exact without slow decimal arithmetic."""
    count_exprs = (
        f"count_if(place = {index}) AS {location}"
        for index, location in enumerate(_ROW_LOCATIONS)
    )
    sign = f"IF(place = {_ROW_LOCATIONS.index('delivered')}, -1, 1)"
    halves = ("shiftright(fingerprint, 32)", f"fingerprint & {(1 << 32) - 1}")
    mismatch_expr = " OR ".join(f"sum({sign} * ({half})) != 0" for half in halves)
    return fingerprints.groupBy(*key).agg(
        *map(F.expr, (*count_exprs, f"{mismatch_expr} AS differs"))
    )
