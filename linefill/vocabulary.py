"""Constants defined by the regulator: file headers, allowed label values and sheet layouts."""

from collections.abc import Mapping
from dataclasses import dataclass

# Version of the feed contracts that these values and the validation rules implement.
CONTRACT_VERSION = "2"

SOURCE_KINDS = ("throughput", "production", "rail")
# A refresh is triggered either manually or on a schedule.
RUN_TYPES = ("forced", "scheduled")

# Column of the throughput table -> header in the published CSV.
THROUGHPUT_HEADERS = {
    "date_text": "Date",
    "month_text": "Month",
    "year_text": "Year",
    "company": "Company",
    "pipeline_name": "Pipeline",
    "key_point": "Key Point",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "direction_of_flow": "Direction Of Flow",
    "trade_type": "Trade Type",
    "product": "Product",
    "throughput": "Throughput (1000 m3/d)",
    "committed_volume": "Committed Volumes (1000 m3/d)",
    "uncommitted_volume": "Uncommitted Volumes (1000 m3/d)",
    "nameplate_capacity": "Nameplate Capacity (1000 m3/d)",
    "available_capacity": "Available Capacity (1000 m3/d)",
    "reason_for_variance": "Reason For Variance",
}
THROUGHPUT_MEASURES = (
    "latitude",
    "longitude",
    "throughput",
    "committed_volume",
    "uncommitted_volume",
    "nameplate_capacity",
    "available_capacity",
)

# Allowed label values for throughput rows.
PRODUCTS = (
    "domestic heavy",
    "domestic light",
    "domestic light / ngl",
    "foreign light",
    "refined petroleum products",
    "total",
)
DIRECTIONS = ("north", "south", "east", "west")
TRADE_TYPES = ("import", "export", "intracanada", "intracanada / export")

# The production series that add up to the national total, in sheet order.
PRODUCTION_COMPONENTS = (
    "nl_light",
    "nl_heavy",
    "ont",
    "nb",
    "mb",
    "nwt",
    "sk_light",
    "sk_heavy",
    "ab_conv_light",
    "ab_conv_heavy",
    "ab_upgraded",
    "ab_non_upgraded",
    "bc_light",
    "bc_cond",
    "ab_cond",
    "ns_cond",
    "sk_cond",
)
PRODUCTION_MEASURES = (
    *PRODUCTION_COMPONENTS,
    "canada_total",
    "raw_mined_bitumen",
    "raw_in_situ_bitumen",
)

# A production workbook has one sheet per year, named with a two-digit year and this suffix; A2 holds the report date.
ANNUAL_SHEET_SUFFIX = "TABLE - cubic meters per day"


@dataclass(frozen=True)
class SheetLayout:
    """Location of the data table in one kind of workbook.

    ``headers`` maps each table column to its required normalized header. If ``column_span`` is set, only those sheet
    columns are read and any cell in them produces a row; otherwise only cells under ``headers`` do.
    """

    kind: str
    sheet: str
    header_row: int
    headers: Mapping[str, str]
    column_span: tuple[int, int] | None = None


PRODUCTION_SHEET = SheetLayout(
    kind="production",
    sheet="HIST - cubic meters per day",
    header_row=1,
    headers={"month_label": "month"}
    | {name: "on" if name == "ont" else name for name in PRODUCTION_MEASURES},
)
RAIL_SHEET = SheetLayout(
    kind="rail",
    sheet="CrudeOilExportsByRail",
    header_row=8,
    headers={
        "year_text": "year",
        "month_name": "month",
        "volume_m3_per_day": "volume_m3_per_day",
    },
    column_span=(2, 7),
)


def check_run_type(run_type: str) -> None:
    """Raise ``ValueError`` if ``run_type`` is not one of ``RUN_TYPES``."""
    if run_type not in RUN_TYPES:
        raise ValueError(
            f"The run type must be one of {', '.join(RUN_TYPES)}, not {run_type!r}."
        )
