"""Builders for small test input folders. All companies, pipelines, locations and figures are fictional."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from linefill.sources.tables import SCHEMAS
from linefill.vocabulary import (
    PRODUCTION_COMPONENTS,
    PRODUCTION_SHEET,
    RAIL_SHEET,
    THROUGHPUT_HEADERS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
HEADERS = {
    "throughput": list(THROUGHPUT_HEADERS.values()),
    "production": [
        header.replace("_", " ").title() for header in PRODUCTION_SHEET.headers.values()
    ],
    "rail": ["Year", "Month", "Volume\n(m³ per day)"],
}
COMPANY = "Prairie Carriers Ltd."
LINE = "Prairie TRUNK line"
ANNUAL_SHEET = "26TABLE - cubic meters per day"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def flow_row(month: int = 8, **overrides: str | None) -> dict:
    """Build a valid product row for a month in 2026."""
    row = {
        "date_text": f"2026-{month:02}-01",
        "month_text": str(month),
        "year_text": "2026",
        "company": COMPANY,
        "pipeline_name": LINE,
        "key_point": "ex-Border",
        "latitude": "49.5",
        "longitude": "-97.5",
        "direction_of_flow": "east",
        "trade_type": "export",
        "product": "domestic heavy",
        "throughput": "10",
        "available_capacity": "100",
    }
    return row | overrides


def helper_row(month: int = 8, **overrides: str | None) -> dict:
    """Build a summary row in which every column after the key point is null unless overridden."""
    null_columns = (
        "latitude",
        "longitude",
        "direction_of_flow",
        "trade_type",
        "product",
        "throughput",
        "available_capacity",
    )
    return flow_row(month, **(dict.fromkeys(null_columns) | overrides))


def production_row(month_label: str | None = "Jan-25", **overrides: str | None) -> dict:
    """Build a production row whose 17 components are each 1 and sum to its total."""
    return {
        "month_label": month_label,
        **dict.fromkeys(PRODUCTION_COMPONENTS, "1"),
        "canada_total": "17",
    } | overrides


def rail_row(year: str | None, month: str | None, volume: str | None) -> dict:
    return {"year_text": year, "month_name": month, "volume_m3_per_day": volume}


def square(x: float, y: float, side: float) -> list:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def polygon(*rings: list) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def point(*position: float) -> dict:
    return {"type": "Point", "coordinates": list(position)}


def make_csv_bytes(rows: Iterable[Mapping]) -> bytes:
    buffer = io.StringIO()
    records = ([row.get(name) for name in THROUGHPUT_HEADERS] for row in rows)
    csv.writer(buffer).writerows([HEADERS["throughput"], *records])
    return buffer.getvalue().encode()


def make_raw_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX archive from raw sheet data XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="tab{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="tab{n}" Target="/xl/worksheets/part{n}.xml"/>'
        for n in range(len(sheets))
    )
    rels_xml += f'<Relationship Id="texts" Type="{rels_namespace}/sharedStrings" Target="sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>"
        )
        for index, rows_xml in enumerate(sheets.values()):
            worksheet_xml = (
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/part{index}.xml", worksheet_xml)
    return buffer.getvalue()


def make_workbook(sheets: Mapping[str, Sequence[Sequence[str | None]]]) -> bytes:
    """Build an XLSX archive from rows of text, starting each sheet at A1."""

    def row_to_xml(row: Sequence[str | None]) -> str:
        cells = "".join(
            f'<c t="inlineStr"><is><t>{escape(text or "")}</t></is></c>' for text in row
        )
        return f"<row>{cells}</row>"

    return make_raw_workbook(
        {name: "".join(map(row_to_xml, rows)) for name, rows in sheets.items()}
    )


def make_production_workbook(
    rows: Iterable[Mapping], report_date: str = "2026-09-01"
) -> bytes:
    table = [
        HEADERS["production"],
        *([row.get(name) for name in PRODUCTION_SHEET.headers] for row in rows),
    ]
    return make_workbook(
        {ANNUAL_SHEET: [["Output"], [report_date]], PRODUCTION_SHEET.sheet: table}
    )


def make_rail_workbook(
    rows: Iterable[Mapping], label: str = "Last updated 2026-09-01"
) -> bytes:
    table = [[None, *row] for row in (HEADERS["rail"], *(row.values() for row in rows))]
    return make_workbook({RAIL_SHEET.sheet: [[label], *[[]] * 6, *table]})


class InputFolderBuilder:
    """Collects rows for the input tables. ``save`` writes all tables and can be called again after adding more rows."""

    def __init__(self, path: Path):
        self.path = path
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def add(self, table: str, **row: object) -> None:
        self.tables[table].append(row)

    def feed(self, kind: str, basin_id: int = 1) -> int:
        feed_id = len(self.tables["feeds"]) + 1
        source_fields = {
            "source_name": f"source_{feed_id}",
            "raw_filename": f"file_{feed_id}",
            "file_extensions": [".csv"],
        }
        self.add(
            "feeds", feed_id=feed_id, kind=kind, basin_id=basin_id, **source_fields
        )
        return feed_id

    def line(
        self,
        report_style: str = "benchmark_point",
        basin_id: int = 1,
        **overrides: object,
    ) -> int:
        contract = {
            "feed_id": self.feed("throughput", basin_id),
            "report_style": report_style,
            "company": COMPANY,
            "pipeline_name": LINE,
            "required_headers": HEADERS["throughput"],
            "benchmark_point": (
                "ex-Border" if report_style == "benchmark_point" else None
            ),
            "stock_reasons": ["As usual"],
        }
        self.add("feed_contracts", **(contract | overrides))
        return contract["feed_id"]

    def deliver(
        self,
        feed_id: int,
        rows: Iterable[Mapping],
        at: str = "2026-09-16",
        **overrides: object,
    ) -> int:
        kind = self.tables["feeds"][feed_id - 1]["kind"]
        delivery_id = len(self.tables["deliveries"]) + 1
        defaults = {
            "raw_filename": f"file_{feed_id}",
            "retrieved_at": parse_utc(at),
            "headers": HEADERS[kind],
        }
        self.add(
            "deliveries",
            delivery_id=delivery_id,
            feed_id=feed_id,
            **(defaults | overrides),
        )
        for row_no, row in enumerate(rows, start=9 if kind == "rail" else 2):
            self.add(
                f"{kind}_rows",
                **{
                    "delivery_id": delivery_id,
                    "row_no": row_no,
                    "feed_id": feed_id,
                    **row,
                },
            )
        return delivery_id

    def cell(
        self, delivery_id: int, sheet: str, text: str, row_no: int = 2, col_no: int = 1
    ) -> None:
        self.add(
            "sheet_cells",
            delivery_id=delivery_id,
            sheet=sheet,
            row_no=row_no,
            col_no=col_no,
            cell_text=text,
        )

    def land(
        self,
        feed_id: int,
        content: bytes | None,
        at: str = "2026-10-01",
        **overrides: object,
    ) -> int:
        file_id = len(self.tables["landed_files"]) + 1
        defaults = {
            "raw_filename": f"file_{feed_id}",
            "landed_at": parse_utc(at),
            "run_id": "run",
            "run_type": "forced",
        }
        self.add(
            "landed_files",
            file_id=file_id,
            feed_id=feed_id,
            file_bytes=content,
            **(defaults | overrides),
        )
        return file_id

    def layer(
        self,
        feed_id: int,
        role: str,
        geometries: Iterable[Mapping | None] | str | None,
        crs: str = "",
    ) -> int:
        if not isinstance(geometries, str | None):
            collection = {
                "type": "FeatureCollection",
                "features": [{"geometry": geometry} for geometry in geometries],
            }
            geometries = json.dumps(
                collection | ({"crs": {"properties": {"name": crs}}} if crs else {})
            )
        layer_id = len(self.tables["geo_layers"]) + 1
        layer_fields = {
            "geometry_role": role,
            "provider": "Atlas",
            "geojson": geometries,
        }
        self.add("geo_layers", layer_id=layer_id, feed_id=feed_id, **layer_fields)
        return layer_id

    def save(self) -> str:
        self.path.mkdir(exist_ok=True)
        for name, rows in self.tables.items():
            columns = (column.split() for column in SCHEMAS[name].split(", "))
            schema = pa.schema(
                [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), self.path / f"{name}.parquet"
            )
        return str(self.path)
