"""Single-machine reference readers, built on the standard library, used to verify the Spark readers."""

import csv
import io
import re
import unicodedata
import zipfile
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import urljoin
from xml.dom import minidom

import pyarrow.parquet as pq

from linefill.vocabulary import (
    PRODUCTION_SHEET,
    RAIL_SHEET,
    THROUGHPUT_HEADERS,
    SheetLayout,
)
from tests.building import InputFolderBuilder


def table(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def read_csv_records(content: bytes | None) -> list[list[str]] | None:
    try:
        text = content.decode("utf-8-sig").replace("\r\n", "\n")
    except (AttributeError, UnicodeDecodeError):
        return None
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_workbook_cells(content: bytes | None) -> list[tuple] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    cells = []
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        for cell in find_elements(parts_by_id[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            stored_type = cell.getAttribute("t")
            text = get_text(cell, "v") or get_text(cell, "t")
            text = shared_strings[int(text)] if stored_type == "s" else text
            cell_type = {
                "": "number",
                "n": "number",
                "d": "date",
                "b": "boolean",
                "e": "error",
            }.get(stored_type, "text")
            cells += (
                [(sheet.getAttribute("name"), int(row_no), col_no, cell_type, text)]
                if text
                else []
            )
    return cells


def extract_sheet_table(
    cells: list[tuple], layout: SheetLayout
) -> tuple[list[str], list[dict]]:
    """Return the headers and rows of a workbook's data sheet, with no rows if a required header is missing."""
    first_col, last_col = layout.column_span or (1, 20_000)
    grid = {
        (row, col): text
        for sheet, row, col, _, text in cells
        if sheet == layout.sheet and first_col <= col <= last_col
    }
    headers = {
        col: text
        for (row, col), text in sorted(grid.items())
        if row == layout.header_row
    }

    def normalize_header(header: str) -> str:
        if layout.kind == "production":
            return re.sub("[ -]", "_", header.strip().lower())
        return re.sub(
            "[()]",
            "",
            re.sub("[ \n]", "_", unicodedata.normalize("NFKD", header).strip().lower()),
        )

    col_by_header = {
        normalize_header(header): col for col, header in reversed(headers.items())
    }
    rows = []
    if col_by_header.keys() >= set(layout.headers.values()):
        for row_no in {row for row, _ in grid if row > layout.header_row}:
            values = {
                column: grid.get((row_no, col_by_header[header]))
                for column, header in layout.headers.items()
            }
            rows += (
                [{"row_no": row_no, **values}]
                if layout.column_span or any(values.values())
                else []
            )
    return list(headers.values()), rows


def build_ledger_from_landed_files(input_dir: str, path: Path) -> InputFolderBuilder:
    """Build an input folder with one delivery per landed file."""
    ledger = InputFolderBuilder(path)
    ledger.tables |= {
        name: table(input_dir, name) for name in ("feeds", "feed_contracts")
    }
    feed_kinds = {feed["feed_id"]: feed["kind"] for feed in ledger.tables["feeds"]}
    required_headers = {
        contract["feed_id"]: set(contract["required_headers"])
        for contract in ledger.tables["feed_contracts"]
    }
    for file in table(input_dir, "landed_files"):
        kind = feed_kinds[file["feed_id"]]
        headers = None
        rows = []
        if (
            kind == "throughput"
            and (records := read_csv_records(file["file_bytes"])) is not None
        ):
            headers, *records = records or [[]]
            if len(set(headers)) == len(headers) and required_headers[
                file["feed_id"]
            ] <= set(headers):
                for row_no, record in enumerate(records, start=2):
                    fields = dict(zip(headers, record))
                    rows.append(
                        {"row_no": row_no}
                        | {
                            c: fields.get(h) or None
                            for c, h in THROUGHPUT_HEADERS.items()
                        }
                    )
        if (
            kind != "throughput"
            and (cells := read_workbook_cells(file["file_bytes"])) is not None
        ):
            headers, rows = extract_sheet_table(
                cells, RAIL_SHEET if kind == "rail" else PRODUCTION_SHEET
            )
            for sheet, row_no, col_no, _, text in cells:
                ledger.cell(file["file_id"], sheet, text, row_no, col_no)
        ledger.add(
            "deliveries",
            **file,
            delivery_id=file["file_id"],
            retrieved_at=file["landed_at"],
            headers=headers,
        )
        for row in rows:
            ledger.add(
                f"{kind}_rows",
                delivery_id=file["file_id"],
                feed_id=file["feed_id"],
                **row,
            )
    return ledger


def find_file_link(page: str | None, url: str, extensions: list[str]) -> str | None:
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag: str, attrs: list) -> None:
            hrefs.extend(
                value
                for name, value in attrs
                if tag == "a" and name == "href" and value
            )

    LinkParser().feed(page or "")
    return next(
        (urljoin(url, href) for href in hrefs if href.endswith(tuple(extensions))), None
    )
