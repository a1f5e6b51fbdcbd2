"""Test the CSV, XLSX and HTML readers against standard-library reference readers. The malformed files are synthetic."""

from random import Random

import pytest

from linefill.plans import files
from linefill.sources.pages import decode_entities, resolve_url
from linefill.storage.outputs import Outputs
from linefill.vocabulary import PRODUCTION_SHEET, RAIL_SHEET, THROUGHPUT_HEADERS
from tests import plain_readers
from tests.building import (
    HEADERS,
    InputFolderBuilder,
    flow_row,
    helper_row,
    make_raw_workbook,
    make_workbook,
)
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_csv_rows,
    collect_by_key,
    collect_tuples,
)


@pytest.fixture(scope="module")
def plainly_read(data_dir, tmp_path_factory):
    return plain_readers.build_ledger_from_landed_files(
        data_dir, tmp_path_factory.mktemp("ledger")
    ).tables


def assert_matches_records(actual_df, expected_rows):
    columns = ["delivery_id", *actual_df.columns[1:]]
    assert expected_rows
    assert_same_rows(
        collect_tuples(actual_df),
        [tuple(row[name] for name in columns) for row in expected_rows],
    )


@pytest.mark.parametrize(
    ("read", "table"),
    [
        (files.read_throughput_csv, "throughput_rows"),
        (files.read_production_sheets, "production_rows"),
        (files.read_rail_sheets, "rail_rows"),
    ],
)
def test_generated_file_rows_match_reference_readers(
    spark, data_dir, plainly_read, read, table
):
    assert_matches_records(read(spark, data_dir), plainly_read[table])


def test_generated_workbook_cells_match_reference_reader(spark, data_dir):
    landed_files = plain_readers.table(data_dir, "landed_files")
    expected_cells = [
        (file["file_id"], *cell)
        for file in landed_files
        for cell in plain_readers.read_workbook_cells(file["file_bytes"]) or ()
    ]
    assert_same_rows(
        collect_tuples(files.read_workbook_cells(spark, data_dir)), expected_cells
    )


def test_generated_page_links_match_reference_reader(spark, data_dir):
    extensions = {
        feed["feed_id"]: feed["file_extensions"]
        for feed in plain_readers.table(data_dir, "feeds")
    }
    pages = plain_readers.table(data_dir, "landing_pages")
    expected_links = {
        page["page_id"]: plain_readers.find_file_link(
            page["html"], page["url"], extensions[page["feed_id"]]
        )
        for page in pages
    }
    assert (
        collect_by_key(
            files.discover_file_links(spark, data_dir), "page_id", "file_url"
        )
        == expected_links
    )


def test_csv_reader_handles_edge_cases_and_skips_invalid_files(
    spark, folder, output_dir, tmp_path
):
    feed_id = folder.line(required_headers=["Date", "Product"])
    edge_case_csv = (
        '﻿\r\n"Product",Note,Date\r\n\r\n"a, ""b""\r\nc",x, padded \r\nshort\n"",,\n'
        f'24" pipe,x,"quoted"tail,surplus\n \n"{"long, " * 20_000}",,\n"never closed,\nx'
    )
    expected = {
        folder.land(feed_id, edge_case_csv.encode()): (3, 7, None),
        folder.land(feed_id, None): (0, 0, "file_missing"),
        folder.land(feed_id, "Date,Product\né,x".encode("latin-1")): (
            0,
            0,
            "file_unreadable",
        ),
        folder.land(feed_id, b""): (0, 0, "missing_headers,empty_file"),
        folder.land(feed_id, b"Date,Date,product,\n\n"): (
            4,
            0,
            "duplicate_headers,missing_headers,empty_file",
        ),
    }
    input_dir = folder.save()
    checks_df = files.check_csv_files(spark, input_dir)
    assert (
        collect_by_key(checks_df, "file_id", "header_count", "record_count", "rules")
        == expected
    )
    reference_rows = plain_readers.build_ledger_from_landed_files(
        input_dir, tmp_path
    ).tables["throughput_rows"]
    assert_matches_records(
        files.read_throughput_csv(spark, input_dir, output_dir), reference_rows
    )
    skipped_df = (
        Outputs(spark, output_dir).table("reports/skipped_csv_files", "json").latest()
    )
    assert collect_by_key(skipped_df, "file_id", "rules").keys() == {2, 3, 4, 5}


def test_reads_all_cell_types_and_reports_unreadable_workbooks(
    spark, folder, output_dir
):
    rows_xml = """
        <row r="3">
          <c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3"/><c t="b"><v>1</v></c>
          <c r="AB3" t="str"><f>A3</f><v>a_x000D_b_x005F_x000D_</v></c>
        </row>
        <row><c><f>1+1</f><v>46261</v></c><c t="e"><v>#REF!</v></c><c t="d"><v>2026-09-13</v></c></row>"""
    shared_strings = "<si><r><t> R&amp;</t></r><r><t>D </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    valid_workbook = make_raw_workbook({"A & B": rows_xml, "Empty": ""}, shared_strings)
    feed_id = folder.feed("rail")
    malformed_workbook = make_raw_workbook(
        {"Good": rows_xml, "Bad": "<row>"}, shared_strings
    )
    for content in (
        valid_workbook,
        valid_workbook[:-40],
        b"<html>Try again</html>",
        malformed_workbook,
        None,
    ):
        folder.land(feed_id, content)
    assert_same_rows(
        collect_tuples(files.read_workbook_cells(spark, folder.save(), output_dir)),
        [
            (1, "A & B", 3, 1, "text", " R&D "),
            (1, "A & B", 3, 4, "boolean", "1"),
            (1, "A & B", 3, 28, "text", "a\rb_x000D_"),
            (1, "A & B", 4, 1, "number", "46261"),
            (1, "A & B", 4, 2, "error", "#REF!"),
            (1, "A & B", 4, 3, "date", "2026-09-13"),
        ],
    )
    report_df = (
        Outputs(spark, output_dir)
        .table("reports/unreadable_workbooks", "json")
        .latest()
    )
    assert collect_by_key(report_df, "file_id", "problem") == dict.fromkeys(
        [2, 3, 4], "file_unreadable"
    ) | {5: "file_missing"}


def test_out_of_range_row_number_or_string_index_makes_workbook_unreadable(
    spark, folder, output_dir
):
    feed_id = folder.feed("rail")
    for row_no, string_index in (("9" * 20, 0), ("-1", 0), ("1", -1), ("1", 0)):
        row_xml = f'<row r="{row_no}"><c t="s"><v>{string_index}</v></c></row>'
        folder.land(feed_id, make_raw_workbook({"S": row_xml}, "<si><t>x</t></si>"))
    assert collect_by_key(
        files.read_workbook_cells(spark, folder.save(), output_dir),
        "file_id",
        "cell_text",
    ) == {4: "x"}
    assert (
        Outputs(spark, output_dir)
        .table("reports/unreadable_workbooks", "json")
        .latest()
        .count()
        == 3
    )


def test_spark_job_count_does_not_scale_with_layout_count(spark, tmp_path):
    def run_and_count_jobs(layout_count):
        folder = InputFolderBuilder(tmp_path / f"input_{layout_count}")
        output_dir = tmp_path / f"output_{layout_count}"
        for i in range(60):
            layout = Random(i % layout_count).sample(
                HEADERS["throughput"], len(HEADERS["throughput"])
            )
            folder.deliver(
                folder.line(required_headers=layout), [flow_row(throughput=str(i))]
            )
        spark.sparkContext.setJobGroup(job_group := f"{layout_count} layouts", "")
        round_trip_df = files.validated_zone_read_back(
            spark, folder.save(), str(output_dir)
        )
        throughput_by_feed = collect_by_key(round_trip_df, "feed_id", "throughput")
        spark.sparkContext.setJobGroup("other", "")
        assert throughput_by_feed == {i + 1: i for i in range(60)}
        written_headers = {
            int(row["feed_id"]): list(row)[:-2]
            for row in read_csv_rows(str(output_dir))
        }
        assert written_headers == {
            contract["feed_id"]: contract["required_headers"]
            for contract in folder.tables["feed_contracts"]
        }
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert run_and_count_jobs(60) <= run_and_count_jobs(2) + 2


def test_sheets_are_read_by_header_within_their_region(spark, folder, output_dir):
    header = [
        "Year",
        "Month",
        "Volume (m3 per day)",
        "Year",
        "Year",
        "Note",
        None,
        "Month",
    ]
    rows = [
        ["outside", "May", "1", "2025", "1999"],
        ["outside"],
        [None, None, None, None, None, "footnote"],
    ]
    feed_id = folder.feed("rail")
    folder.land(feed_id, make_workbook({RAIL_SHEET.sheet: [*[[]] * 7, header, *rows]}))
    folder.land(
        feed_id, make_workbook({RAIL_SHEET.sheet: [*[[]] * 7, header[:3], *rows]})
    )
    folder.land(
        feed_id, make_workbook({PRODUCTION_SHEET.sheet: [*[[]] * 7, header, *rows]})
    )
    rail_df = files.read_rail_sheets(spark, folder.save(), output_dir)
    assert_same_rows(
        collect_tuples(rail_df), [(1, 9, "2025", "May", "1"), (1, 11, None, None, None)]
    )
    report_df = (
        Outputs(spark, output_dir)
        .table("reports/skipped_rail_workbooks", "json")
        .latest()
    )
    assert collect_by_key(report_df, "file_id", "missing_headers") == {
        2: ["year"],
        3: ["year", "month", "volume_m3_per_day"],
    }


def test_csv_round_trip_preserves_edge_case_values(spark, folder):
    reasons = [
        'a,"b"\r\nc',
        " padded\t",
        "back\\slash\\",
        '"',
        "#hash",
        "lone\rreturn",
        "NULL",
        "end\n",
        "",
        'x\\"y',
    ]
    rows = [
        flow_row(key_point=f" Point\n{i}", reason_for_variance=reason)
        for i, reason in enumerate(reasons)
    ]
    rows.append(helper_row(throughput="n/a", reason_for_variance=" "))
    short_layout = [
        "Filing.Note",
        *reversed(
            [header for header in HEADERS["throughput"] if "Capacity" not in header]
        ),
    ]
    for layout in (list(THROUGHPUT_HEADERS.values()), short_layout):
        folder.deliver(folder.line(required_headers=layout), rows, headers=layout)
    round_trip_df = files.validated_zone_read_back(spark, folder.save())
    assert round_trip_df.count() == 2 * len(rows)
    assert_matches_reference_sql(
        round_trip_df, "validated_zone_read_back", str(folder.path)
    )


def test_link_discovery_only_matches_anchor_hrefs(spark, folder, output_dir):
    non_matching_html = """
        <!-- <a href="comment.csv"> --><script>a = '<a href="script.csv">'</script><area href="area.csv">
        <img alt='<a href="alt.csv">'><a data-href="lazy.csv" title='href="title.csv"' href="#">
        <a href="upper.CSV"><a href="query.csv?v=2"><abbr href="abbr.csv"> 1 < 2 """
    expected_urls = {
        non_matching_html: None,
        None: None,
        f'<a href="&#{"9" * 5000};"><a href="/after.csv">': "https://data.example/after.csv",
        non_matching_html
        + '<A title="1 > 0"\n HREF = ../first.csv><a href="second.csv">': "https://data.example/first.csv",
        "<a href='?x=1&amp;copy=2&reg=3&#38;f=é&#46;csv'>": "https://data.example/en/page?x=1&copy=2&reg=3&f=é.csv",
    }
    feed_id = folder.feed("throughput")
    for page_id, html in [*enumerate(expected_urls), (0, non_matching_html)]:
        folder.add(
            "landing_pages",
            page_id=page_id,
            feed_id=feed_id,
            url="https://data.example/en/page",
            html=html,
        )
    links_df = files.discover_file_links(spark, folder.save(), output_dir)
    assert collect_by_key(links_df, "page_id", "file_url") == dict(
        enumerate(expected_urls.values())
    )
    assert (
        Outputs(spark, output_dir)
        .table("reports/pages_without_link", "json")
        .latest()
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("target", "absolute"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g//h i", "http://a/b/c/g//h i"),
        ("https://z/x/../g", "https://z/g"),
    ],
)
def test_resolve_url_follows_rfc_3986(target, absolute):
    assert resolve_url("http://a/b/c/d;p?q", target) == absolute


def test_entities_are_decoded_once():
    assert decode_entities("a&amp;amp;b&#x2F;c&notes;d&copy") == "a&amp;b/c&notes;d©"
