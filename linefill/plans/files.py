"""Jobs that read raw files, landing pages and workbook cells. An invalid input is reported without failing the rest."""

from pyspark.sql import DataFrame, SparkSession

from linefill import intake
from linefill.functions.dates import parse_report_date
from linefill.functions.headers import header_names
from linefill.ledger import get_deliveries_by_kind, with_previous_delivery
from linefill.operators.keys import union_by_name
from linefill.sources.csv_files import one_per_file
from linefill.sources.pages import extract_link_targets, with_file_link
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.storage.source_layouts import SourceLayoutFiles
from linefill.validation import production, rail, throughput
from linefill.vocabulary import PRODUCTION_SHEET, RAIL_SHEET, SOURCE_KINDS, SheetLayout


def check_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the structure of each landed throughput CSV before row-level validation."""
    return _csv_structure(intake.open_throughput_files(Inputs(spark, input_dir)))


def read_throughput_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read throughput CSVs of any header layout into one table of numbered string rows, and report skipped files."""
    raw_df = materialize(intake.open_throughput_files(Inputs(spark, input_dir)))
    skipped_df = _csv_structure(raw_df.filter("structure_errors != ''"))
    Outputs(spark, output_dir).table("reports/skipped_csv_files", "json").write(
        skipped_df
    )
    return intake.throughput_rows(raw_df).drop("extra_columns")


def read_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of each landed workbook, and report unreadable workbooks."""
    inputs = Inputs(spark, input_dir)
    cells_df = intake.cells_of(
        inputs, intake.files_of_kind(inputs, "production", "rail")
    )
    unreadable_df = cells_df.filter("problem IS NOT NULL").select("file_id", "problem")
    Outputs(spark, output_dir).table("reports/unreadable_workbooks", "json").write(
        unreadable_df
    )
    return cells_df.filter("problem IS NULL").drop("problem")


def read_production_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the history sheet of each landed production workbook by header name, and report skipped workbooks."""
    return _read_sheets(
        Inputs(spark, input_dir), Outputs(spark, output_dir), PRODUCTION_SHEET
    )


def read_rail_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the data region below the title block of each landed rail workbook, and report skipped workbooks."""
    return _read_sheets(
        Inputs(spark, input_dir), Outputs(spark, output_dir), RAIL_SHEET
    )


def normalize_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize delivered headers to column names using the rules for each source kind, and flag duplicate names."""
    inputs = Inputs(spark, input_dir)
    normalized_df = union_by_name(
        get_deliveries_by_kind(inputs, kind).withColumn(
            "names", header_names("headers", kind)
        )
        for kind in SOURCE_KINDS
    )
    return (
        normalized_df.selectExpr(
            "*",
            "filter(names, (name, index) -> array_position(names, name) <= index) AS repeats",
        )
        .selectExpr(
            "delivery_id",
            "repeats",
            "posexplode(arrays_zip(headers, names)) AS (index, pair)",
        )
        .selectExpr(
            "delivery_id",
            "index + 1 AS position",
            "pair.headers AS header",
            "pair.names AS name",
            "coalesce(array_contains(repeats, pair.names), false) AS repeated",
        )
    )


def header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift: return the headers added or removed between consecutive readable deliveries of each feed."""
    readable_df = (
        Inputs(spark, input_dir)["deliveries"]
        .filter("headers IS NOT NULL")
        .selectExpr(
            "feed_id",
            "delivery_id",
            "retrieved_at",
            "struct(delivery_id, headers) AS now",
        )
    )
    changes_expr = """
        inline(concat(
            transform(array_except(now.headers, before.headers), header -> struct(header, 'added' AS change)),
            transform(array_except(before.headers, now.headers), header -> struct(header, 'removed' AS change))))"""
    return (
        with_previous_delivery(readable_df, "now", "before")
        .selectExpr(
            "feed_id",
            "delivery_id",
            "before.delivery_id AS previous_delivery_id",
            changes_expr,
        )
        .filter("header IS NOT NULL")
    )


def validated_zone_read_back(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed's current accepted rows as CSV in its source layout, and read them back as one typed table."""
    inputs = Inputs(spark, input_dir)
    files = SourceLayoutFiles(
        Outputs(spark, output_dir).below("validated/throughput_csv")
    )
    files.write(
        throughput.accepted_rows(inputs, throughput.current_deliveries(inputs)),
        inputs["feed_contracts"],
    )
    return files.read().selectExpr(
        "feed_id",
        "row_number",
        "date",
        "key_point",
        "trade_type",
        "product",
        "latitude",
        "longitude",
        "throughput",
        "committed_volume",
        "uncommitted_volume",
        "available_capacity",
        "reason_for_variance",
    )


def discover_file_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the data file URL from each fetched landing page, and report pages without one."""
    inputs = Inputs(spark, input_dir)
    pages_df = with_file_link(
        extract_link_targets(inputs["landing_pages"]).join(inputs["feeds"], "feed_id")
    )
    links_df = materialize(
        pages_df.select("page_id", "feed_id", "url", "file_url").distinct()
    )
    missing_link_df = links_df.filter("file_url IS NULL").drop("file_url")
    Outputs(spark, output_dir).table("reports/pages_without_link", "json").write(
        missing_link_df
    )
    return links_df.drop("url")


def parse_report_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse a report date from each workbook cell: an Excel serial number, a timestamp or a date in free text."""
    df = Inputs(spark, input_dir)["sheet_cells"]
    return df.select(
        "delivery_id",
        "sheet",
        "row_no",
        "col_no",
        parse_report_date("cell_text").alias("report_date"),
    )


def production_report_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each production workbook's annual sheet, parse its report date and validate it against the data."""
    return production.screen_deliveries(Inputs(spark, input_dir)).select(
        "delivery_id",
        "feed_id",
        "report_sheet",
        "report_label",
        "report_date",
        "latest_data_month",
        "problem",
    )


def rail_update_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each rail workbook's update label and parse its date."""
    inputs = Inputs(spark, input_dir)
    deliveries_df = get_deliveries_by_kind(inputs, "rail").select(
        "delivery_id", "feed_id"
    )
    return deliveries_df.join(rail.extract_update_labels(inputs), "delivery_id", "left")


def _csv_structure(raw_df: DataFrame) -> DataFrame:
    return one_per_file(raw_df).selectExpr(
        "file_id",
        "feed_id",
        "greatest(size(headers), 0) AS header_count",
        "delivered_rows AS record_count",
        "nullif(regexp_replace(structure_errors, ':[^,]*', ''), '') AS rules",
        "structure_errors != '' AS fatal",
    )


def _read_sheets(inputs: Inputs, outputs: Outputs, layout: SheetLayout) -> DataFrame:
    workbooks = intake.OpenWorkbooks.of(inputs, layout)
    skipped_df = workbooks.structure().filter("problem IS NOT NULL")
    outputs.table(f"reports/skipped_{layout.kind}_workbooks", "json").write(skipped_df)
    return workbooks.rows()
