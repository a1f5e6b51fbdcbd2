"""Export accepted throughput rows as CSV in their source layouts, for tools that expect the regulator's headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.functions.dates import parse_iso_date
from linefill.functions.numbers import parse_number
from linefill.operators.skew import broadcast_or_salted_join
from linefill.sources import csv_files
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import hadoop_path, materialize, move
from linefill.vocabulary import THROUGHPUT_HEADERS, THROUGHPUT_MEASURES

_ROW_ID_COLUMNS = ("feed_id", "row_number")
_HEADERS = THROUGHPUT_HEADERS | {name: name for name in _ROW_ID_COLUMNS}
_ROWS_PER_FILE = 50_000


class SourceLayoutFiles:
    """One directory of CSV files per distinct list of required headers, all replaced together.

    Spark's CSV writer supports only one schema per write, so the lines are formatted here instead. This lets a single
    write and a single read handle any number of layouts.
    """

    def __init__(self, outputs: Outputs):
        self._spark = outputs.spark
        self._files = outputs.table("files", "text", ("layout", "file"))
        self._manifest = outputs.manifest("manifest", "layout")

    def write(self, accepted_df: DataFrame, contracts_df: DataFrame) -> None:
        """Write the rows with their feed's required headers in order, followed by ``feed_id`` and ``row_number``."""
        values_sql = ", ".join(f"string({name})" for name in _HEADERS)
        rows_df = materialize(
            accepted_df.selectExpr(*_ROW_ID_COLUMNS, f"array({values_sql}) AS known")
        )
        feeds_df = materialize(
            _build_feed_layouts(
                contracts_df.join(rows_df.groupBy("feed_id").count(), "feed_id")
            )
        )
        lines_df = (
            broadcast_or_salted_join(rows_df, feeds_df, ["feed_id"])
            .withColumn("file", F.expr("pmod(xxhash64(feed_id, row_number), files)"))
            .selectExpr(
                "layout",
                "file",
                *_ROW_ID_COLUMNS,
                _csv_line_sql("transform(places, place -> get(known, int(place) - 1))"),
            )
        )
        layouts_df = feeds_df.select("layout", "headers", "files").distinct()
        header_df = layouts_df.selectExpr(
            "layout",
            "explode(sequence(0, files - 1)) AS file",
            _csv_line_sql("headers"),
        )
        sorted_df = (
            lines_df.unionByName(header_df, allowMissingColumns=True)
            .repartition("layout", "file")
            .sortWithinPartitions("layout", "file", *_ROW_ID_COLUMNS)
        )
        load_id = self._manifest.stage({self._files: sorted_df.drop(*_ROW_ID_COLUMNS)})
        fs, pattern = hadoop_path(
            self._spark, f"{self._files.folder(load_id)}/*/*/*.txt"
        )
        for path in (status.getPath().toString() for status in fs.globStatus(pattern)):
            move(self._spark, path, f"{path.removesuffix('.txt')}.csv")
        self._manifest.commit(load_id, layouts_df)

    def read(self) -> DataFrame:
        """Read all rows by header name, parsing ``date`` and the measures. Columns missing from a layout are null."""
        load_dir = self._files.folder(self._manifest.log.loads()[-1])
        binary_df = self._spark.read.load(
            load_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        files_df = csv_files.split_records(
            binary_df.selectExpr("xxhash64(path) AS file_id", "content AS file_bytes")
        )
        raw_df = csv_files.named_rows(files_df, _HEADERS, keep=["file_id"])
        typed_columns = {name: F.col(name).cast("bigint") for name in _ROW_ID_COLUMNS}
        typed_columns |= {name: parse_number(name) for name in THROUGHPUT_MEASURES}
        return raw_df.withColumns(
            typed_columns | {"date": parse_iso_date("date_text")}
        ).select(*_HEADERS, "date")


def _build_feed_layouts(feeds_df: DataFrame) -> DataFrame:
    """Derive each feed's CSV layout from its required headers and row ``count``.

    Returns the ``layout`` ID, the layout's number of ``files``, its ``headers``, and their 1-based positions among the
    known headers (``places``).
    """
    id_columns = F.lit(list(_ROW_ID_COLUMNS))
    known_headers = F.lit(list(_HEADERS.values()))
    layouts_df = (
        feeds_df.withColumn(
            "headers",
            F.concat(F.array_except("required_headers", id_columns), id_columns),
        )
        .withColumn(
            "places",
            F.transform(
                "headers", lambda header: F.array_position(known_headers, header)
            ),
        )
        .selectExpr(
            "feed_id",
            "count",
            "headers",
            "places",
            "left(sha2(to_json(headers), 256), 16) AS layout",
        )
    )
    file_counts_df = layouts_df.groupBy("layout").agg(
        F.expr(f"sum(count) DIV {_ROWS_PER_FILE} + 1 AS files")
    )
    return layouts_df.drop("count").join(file_counts_df, "layout")


def _csv_line_sql(fields_sql: str) -> str:
    """Return SQL that formats a string array as an RFC 4180 CSV ``line``, writing nulls as empty fields."""
    quoted_sql = """coalesce(IF(field RLIKE '[",\\r\\n]', '"' || replace(field, '"', '""') || '"', field), '')"""
    return f"array_join(transform({fields_sql}, field -> {quoted_sql}), ',') AS line"
