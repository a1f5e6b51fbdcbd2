"""Ingest folders of downloaded files into the ``landed_files`` and ``geo_layers`` tables.

If the path of the ``file_ranges`` table is given, large files are copied there in parallel as byte ranges. Their rows
then have empty inline content and reference the ranges by ``content_id``.
"""

import uuid
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.sources.byte_ranges import (
    WHOLE_FILE_BYTES_KEY,
    read_ranges,
    get_size_setting,
)
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import path_exists
from linefill.vocabulary import check_run_type

_URI_EXPR = "_metadata.file_path AS uri"


def scan_landing_folder(
    feeds: DataFrame,
    folder: str,
    run_type: str = "forced",
    run_id: str | None = None,
    landed_at: datetime | None = None,
    ranges_path: str | None = None,
) -> DataFrame:
    """Build the ``landed_files`` rows for one run by searching ``folder`` recursively for each feed's ``raw_filename``.

    Missing files get null bytes and empty files get zero bytes, so that validation can distinguish them.
    """
    run_columns = _run_columns(run_type, run_id, landed_at)
    spark = feeds.sparkSession
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    named_files = files.selectExpr(
        "*", _URI_EXPR, "substring_index(path, '/', -1) AS raw_filename"
    )
    contents = _load_contents(
        named_files.join(feeds, "raw_filename", "left_semi"), ranges_path
    )
    # The binaryFile source returns no row for an empty file, but the file still appears in inputFiles().
    filenames = {unquote(path.rpartition("/")[2]) for path in files.inputFiles()}
    listed_files = spark.createDataFrame(
        [(name, b"") for name in filenames], "raw_filename string, no_content binary"
    )
    return (
        feeds.join(listed_files, "raw_filename", "left")
        .join(contents, "raw_filename", "left")
        .withColumns(run_columns)
        .selectExpr(
            "shiftrightunsigned(xxhash64(run_id, feed_id, path), 1) AS file_id",
            "feed_id",
            "raw_filename",
            *run_columns,
            "coalesce(content, no_content) AS file_bytes",
            "content_id",
        )
    )


def append_landed_files(inputs: Inputs, landed_files: DataFrame) -> None:
    """Append a run to the ``landed_files`` table. Raises if the run already exists, to keep ``file_id`` unique."""
    path = inputs.path("landed_files")
    if path_exists(inputs.spark, path):
        if (
            existing_run := landed_files.select("run_id")
            .join(inputs["landed_files"], "run_id", "left_semi")
            .first()
        ):
            raise ValueError(f"The run {existing_run.run_id!r} has landed before.")
    landed_files.write.parquet(path, mode="append")


def scan_layer_files(
    spark: SparkSession,
    path: str,
    feed_id: int,
    geometry_role: str,
    provider: str,
    ranges_path: str | None = None,
    **run_metadata: str | datetime | None,
) -> DataFrame:
    """Read the GeoJSON files at ``path`` (file, folder or glob) as one pipeline's ``geo_layers`` rows, with run metadata.

    ``layer_id`` is a hash of the feed, role, provider and file name, so it is stable when a file is fetched again.
    """
    layer_columns = {
        "feed_id": F.lit(feed_id).cast("long"),
        "geometry_role": F.lit(geometry_role),
        "provider": F.lit(provider),
    }
    columns = layer_columns | _run_columns(**run_metadata)
    files = spark.read.load(path, "binaryFile").selectExpr("*", _URI_EXPR)
    return (
        _load_contents(files, ranges_path)
        .withColumns(columns)
        .selectExpr(
            f"shiftrightunsigned(xxhash64({', '.join(layer_columns)}, substring_index(path, '/', -1)), 1) AS layer_id",
            *columns,
            "try_validate_utf8(CAST(content AS string)) AS geojson",
            "content_id",
        )
    )


def upsert_layers(inputs: Inputs, layers: DataFrame) -> None:
    """Upsert layers into the ``geo_layers`` table by ``layer_id``."""
    if layers.groupBy("layer_id").count().filter("count > 1").first():
        raise ValueError(
            "Two of the files have the same name, and so would be the same layer."
        )
    if layers.join(inputs.or_empty("geo_layers"), "layer_id", "left_semi").isEmpty():
        layers.write.parquet(inputs.path("geo_layers"), mode="append")
    else:
        existing = inputs.spark.read.schema(layers.schema).parquet(
            inputs.path("geo_layers")
        )
        merged = layers.unionByName(existing.join(layers, "layer_id", "left_anti"))
        Outputs(inputs.spark, inputs.folder).export(
            "geo_layers.parquet", "parquet"
        ).replace(merged)


def _load_contents(files: DataFrame, ranges_path: str | None) -> DataFrame:
    """Return each file with its ``content`` and ``content_id``, first writing large files to ``ranges_path`` if given."""
    inline_files = files.selectExpr("*", "bigint(NULL) AS content_id")
    is_large = F.col("length") > get_size_setting(
        files.sparkSession, WHOLE_FILE_BYTES_KEY
    )
    large_files = (
        files.filter(is_large)
        .drop("content")
        .withColumn("content_id", F.xxhash64(F.lit(uuid.uuid4().hex), "path"))
    )
    if ranges_path is None or large_files.isEmpty():
        return inline_files
    read_ranges(large_files).write.parquet(ranges_path, mode="append")
    return inline_files.filter(~is_large).unionByName(
        large_files.withColumn("content", F.lit(b""))
    )


def _run_columns(
    run_type: str = "forced",
    run_id: str | None = None,
    landed_at: datetime | None = None,
) -> dict[str, Column]:
    check_run_type(run_type)
    return {
        "landed_at": F.lit(landed_at or datetime.now(UTC)),
        "run_id": F.lit(run_id or str(uuid.uuid4())),
        "run_type": F.lit(run_type),
    }
