"""GeoParquet 1.1 tables, which GIS tools can read directly.

GeoParquet requires geometry column metadata in each file's footer, which Spark's writer can't add. Tasks therefore
write the files with ``pyarrow``, which must support the URI scheme of the output path.
"""

import json
import posixpath
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from linefill.storage.scratch import arrow_uri, hadoop_path, materialize
from linefill.storage.tables import StoredTable


@dataclass(frozen=True)
class GeoParquetTable(StoredTable):
    """A stored table whose ``geometry`` column holds WKB of a single geometry type, in EPSG:4326 degrees."""

    geometry_type: str = "Point"

    def write(self, df: DataFrame, load_id: int | None = None) -> None:
        """Write ``df`` as a new load. Files get their final name only once complete, so task retries are safe."""
        load_dir = self.folder(load_id or self.next_load())
        fs, success_marker = hadoop_path(self.spark, f"{load_dir}/_SUCCESS")
        fs.mkdirs(success_marker.getParent())
        uri = arrow_uri(self.spark, load_dir)
        template = f"part-{{:05}}-{uuid.uuid4()}.parquet"
        # When ``crs`` is omitted, GeoParquet defaults to longitude and latitude on the EPSG:4326 datum.
        column_metadata = {"encoding": "WKB", "geometry_types": [self.geometry_type]}
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_metadata},
        }
        footer = {"geo": json.dumps(geo_metadata)}

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (arrow_fs, path), writers = FileSystem.from_uri(uri), {}
            for batch in batches:
                for subdir in pc.unique(batch["subfolder"]).to_pylist():
                    partition_batch = batch.filter(
                        pc.equal(batch["subfolder"], subdir)
                    ).drop_columns("subfolder")
                    if subdir not in writers:
                        temp_path = f"{path}/_{uuid.uuid4().hex}"
                        schema = partition_batch.schema.with_metadata(footer)
                        writers[subdir] = pq.ParquetWriter(
                            temp_path, schema, filesystem=arrow_fs
                        )
                    writers[subdir].write_batch(partition_batch)
            for subdir, writer in writers.items():
                writer.close()
                arrow_fs.create_dir(posixpath.join(path, subdir))
                arrow_fs.move(
                    writer.where,
                    posixpath.join(
                        path, subdir, template.format(TaskContext.get().partitionId())
                    ),
                )
            yield from ()

        output_df = df.withColumn("subfolder", self.subfolder()).drop(
            *self.partition_by
        )
        materialize(output_df).mapInArrow(write_files, "written boolean").collect()
        fs.createNewFile(success_marker)


@F.arrow_udf(BinaryType())
def to_wkb(shapes: pa.Array, are_points: pa.Array) -> pa.Array:
    """Encode each list of polygons as a WKB MultiPolygon, or as a Point where ``are_points`` is true."""

    def pack_list(parts: list[bytes]) -> bytes:
        return struct.pack("<I", len(parts)) + b"".join(parts)

    def add_header(wkb_type: int, body: bytes) -> bytes:
        return struct.pack("<BI", 1, wkb_type) + body

    def encode(polygons: list, is_point: bool) -> bytes:
        positions = [
            [[struct.pack("<2d", *position) for position in ring] for ring in rings]
            for rings in polygons
        ]
        if is_point:
            return add_header(1, positions[0][0][0])
        return add_header(
            6,
            pack_list(
                [
                    add_header(3, pack_list(list(map(pack_list, rings))))
                    for rings in positions
                ]
            ),
        )

    return pa.array(
        (
            encode(shape.as_py(), flag.as_py())
            for shape, flag in zip(shapes, are_points)
        ),
        pa.binary(),
    )
