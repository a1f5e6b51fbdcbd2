"""Write and read indexed web archives (WARC 1.1, ISO 28500).

Each record is a separate gzip member, and its index row holds the file, offset, length, URL and payload digest. Readers
select index rows, sort them and fetch adjacent records with a single range read, so they never scan a whole file.
Tasks open the files through ``pyarrow.fs``, which must therefore support the folder's URI scheme.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linefill.llm.documents import id_rank, text_or_empty
from linefill.llm.steps import split_batches_by_bytes
from linefill.operators.skew import salted_join, split_by_bloom_filter, task_count
from linefill.storage.scratch import arrow_uri, materialize

INDEX_SCHEMA = "file string, offset long, length long, page_id long, url string, record_type string, payload_digest string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, payload_digest string, "
    "payload binary"
)
# Smaller payloads are cheaper to store again than to reference from a revisit record.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
RECORDS_PER_FILE = 100_000
# Records at most MAX_GAP_BYTES apart share one read of up to MAX_RANGE_BYTES. Reads are also partitioned by that size.
MAX_GAP_BYTES = 64 << 10
MAX_RANGE_BYTES = 2 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write the pages to a new archive in ``folder``, which must not already contain one, and return its index.

    Reads only ``page_id``, ``url`` and ``html``; the payload is the UTF-8 encoded HTML. Payloads of at least
    ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest id becomes a response record and the others
    become revisit records. The archive is committed once its index is complete. Each file is renamed to its content
    hash once fully written, so task retries are idempotent.

    Every row becomes a record. Null HTML is treated as empty. Rows that tie for the smallest id are all responses, and
    null ids sort last. The index stores URLs unchanged; records store them percent-encoded, or ``about:blank`` if
    missing. Pages are never split across records, so each must fit in a task's memory. Empty input produces an empty
    index and no WARC files.
    """
    spark = pages.sparkSession
    records_uri = arrow_uri(spark, f"{folder}/records")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            yield pa.RecordBatch.from_pylist(
                _write_file(
                    records_uri, chain([first_row], rows), warc_date, file_bytes
                ),
                schema,
            )

    _build_records(pages).mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archive in ``folder`` with ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read one record for each of the ``index_rows``, with the columns of ``RECORD_SCHEMA``.

    All values come from the WARC files. A revisit has an empty payload, and its ``refers_to_record`` is the
    ``record_id`` of the response that stores the payload. A corrupt record fails the read.
    """
    records_uri = arrow_uri(index_rows.sparkSession, f"{folder}/records")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(records_uri)
        locations = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for file_name, rows in groupby(locations, itemgetter(0)):
            with file_system.open_input_file(f"{path}/{file_name}") as file:
                for start, end, spans in coalesce_ranges(row[1:] for row in rows):
                    data = memoryview(file.read_at(end - start, start))
                    members = (
                        data[offset - start : offset - start + length]
                        for offset, length in spans
                    )
                    yield pa.RecordBatch.from_pylist(
                        [
                            _parse_record(zlib.decompress(member, _GZIP_WBITS))
                            for member in members
                        ],
                        schema,
                    )

    spans = index_rows.select("file", "offset", "length")
    partitioned = spans.repartition(
        task_count(spans), "file", F.expr(f"offset DIV {MAX_RANGE_BYTES}")
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each of the ``index_rows``.

    Revisits are resolved to the payload of their response, which is looked up in the full index and need not be in
    ``index_rows``. Each such payload is read once, however many revisits reference it, and no other payloads are
    shuffled. URLs come from the records, null HTML is returned as an empty string, and empty input gives empty output.
    """
    responses, revisits = (
        index_rows.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = (
        read_index(index_rows.sparkSession, folder)
        .where("record_type = 'response'")
        .dropDuplicates(["payload_digest"])
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
    )
    # Materialize the payloads, or Spark estimates their size from the small index rows and might broadcast them.
    payloads = materialize(
        read_records(originals, folder).select("payload_digest", "payload")
    )
    headers = materialize(read_records(revisits, folder).drop("payload"))
    resolved = salted_join(headers, payloads, ["payload_digest"], ["record_id"])
    return (
        read_records(responses, folder)
        .unionByName(resolved)
        .selectExpr("page_id", "url", "string(payload) AS html")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``record_type``, and the ``payload_bytes`` and ``payload_digest`` of the full
    payload as read. For a revisit, ``refers_to`` is the original page, whose response must be in ``records``.
    """
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    metadata = materialize(
        records.selectExpr(
            "page_id", "record_type", "record_id", "refers_to_record", *payload_exprs
        )
    )
    responses = metadata.where("record_type = 'response'")
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "record_id", "refers_to_record"
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = salted_join(
        revisits, originals.distinct(), ["refers_to_record"], ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def coalesce_ranges(
    spans: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted ``(offset, length)`` spans into range reads, yielding ``(start, end, spans)`` for each read."""
    start, end, range_spans = 0, 0, []
    for offset, length in spans:
        if range_spans and (
            offset - end > MAX_GAP_BYTES or offset + length - start > MAX_RANGE_BYTES
        ):
            yield start, end, range_spans
            range_spans = []
        if not range_spans:
            start = offset
        end = offset + length
        range_spans.append((offset, length))
    if range_spans:
        yield start, end, range_spans


def _build_records(pages: DataFrame) -> DataFrame:
    """Add payload digests, record ids and, for revisits, the ``original``. Only duplicate payloads are shuffled."""
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        id_rank("page_id"),
        "url",
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    originals = (
        rows.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(
            F.expr("min(struct(rank, record_id, url)) AS original"),
            F.expr("max(rank) AS last_rank"),
        )
    )
    duplicated = materialize(
        originals.where("original.rank < last_rank").drop("last_rank")
    )
    if duplicated.isEmpty():
        return rows.withColumn(
            "original", F.lit(None).cast(duplicated.schema["original"].dataType)
        )
    candidates, unique = split_by_bloom_filter(rows, duplicated, ["digest"])
    joined = salted_join(
        materialize(candidates), duplicated, ["digest"], ["record_id"], "left"
    )
    with_originals = joined.withColumn(
        "original", F.expr("if(original.rank < rank, original, NULL)")
    )
    # Row order after a shuffle is nondeterministic, so sort to make a retried task write identical files.
    return with_originals.sortWithinPartitions("record_id").unionByName(
        unique, allowMissingColumns=True
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so a revisit can reference a record written by another task."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    folder_uri: str, rows: Iterator[dict], warc_date: str, file_bytes: int
) -> list[dict]:
    """Write rows to one WARC file until it reaches the size or record limit, and return their index entries."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    entries = []
    offset = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=MAX_RANGE_BYTES
    ) as file:
        for row in rows:
            record_type = "revisit" if row["original"] else "response"
            member = zlib.compress(
                _format_record(row, record_type, warc_date), 1, _GZIP_WBITS
            )
            file.write(member)
            content_hash.update(member)
            page_fields = {
                "page_id": row["page_id"],
                "url": row["url"],
                "payload_digest": row["digest"],
            }
            entries.append(
                {
                    "offset": offset,
                    "length": len(member),
                    "record_type": record_type,
                    **page_fields,
                }
            )
            offset += len(member)
            if offset >= file_bytes or len(entries) >= RECORDS_PER_FILE:
                break
    file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    file_system.move(temp_path, f"{folder}/{file_name}")
    return [{"file": file_name, **entry} for entry in entries]


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _format_record(row: dict, record_type: str, warc_date: str) -> bytes:
    original = row["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http_header.encode() + (b"" if original else row["payload"])
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _target_uri(original["url"]),
        "WARC-Refers-To-Date": original and warc_date,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2],
    }
