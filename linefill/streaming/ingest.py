"""Streaming validation of whole files and of individual throughput records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill import intake
from linefill.facts.published import ValidatedSources
from linefill.operators.keys import union_by_name
from linefill.operators.skew import broadcast_or_salted_join
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.streaming.journal import Journal
from linefill.streaming.runner import catch_up
from linefill.validation import throughput
from linefill.validation.records import ValidationRecords

# Rows from the same delivery and micro-batch are counted or deferred as a unit.
_DELIVERY_BATCH_KEY = ["delivery_id", "batch_id"]


def stream_ingest_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Read, validate and record each CSV and XLSX file exactly once as it lands. Return one row per file.

    Files can arrive out of order, so each is validated independently, without comparing row counts with earlier files.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/ingest_files")
    file_manifest = outputs.manifest("files", "file_id")

    def ingest_batch(landed_files: DataFrame, _batch_id: int) -> None:
        batch_inputs = intake.as_deliveries(inputs.using(landed_files=landed_files))
        records = ValidationRecords(outputs)
        validations = ValidatedSources.of(
            batch_inputs, keep=throughput.SOURCE_COLUMNS, store=records.store_judged
        )
        verdicts = records.write(validations, batch_inputs, compare_counts=False)
        summary_columns = ("total_rows", "passed_rows", "rejected_rows", "fatal")
        file_manifest.replace(
            verdicts.selectExpr("delivery_id AS file_id", "feed_id", *summary_columns),
            {},
        )

    catch_up(journal(inputs, outputs, "landed_files").capture(), outputs, ingest_batch)
    return file_manifest.entries().drop("load")


def stream_validate_throughput(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Validate throughput records as they arrive, retracting an accepted row if a duplicate arrives later.

    Lateness is unbounded, so per-key state can never expire. It is therefore stored as a Parquet table of counts per
    batch and key rather than in executor state, and each batch reads only the counts of the deliveries it affects.
    Rows without a ledger entry are deferred, then reprocessed by the first run that finds one.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/validate_throughput")
    key_counts_table = outputs.table("key_tallies")
    deferred_table = outputs.table("without_ledger_entry")
    parts_manifest = outputs.manifest("parts", *_DELIVERY_BATCH_KEY)
    counts_manifest = outputs.manifest("counts", "delivery_id")
    deliveries = materialize(
        throughput.with_contract(inputs["deliveries"], inputs["feed_contracts"])
    )
    key = ["delivery_id", *throughput.UNIQUE_KEY]

    def process_records(records: DataFrame) -> None:
        known_deliveries = deliveries.selectExpr("delivery_id", "true AS counted")
        entries = materialize(
            records.select(*_DELIVERY_BATCH_KEY)
            .distinct()
            .join(known_deliveries, "delivery_id", "left")
        )
        key_counts = (
            throughput.with_errors(
                broadcast_or_salted_join(
                    records.drop("feed_id"), deliveries, ["delivery_id"]
                )
            )
            .groupBy(*key, "batch_id")
            .agg(
                F.expr("count(*) AS copies"), F.expr("count_if(errors != '') AS faulty")
            )
        )
        unmatched_records = broadcast_or_salted_join(
            records, deliveries, ["delivery_id"], "left_anti"
        )
        load = parts_manifest.stage(
            {key_counts_table: key_counts, deferred_table: unmatched_records}
        )
        partial_counts = [key_counts_table.scan([load], key_counts.schema)]
        if parts_manifest.exists():
            prior_entries = parts_manifest.entries().join(
                entries.filter("counted"), "delivery_id", "left_semi"
            )
            partial_counts.append(
                parts_manifest.read(
                    key_counts_table,
                    key_counts.schema,
                    prior_entries.join(entries, _DELIVERY_BATCH_KEY, "left_anti"),
                )
            )
        # Write the counts before committing: if the job stops between the two steps, the same rows are reprocessed.
        counts_manifest.replace(_count_rows(union_by_name(partial_counts), key), {})
        parts_manifest.commit(load, entries)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        process_records(records.withColumn("batch_id", F.lit(batch_id)))

    if parts_manifest.exists():
        ready_entries = materialize(
            parts_manifest.entries()
            .filter("counted IS NULL")
            .join(deliveries, "delivery_id", "left_semi")
        )
        if not ready_entries.isEmpty():
            process_records(parts_manifest.read(deferred_table, entries=ready_entries))
    stream = journal(inputs, outputs, "throughput_rows").capture()
    catch_up(stream, outputs, process_batch)
    return counts_manifest.entries().drop("load")


def _count_rows(key_counts: DataFrame, key: list[str]) -> DataFrame:
    return (
        key_counts.groupBy(*key)
        .agg(F.expr("sum(copies) AS copies"), F.expr("sum(faulty) AS faulty"))
        .groupBy("delivery_id")
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr("sum(faulty) AS faulty_rows"),
            F.expr("sum(IF(copies > 1, copies, 0)) AS duplicate_rows"),
            F.expr("count_if(copies = 1 AND faulty = 0) AS passed_rows"),
        )
    )
