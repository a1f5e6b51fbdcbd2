"""Jobs that maintain and query the retrieval ledger, and report source freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.facts.flow import stage_flow
from linefill.facts.published import summarize_facts
from linefill.facts.workbooks import build_production_facts, build_rail_facts
from linefill.functions.dates import month_index, utc_date
from linefill.ledger import (
    DELIVERY_POSITION,
    REJECTION_REASON_EXPR,
    get_current_deliveries,
    get_latest_per_feed,
)
from linefill.operators.keys import union_by_name
from linefill.session import run_concurrently
from linefill.sources.count_log import last_logged_counts
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.validation import production, rail, throughput


def append_retrieval_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly landed files to the ledger and return the full ledger. Existing rows are never rewritten.

    Files that are missing or have an unknown run type are rejected and reported; file contents are not validated.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    landed_df = materialize(
        inputs["landed_files"].selectExpr(
            "* EXCEPT (file_bytes)", REJECTION_REASON_EXPR
        )
    )
    existing_df = inputs["deliveries"].selectExpr(
        "*", "'ledger' AS origin", "delivery_id AS entry_id"
    )
    new_df = landed_df.filter("refusal IS NULL").selectExpr(
        "*", "'landed' AS origin", "file_id AS entry_id", "landed_at AS retrieved_at"
    )
    entries_df = (
        union_by_name([existing_df, new_df])
        .join(inputs["feeds"].select("feed_id", "source_name"), "feed_id")
        .selectExpr(
            "origin",
            "entry_id",
            "source_name",
            "raw_filename",
            "retrieved_at AS date_retrieved_utc",
            "run_id",
            "run_type",
        )
    )
    ledger = outputs.table("retrieval_ledger")
    run_concurrently(
        spark,
        lambda: ledger.append_new(entries_df, ["origin", "entry_id"]),
        lambda: outputs.table("reports/refused_files", "json").write(
            landed_df.filter("refusal IS NOT NULL")
        ),
    )
    return ledger.read(entries_df.schema)


def latest_retrieval(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each configured source with the latest retrieval of its file, regardless of validation status."""
    inputs = Inputs(spark, input_dir)
    feeds_df = inputs["feeds"].select("feed_id", "source_name", "raw_filename")
    matched_df = inputs["deliveries"].join(
        feeds_df, ["feed_id", "raw_filename"], "left_semi"
    )
    latest_df = get_latest_per_feed(
        matched_df.select(
            "feed_id", "delivery_id", "retrieved_at", "run_id", "run_type"
        )
    )
    return feeds_df.join(latest_df, "feed_id", "left").withColumnRenamed(
        "retrieved_at", "date_retrieved_utc"
    )


def prior_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each source's latest count from the row-count log, skipping malformed lines."""
    inputs = Inputs(spark, input_dir)
    counts_df = inputs["feeds"].join(
        last_logged_counts(inputs["count_history"]), "source_name", "left"
    )
    return counts_df.select(
        "feed_id", "source_name", "line_id", "total_rows", "usable_lines"
    ).fillna({"usable_lines": 0})


def source_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the freshness of each source's published data and the number of failed deliveries since the current one.

    ``months_behind`` is the lag from the latest data month to the month of the latest entry in the whole ledger.
    """
    inputs = Inputs(spark, input_dir)
    throughput_df, production_df, rail_result = run_concurrently(
        spark,
        lambda: throughput.current_deliveries(inputs),
        lambda: production.current_deliveries(inputs),
        lambda: rail.validate_recent(inputs),
    )
    facts = {
        "flow": stage_flow(throughput.accepted_rows(inputs, throughput_df)),
        "production": build_production_facts(
            production.get_accepted_rows(inputs, production_df)
        ),
        "rail": build_rail_facts(
            rail_result.accepted(), get_current_deliveries(rail_result.verdicts)
        ),
    }
    current_deliveries_df = union_by_name(
        deliveries_df.selectExpr("feed_id", f"{DELIVERY_POSITION} AS in_service")
        for deliveries_df in (
            throughput_df,
            production_df,
            get_current_deliveries(rail_result.verdicts),
        )
    )
    retrieval_stats_df = (
        inputs["deliveries"]
        .join(current_deliveries_df, "feed_id", "left")
        .groupBy("feed_id")
        .agg(
            F.expr("max(retrieved_at) AS last_retrieved_at"),
            F.expr("max(in_service.delivery_id) AS delivery_id"),
            F.expr(
                f"count_if(in_service IS NULL OR {DELIVERY_POSITION} > in_service) AS failed_since"
            ),
        )
    )
    latest_retrieval_month = (
        inputs["deliveries"].agg(month_index(utc_date(F.max("retrieved_at")))).scalar()
    )
    return (
        inputs["feeds"]
        .join(
            retrieval_stats_df.join(summarize_facts(facts), "delivery_id", "left"),
            "feed_id",
            "left",
        )
        .withColumn(
            "months_behind", latest_retrieval_month - month_index("latest_month")
        )
        .selectExpr(
            "feed_id",
            "source_name",
            "kind",
            "last_retrieved_at",
            "delivery_id AS current_delivery_id",
            "coalesce(failed_since, 0) AS failed_since",
            "latest_month AS latest_data_month",
            "months_behind",
        )
    )
