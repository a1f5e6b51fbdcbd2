"""Streaming monitors for the retrieval process: row count drops, weekly activity and incomplete runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefill.functions.dates import utc_date
from linefill.operators.keys import latest_per_key, skew_safe_semi_join, union_by_name
from linefill.operators.ordered import with_previous
from linefill.operators.slices import ROWS_PER_SLICE
from linefill.sources.count_log import usable_lines
from linefill.sources.tables import Inputs
from linefill.storage.outputs import Outputs
from linefill.storage.scratch import materialize
from linefill.streaming.journal import Journal
from linefill.streaming.runner import catch_up


def stream_row_count_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Stream the row count log and warn whenever a source's row count is lower than its previous one.

    Each source's latest log line is stored as its baseline, in the same load as the warnings up to that line.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/row_count_drift")
    warnings = outputs.table("warnings")
    baselines = outputs.manifest("baselines", "source_name")

    def detect_drift(log_lines: DataFrame, _batch_id: int) -> None:
        lines = materialize(usable_lines(log_lines))
        if baselines.exists():
            sources = lines.select("source_name").distinct()
            baseline_lines = (
                baselines.entries(lines.schema)
                .drop("load")
                .join(sources, "source_name", "left_semi")
            )
            with_baseline = lines.join(
                baseline_lines.selectExpr("source_name", "line_id AS seen"),
                "source_name",
                "left",
            )
            lines = materialize(
                union_by_name(
                    [
                        baseline_lines,
                        with_baseline.filter("seen IS NULL OR line_id > seen").drop(
                            "seen"
                        ),
                    ]
                )
            )
        baselines.replace(
            latest_per_key(lines, ["source_name"], ["line_id"]),
            {warnings: _find_row_count_drops(lines)},
        )

    for stream in journal(inputs, outputs, "count_history").capture_in_order():
        catch_up(stream, outputs, detect_drift)
    return warnings.scan(baselines.log.loads()).drop("load")


def stream_retrieval_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Monitor retrieval activity and unreadable files per week and source kind.

    Weeks are based on retrieval time. There is no watermark, so a late entry still updates its week. Streaming state
    is keyed by week and feed, which distributes it across executors and makes the distinct feed count exact.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/retrieval_windows")
    feed_weeks = outputs.manifest("feed_weeks", "week_start", "feed_id")
    weeks = outputs.manifest("weeks", "week_start", "kind")
    count_exprs = {
        "forced": "count_if(run_type = 'forced')",
        "without_lineage": "count_if(run_id IS NULL)",
        "unreadable": "count_if(headers IS NULL)",
    }

    def update_weekly_totals(updates: DataFrame, _batch_id: int) -> None:
        feed_weeks.replace(updates, {})
        totals = (
            skew_safe_semi_join(
                feed_weeks.entries(updates.schema),
                feed_weeks.log.latest(updates.schema),
                ["week_start"],
            )
            .join(inputs["feeds"], "feed_id")
            .groupBy("week_start", "kind")
            .agg(
                F.expr("sum(retrievals) AS retrievals"),
                F.expr("count(*) AS feed_count"),
                *(F.sum(name).alias(name) for name in count_exprs),
            )
        )
        weeks.replace(totals, {})

    per_feed = (
        journal(inputs, outputs, "deliveries")
        .capture()
        .groupBy(
            F.trunc(utc_date("retrieved_at"), "week").alias("week_start"), "feed_id"
        )
        .agg(
            F.expr("count(*) AS retrievals"),
            *(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()),
        )
    )
    catch_up(per_feed, outputs, update_weekly_totals, "update")
    return weeks.entries().drop("load")


def stream_run_completeness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    journal: type[Journal] = Journal,
) -> DataFrame:
    """Track whether each run retrieved every feed in the basins it covered. A late entry can still complete a run."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir).below("streams/run_completeness")
    retrievals = outputs.manifest("retrievals", "run_id", "feed_id")
    runs = outputs.manifest("runs", "run_id")

    def update_run_status(updates: DataFrame, _batch_id: int) -> None:
        retrievals.replace(updates, {})
        affected_retrievals = skew_safe_semi_join(
            retrievals.entries(updates.schema),
            retrievals.log.latest(updates.schema),
            ["run_id"],
        )
        runs.replace(_compute_run_status(affected_retrievals, inputs["feeds"]), {})

    per_feed = (
        journal(inputs, outputs, "deliveries")
        .capture()
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", "feed_id")
        .agg(
            F.expr("min(retrieved_at) AS started_at"),
            F.expr("max(retrieved_at) AS ended_at"),
        )
    )
    catch_up(per_feed, outputs, update_run_status, "update")
    return runs.entries().drop("load")


def _find_row_count_drops(lines: DataFrame) -> DataFrame:
    block = F.expr(f"line_id DIV {ROWS_PER_SLICE}")
    return (
        with_previous(
            lines,
            "total_rows",
            "previous_rows",
            by=["source_name"],
            order=["line_id"],
            block=block,
        )
        .filter("total_rows < previous_rows")
        .select("line_id", "source_name", "previous_rows", "total_rows")
    )


def _compute_run_status(retrievals: DataFrame, feeds: DataFrame) -> DataFrame:
    expected_feeds = (
        retrievals.join(feeds, "feed_id")
        .select("run_id", "basin_id")
        .distinct()
        .join(feeds, "basin_id")
    )
    return (
        expected_feeds.join(retrievals, ["run_id", "feed_id"], "left")
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS expected_feeds"),
            F.expr("count(started_at) AS retrieved_feeds"),
            F.expr(
                "sort_array(collect_list(source_name) FILTER (WHERE started_at IS NULL)) AS missing"
            ),
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
        )
        .selectExpr(
            "run_id",
            "expected_feeds",
            "retrieved_feeds",
            "size(missing) = 0 AS complete",
            "IF(size(missing) > 0, array_join(missing, ','), NULL) AS missing_sources",
            "started_at",
            "ended_at",
        )
    )
