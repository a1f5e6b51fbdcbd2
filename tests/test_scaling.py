"""Test the query plan properties that determine whether jobs scale to large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linefill.facts.published import get_current_capacity, get_current_flow
from linefill.operators.graph import connected_components
from linefill.operators.keys import with_group_aggregates
from linefill.operators.skew import broadcast_or_salted_join, bloom_prefilter
from linefill.operators.slices import join_by_slice
from linefill.plans import analysis, validation
from linefill.sources.tables import Inputs
from linefill.validation import production, throughput
from tests.building import flow_row
from tests.comparing import assert_matches_reference_sql, collect_tuples

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def never_broadcasting(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


def test_skewed_delivery_is_spread_across_partitions(never_broadcasting):
    rows_df = never_broadcasting.range(30_000).selectExpr(
        "IF(id < 20000, 0, id DIV 10) AS delivery_id", "id AS row_number"
    )
    deliveries_df = rows_df.groupBy("delivery_id").agg(
        F.count("*").alias("delivered_rows")
    )
    partition_counts_df = (
        join_by_slice(rows_df, deliveries_df, rows_per_slice=200)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.sum("count"), F.max("count") < 6_000).first() == (
        30_000,
        True,
    )


def test_large_duplicate_group_is_validated_without_broadcasts(
    never_broadcasting, folder
):
    rows = [
        flow_row(key_point=f"Point {n}" if n % 3 else "ex-Border") | {"row_no": n * 500}
        for n in range(3_000)
    ]
    folder.deliver(folder.line(), rows)
    input_dir = folder.save()
    quarantined_df = validation.quarantine_throughput(never_broadcasting, input_dir)
    assert_matches_reference_sql(quarantined_df, "quarantine_throughput", input_dir)


def test_full_rows_are_prefiltered_to_current_deliveries_and_shuffled_once(
    never_broadcasting, data_dir, explain
):
    inputs = Inputs(never_broadcasting, data_dir)
    flow_df = get_current_flow(inputs)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain(flow_df))
    assert sum("latitude#" in columns for columns in shuffle_inputs) == 1
    assert_matches_reference_sql(flow_df, "unstamped_flow_monthly", data_dir)

    rows_df = inputs["throughput_rows"]
    current_df = throughput.current_deliveries(inputs)
    assert "_bits" in explain(throughput.rows_of(inputs, current_df))
    prefiltered_count = bloom_prefilter(rows_df, current_df, ["delivery_id"]).count()
    assert (
        prefiltered_count
        == rows_df.join(current_df, "delivery_id").count()
        < rows_df.count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(never_broadcasting, how):
    df = never_broadcasting.range(30_000).selectExpr(
        "IF(id % 3 = 0, nullif(id % 999, 9), id % 3) AS key", "id"
    )
    lookup_df = never_broadcasting.range(2, 500).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    joined_rows = collect_tuples(
        broadcast_or_salted_join(df, lookup_df, ["key"], how).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 3


def test_group_aggregates_split_hot_key_across_partitions(never_broadcasting):
    never_broadcasting.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    never_broadcasting.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"
    )
    df = never_broadcasting.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 6 > 0, -1, id) AS key"
    )
    hot_key_df = with_group_aggregates(df, ["key"], "count(*) AS copies").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_df = hot_key_df.toPandas().query("key == -1")
    assert set(hot_key_df.copies) == {len(hot_key_df)} == {50_000}
    assert hot_key_df.task.nunique() > 1


def test_ledger_batch_pushes_filters_down_to_row_scan(spark, data_dir, explain):
    inputs = Inputs(spark, data_dir)
    batch_inputs = inputs.narrowed_to(
        spark.sql("VALUES (7L, 2L), (9L, 3L) AS batch(delivery_id, feed_id)")
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explain(batch_inputs["throughput_rows"])
    )
    assert (
        "GreaterThanOrEqual(delivery_id,7)" in pushed_filters
        and "LessThanOrEqual(feed_id,3)" in pushed_filters
    )


def test_row_validation_codegen_stays_within_jit_method_limit(spark, data_dir, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    inputs = Inputs(session, data_dir)
    throughput_df = throughput.judge_rows(inputs, throughput.usable_deliveries(inputs))
    production_df = production.validate_rows(inputs, inputs["deliveries"])
    for df in (
        throughput_df,
        get_current_flow(inputs),
        get_current_capacity(inputs),
        production_df,
    ):
        assert not re.search(
            "Python|Cartesian|NestedLoop|SinglePartition|Window", explain(df)
        )
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explain(df, "codegen"))
        assert method_sizes and all(
            0 < int(size) < MAX_COMPILED_METHOD_BYTES for size in method_sizes
        )


def test_validation_check_prunes_unused_columns(spark, data_dir, explain):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain(validation.throughput_date_issues(spark, data_dir)),
    )
    assert (
        "delivery_id:bigint,row_no:bigint,date_text:string,month_text:string,year_text:string"
        in schemas
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(analysis.top_key_points(spark, data_dir)),
    )


@pytest.mark.parametrize("node", ["{}", "named_struct('x', double({}))"])
def test_high_degree_node_is_contracted_without_broadcasting_labels(
    never_broadcasting, node
):
    ids_df = never_broadcasting.range(3000)
    nodes_df = ids_df.selectExpr("id", f"{node.format('id')} AS node")
    neighbor_expr = "if(id < 2000, 1000, id - id % 2)"
    edges_df = ids_df.selectExpr(
        f"{node.format('id')} AS node", f"{node.format(neighbor_expr)} AS other"
    )
    result_df = (
        connected_components(nodes_df, edges_df)
        .groupBy("component")
        .agg(F.min("id"), F.count("*"))
        .drop("component")
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 2000),
        *((min_id, 2) for min_id in range(2000, 3000, 2)),
    ]
