"""Test the fact tables against manually calculated expected values."""

from datetime import date

import pytest

from linefill.facts.capacity import UTILIZATION
from linefill.facts.staged import StagedFiles
from linefill.facts.workbooks import BITUMEN_AS_HEAVY_CATEGORIES
from linefill.plans import publishing
from linefill.storage.outputs import Outputs
from linefill.validation.workbooks import RECENT_DELIVERY_LIMIT
from tests.building import (
    ANNUAL_SHEET,
    InputFolderBuilder,
    flow_row,
    helper_row,
    parse_utc,
    rail_row,
)
from tests.comparing import (
    assert_same_rows,
    read_csv_rows,
    collect_by_key,
    collect_tuples,
)

NOW = parse_utc("2026-10-05T12:00")
LIGHT = {"product": "domestic light"}
PRODUCTS = [
    flow_row(throughput="60", committed_volume="5"),
    flow_row(throughput="20", committed_volume="5", **LIGHT),
]
POINTS = [
    flow_row(key_point=key_point, throughput=rate)
    for key_point, rate in (("Dock", "10"), ("Border", "30"), ("Town", "60"))
]
TOTAL = helper_row(
    product="total", committed_volume="70", uncommitted_volume="10", throughput="999"
)

METRIC_COLUMNS = (
    "capacity_basis_standard",
    "total_throughput_m3_d",
    "committed_volume_m3_d",
    UTILIZATION,
    "reason_for_variance",
)
# Case name -> (reporting style, input rows, expected flow row count, expected capacity metrics).
CASES = {
    "benchmark point": (
        "benchmark_point",
        [
            flow_row(
                throughput="300", available_capacity="500", reason_for_variance="Unused"
            ),
            flow_row(throughput="100", available_capacity="500", **LIGHT),
            flow_row(throughput="7", available_capacity=None, trade_type="import"),
            flow_row(key_point="Into-Town", throughput="50"),
            helper_row(product="total", throughput="400", available_capacity="500"),
            helper_row(key_point="system", throughput="1"),
        ],
        5,
        ("ex-border", 400_000, None, 0.8, None),
    ),
    "total row": (
        "total_row",
        [TOTAL, *PRODUCTS],
        2,
        ("ex-border", 80_000, 70_000, 0.8, None),
    ),
    "no total row": ("total_row", PRODUCTS, 2, ("ex-border", 80_000, None, 0.8, None)),
    "competing total rows": (
        "total_row",
        [TOTAL, TOTAL | {"date_text": "2026-8-1"}, *PRODUCTS],
        2,
        None,
    ),
    "first value even if null": (
        "total_row",
        [
            flow_row(),
            flow_row(
                available_capacity="90", reason_for_variance="Maintenance", **LIGHT
            ),
        ],
        2,
        ("ex-border", 20_000, None, 0.2, None),
    ),
    "alias and stock reason": (
        "total_row",
        [flow_row(key_point="Meter near  Town", reason_for_variance="As\nusual")],
        1,
        ("town_meter", 10_000, None, 0.1, None),
    ),
    "system row": (
        "system_row",
        [
            *POINTS,
            helper_row(
                key_point="system",
                available_capacity="125",
                reason_for_variance="Ice ;\r\nfête,wind",
            ),
        ],
        3,
        ("system", 100_000, None, 0.8, "ICE, FÊTE, WIND"),
    ),
    "no system row": ("system_row", POINTS, 3, None),
    "zero capacity": (
        "system_row",
        [*POINTS, helper_row(key_point="system", available_capacity="0")],
        3,
        ("system", 100_000, None, None, None),
    ),
}


def read_export(output_dir, name):
    return read_csv_rows(f"{output_dir}/exports/{name}")


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = InputFolderBuilder(tmp_path_factory.mktemp("input"))
    output_dir = str(tmp_path_factory.mktemp("output"))
    for style, rows, *_ in CASES.values():
        folder.deliver(
            folder.line(style, alias_label="meter near town", alias_name="town_meter"),
            rows,
        )
    input_dir = folder.save()
    return [
        job(spark, input_dir, output_dir, NOW)
        for job in (publishing.flow_monthly, publishing.capacity_monthly)
    ]


@pytest.mark.parametrize(("feed_id", "case"), list(enumerate(CASES, start=1)))
def test_reporting_styles(feed_id, case, published):
    flow_df, capacity_df = (df.filter(f"feed_id = {feed_id}") for df in published)
    *_, expected_flow_count, expected_metrics = CASES[case]
    assert flow_df.count() == expected_flow_count
    assert collect_tuples(capacity_df.select(*METRIC_COLUMNS)) == (
        [expected_metrics] if expected_metrics else []
    )


def test_standardizes_names_units_and_capacity_scope(published):
    flow_df, capacity_df = published
    columns = (
        "pipeline_id",
        "pipeline_name",
        "total_throughput_barrels_d",
        "date_transformed",
    )
    assert_same_rows(
        collect_tuples(capacity_df.filter("feed_id = 1").select(*columns)),
        [("prairie trunk line", "Prairie Trunk Line", 2_515_920.0, NOW)],
    )
    labels = dict(
        collect_tuples(flow_df.select("key_point_original", "key_point_standard"))
    )
    assert (labels["ex-Border"], labels["Meter near Town"]) == (
        "ex_border",
        "town_meter",
    )
    scopes = set(
        collect_tuples(
            capacity_df.selectExpr(
                "capacity_basis_original = 'system'", "capacity_scope"
            )
        )
    )
    assert scopes == {(True, "system"), (False, "key_point")}


def test_export_is_sorted_by_date_descending(spark, data_dir, output_dir):
    count = publishing.flow_monthly(spark, data_dir, output_dir, NOW).count()
    rows = read_export(output_dir, "flow")
    ages = (date.max - date.fromisoformat(row["date"]) for row in rows)
    sort_keys = [
        (age, row["pipeline_id"], row["key_point_standard"])
        for age, row in zip(ages, rows)
    ]
    assert len(rows) == count
    assert sort_keys == sorted(sort_keys)
    assert {row["date_transformed"] for row in rows} == {
        "2026-10-05T12:00:00.000000+00:00"
    }


@pytest.mark.parametrize(
    ("name", "measure"),
    [("flow", "throughput_m3_d"), ("capacity", "total_throughput_m3_d")],
)
def test_staging_one_source_preserves_other_sources(
    spark, folder, output_dir, name, measure
):
    stage = getattr(publishing, f"stage_{name}")
    for _ in range(2):
        folder.deliver(folder.line(), [flow_row()])
    stage(spark, folder.save(), output_dir)
    for row in folder.tables["throughput_rows"]:
        row["throughput"] = "20"
    assert collect_by_key(
        stage(spark, folder.save(), output_dir, source_name="source_2"),
        "feed_id",
        measure,
    ) == {2: 20_000}

    staged_df = StagedFiles(Outputs(spark, output_dir), name).read()
    assert collect_by_key(staged_df, "feed_id", measure) == {1: 10_000, 2: 20_000}
    with pytest.raises(ValueError, match="unknown"):
        stage(spark, str(folder.path), output_dir, source_name="unknown")


def test_publishing_from_staged_applies_updated_contract_without_raw_rows(
    spark, folder, output_dir
):
    feed_id = folder.line("total_row")
    folder.deliver(feed_id, [flow_row(throughput="1")], "2026-09-01")
    folder.deliver(
        feed_id,
        [flow_row(key_point='Meter "A", Town', reason_for_variance="Ice; wind")],
        "2026-09-02",
    )
    publishing.stage_flow(spark, folder.save(), output_dir)
    initial_df = publishing.capacity_from_staged(spark, str(folder.path), output_dir)
    assert collect_by_key(
        initial_df, "capacity_basis_standard", "reason_for_variance"
    ) == {'meter "a", town': "ICE, WIND"}

    folder.tables["throughput_rows"].clear()
    contract_updates = {
        "alias_label": 'meter "a", town',
        "alias_name": "town",
        "stock_reasons": ["Ice; wind"],
    }
    folder.tables["feed_contracts"][0] |= contract_updates
    capacity_df = publishing.capacity_from_staged(spark, folder.save(), output_dir)
    assert collect_by_key(
        capacity_df, "capacity_basis_standard", "reason_for_variance"
    ) == {"town": None}
    flow_df = publishing.flow_from_staged(spark, str(folder.path), output_dir)
    assert collect_by_key(flow_df, "key_point_standard", "throughput_m3_d") == {
        "town": 10_000
    }


def test_production_keeps_zeros_and_accepts_custom_categories(
    spark, folder, output_dir
):
    row = {
        "month_label": "Jan-25",
        "ab_non_upgraded": "10",
        "sk_light": "0",
        "mb": "5",
        "canada_total": "99",
    }
    folder.cell(
        folder.deliver(folder.feed("production"), [row], run_id="first"),
        ANNUAL_SHEET,
        "2025-02-01",
    )
    production_df = publishing.production_monthly(
        spark, folder.save(), output_dir, categories=BITUMEN_AS_HEAVY_CATEGORIES
    )
    assert collect_by_key(
        production_df, "oil_type", "round(barrels_per_day, 6)", "constraint_category"
    ) == {
        "ab_non_upgraded": (62.898, "constrained"),
        "sk_light": (0, "unconstrained"),
    }
    assert len(read_export(output_dir, "production")) == 2
    lineage_df = Outputs(spark, output_dir).table("source_metadata").read()
    assert collect_tuples(lineage_df.select("run_id", "report_sheet", "assumed")) == [
        ("first", ANNUAL_SHEET, False)
    ]


def test_export_contains_latest_rows_without_duplicates(spark, folder, output_dir):
    feed_id = folder.line()
    for day, rate in ((1, "1"), (2, "2")):
        folder.deliver(
            feed_id,
            [flow_row(7, throughput=rate), flow_row(8, throughput=rate)],
            f"2026-09-0{day}",
        )
        publishing.flow_monthly(spark, folder.save(), output_dir)
    assert [
        (row["date"], row["throughput_m3_d"]) for row in read_export(output_dir, "flow")
    ] == [
        ("2026-08-01", "2000.0"),
        ("2026-07-01", "2000.0"),
    ]


@pytest.mark.parametrize("name", ["flow", "capacity"])
def test_unstaged_or_stale_feeds_are_staged_before_publishing(
    spark, folder, output_dir, name
):
    for _ in range(2):
        folder.deliver(folder.line(), [flow_row()])
    getattr(publishing, f"stage_{name}")(
        spark, folder.save(), output_dir, source_name="source_1"
    )
    latest_delivery_id = folder.deliver(1, [flow_row()], "2026-09-20")
    published_df = getattr(publishing, f"{name}_from_staged")(
        spark, folder.save(), output_dir
    )
    assert collect_by_key(published_df, "feed_id", "delivery_id") == {
        1: latest_delivery_id,
        2: 2,
    }


def test_rail_exports_fall_back_to_last_valid_workbook_beyond_recent_limit(
    spark, folder
):
    failing_feed_id = folder.feed("rail")
    healthy_feed_id = folder.feed("rail")
    for day in range(1, RECENT_DELIVERY_LIMIT + 4):
        folder.deliver(
            failing_feed_id,
            [rail_row("2025", "May", str(day) if day <= 2 else "n/a")],
            f"2026-09-{day:02}",
        )
        folder.deliver(
            healthy_feed_id, [rail_row("2025", "May", str(day))], f"2026-09-{day:02}"
        )
    rail_df = publishing.rail_exports_monthly(spark, folder.save())
    assert collect_by_key(rail_df, "feed_id", "volume_m3_per_day") == {
        failing_feed_id: 2,
        healthy_feed_id: RECENT_DELIVERY_LIMIT + 3,
    }
