"""Test that every deterministic job returns the same rows as its reference SQL."""

import pytest

from linefill.cli import discover_jobs
from linefill.definitions import list_definitions
from tests.comparing import assert_matches_reference_sql, run_reference_sql

# Job -> (reference SQL for the remaining columns, excluded column that SQL can't reproduce).
DEFINITIONS_WITH_EXCLUDED_COLUMN = {
    "flow_monthly": ("unstamped_flow_monthly", "date_transformed"),
    "capacity_monthly": ("unstamped_capacity_monthly", "date_transformed"),
    "flow_from_staged": ("unstamped_flow_monthly", "date_transformed"),
    "capacity_from_staged": ("unstamped_capacity_monthly", "date_transformed"),
    "production_monthly": ("unstamped_production_monthly", "date_transformed"),
    "rail_exports_monthly": ("unstamped_rail_exports_monthly", "date_transformed"),
    "source_metadata": ("unstamped_source_metadata", "date_transformed"),
    "curate_corridors": ("corridor_provenance", "geometry"),
    "standardize_corridors": ("corridor_extents", "geometry"),
    "schematic_routes": ("schematic_links", "geometry"),
}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_ahead):
    return run_ahead(lambda job: discover_jobs()[job](spark, data_dir).toArrow())


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in discover_jobs()
        if job in list_definitions() or job in DEFINITIONS_WITH_EXCLUDED_COLUMN
    ],
)
def test_job_matches_reference_sql(job, results, data_dir):
    result = results[job].result()
    assert result.num_rows > 0
    if job in DEFINITIONS_WITH_EXCLUDED_COLUMN:
        definition_name, excluded_column = DEFINITIONS_WITH_EXCLUDED_COLUMN[job]
        assert_matches_reference_sql(
            result.drop_columns(excluded_column), definition_name, data_dir
        )
    else:
        assert_matches_reference_sql(result, job, data_dir)


def test_issue_details_aggregate_to_reference_counts(spark, data_dir):
    details_pdf = discover_jobs()["validation_issue_details"](
        spark, data_dir
    ).toPandas()
    assert not details_pdf.duplicated(
        ["delivery_id", "row_number", "rule", "field"]
    ).any()
    group_cols = ["delivery_id", "feed_id", "rule", "severity"]
    expected = (
        run_reference_sql("validation_issue_counts", data_dir)
        .to_pandas()
        .set_index(group_cols)
        .issue_count
    )
    assert details_pdf.groupby(group_cols).size().to_dict() == expected.to_dict()
