"""Test that every job handles empty input tables, as on a fresh installation."""

import pytest

from linefill.cli import discover_jobs
from tests.building import InputFolderBuilder


@pytest.fixture(scope="module")
def counts(spark, tmp_path_factory, run_ahead):
    input_dir = InputFolderBuilder(tmp_path_factory.mktemp("empty")).save()
    return run_ahead(lambda job: len(discover_jobs()[job](spark, input_dir).collect()))


@pytest.mark.parametrize("job", discover_jobs())
def test_empty_input_returns_no_rows(job, counts):
    assert counts[job].result() == 0
