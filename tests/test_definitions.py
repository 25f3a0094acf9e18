"""Check that jobs match their reference SQL, where defined, and that all handle empty input."""

import pytest

from shelfrank import jobs
from shelfrank.definitions import has_definition
from tests.support import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in jobs.__all__ if has_definition(name)]
STREAMING_JOBS = [
    name for name in jobs.__all__ if "streaming" in getattr(jobs, name).__module__
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, folders, name):
    data_dir = folders["small"]
    assert_matches_reference_sql(getattr(jobs, name)(spark, data_dir), name, data_dir)


# Streaming jobs run on the edge-case dataset in their own tests, with injected delivery faults.
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_REFERENCE_SQL if name not in STREAMING_JOBS]
)
def test_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_reference_sql(
        getattr(jobs, name)(spark, awkward_dir), name, awkward_dir
    )


@pytest.mark.parametrize("name", jobs.__all__)
def test_handles_empty_input(spark, folders, name):
    data_dir = folders["empty"]
    result_df = getattr(jobs, name)(spark, data_dir)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result_df, name, data_dir)
    else:
        assert result_df.collect() == []
