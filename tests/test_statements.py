"""Test that every job with a reference SQL statement returns exactly the statement's result.

On small inputs, Spark planning and scheduling dominate the runtime, so jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from studyloom.catalog import get_jobs
from studyloom.statements import load_statements
from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    LOW_LIMITS_CONF,
    assert_matches_statement,
    session_settings,
    write_tables,
)

STATEMENTS = load_statements()


def compare_selected_jobs(request, spark, data_dir):
    """Compare jobs with their SQL statements and return futures keyed by job name.

    Only jobs whose selected tests use the requesting fixture are run.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]

    def compare_job(name):
        return assert_matches_statement(
            get_jobs()[name](spark, data_dir), STATEMENTS[name], data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


@pytest.fixture(scope="module")
def n_matching_rows(request, spark, mixed_data):
    return compare_selected_jobs(request, spark, mixed_data)


@pytest.fixture(scope="module")
def n_matching_rows_when_split(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=2)
    )
    with session_settings(spark, LOW_LIMITS_CONF):
        return compare_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(n_matching_rows, name):
    assert n_matching_rows[name].result() > 0


@pytest.mark.parametrize(
    "name",
    ["study_cancer_type", "taxonomy_audit", "override_attributes", "merge_samples"],
)
def test_handles_vocabularies_missing_root_and_patient_columns(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, generate_dirty_tables(seed=3))
    assert (
        assert_matches_statement(
            get_jobs()[name](spark, data_dir), STATEMENTS[name], data_dir
        )
        > 0
    )
