"""Compare every job expressible in SQL with its reference query, run in DuckDB."""

import re

import pytest

from tests.statements import SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    get_selected_params,
    run_concurrently,
)

SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "awkward_as_if_large": ("tight_spark", "awkward_folders_dir"),
    "empty": ("spark", "empty_dir"),
}
CASES = [(job, setting) for setting in SETTINGS for job in SQL_BY_JOB]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture(scope="module")
def comparisons(request):
    cases = get_selected_params(request, "case")
    inputs = {
        name: [*map(request.getfixturevalue, SETTINGS[name])] for _, name in cases
    }

    def check_case(case):
        job, setting = case
        spark, data_dir = inputs[setting]
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)
        assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))

    return run_concurrently(check_case, cases)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
