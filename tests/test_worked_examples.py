"""Tests that compare job output with hand-computed expected results."""

import pytest

from tests.support import (
    assert_same_rows,
    rows,
    get_selected_params,
    run_concurrently,
    write_tables,
)
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(number):
        job, columns, _, predicate, tables = EXAMPLES[number]
        result = job(spark, write_tables(base_dir / str(number), **tables))
        return rows(result.filter(predicate).select(columns.split()))

    return run_concurrently(run_example, get_selected_params(request, "number"))


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=lambda n: EXAMPLES[n].job.__name__
)
def test_job_output_matches_hand_computed_rows(outcomes, number):
    _, columns, expected, *_ = EXAMPLES[number]
    assert_same_rows(
        outcomes[number].result(), [dict(zip(columns.split(), x)) for x in expected]
    )
