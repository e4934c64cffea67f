"""Tests that jobs without a reference SQL query handle an empty wiki."""

import inspect

import pytest

from tests.results import started_early
from wikiops.catalog import JOBS
from wikiops.specifications import list_specification_names

JOBS_WITHOUT_REFERENCE_SQL = [
    name
    for name, job in JOBS.items()
    if name not in list_specification_names()
    and "source" in inspect.signature(job).parameters
]
EXPECTED_SUMMARIES = {
    "evaluate_subcategory_suggestions": [
        {"trials": 0, "accuracy": None, "baseline": None}
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, empty):
    with started_early(
        request, lambda name: JOBS[name](spark, empty).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_handles_empty_input(results, name):
    assert results[name].result().to_pylist() == EXPECTED_SUMMARIES.get(name, [])
