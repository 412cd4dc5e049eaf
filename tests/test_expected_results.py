"""Tests comparing each job with its reference SQL on sample, messy and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderlake.jobs import all_jobs, expected_sql
from tests.support import assert_matches_reference_sql, write_shop_dataset

JOBS = all_jobs()
CONCURRENT_JOBS = 4


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.001")
    if request.param == "messy":
        return request.getfixturevalue("messy_dir")
    return write_shop_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since each is mostly idle on tiny inputs."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if expected_sql(JOBS[name])])
def test_job_matches_reference_sql(name, results, data_dir):
    assert_matches_reference_sql(results[name].result(), JOBS[name], data_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not expected_sql(JOBS[name])]
)
def test_job_without_reference_sql_completes(name, results):
    assert results[name].result().num_columns > 0
