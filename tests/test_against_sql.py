"""Test that every job expressible in plain SQL returns the same rows as its reference query."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from grossup.cli import jobs
from grossup.session import together
from grossup.sources.delimited import write_csv
from tests.support import assert_same_rows, run_sql


def _collect_job_queries() -> dict[str, str]:
    """Map each job to its reference query: the upper-cased job name in the sibling ``_sql`` module, if defined."""
    sql_modules = {name: f"{job.__module__}_sql" for name, job in jobs().items()}
    queries = {
        name: vars(importlib.import_module(module)).get(name.upper())
        for name, module in sql_modules.items()
        if find_spec(module)
    }
    return {name: sql for name, sql in queries.items() if sql}


JOB_QUERIES = _collect_job_queries()


def compare(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_same_rows(
        jobs()[name](spark, data_dir), run_sql(JOB_QUERIES[name], data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(
    spark: SparkSession, rough_dir: str, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since a single small job leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [test.callspec.params["name"] for test in selected_tests]
        yield {name: pool.submit(compare, spark, name, rough_dir) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_csv_inputs_give_same_results_as_parquet(spark, small_dir, tmp_path):
    for table in ("frozen_responses", "analyst_flags", "cell_universe"):
        write_csv(
            spark.read.parquet(f"{small_dir}/{table}.parquet"),
            str(tmp_path / f"{table}.csv"),
        )
    assert_same_rows(
        jobs()["cell_weights"](spark, str(tmp_path)),
        run_sql(JOB_QUERIES["cell_weights"], small_dir),
    )
