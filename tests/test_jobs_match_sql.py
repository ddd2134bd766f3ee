"""Verify that each job with a reference SQL query returns the same results as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_type

from rosterflow import plans, streaming
from rosterflow.jobs import available_jobs
from tests.support.odd_tables import lower_hot_key_threshold
from tests.support.tables import assert_same_rows, run_sql

JOBS = available_jobs()
ALL_SQL_FILES = sorted(
    path
    for package in (plans, streaming)
    for path in Path(package.__file__).parent.rglob("*.sql")
)
# video_pair_scores has no matching job: it scores all pairs to measure the recall of related videos.
SQL_FILES = [path for path in ALL_SQL_FILES if path.stem != "video_pair_scores"]


def compare(spark, data_dir, statement):
    actual_df = JOBS[statement.stem](spark, data_dir)
    expected = run_sql(data_dir, statement.read_text())

    assert actual_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(actual_df, [row.values() for row in expected.to_pylist()])


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""
    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.originalname == "test_job_matches_its_sql"
    ]
    selected = [
        params["statement"]
        for params in test_params
        if params["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd":
            lower_hot_key_threshold(monkeypatch)
        yield {
            statement: pool.submit(compare, spark, folders[request.param], statement)
            for statement in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_its_sql(comparisons, statement):
    comparisons[statement].result()


def test_sql_files_are_in_same_directory_as_their_jobs():
    assert all(
        Path(inspect.getfile(JOBS[path.stem])).parent == path.parent
        for path in SQL_FILES
    )


def test_every_query_returns_rows_on_sample_data(folders):
    assert [
        path.stem
        for path in SQL_FILES
        if not run_sql(folders["sample"], path.read_text())
    ] == []
