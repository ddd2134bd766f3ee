import os
from pathlib import Path

import pytest

from rosterflow.jobs import available_jobs
from rosterflow.session import session_builder
from tests.support.odd_tables import build_edge_case_tables, lower_hot_key_threshold
from tests.support.tables import create_df, collect_sorted_tuples, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A time zone with a half-hour offset and daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(sample_root, tmp_path_factory):
    return {
        "sample": str(sample_root / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"),
            **build_edge_case_tables(sample_root / "sf0.001")
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def tiny_slices(monkeypatch):
    lower_hot_key_threshold(monkeypatch)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, folders):
    """Parametrize over the input directories. The edge-case dataset also uses a lowered hot-key threshold."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
    return folders[request.param]


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes a new directory of input tables from lists of partial rows."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with an input table's schema from partial rows."""
    return lambda name, rows: create_df(spark, name, rows)


@pytest.fixture
def report(spark, make_tables):
    """Return a helper that runs a job with its defaults on tables of partial rows and collects the sorted output."""
    jobs = available_jobs()
    return lambda name, **tables: collect_sorted_tuples(
        jobs[name](spark, make_tables(**tables))
    )
