import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from codeledger.session import get_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="the data set to compare queries on"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks to match cluster behaviour.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory of sample, edge-case or empty tables."""
    if request.param == "sample":
        return str(
            request.getfixturevalue("data_root") / request.config.getoption("--sample")
        )
    tables = make_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def all_plans(capsys, monkeypatch):
    """Provide a function returning the query plans of the test's prior writes, then of a result."""
    original_getter = DataFrame.write.fget

    def explain_and_get_writer(df: DataFrame):
        df.explain("formatted")
        return original_getter(df)

    def get_plans(result: DataFrame) -> str:
        result.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "write", property(explain_and_get_writer))
    return get_plans
