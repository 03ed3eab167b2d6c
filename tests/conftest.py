import os
from pathlib import Path

import pytest

from daybook.history.timeline import Timeline
from daybook.session import get_spark_session
from daybook.sources.portfolio import Portfolio
from daybook.storage.tables import Warehouse
from tests.expected import ReferenceDatabase
from tests.portfolios import generate_edge_case_tables, write_source


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone far from UTC and with DST, since results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_spark_session("daybook tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Directory containing the sample portfolios sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Portfolio:
    return Portfolio(
        spark,
        write_source(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def expected(awkward) -> ReferenceDatabase:
    """Reference SQL results for the edge-case portfolio."""
    return ReferenceDatabase(awkward.source)


@pytest.fixture(scope="session")
def timeline(awkward) -> Timeline:
    return Timeline.of(awkward).staged()


@pytest.fixture
def portfolio_of(spark, tmp_path_factory):
    """Factory that builds a portfolio from lists of rows."""
    return lambda **tables: Portfolio(
        spark, write_source(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
