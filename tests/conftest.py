import os
from pathlib import Path

import pytest

from routebook import Sources, Warehouse
from routebook.session import build_session
from tests.support import write_extracts
from tests.tangled import generate_messy_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Allow each task one retry, since tasks are retried on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one with DST far from the business's.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("routebook-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("tangled"), generate_messy_rows(seed=1)
    )


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a factory that builds sources from rows per extract; omitted columns are null."""

    def make_sources(**rows_by_extract):
        return Sources.from_folder(
            spark, write_extracts(tmp_path_factory.mktemp("rows"), rows_by_extract)
        )

    return make_sources


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
