import os
from pathlib import Path

import pytest

from loanfold.session import SHARED_DIR_SETTING, build_session
from tests.expected import ExpectedResults
from tests.messy_data import write_messy_folder

pytest.register_assert_rewrite("tests.comparing")

# Disable the JVM's optimizing (C2) JIT compiler, which never pays off on jobs this short.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return ExpectedResults(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return ExpectedResults(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return ExpectedResults(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return ExpectedResults(write_messy_folder(tmp_path_factory.mktemp("messy")))
