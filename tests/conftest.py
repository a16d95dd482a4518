import os
from pathlib import Path

import pytest

from fleetlake.session import CHECKPOINT_DIR_SETTING, build_session
from fleetlake.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        # All results must be in UTC. A fractional-hour offset exposes session time zone bugs.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("fleetlake-tests", settings)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
