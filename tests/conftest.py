import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lotstar.operators.name_rules import NameRules, build_standard_rules
from lotstar.session import build_session, session_settings
from lotstar.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Path to a dataset large enough for statistical tests: about 12,000 extract rows and 8,000 fact rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    """Path to a dataset with enough fact rows per plant and year for statistically significant results."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def rules(spark):
    return NameRules(build_standard_rules(spark))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Submit an action to a thread pool for each selected case of a test that is parametrized by `name`.

    Query planning dominates run time on small tables, so running the cases sequentially would leave most cores idle.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(test, action):
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.obj is test
        ]
        return {name: pool.submit(action, name) for name in names}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to mimic a full-size warehouse."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
