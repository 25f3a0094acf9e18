"""Shared fixtures and hooks for running tests concurrently.

A single Spark job on test-sized data leaves most cores idle. Every test that needs only its
parameters, `spark`, `tmp_path` and the fixtures in `SHAREABLE_FIXTURES` is therefore submitted to a
thread pool up front, with its own Spark session. Pytest then reports its outcome as usual. Pass
`--threads=0` to run all tests sequentially.
"""

import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from shelfrank.session import build_session
from tests.shops import (
    make_edge_case_dataset,
    make_high_cardinality_dataset,
    write_dataset,
)
from tests.support import get_sample_data_dir

SHAREABLE_FIXTURES = {"awkward_tables", "awkward_dir", "folders", "shop"}
OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=7, help="how many tests to run side by side"
    )


@pytest.fixture(scope="session", autouse=True)
def head_start(request, spark, tmp_path_factory):
    num_threads = request.config.getoption("threads")
    pool = ThreadPoolExecutor(num_threads or 1)
    for item in request.session.items if num_threads else ():
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        fixture_names = signature(item.obj).parameters.keys() - parameters.keys()
        if fixture_names <= SHAREABLE_FIXTURES | {"spark", "tmp_path"}:
            overrides = {
                "spark": spark.newSession(),
                "tmp_path": tmp_path_factory.mktemp("test"),
            }
            fixtures = {
                name: overrides.get(name) or request.getfixturevalue(name)
                for name in fixture_names
            }
            item.stash[OUTCOME_KEY] = pool.submit(item.obj, **parameters, **fixtures)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Jobs on tiny inputs finish long before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            # Fail on implicit cross joins.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    """Return a factory that writes tables to a new dataset directory; omitted tables are empty."""
    root = tmp_path_factory.mktemp("shops")
    return lambda **tables: write_dataset(root / uuid.uuid4().hex, **tables)


@pytest.fixture(scope="session")
def awkward_tables():
    """Return a small edge-case dataset with ties, boundary timestamps, nulls and duplicates."""
    return make_edge_case_dataset(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(shop, awkward_tables):
    """Write the edge-case dataset and return its directory."""
    return shop(**awkward_tables)


@pytest.fixture(scope="session")
def folders(shop, awkward_dir):
    """Return data directories keyed by dataset name."""
    return {
        "empty": shop(),
        "small": get_sample_data_dir("sf0.001"),
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "crowded": shop(**make_high_cardinality_dataset()),
    }
