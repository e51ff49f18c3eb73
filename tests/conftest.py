"""Shared pytest fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from inspect import signature
from unittest import mock

import hypothesis
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelkin.session import get_session
from reelkin.sources.versioned import VersionedTable
from tests import odd_tables
from tests.building import make_session_with_limits, make_table

pytest.register_assert_rewrite("tests.comparing")

# Use deterministic examples, and skip timing checks because concurrent tests affect run time.
hypothesis.settings.register_profile(
    "spark",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")

LOCAL_SESSION_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.stage.maxConsecutiveAttempts": "20",
    # Prevent Python workers from importing from the working directory, as on a real cluster.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
}

# On small inputs, run time is dominated by compilation and by buffers and files sized for large data.
SMALL_INPUT_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

EVENT_LOG_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": (
        "SparkListenerJobStart,SparkListenerStageSubmitted,SparkListenerStageCompleted,"
        "SparkListenerTaskStart,SparkListenerTaskEnd,"
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
    ),
}

CONCURRENT_TESTS = 8
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def start_tests_side_by_side(request, tmp_path_factory) -> Iterator[None]:
    """Run the module's selected ``side_by_side`` tests concurrently in a thread pool.

    Small Spark jobs leave most cores idle. Marked tests may use parametrized arguments,
    ``tmp_path``, ``either_session``, and fixtures with module scope or wider.
    """

    def resolve_argument(item: pytest.Function, name: str):
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("case")
        if name == "either_session":
            return request.getfixturevalue(params[name])
        return params[name] if name in params else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(CONCURRENT_TESTS)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            kwargs = {
                name: resolve_argument(item, name)
                for name in signature(item.function).parameters
            }
            item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test that was started in a thread, instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session whose event log records every plan that the tests execute."""
    event_log_conf = {
        **EVENT_LOG_CONF,
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
    }
    session = get_session(
        "tests", {**LOCAL_SESSION_CONF, **SMALL_INPUT_CONF, **event_log_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Provide a session whose low limits trigger the large-data and skew code paths on small inputs."""
    session = make_session_with_limits(
        spark,
        broadcast_bytes=0,
        hot_key_rows=25,
        chunk_rows=16,
        pairs_per_lookup=0,
        tile_vectors=12,
        cell_vectors=4,
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request) -> SparkSession:
    """Run a test once with the default limits and once with the low limits of ``strained``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list], DataFrame]:
    """Provide a factory that builds a DataFrame from a table name or schema and a list of tuples."""
    return lambda schema, rows: make_table(spark, schema, rows)


@pytest.fixture(scope="session")
def stopping() -> Iterator[Callable[[str, str], AbstractContextManager]]:
    """Provide a context manager that injects a write failure and expects the block to raise it.

    The failure occurs just 'before' or 'after' a table under the given folder writes a version.
    """
    failpoints = set()
    original_write = VersionedTable._write

    def maybe_fail(phase: str, versioned_table: VersionedTable) -> None:
        if any(
            fail_phase == phase and versioned_table.folder.startswith(path)
            for fail_phase, path in failpoints.copy()
        ):
            raise RuntimeError("stopped on purpose")

    def write_with_failpoints(versioned_table: VersionedTable, *args) -> None:
        maybe_fail("before", versioned_table)
        original_write(versioned_table, *args)
        maybe_fail("after", versioned_table)

    @contextmanager
    def inject_failure(phase: str, folder: str) -> Iterator[None]:
        failpoints.add((phase, folder))
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        failpoints.remove((phase, folder))

    with mock.patch.object(VersionedTable, "_write", write_with_failpoints):
        yield inject_failure


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    tables = {name: [] for name in odd_tables.build()}
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)
