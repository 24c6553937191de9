"""Shared fixtures for the Spark session and test data folders."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import hypothesis
import pytest

from beatledger import files
from beatledger.runtime import build_session
from tests import awkward
from tests.tables import CLUSTER_LIKE_SETTINGS, Stopped, write_tables

# Each example runs a slow Spark job over many generated rows, so use a few large examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

_CONCURRENT_TESTS = 5
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "beatledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run a module's independent tests concurrently during setup, as a small job uses one core.

    A test is independent if it uses ``spark`` and otherwise only ``tmp_path`` or ``*data``
    fixtures. Each gets its own session and temp folder. Other tests run sequentially afterwards.
    Do not use in modules that parametrise a fixture or change the settings of all their tests.
    """
    fixture_factories = {
        "spark": spark.newSession,
        "tmp_path": lambda: tmp_path_factory.mktemp("ahead"),
    }

    def resolve_fixture(name):
        return (
            fixture_factories[name]()
            if name in fixture_factories
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(_CONCURRENT_TESTS) as pool:
        for test in request.session.items:
            if test.module is not request.module or hypothesis.is_hypothesis_test(
                test.function
            ):
                continue
            params = test.callspec.params if hasattr(test, "callspec") else {}
            fixture_names = (
                inspect.signature(test.function).parameters.keys() - params.keys()
            )
            if "spark" in fixture_names and all(
                name.endswith("data")
                for name in fixture_names - fixture_factories.keys()
            ):
                fixture_values = {name: resolve_fixture(name) for name in fixture_names}
                test.stash[_OUTCOME_KEY] = pool.submit(
                    test.function, **params, **fixture_values
                )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test already run by ``side_by_side`` instead of rerunning it."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture
def settings(spark):
    """Provide a function that overrides session settings until the end of the test."""
    original_values = {}

    def override_settings(values):
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    settings(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def stop_at(monkeypatch):
    """Provide a context manager that fails a write's commit if its path contains a substring."""
    create_marker = files.create_marker

    @contextmanager
    def fail_before_commit(path_substring):
        def fail_or_create(spark, path):
            if path_substring in path:
                raise Stopped(path)
            create_marker(spark, path)

        with monkeypatch.context() as patch:
            patch.setattr(files, "create_marker", fail_or_create)
            yield

    return fail_before_commit


def _get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def data():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
