import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from passagework.session import build_session

    # Workers must be able to import the tests' fake models in order to unpickle them.
    root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The sample data spans a DST change in this zone, which exposes time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # The tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    from tests.awkward import write_edge_case_tables

    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary folder path containing URI and glob special characters."""
    return str(tmp_path / "run [1] 5%+")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
