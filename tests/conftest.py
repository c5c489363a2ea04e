import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from seasonbook import filesystem
from seasonbook.session import build_session
from seasonbook.stores.bucketed import BucketedTable
from seasonbook.stores.file_sink import SinkTable
from tests.building import write_tables
from tests.odd_tables import make_edge_case_tables
from tests.plan_checks import with_plan_checks
from tests.side_by_side import run_marked_tests
from tests.stopping import (
    inject_insert_failure,
    inject_marker_failure,
    inject_sink_failure,
)

_OUTCOMES_KEY = pytest.StashKey[dict]()


def pytest_pyfunc_call(pyfuncitem):
    """Run all `side_by_side` tests when the first is called, then report each outcome separately."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    stash = pyfuncitem.session.stash
    if _OUTCOMES_KEY not in stash:
        stash[_OUTCOMES_KEY] = run_marked_tests(pyfuncitem._request)
    stash[_OUTCOMES_KEY][pyfuncitem].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            filesystem, "create_file", inject_marker_failure(filesystem.create_file)
        )
        patch.setattr(
            BucketedTable, "_insert", inject_insert_failure(BucketedTable._insert)
        )
        patch.setattr(SinkTable, "start", inject_sink_failure(SinkTable.start))
        yield


@pytest.fixture(scope="session", autouse=True)
def checked_writes():
    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_checks(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, which don't benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Let the sessions of different tests share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a DST zone that is neither UTC nor the default to expose any session time zone dependency.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # MLlib modifies the JVM's picklers on first use, which is unsafe during another test's collect().
    getattr(session._jvm, "org.apache.spark.ml.python.MLSerDe").initialize()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
