import os
from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from faretrail.session import build_session, local_settings
from faretrail.sources.store import Store
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **local_settings(cores=8),
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone other than UTC or Berlin to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("faretrail-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_folder(
    odd_rows: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return odd_tables.write(odd_rows, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that runs a job and injects a failure right after a matching write, before it is recorded."""

    def run_with_failure(job, target_class, method_name, should_fail):
        original = getattr(target_class, method_name)

        def write_then_fail(self, *args, **kwargs):
            result = original(self, *args, **kwargs)
            if should_fail(self, *args):
                raise OSError("stopped")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError), match="stopped"
        ):
            patch.setattr(target_class, method_name, write_then_fail)
            job()

    return run_with_failure
