import os
from pathlib import Path

import pytest

from statmill.session import build_session
from statmill.storage.tables import Table
from tests.builders import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tiny inputs, memory page allocation and plan descriptions dominate the runtime.
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def inputs(tmp_path) -> Inputs:
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def sql_settings(spark):
    """Override Spark SQL settings for one test, and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def fail_write(monkeypatch):
    """Fail the nth write to a table once, simulating a job killed just before that write."""

    def inject_failure(table_name: str, nth: int = 1) -> None:
        original_commit, writes = Table._commit, []

        def failing_commit(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                writes.append(table.path)
                if len(writes) == nth:
                    raise RuntimeError("killed for the test")
            return original_commit(table, *args, **kwargs)

        monkeypatch.setattr(Table, "_commit", failing_commit)

    return inject_failure
