"""Shared fixtures for the Spark session and source directories."""

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from salestally.files import Folder
from salestally.operators import joins, sieves
from salestally.session import build_session
from salestally.sources.database import Database
from tests.books import SourceDataBuilder
from tests.messy_tables import make_messy_tables
from tests.support import SimulatedCrash, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "salestally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Use small memory pages, since the tests run thousands of tiny stages.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def books(spark, tmp_path):
    return SourceDataBuilder(spark, tmp_path / "source")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small data: shuffle joins, multiple partitions, hot-key salting and prefilters."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 25)
    monkeypatch.setattr(joins, "SALTS", 64)
    monkeypatch.setattr(sieves, "SPARE_KEYS", 0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def stop_before_writing():
    """Return a context manager that simulates a crash just before the nth commit or record write to a matching path."""

    @contextmanager
    def inject_crash(path_substring, nth=1):
        original_write_text = Folder.write_text
        matching_writes = []

        def failing_write_text(folder, name, text):
            if path_substring in f"{folder.path}/{name}":
                matching_writes.append(name)
                if len(matching_writes) == nth:
                    raise SimulatedCrash("stopped by the test")
            original_write_text(folder, name, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "write_text", failing_write_text)
            yield

    return inject_crash


@pytest.fixture
def database():
    """Return a fresh in-memory Derby database embedded in the Spark JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def sqlite_database(tmp_path):
    """Return a fresh file-backed SQLite database that any process can write to."""
    return Database(f"sqlite:{tmp_path}/reports.db")
