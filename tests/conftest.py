import os
from pathlib import Path

import pytest

from feedgauge.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Short tests finish before the JVM's optimizing compiler would pay off.
        monkeypatch.setenv(
            "_JAVA_OPTIONS",
            "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return input directories by dataset name: two from ``TEST_DATA_DIR`` and two generated."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    tables = odd_tables.build_tables()
    odd_tables.write(edge_case_dir, tables)
    odd_tables.write(empty_dir, dict.fromkeys(tables, []))
    paths = {
        "sample": data_dir / "sf0.01",
        "large": data_dir / "sf0.1",
        "odd": edge_case_dir,
        "empty": empty_dir,
    }
    return {name: str(path) for name, path in paths.items()}
