import os
from pathlib import Path

import pytest

from tests.tables import write_dirty_tables, write_tables
from tickmend import Settings, build_session
from tickmend.operators.series import MAX_KEY_ROWS_CONF
from tickmend.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time to expose any time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", **conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(spark, data_root, tmp_path_factory):
    """Write the sf0.01 tables in random row order, with nulls, non-finite numbers and duplicates injected."""
    return write_dirty_tables(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes lists of row dicts, by table name, to a new directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), rows_by_table
    )


@pytest.fixture
def settings(tmp_path):
    return Settings(output=str(tmp_path / "output"))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.output)


@pytest.fixture
def max_key_rows(spark):
    """Yield a setter for the per-key row limit. Keys with more rows than the limit are processed in slices."""
    yield lambda limit: spark.conf.set(MAX_KEY_ROWS_CONF, str(limit))
    spark.conf.unset(MAX_KEY_ROWS_CONF)


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that makes the job fail right after its next successful write to the given table."""

    def inject_failure(table_name):
        original_save = Warehouse._save
        pending_tables = {table_name}

        def save_then_fail(self, table, *args, **kwargs):
            original_save(self, table, *args, **kwargs)
            if table.name in pending_tables:
                pending_tables.clear()
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Warehouse, "_save", save_then_fail)

    return inject_failure
