"""Tests for scratch storage, settings and the CLI."""

from datetime import date
from types import SimpleNamespace

import pytest

from tickmend import Settings
from tickmend.__main__ import main
from tickmend.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    path_exists,
    make_scratch_path,
    session_defaults,
    short_lived_stages,
    stage,
)


def make_fake_cluster_session(conf):
    """Return a stub of a SparkSession running on a YARN cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_on_cluster_uses_configured_checkpoint_dir():
    assert make_scratch_path(
        make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/tickmend-x-")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        make_scratch_path(make_fake_cluster_session({}), "x")


def test_short_lived_stages_deletes_only_tables_staged_in_context(spark):
    outer_files = stage(spark.range(1)).inputFiles()
    with short_lived_stages(spark):
        (inner_files,) = run_concurrently(
            spark, lambda: stage(spark.range(1)).inputFiles()
        )
        assert path_exists(spark, inner_files[0])
    assert path_exists(spark, outer_files[0])
    assert not path_exists(spark, inner_files[0])


def test_session_default_stays_set_until_last_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {"spark.tickmend.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.tickmend.example") == "on"
    assert spark.conf.get("spark.tickmend.example", None) is None


def test_cli_options_override_settings_file(spark, tables, tmp_path):
    settings_file = tmp_path / "settings.toml"
    output_path = str(tmp_path / "result")
    settings_file.write_text(
        "today = 2020-01-01\ndays_wanted = 2\n[countdown]\nmax_points = 3\n"
    )
    assert Settings.from_toml(str(settings_file)).countdown.labels() == [30, 40, 50]
    options = [
        "--settings",
        str(settings_file),
        "--today",
        "2025-01-01",
        "--delay-days",
        "0",
        "--save",
        output_path,
    ]
    main(["missing_days", "--input", tables(), *options])
    assert {row.feed_day for row in spark.read.parquet(output_path).collect()} == {
        date(2024, 12, 31),
        date(2025, 1, 1),
    }


def test_unknown_setting_raises_error(tmp_path):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text("dip_tolerence = 0.1\n")
    with pytest.raises(TypeError, match="dip_tolerence"):
        Settings.from_toml(str(settings_file))
