"""Tests for settings, scratch storage and Spark session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from newsloom.scratch import CHECKPOINT_DIR_KEY, materialize, get_shared_root
from newsloom.session import run_concurrently, session_defaults
from newsloom.settings import (
    Enrichment,
    Retention,
    Settings,
    Source,
    Storage,
    load_settings,
)


def make_cluster_session(conf):
    spark = Mock()
    spark.conf = conf
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_example_config_matches_defaults():
    settings = load_settings(Path(__file__).parents[1] / "newsloom.example.toml")
    assert settings == Settings(Storage(settings.storage.warehouse))


def test_unknown_setting_raises_error_with_key_name(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text('[storage]\nwarehouse = "w"\ncompresion = "zstd"\n')
    with pytest.raises(ValueError, match="compresion"):
        load_settings(config_path)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Retention(hot_days=40),
        lambda: Source(start_position="middle"),
        lambda: Enrichment(enabled=True),
        lambda: Storage("w", partition_by=("category",)),
        lambda: Settings(Storage("w"), stores=("cold",)),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(make_cluster_session({}))


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_session_defaults_respect_user_config_and_apply_until_last_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    defaults = {config_key: "1k", "spark.sql.shuffle.partitions": 99}
    first_ctx = session_defaults(spark, defaults)
    second_ctx = session_defaults(spark, defaults)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert [spark.conf.get(setting) for setting in defaults] == ["1k", "8"]
    assert spark.conf.get(config_key, None) is None


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    successful_action = Mock()
    with pytest.raises(OSError):
        run_concurrently(
            spark, [Mock(side_effect=OSError), successful_action, successful_action]
        )
    assert successful_action.call_count == 2


def test_new_session_reuses_codegen_cache(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics")

    def run_and_count_compilations():
        count_before = metrics.METRIC_COMPILATION_TIME().getCount()
        spark.newSession().range(10).selectExpr("id * 7919").collect()
        return metrics.METRIC_COMPILATION_TIME().getCount() - count_before

    assert run_and_count_compilations() > 0
    assert run_and_count_compilations() == 0
