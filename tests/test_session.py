import time
from threading import Barrier
from unittest.mock import Mock

import pytest

from runledger.session import (
    SHARED_FOLDER_SETTING,
    build_session,
    get_shared_folder,
    run_concurrently,
    materialize_to_parquet,
)


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_shared_folder_uses_configured_path():
    spark = make_mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_folder_setting_is_required_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_mock_session("yarn", {}))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    spark = make_mock_session("local[2]", {})
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_cluster_config_overrides_recommended_settings(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    assert build_session().conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_materialize_to_parquet_uses_shared_folder_and_preserves_config(spark):
    original_conf = spark.conf.getAll
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    df = materialize_to_parquet(spark.range(5).repartition(2))
    assert df.count() == 5 and all(shared_folder in file for file in df.inputFiles())
    assert spark.conf.getAll == original_conf


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_owner() -> str:
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        assert run_concurrently(spark, get_owner, lambda: get_owner().upper()) == [
            "caller",
            "CALLER",
        ]
    finally:
        sc.setLocalProperty("owner", None)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
