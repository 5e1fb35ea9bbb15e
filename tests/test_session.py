from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from sunledger import session
from sunledger.errors import ConfigurationError
from sunledger.queries import quality
from tests.comparison import assert_same_rows, get_physical_plan


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session.ensure_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_falls_back_to_default_checkpoint_dir():
    assert "sunledger-" in session.ensure_checkpoint_dir(
        make_fake_session("local[4]", {})
    )


def test_checkpoints_are_reliable(spark):
    lineage = session.checkpoint(spark.range(5)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_explicit_skew_setting_is_respected(spark, configure):
    configure({session.SKEW_SETTING: "false"})
    session.enable_skew_join_optimization(spark)
    assert spark.conf.get(session.SKEW_SETTING) == "false"
    spark.conf.unset(session.SKEW_SETTING)
    session.enable_skew_join_optimization(spark)
    assert spark.conf.get(session.SKEW_SETTING) == "true"


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert session.run_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_shuffle_partitions_scale_with_input_size(spark, awkward_dir, monkeypatch):
    baseline_df = quality.frozen_sensors(spark, awkward_dir)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(session.TASK_SIZE_SETTING, "1m")
    monkeypatch.setattr(session, "PARQUET_BYTES_PER_PARTITION", 200)
    scaled_df = quality.frozen_sensors(isolated_spark, awkward_dir)

    num_partitions = int(isolated_spark.conf.get(session.SHUFFLE_WIDTH_SETTING))
    assert num_partitions > int(isolated_spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {num_partitions}), ENSURE_REQUIREMENTS" in get_physical_plan(scaled_df)
    assert isolated_spark.conf.get(session.SPLIT_SETTING) == str(
        session.TASK_BYTES[session.SPLIT_SETTING]
    )
    assert isolated_spark.conf.get(session.TASK_SIZE_SETTING) == "1m"
    assert_same_rows(scaled_df, baseline_df)
