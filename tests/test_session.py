from types import SimpleNamespace

import pytest

from tablecraft import session
from tablecraft.session import RECOMMENDED_CONF, checkpoint_dir, cluster_conf, new_run_path, output_root


def test_cluster_conf_bounds_partitions_per_core():
    big = cluster_conf(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 80_000
    small = cluster_conf(2**30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    # Spark keeps each application's checkpoints in its own subfolder of the configured one.
    assert configured in checkpoint_dir(spark)


def test_run_paths_are_fresh_and_under_the_output_root(spark):
    a, b = new_run_path(spark, "job"), new_run_path(spark, "job")
    assert a != b and a.startswith(output_root(spark)) and "/job/" in a


def test_recommended_settings_keep_ansi_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.ansi.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"


@pytest.mark.parametrize(
    "master, folder, unshared",
    [
        ("local[8]", "file:/work/spark-warehouse", False), ("spark://a:7077", "file:/work/spark-warehouse", True),
        ("yarn", "/work/spark-warehouse", True), ("yarn", "hdfs://a/warehouse", False),
    ],
)
def test_only_clusters_need_a_shared_output_folder(master, folder, unshared):
    assert session._is_unshared(master, folder) is unshared


def test_unshared_output_folder_is_refused(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_unshared", lambda master, folder: True)
    with pytest.raises(ValueError, match="share"):
        output_root(spark)


@pytest.mark.parametrize(
    "conf, root",
    [
        ({"spark.sql.warehouse.dir": "file:/mnt/shared/warehouse"}, "file:/mnt/shared/warehouse/tablecraft"),
        (
            {"spark.sql.warehouse.dir": "file:/work/spark-warehouse", "spark.checkpoint.dir": "/mnt/shared/checkpoints/"},
            "/mnt/shared/checkpoints/tablecraft",
        ),
    ],
)
def test_clusters_write_to_mounted_folders(conf, root):
    cluster = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="spark://a:7077"))
    assert output_root(cluster) == root
