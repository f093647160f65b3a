"""Where jobs put checkpoints and outputs."""

from types import SimpleNamespace

import pytest

from ledgerlens.session import apply_job_conf, new_output_dir, shared_dir


def _session(master, checkpoint_dir=None, conf_dir=None):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir,
                         setCheckpointDir=lambda d: None)
    conf = SimpleNamespace(get=lambda key, default=None: conf_dir or default)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_session_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_session("spark://cluster:7077"))


def test_cluster_session_uses_configured_folder():
    # A made-up shared folder; nothing is written to it.
    assert shared_dir(_session("yarn", conf_dir="hdfs:///shared/ckpt/")) == "hdfs:///shared/ckpt"


def test_output_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/outputs/job/")


def test_scan_tasks_are_small_enough_to_combine_their_lines(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    apply_job_conf(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
