"""Cluster settings and the checkpoint folder of a session."""

from tickboard.session import CLUSTER_SETTINGS, checkpoint_root, new_work_dir, with_cluster_settings


class _Recorder:
    def __init__(self):
        self.settings = {}

    def config(self, key, value):
        self.settings[key] = value
        return self


def test_overrides_win_over_cluster_settings():
    got = with_cluster_settings(_Recorder(), {"spark.sql.shuffle.partitions": "8"}).settings
    assert got["spark.sql.shuffle.partitions"] == "8"
    assert got["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert set(got) == set(CLUSTER_SETTINGS)


def test_work_dirs_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/tickboard/job-") and b.startswith(root + "/tickboard/job-")
