"""The work-folder helper never falls back to a machine-local folder on a cluster."""

from __future__ import annotations

import pytest

from granary import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf=None, current=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self.current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self.current

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path + "/run"


class _Session:
    def __init__(self, sc):
        self.sparkContext = sc


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_Session(_Context("yarn")))


def test_configured_folder_is_used():
    sc = _Context("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert session.checkpoint_root(_Session(sc)) == "hdfs:///shared/ckpt/run"
    assert sc.set_to == "hdfs:///shared/ckpt"


def test_existing_folder_wins_and_work_dirs_are_fresh():
    sc = _Context("yarn", current="hdfs:///a/b/")
    s = _Session(sc)
    assert session.checkpoint_root(s) == "hdfs:///a/b"
    one, two = session.fresh_work_dir(s, "job"), session.fresh_work_dir(s, "job")
    assert one != two and one.startswith("hdfs:///a/b/work/job-")


def test_local_mode_gets_a_folder():
    sc = _Context("local[2]")
    root = session.checkpoint_root(_Session(sc))
    assert sc.set_to is not None and root.endswith("/run")
