"""Where written tables go: the session's shared folder, never a local temp folder on a cluster."""

import pytest

from nearmark.session import fresh_output_path, shared_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, master, folder=None, conf=None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("yarn"))


def test_configured_folder_is_used():
    assert shared_folder(_Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})) == "hdfs:///shared/ckpt"
    assert shared_folder(_Session("k8s://x", folder="hdfs:///team/ckpt/abc")) == "hdfs:///team/ckpt/abc"


def test_output_paths_are_new_each_time():
    session = _Session("yarn", folder="hdfs:///shared/ckpt/")
    a, b = fresh_output_path(session, "job"), fresh_output_path(session, "job")
    assert a != b and a.startswith("hdfs:///shared/ckpt/job-")
