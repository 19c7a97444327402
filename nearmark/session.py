"""Where jobs put the folders they write when the caller names none."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set to storage every executor can reach.  Only a
    local-mode session without one gets a fresh temporary folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    folder = sc.getCheckpointDir() if sc is not None else None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearmark-"))
        folder = sc.getCheckpointDir()
    return folder


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has a file or folder at ``path``."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with :func:`fresh_output_path`."""
    files, target = _file_system(spark, path)
    files.delete(target, True)
