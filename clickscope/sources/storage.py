"""Where jobs keep what they write.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes written results with it. The folder is read from the
session. Only a local session without that setting gets a fresh folder of its
own, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up when a local session lacks one."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="clickscope-")
    sc.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return folder


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file`` as the path's own file system says, or None if nothing is there."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(place):
        return None
    return "folder" if system.getFileStatus(place).isDirectory() else "file"


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``run`` given the folder is stable, so a rerun finds what an earlier
    run wrote; otherwise each call gets a new folder.
    """
    base = shared_dir(spark)
    leaf = run if run is not None else uuid.uuid4().hex
    path = f"{base}/clickscope/{job}/{leaf}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
