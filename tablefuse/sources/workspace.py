"""Where jobs keep checkpoints and the files they write for themselves.

On a cluster the shared checkpoint folder comes from the session setting
``spark.checkpoint.dir``; jobs read it and never pick their own.  Only a
local session without that setting (a developer run or a test) falls back to
a fresh temporary folder, because a machine-local folder is invisible to
other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"
# Fallback roots chosen for local sessions without the setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _configured(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (spark.conf.get(_SETTING, None) or sc.getConf().get(_SETTING, None)
            or _LOCAL_ROOTS.get(sc.applicationId))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, applying ``spark.checkpoint.dir`` when set.

    Without the setting, a local session gets a fresh temporary folder; a
    cluster session raises, since a local folder would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {_SETTING} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="tablefuse-checkpoints-")
        _LOCAL_ROOTS[sc.applicationId] = configured
    sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for a job's own outputs under the checkpoint root.

    ``parts`` name the job; ``fresh`` adds a unique run folder so that a lazy
    result keeps reading the files of its own run.
    """
    ensure_checkpoint_dir(spark)
    root = _configured(spark) or spark.sparkContext.getCheckpointDir()
    path = os.path.join(root, "tablefuse", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
