"""Session conventions shared by every job.

* Timestamps in the inputs carry no zone; the session zone is UTC so that
  wall-clock values and instants coincide.
* Durable results (checkpoints, written tables) live under the shared folder
  named by ``spark.checkpoint.dir``. Only a local session that names none gets
  a private temporary one; on a cluster that is an error.
* A job's table has one folder with a version per run. A version counts once
  it is complete, so a stopped run leaves nothing that a reader could see.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (inputs are zone-less wall-clock times)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local
    session that names none gets a private temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="velocast-work-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (reliable, shared-folder checkpoints)."""
    work_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint under :func:`work_dir`.

    Used for small derived tables (one station's hourly series, a daily
    calendar) that a plan would otherwise recompute at every use; the lineage
    is cut, so a lost executor re-reads the checkpoint instead of replaying it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder below :func:`work_dir` of the table that job ``name`` makes of ``source``, the same in every run."""
    return f"{work_dir(spark)}/{name}-{zlib.crc32(source.encode()):08x}"


def new_version(folder: str) -> str:
    """Path of a version that sorts after all earlier ones in ``folder``."""
    return f"{folder}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at)


def is_file(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at) and files.getFileStatus(at).isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed."""
    return exists(spark, f"{path}/_SUCCESS")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version in ``folder``, or None."""
    if not exists(spark, folder):
        return None
    files, at = _file_system(spark, folder)
    names = sorted((s.getPath().getName() for s in files.listStatus(at)), reverse=True)
    return next((f"{folder}/{n}" for n in names if n.startswith("version-") and is_complete(spark, f"{folder}/{n}")), None)
