"""Session settings and the shared folder that jobs write into.

Jobs that persist intermediate or final tables (delta tables, models,
capture CSVs, stream checkpoints) write under one shared root.  The root is
the folder the cluster names in ``spark.checkpoint.dir``; on a cluster that
folder is on shared storage, so a lost executor never takes a written table
with it.  Only a local-mode session without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Posting times, trade times and calendar days are all defined in UTC;
    string-to-timestamp parsing and ``to_date`` follow the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a scratch
    folder is created and registered as the session's checkpoint folder, as
    a test or a notebook on one machine needs.  A cluster session without
    the setting is refused, because a machine-local folder would not survive
    the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running moodcast jobs"
            )
        root = tempfile.mkdtemp(prefix="moodcast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-unique folder for one job's outputs under the shared root."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/moodcast/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path in its terms.

    A path without a scheme lies on the session's default file system, as for Spark's readers.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.exists(jpath) and files.getFileStatus(jpath).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the completely written tables below a folder, none if it doesn't exist."""
    files, jpath = _file_system(spark, path)
    if not files.exists(jpath):
        return []
    names = [status.getPath().getName() for status in files.listStatus(jpath) if status.isDirectory()]
    return sorted(name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS"))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    files, jpath = _file_system(spark, path)
    return files.getContentSummary(jpath).getLength()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made in this run."""
    files, jpath = _file_system(spark, path)
    files.delete(jpath, True)
