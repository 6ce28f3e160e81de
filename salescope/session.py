"""Session helpers: where shared intermediate output lives.

Jobs that write side outputs (cleaned tables, report folders, stream checkpoints)
need a folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced by a
machine-local default.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints "
            "and job outputs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``job``."""
    return f"{shared_dir(spark)}/salescope/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that ``path`` names."""
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(wanted)


def names_at(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match ``pattern``, in the file system that it names."""
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(wanted)
    return [status.getPath().getName() for status in found or []]


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run."""
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
