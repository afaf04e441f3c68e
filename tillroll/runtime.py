"""Session-level helpers: where a job may write its tables and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is missing and Spark runs in local mode does a job pick a
fresh temporary folder (tests and laptops); on a cluster it refuses instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's tables")
    root = tempfile.mkdtemp(prefix="tillroll-")
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job``, under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def cluster_conf(total_input_bytes: int | None = None, executor_cores: int | None = None) -> dict[str, str]:
    """Session settings for large inputs.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones, so the initial shuffle partition count is set generously (one per GB
    of input, between 2000 and 50000: shuffles after partial aggregation are
    smaller than the input, and more reducers only grow the map-status table)
    and left for it to shrink.
    """
    partitions = 2000
    if total_input_bytes:
        partitions = min(max(partitions, total_input_bytes // (1024**3)), 50000)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if executor_cores:
        conf["spark.sql.files.minPartitionNum"] = str(executor_cores * 2)
    return conf


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [entry.getPath().getName() for entry in listed]
