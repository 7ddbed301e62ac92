"""Session-level helpers: where jobs may write scratch and table data.

A job never picks a machine-local folder. Work that must outlive a stage, such
as checkpoints cutting an iterative lineage or per-run table locations, goes
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``); raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def unique_location(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` computed once, written to the shared folder as Parquet and read back.

    Loops of joins use this instead of a checkpoint: a checkpoint keeps the planner's
    estimate of its size, which joins multiply, so after some rounds planning alone
    takes minutes. Files have the size they have.
    """
    spark = rows.sparkSession
    path = unique_location(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def unique_suffix() -> str:
    """A short random suffix for per-run catalog names."""
    return uuid.uuid4().hex[:10]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder on the file system its path names, if it does not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def folder_names(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Names of the folders in ``path`` that hold a file ``marker``; none if ``path`` is missing."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{marker}")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return [f.getPath().getParent().getName() for f in files or []]
