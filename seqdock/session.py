"""Session helpers: a shared work folder and lineage cuts.

Jobs that store tables or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
on a cluster; only a local session may leave it unset, and then gets a fresh one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest stored table, by the size of its files, that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="seqdock-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "seqdock", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Unlike a checkpoint, the files tell Spark the real size of the data, so it
    can broadcast what is small and split what is skewed.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Store a table that large ones are joined with, and broadcast it if its files are small.

    A larger one is joined as usual, by a shuffle.
    """
    table = stored(df, name)
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
