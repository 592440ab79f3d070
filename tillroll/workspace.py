"""Where jobs keep intermediate and result tables.

Everything goes under the shared folder named by ``spark.checkpoint.dir``,
which a cluster sets to storage every executor can reach.  Nothing is put in
a machine-local temporary folder.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "tillroll", *parts])


def extract_tag(root: str) -> str:
    """Short stable name of an extract folder, to keep results of different
    extracts apart."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "-", root.rstrip("/").rsplit("/", 1)[-1])
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]
    return f"{name}-{digest}"


def materialise(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result once and read it back, cutting the plan's lineage
    (optionally partitioned, so later filters on those columns prune files)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Independent jobs that run side by side: while the last tasks of one end, another uses the free cores.
JOBS_AT_ONCE = 4


def at_once(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Results of ``job`` for each item, in the items' order, a few jobs at a time."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        # Each thread gets its own copy of the caller's job properties.
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]]


def scratch_dir(spark: SparkSession) -> str:
    """A new folder in the shared folder for tables that one run needs; it goes
    when the application ends."""
    path = work_dir(spark, "scratch", uuid.uuid4().hex)
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:  # the session was stopped before
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
