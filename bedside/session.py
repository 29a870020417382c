"""Session helpers: UTC time zone and the shared work folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret and render timestamps in UTC for this session.

    Windows are aligned to the epoch in UTC and report text shows UTC clock
    times, so every job sets this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach, and
    it must be set there.  Only in local mode, where it is unset (a laptop,
    a test), does this create a private folder and register it as the
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs write intermediate tables, files and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="bedside-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Apply settings of the session for a while and put its own values back afterwards."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for folders of many small files: a few tasks for each core list them, not one for each file."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code in tasks can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint root and read it back.

    For intermediate tables that several branches of a plan read: each
    branch then reads the written table instead of recomputing it from the
    source, and the table survives the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
