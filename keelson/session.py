"""Session helpers: a shared work folder for checkpoints and written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def completed(spark: SparkSession, folder: str, marked: bool = True) -> list[str]:
    """Names of the folders in ``folder`` whose write was completed; without ``marked``, of all of them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
    return [p.getName() for p in found if not marked or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def ship_code() -> None:
    """Serialise this package's functions by value in Python tasks, so executors
    need no installed copy of it (the code travels with each task)."""
    import keelson
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(keelson)
    except ValueError:
        pass


@contextmanager
def rows_at_once(spark: SparkSession, n: int) -> Iterator[None]:
    """What runs inside hands Python tasks at most ``n`` rows at once, for rows that are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(n, int(before)) if int(before) > 0 else n)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def input_bytes(spark: SparkSession, data_dir: str) -> int:
    """Total size of the files under ``data_dir`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def scale_settings(total_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``total_bytes`` on ``cores`` cores.

    Shuffle partitions start at about one per 256 MiB of input (at least two per
    core, at most 100,000) and adaptive execution coalesces small ones and
    splits skewed ones at run time.  Scans read 256 MiB splits.  Automatic
    broadcasts stay below 64 MiB, the same bound the jobs check for lookups.
    """
    mib = 1024 * 1024
    partitions = min(max(2 * cores, total_bytes // (256 * mib)), 100_000)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * mib),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * mib),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * mib),
    }


def apply_scale_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Size the session for the tables under ``data_dir``; returns what was set."""
    settings = scale_settings(input_bytes(spark, data_dir), spark.sparkContext.defaultParallelism)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
