"""Helpers for idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.session import exists


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id:012d}"


def write_once(df: DataFrame, root: str, name: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch's output unless that batch already committed it."""
    path = batch_path(root, name, batch_id)
    if exists(df.sparkSession, path + "/_SUCCESS"):
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_all(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Everything committed under ``name`` so far (empty with ``schema`` when none)."""
    path = f"{root}/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


def committed_batches(spark: SparkSession, root: str, name: str) -> list[int]:
    """Batch ids committed under ``name``, from the folder listing (small)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        n = st.getPath().getName()
        if n.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(n[len("batch="):]))
    return sorted(out)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available micro-batch of ``stream`` and stop."""
    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def bucket_versions(spark: SparkSession, root: str, name: str) -> dict[int, int]:
    """Latest committed batch holding each bucket of a bucketed, versioned table
    (folder metadata only: one entry per bucket)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    latest: dict[int, int] = {}
    for batch_id in committed_batches(spark, root, name):
        path = jvm.org.apache.hadoop.fs.Path(batch_path(root, name, batch_id))
        fs = path.getFileSystem(hconf)
        for st in fs.listStatus(path):
            n = st.getPath().getName()
            if n.startswith("bucket="):
                latest[int(n[len("bucket="):])] = batch_id
    return latest


def read_buckets(spark: SparkSession, root: str, name: str, versions: dict[int, int],
                 buckets: list[int] | None = None) -> DataFrame | None:
    """Rows of the chosen buckets at their latest versions (None when there are none)."""
    chosen = [(b, v) for b, v in versions.items() if buckets is None or b in buckets]
    if not chosen:
        return None
    paths = [f"{batch_path(root, name, v)}/bucket={b}" for b, v in chosen]
    base = batch_path(root, name, 0).rsplit("/", 1)[0]
    return (spark.read.option("basePath", base).parquet(*paths)
                 .drop("batch"))
