"""Global row positions in a total order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import checkpoint_root


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order).

    Rows are range-partitioned on the order and numbered within each partition;
    each partition's offset is the running sum of the counts of the partitions
    before it -- a table with one row per partition.  No step needs all rows in
    one task.  The ordered frame is checkpointed so that a recomputed task sees
    the same partition boundaries.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [F.struct(*order).alias("_ord")]
    ranged = (df.withColumn("_ord", keys[0])
                .repartitionByRange(n, "_ord")
                .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy("_ord")))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window here is over a handful of rows.
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    return (local.join(offsets, "_pid")
                 .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
                 .drop("_ord", "_pid", "_local", "_off"))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (a distributed top-k)."""
    top = df.withColumn("_ord", F.struct(*order)).orderBy("_ord").limit(n)
    return (top.withColumn(name, F.row_number().over(Window.orderBy("_ord")).cast("bigint"))
               .drop("_ord"))
