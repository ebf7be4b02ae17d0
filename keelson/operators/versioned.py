"""A keyed table in buckets that a load changes all at once or not at all.

Rows lie in buckets by a hash of their key.  A load writes new files for the buckets it
changes and then publishes a version: a list of the folder that holds each bucket now.
Readers follow the newest complete list, so a load that dies before it is published changes
nothing, and untouched buckets keep their files.  Old files stay for readers still on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.config import OUTPUT_COLUMNS
from keelson.session import completed


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def newest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest published version, or None for a table that has none yet."""
    return max((int(name.partition("=")[2]) for name in completed(spark, f"{root}/versions")), default=None)


def bucket_folders(spark: SparkSession, root: str, version: int) -> dict[int, str]:
    """The folder that holds each bucket in a version."""
    return dict(spark.read.parquet(f"{root}/versions/version={version}").select("bucket", "folder").collect())


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """All rows of a version, the newest one by default."""
    version = newest_version(spark, root) if version is None else version
    if version is None:
        raise LookupError(f"no table has been published under {root}")
    schema = spark.read.parquet(f"{root}/layout").schema
    folders = bucket_folders(spark, root, version)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def publish(spark: SparkSession, root: str, version: int, folders: dict[int, str]) -> None:
    """Make a version visible.  It fails if another load has published the same one."""
    (spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{root}/versions/version={version}"))


def write_buckets(rows: DataFrame, root: str, key: str, buckets: int) -> dict[int, str]:
    """Write rows to a new folder of the table and return where each of their buckets lies."""
    folder = f"{root}/data/{uuid.uuid4().hex}"
    (rows.withColumn("_bucket", bucket_of(key, buckets)).repartition("_bucket")
     .write.partitionBy("_bucket").parquet(folder))
    return {int(name.partition("=")[2]): f"{folder}/{name}"
            for name in completed(rows.sparkSession, folder, marked=False) if name.startswith("_bucket=")}


def create_versioned(rows: DataFrame, root: str, key: str = "id", buckets: int = 64) -> None:
    """Start a table under the new folder ``root`` as version 0.

    It gets two more columns: ``withdrawn``, and ``changed_by``, the version that last changed a row.
    Choose ``buckets`` so that a task can write one.
    """
    rows = rows.withColumns({"withdrawn": F.lit(False), "changed_by": F.lit(0)})
    rows.limit(0).write.mode("errorifexists").parquet(f"{root}/layout")
    publish(rows.sparkSession, root, 0, write_buckets(rows, root, key, buckets))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A digest of the values of a row, the same for equal values only."""
    # Adding zero makes -0.0 the 0.0 that it equals.
    values = [(F.col(c) + F.lit(0.0) if df.schema[c].dataType == T.DoubleType() else F.col(c)).alias(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def synced(table: DataFrame, delivery: DataFrame, version: int, key: str, source: str, columns: Sequence[str],
           delivered_sources: DataFrame | None = None) -> DataFrame:
    """``table`` after a delivery, with ``changed`` where a row is new or differs from before.

    ``delivered_sources`` names the delivery's sources where ``delivery`` is only a part of it.
    """
    other = [c for c in table.columns if c not in (*columns, "withdrawn", "changed_by")]
    new = delivery.where(F.col(key).isNotNull()).select(F.struct(*columns).alias("new"), F.col(key).alias("_new_key"))
    old = table.select(F.struct(*columns).alias("old"), F.col(key).alias("_old_key"), *other,
                       F.col("withdrawn").alias("_gone"), "changed_by")
    sources = (delivery if delivered_sources is None else delivered_sources).select(F.col(source).alias("_source")).distinct().withColumn("_delivers", F.lit(True))
    both = (old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
            .join(sources, F.col(f"old.{source}") == F.col("_source"), "left"))
    delivered = F.col("_new_key").isNotNull()
    gone = ~delivered & (F.coalesce(F.col("_delivers"), F.lit(False)) | F.col("_gone"))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    changed = F.col("_old_key").isNull() | (delivered & differs) | (gone != F.col("_gone"))
    return both.select(
        *[F.when(delivered, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns], *other,
        gone.alias("withdrawn"), F.when(changed, F.lit(version)).otherwise(F.col("changed_by")).alias("changed_by"),
        changed.alias("changed"))


def sync(delivery: DataFrame, root: str, key: str = "id", source: str = "programmesource",
         columns: Sequence[str] = OUTPUT_COLUMNS, buckets: int = 64) -> int:
    """Bring a table in line with a delivery (one row per key) and return the new version.

    New keys are inserted.  A delivered key takes all ``columns`` where any differs, NULL being
    equal to NULL and NaN to NaN.  A key that isn't delivered although its ``source`` is part of the
    delivery is marked as ``withdrawn`` and keeps its values; delivered again, it is unmarked.  Rows
    without a key are never loaded, and other columns stay.  ``buckets`` is the table's own number.
    """
    spark = delivery.sparkSession
    before = newest_version(spark, root)
    if before is None:
        raise LookupError(f"no table has been published under {root}")
    table, place = read_version(spark, root, before), bucket_of(key, buckets)
    # Digests of the rows tell which buckets change, so whole rows are joined only once, to write them.
    short = synced(table.select(key, source, row_digest(table, columns).alias("_digest"), "withdrawn", "changed_by"),
                   delivery.select(key, source, row_digest(delivery, columns).alias("_digest")), before + 1, key, source, (key, source, "_digest"))
    folders = bucket_folders(spark, root, before)
    # One number for each bucket at most.
    touched = [r[0] for r in short.where("changed").select(place).distinct().collect()]
    if touched:
        # A source counts as delivered whichever buckets its rows are in.
        after = synced(table.where(place.isin(touched)), delivery.where(place.isin(touched)), before + 1, key, source, columns,
                       delivery.select(source))
        folders |= write_buckets(after.drop("changed"), root, key, buckets)
    publish(spark, root, before + 1, folders)
    return before + 1
