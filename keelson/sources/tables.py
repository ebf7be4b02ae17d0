"""Named raw tables and the standard filters on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet dataset per table) from ``data_dir``, as it is now."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def json_rows(df: DataFrame) -> DataFrame:
    """Rows delivered in a JSON archive member."""
    return df.where(F.col("member").endswith(".json"))


def csv_rows(df: DataFrame) -> DataFrame:
    """Rows delivered in a CSV archive member."""
    return df.where(F.col("member").endswith(".csv"))


def programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The programme table: label, priority (1 = best), archive format and name."""
    return read_table(spark, data_dir, "programmes").select(
        F.col("label").alias("source"), "priority", "archive_format", "archive_name")


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    key: str = "id", partitions: int = 16, predicates: list[str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel slices, selecting only ``columns``.

    Slices come from a numeric ``partition_column`` range (with ``lower`` and
    ``upper`` bounds), from explicit ``predicates``, or by default from a hash of
    the text ``key`` (PostgreSQL's ``hashtext``).  Credentials go in ``properties``.
    """
    props = properties or {}
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        preds = predicates or [f"mod(abs(hashtext({key})), {partitions}) = {i}" for i in range(partitions)]
        df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select(*columns) if columns else df
