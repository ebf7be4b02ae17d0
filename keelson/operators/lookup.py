"""Small dimension lookups joined by broadcast, behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import strip

# Largest lookup (estimated bytes) that is broadcast; larger ones join by shuffle.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``limit``
    bytes, otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def country_key(c) -> Column:
    """Lookup key of a country code: stripped and upper-cased."""
    return F.upper(strip(c))


def with_country_name(df: DataFrame, countries: DataFrame, code_col: str = "country",
                      out: str = "country_name") -> DataFrame:
    """Add the country name of ``code_col``.

    '' when the code is NULL or blank; the name the lookup gives for the
    stripped, upper-cased code; else that normalised code itself.
    """
    lk = bounded_broadcast(countries.select(F.col("code").alias("_cc"), F.col("name").alias("_cn")))
    key = country_key(F.col(code_col))
    joined = df.withColumn("_cc", key).join(lk, "_cc", "left")
    name = (F.when(F.col(code_col).isNull() | (F.col("_cc") == ""), F.lit(""))
            .otherwise(F.coalesce(F.col("_cn"), F.col("_cc"))))
    return joined.withColumn(out, name).drop("_cc", "_cn")
