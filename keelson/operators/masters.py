"""One master record per key, settled from many rows that differ."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import strip


def master_records(rows: DataFrame, key: str, fields: Mapping[str, Column], activity: Column,
                   leading: Column) -> DataFrame:
    """One row per ``key`` with the value of each field that most of its rows hold.

    Values are stripped, NULL and blank ones left out, and the smallest of equally frequent
    ones wins.  ``activities`` counts the distinct non-NULL values of ``activity``, and ``led``
    those with a row where ``leading`` holds.

    Rows become one count per key, field and value before the shuffle that gathers a key, so
    a key with most of all rows is spread by its values and arrives as distinct ones only.
    """
    held = [F.struct(F.lit(name).alias("field"), strip(value).alias("value"), F.lit(False).alias("leads"))
            for name, value in fields.items()]
    active = F.struct(F.lit("").alias("field"), activity.alias("value"), F.coalesce(leading, F.lit(False)).alias("leads"))
    counts = (rows.select(key, F.inline(F.array(*held, active)))
              .groupBy(key, "field", "value").agg(F.count(F.lit(1)).alias("n"), F.max("leads").alias("leads")))
    present = F.col("value").isNotNull() & ((F.col("value") != "") | (F.col("field") == ""))
    return counts.groupBy(key).agg(
        *[F.min(F.when(present & (F.col("field") == name), F.struct(-F.col("n"), "value")))["value"].alias(name)
          for name in fields],
        F.count_if(present & (F.col("field") == "")).alias("activities"),
        F.count_if(present & (F.col("field") == "") & F.col("leads")).alias("led"))
