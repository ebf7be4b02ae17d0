"""Column-level operators on any table: whitelists,
blank filling, type-aligned unions and conditional deletes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from keelson.functions import is_truthy_money, is_truthy_text


def select_allowed(df: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Keep the allowed columns that exist, in the allowed order (absent ones are
    left out, not added)."""
    return df.select(*[c for c in allowed if c in df.columns])


def blank(c: Column) -> Column:
    """NULL or the empty string (white space counts as a value)."""
    return c.isNull() | (c == "")


def fill_blanks(parent: DataFrame, child: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left-join ``child`` (one row per key) to ``parent`` and let a child value
    replace a parent value only where the parent's is NULL or '' and the child's
    is neither."""
    c = child.select(*keys, *[F.col(x).alias(f"_child_{x}") for x in columns])
    j = parent.join(c, list(keys), "left")
    for x in columns:
        kid = F.col(f"_child_{x}")
        if x in parent.columns:
            j = j.withColumn(x, F.when(blank(F.col(x)) & ~blank(kid), kid).otherwise(F.col(x)))
        else:
            j = j.withColumn(x, kid)
    return j.drop(*[f"_child_{x}" for x in columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, NULL-filling missing columns and keeping
    duplicates.  A column whose type differs between frames becomes text in all."""
    types: dict[str, set[str]] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    mixed = {n for n, ts in types.items() if len(ts) > 1}
    aligned = [f.select(*[F.col(f"`{c}`").cast(T.StringType()).alias(c) if c in mixed else F.col(f"`{c}`")
                          for c in f.columns]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (a NULL predicate keeps the row)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
