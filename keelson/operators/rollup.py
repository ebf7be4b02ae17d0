"""Fold child rows into ordered, de-duplicated lists per parent key.

A list keeps the group's values in source order (an explicit order column),
with NULLs dropped, each value stripped, blanks dropped and only first
occurrences kept, joined by SEP.

Skew-safe plan: rows are first reduced to (key, field, value) with the
smallest order value -- a partial aggregate that runs before the shuffle and
spreads a hot key over many tasks by value -- and only the distinct values of
a key are then gathered into one row.  A key holding a large share of all rows
therefore never moves all of its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.config import SEP
from keelson.functions import canonical_id, strip
from keelson.operators.lookup import with_country_name
from keelson.sources.tables import json_rows


def long_values(df: DataFrame, keys: Sequence[str], order_col: str,
                fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """(keys, f, v, _o): one row per non-blank stripped value of each field, plus
    one marker row (f = -1) per input row so that groups without values survive."""
    items = [F.struct(F.lit(-1).alias("f"), F.lit(None).cast("string").alias("v"))]
    for i, (_, value) in enumerate(fields):
        items.append(F.struct(F.lit(i).alias("f"), strip(value).alias("v")))
    return (df.select(*keys, F.col(order_col).alias("_o"), F.inline(F.array(*items)))
              .where((F.col("f") < 0) | (F.col("v").isNotNull() & (F.col("v") != ""))))


def first_occurrences(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Smallest order value per (keys, field, value): the mergeable list state."""
    return long.groupBy(*keys, "f", "v").agg(F.min("_o").alias("o"))


def finish_lists(firsts: DataFrame, keys: Sequence[str], names: Sequence[str],
                 empty: str | None = "", counts: bool = False) -> DataFrame:
    """Lists from first-occurrence state: values ordered by first occurrence, joined
    by SEP; with ``counts``, also ``<name>_items``, the number of list items."""
    keys = list(keys)
    grouped = firsts.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("f") >= 0, F.struct("f", "o", "v"))).alias("_items"))
    out = [F.col(k) for k in keys]
    for i, name in enumerate(names):
        vals = F.transform(F.array_sort(F.filter("_items", _field_is(i))), lambda x: x["v"])
        joined = F.array_join(F.array_distinct(vals), SEP)
        fallback = F.lit(None).cast("string") if empty is None else F.lit(empty)
        out.append(F.when(F.size(vals) > 0, joined).otherwise(fallback).alias(name))
        if counts:
            out.append(F.size(F.array_distinct(vals)).cast("int").alias(f"{name}_items"))
    return grouped.select(*out)


def rollup_lists(df: DataFrame, keys: Sequence[str], order_col: str,
                 fields: Sequence[tuple[str, Column]], empty: str | None = "") -> DataFrame:
    """One row per distinct ``keys``; for each ``(name, value)`` in ``fields`` a
    SEP-joined ordered distinct list of the values (``empty`` when none)."""
    firsts = first_occurrences(long_values(df, keys, order_col, fields), keys)
    return finish_lists(firsts, keys, [n for n, _ in fields], empty)


def _field_is(i: int):
    return lambda x: x["f"] == i


def with_child_key(df: DataFrame, key_col: str = "projectID") -> DataFrame:
    """Add ``id`` = canonical project key of a child row, dropping rows without one."""
    return df.withColumn("id", canonical_id(F.col(key_col))).where(F.col("id").isNotNull())


def org_list_fields() -> list[tuple[str, Column]]:
    """The seven organisation lists and the row field each one reads."""
    return [
        ("org_names", F.col("name")),
        ("roles", F.col("role")),
        ("org_countries", F.col("country")),
        ("org_country_names", F.col("country_name")),
        ("organization_urls", F.col("organizationURL")),
        ("contact_forms", F.col("contactForm")),
        ("cities", F.col("city")),
    ]


def partial_lists(orgs: DataFrame, countries: DataFrame, fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """First-occurrence state of organisation rows (any subset of them)."""
    rows = with_country_name(with_child_key(orgs), countries)
    return first_occurrences(long_values(rows, ["source", "id"], "rec_no", fields), ["source", "id"])


def rollup_organizations(orgs: DataFrame, countries: DataFrame) -> DataFrame:
    """Seven organisation lists per (source, id) from JSON organisation rows."""
    fields = org_list_fields()
    return finish_lists(partial_lists(json_rows(orgs), countries, fields), ["source", "id"],
                        [n for n, _ in fields])


def rollup_topics(topics: DataFrame) -> DataFrame:
    """Topic code and description lists per (source, id) from JSON topic rows."""
    return rollup_lists(with_child_key(json_rows(topics)), ["source", "id"], "rec_no", [
        ("topics_codes", F.col("topic")), ("topics_desc", F.col("title"))])


def vocabulary_code(df: DataFrame) -> Column:
    """A classification row's code: the first non-NULL of its spellings ('' stops)."""
    return F.coalesce(*[F.col(c) for c in ("euroSciVocCode", "code", "euroSciVoc") if c in df.columns])


def vocabulary_label(df: DataFrame) -> Column:
    """A classification row's label: the first non-NULL of its spellings ('' stops)."""
    return F.coalesce(*[F.col(c) for c in ("euroSciVocTitle", "title", "label", "euroSciVocLabel")
                        if c in df.columns])


def rollup_vocabulary(vocab: DataFrame) -> DataFrame:
    """Classification code and label lists per (source, id) from JSON rows."""
    rows = with_child_key(json_rows(vocab))
    return rollup_lists(rows, ["source", "id"], "rec_no", [
        ("euroscivoc_codes", vocabulary_code(rows)), ("euroscivoc_labels", vocabulary_label(rows))])


def rollup_links(links: DataFrame) -> DataFrame:
    """URL list per (source, id) from JSON web-link rows; physUrl preferred over url."""
    rows = with_child_key(json_rows(links))
    return rollup_lists(rows, ["source", "id"], "rec_no", [
        ("project_urls", F.coalesce(F.col("physUrl"), F.col("url")))])


def first_legal_basis(legal: DataFrame) -> DataFrame:
    """Legal basis of each (source, id) group's first row in source order,
    unchanged; '' when that first value is NULL, whatever later rows hold."""
    rows = with_child_key(json_rows(legal))
    return (rows.groupBy("source", "id")
                .agg(F.min_by(F.col("legalBasis"), F.col("rec_no")).alias("legalbasis"))
                .select("source", "id", F.coalesce("legalbasis", F.lit("")).alias("legalbasis")))


def coordinator_names(orgs: DataFrame) -> DataFrame:
    """Ordered distinct names of each project's coordinators, all formats."""
    rows = with_child_key(orgs)
    is_coord = F.lower(strip(F.col("role"))) == "coordinator"
    fields = [("coordinator_names", F.when(is_coord, F.col("name")))]
    firsts = first_occurrences(long_values(rows, ["source", "id"], "rec_no", fields), ["source", "id"])
    out = finish_lists(firsts, ["source", "id"], ["coordinator_names"], counts=True)
    return out.withColumnRenamed("coordinator_names_items", "coordinators")
