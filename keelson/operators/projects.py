"""Parent (project) records: key resolution, denormalisation, cleaning, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.config import LIST_COLUMNS, OUTPUT_COLUMNS
from keelson.functions import (
    canonical_id, clean_text, is_truthy_money, is_truthy_text, strip, to_date_strict, to_number,
)
from keelson.operators import rollup
from keelson.operators.lookup import bounded_broadcast


def _pick(df: DataFrame, first: str, alternative: str, truthy) -> Column:
    """``first`` if truthy, else ``alternative`` if truthy, else ``first``."""
    if alternative not in df.columns:
        return F.col(first)
    return (F.when(truthy(F.col(first)), F.col(first))
            .when(truthy(F.col(alternative)), F.col(alternative))
            .otherwise(F.col(first)))


def alias_id(df: DataFrame) -> Column:
    """Project key: canonical ``id`` when it is neither NULL nor '', else canonical ``projectID``."""
    return F.when(is_truthy_text(F.col("id")), canonical_id(F.col("id"))).otherwise(
        canonical_id(F.col("projectID")))


def resolve_aliases(records: DataFrame) -> DataFrame:
    """Resolve synonym fields: a falsy target field takes the first truthy alternative.

    Adds ``_id`` (project key), ``_framework``, ``_totalcost`` and ``_grantdoi`` as raw text.
    """
    return records.select(
        "*",
        alias_id(records).alias("_id"),
        _pick(records, "frameworkProgramme", "programme", is_truthy_text).alias("_framework"),
        _pick(records, "totalCost", "budget", is_truthy_money).alias("_totalcost"),
        _pick(records, "grantDoi", "doi", is_truthy_text).alias("_grantdoi"),
    )


def with_priority(records: DataFrame, programmes: DataFrame) -> DataFrame:
    """Attach the programme priority of each record's source (1 = best)."""
    return records.join(bounded_broadcast(programmes.select("source", "priority")), "source", "left")


def denormalize(parents: DataFrame, orgs: DataFrame, topics: DataFrame, vocab: DataFrame,
                legal: DataFrame, links: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each JSON project record to the rollups of its children.

    One row per record (repeats and NULL keys included) with every parent field,
    ``id`` (the record key), the twelve list columns (NULL when the record has no
    children of that kind) and ``legalbasis`` filled from the first legal-basis
    row when the record's own value is NULL or ''.
    """
    recs = parents.withColumn("_key", alias_id(parents))
    out = recs
    for r in (rollup.rollup_organizations(orgs, countries), rollup.rollup_topics(topics),
              rollup.rollup_vocabulary(vocab), rollup.rollup_links(links)):
        r = r.withColumnRenamed("id", "_key")
        out = out.join(r, ["source", "_key"], "left")
    lb = rollup.first_legal_basis(legal).withColumnRenamed("id", "_key") \
        .withColumnRenamed("legalbasis", "_child_lb")
    out = out.join(lb, ["source", "_key"], "left")
    own = F.col("legalBasis")
    child = F.col("_child_lb")
    fill = (own.isNull() | (own == "")) & child.isNotNull() & (child != "")
    return (out.withColumn("legalbasis", F.when(fill, child).otherwise(own))
               .drop("_child_lb")
               .withColumnRenamed("_key", "_rid"))


def clean_projects(denorm: DataFrame, text_cleaner=clean_text) -> DataFrame:
    """Typed, cleaned output columns of denormalised records (before row filters).

    Keeps ``rec_no`` and ``priority`` for ordering, and ``removed`` when there is one.
    """
    d = resolve_aliases(denorm)
    cols = {
        "id": F.col("_rid"),
        "acronym": text_cleaner(F.col("acronym")),
        "status": text_cleaner(F.col("status")),
        "title": text_cleaner(F.col("title")),
        "objective": text_cleaner(F.col("objective")),
        "startdate": to_date_strict(F.col("startDate")),
        "enddate": to_date_strict(F.col("endDate")),
        "frameworkprogramme": text_cleaner(F.col("_framework")),
        "legalbasis": text_cleaner(F.col("legalbasis")),
        "mastercall": text_cleaner(F.col("masterCall")),
        "subcall": text_cleaner(F.col("subCall")),
        "fundingscheme": text_cleaner(F.col("fundingScheme")),
        "ecmaxcontribution": to_number(F.col("ecMaxContribution")),
        "totalcost": to_number(F.col("_totalcost")),
        "contentupdatedate": to_date_strict(F.col("contentUpdateDate")),
        "rcn": canonical_id(F.col("rcn")),
        "grantdoi": text_cleaner(F.col("_grantdoi")),
        "programmesource": F.col("source"),
    }
    for c in LIST_COLUMNS:
        cols[c] = text_cleaner(F.col(c)) if c in d.columns else F.lit(None).cast("string")
    return d.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS], "rec_no", "priority",
                    *[c for c in ("removed",) if c in d.columns])


def keep_meaningful(df: DataFrame) -> DataFrame:
    """Keep rows with at least one of title, acronym, objective non-NULL."""
    return df.where(F.col("title").isNotNull() | F.col("acronym").isNotNull()
                    | F.col("objective").isNotNull())


def dedup_ranked(df: DataFrame, key: str, order: Sequence[Column], last: bool = False) -> DataFrame:
    """Keep one row per ``key``: the first by ``order`` (the last when ``last``).

    Adds ``removed``, the number of other rows of the key.  A hash aggregate
    (combined map-side, so a heavily repeated key costs one row per task) finds
    each key's best order values; the winning row is then fetched by a join on
    the key and those values, which match exactly one row.
    """
    names = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[o.alias(n) for o, n in zip(order, names)])
    pick = F.max if last else F.min
    best = keyed.groupBy(key).agg(pick(F.struct(*names)).alias("_best"), F.count(F.lit(1)).alias("_n"))
    best = best.select(key, *[F.col("_best")[n].alias(n) for n in names], (F.col("_n") - 1).alias("removed"))
    return keyed.join(best, [key, *names]).drop(*names)


def load_order(priority: str = "priority", rec_no: str = "rec_no") -> list[Column]:
    """Load order: programme priority ascending (unknown last), then record number."""
    return [F.coalesce(F.col(priority), F.lit(1 << 30)), F.col(rec_no)]


def surviving_parents(parents: DataFrame, programmes: DataFrame, key: str | None = None) -> DataFrame:
    """The parent records that the cleaned table keeps, with ``priority`` and ``removed``,
    and their project key as ``key`` when named.

    One per id: the best programme's, then the earliest, among those that still have a
    title, acronym or objective once cleaned.  Only parent fields decide this, so it comes
    before the children are joined and the wide joined rows need no shuffle by id.
    """
    ranked = with_priority(parents, programmes).withColumn("_id", alias_id(parents))
    named = F.coalesce(*[clean_text(F.col(c)) for c in ("title", "acronym", "objective")]).isNotNull()
    return dedup_ranked(ranked.where(F.col("_id").isNotNull() & named), "_id", load_order()).withColumnRenamed("_id", key or "_id").drop("_id")
