"""Record-level cleaning jobs over the raw parent and organisation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import (
    canonical_id, clean_text as clean_text_expr, clean_text_legacy as clean_text_legacy_expr,
    to_date_strict, to_number,
)
from keelson.operators.lookup import with_country_name
from keelson.operators.observe import report_on_completion
from keelson.operators.projects import (
    alias_id, clean_projects, dedup_ranked, keep_meaningful, load_order, resolve_aliases,
    with_priority,
)
from keelson.sources.tables import programmes, read_table


def canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical project keys of every parent record (``id`` and ``projectID``)."""
    pr = read_table(spark, data_dir, "project_records")
    return pr.select("rec_no", canonical_id(F.col("id")).alias("id"),
                     canonical_id(F.col("projectID")).alias("project_id"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader text cleaning of each record's title and objective."""
    pr = read_table(spark, data_dir, "project_records")
    return pr.select("rec_no", clean_text_expr(F.col("title")).alias("title"),
                     clean_text_expr(F.col("objective")).alias("objective"))


def clean_text_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy CSV text cleaning of each record's title and objective."""
    pr = read_table(spark, data_dir, "project_records")
    return pr.select("rec_no", clean_text_legacy_expr(F.col("title")).alias("title"),
                     clean_text_legacy_expr(F.col("objective")).alias("objective"))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three textual date fields of each record as dates (NULL when unparsable)."""
    pr = read_table(spark, data_dir, "project_records")
    return pr.select("rec_no", to_date_strict(F.col("startDate")).alias("startdate"),
                     to_date_strict(F.col("endDate")).alias("enddate"),
                     to_date_strict(F.col("contentUpdateDate")).alias("contentupdatedate"))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money fields and record number of each record as doubles (NULL when unparsable)."""
    pr = read_table(spark, data_dir, "project_records")
    return pr.select("rec_no", to_number(F.col("ecMaxContribution")).alias("ecmaxcontribution"),
                     to_number(F.col("totalCost")).alias("totalcost"),
                     to_number(F.col("rcn")).alias("rcn"))


def resolve_field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and synonym fields of each record resolved to their targets, as raw text."""
    pr = resolve_aliases(read_table(spark, data_dir, "project_records"))
    return pr.select("rec_no", F.col("_id").alias("id"), F.col("_framework").alias("frameworkprogramme"),
                     F.col("_totalcost").alias("totalcost"), F.col("_grantdoi").alias("grantdoi"))


def drop_empty_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with some description (title, acronym or objective after cleaning)."""
    pr = read_table(spark, data_dir, "project_records")
    has_text = (clean_text_expr(F.col("title")).isNotNull() | clean_text_expr(F.col("acronym")).isNotNull()
                | clean_text_expr(F.col("objective")).isNotNull())
    return pr.where(has_text).select("rec_no", "source", alias_id(pr).alias("id"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per project id: best programme priority, then earliest record."""
    kept = drop_empty_projects(spark, data_dir).where(F.col("id").isNotNull())
    ranked = with_priority(kept, programmes(spark, data_dir))
    out = dedup_ranked(ranked, "id", load_order())
    out, _ = report_on_completion(out, "dedup_keep_first", "dedup_keep_first: {removed} records removed in total",
                                  removed=F.coalesce(F.sum("removed"), F.lit(0)))
    return out.select("id", "rec_no", "source", F.col("removed").cast("bigint"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per project id, the last in load order winning (legacy behaviour)."""
    pr = read_table(spark, data_dir, "project_records")
    recs = pr.select("rec_no", "source", alias_id(pr).alias("id")).where(F.col("id").isNotNull())
    ranked = with_priority(recs, programmes(spark, data_dir))
    out = dedup_ranked(ranked, "id", load_order(), last=True)
    return out.select("id", "rec_no", "source", F.col("removed").cast("bigint"))


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country name of each organisation row from its two-letter code."""
    orgs = read_table(spark, data_dir, "org_records").select("rec_no", "country")
    named = with_country_name(orgs, read_table(spark, data_dir, "country_names"))
    return named.select("rec_no", "country_name")


__all__ = [
    "canonical_ids", "clean_text", "clean_text_legacy", "coerce_dates", "coerce_numbers",
    "resolve_field_aliases", "drop_empty_projects", "dedup_keep_first", "dedup_keep_last",
    "country_name_lookup", "clean_projects",
]
