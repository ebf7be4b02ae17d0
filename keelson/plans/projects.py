"""Denormalise and normalise jobs: child rows folded into their projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import LIST_COLUMNS, OUTPUT_COLUMNS
from keelson.functions import strip
from keelson.operators import rollup
from keelson.operators.observe import report_on_completion
from keelson.operators.projects import alias_id, clean_projects, denormalize, surviving_parents
from keelson.sources.tables import csv_rows, json_rows, programmes, read_table

#: Columns of a denormalised CSV project.
CSV_COLUMNS = (
    "id", "acronym", "status", "title", "objective", "startdate", "enddate", "frameworkprogramme", "legalbasis",
    "mastercall", "subcall", "fundingscheme", "ecmaxcontribution", "totalcost", "org_names", "coordinator_names", "roles",
    "org_countries", "topics_codes", "topics_desc", "euroscivoc_labels", "euroscivoc_codes", "project_urls",
    "contentupdatedate", "rcn", "grantdoi", "programmesource",
)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def rollup_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven ordered, de-duplicated organisation lists per (source, project)."""
    return rollup.rollup_organizations(_t(spark, data_dir, "org_records"),
                                       _t(spark, data_dir, "country_names"))


def rollup_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic code and description lists per (source, project)."""
    return rollup.rollup_topics(_t(spark, data_dir, "topic_records"))


def rollup_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification code and label lists per (source, project)."""
    return rollup.rollup_vocabulary(_t(spark, data_dir, "vocab_records")).select(
        "source", "id", "euroscivoc_codes", "euroscivoc_labels")


def rollup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL list per (source, project)."""
    return rollup.rollup_links(_t(spark, data_dir, "link_records"))


def first_legal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal basis of each project's first legal-basis row."""
    return rollup.first_legal_basis(_t(spark, data_dir, "legal_records"))


def coordinator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered distinct coordinator names per (source, project), all formats."""
    return rollup.coordinator_names(_t(spark, data_dir, "org_records"))


def with_children(spark: SparkSession, data_dir: str, parents: DataFrame) -> DataFrame:
    """Parent records with every parent field and their folded children."""
    return denormalize(parents, _t(spark, data_dir, "org_records"), _t(spark, data_dir, "topic_records"),
                       _t(spark, data_dir, "vocab_records"), _t(spark, data_dir, "legal_records"),
                       _t(spark, data_dir, "link_records"), _t(spark, data_dir, "country_names"))


def denormalize_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON project record with its key, legal basis and twelve lists."""
    d = with_children(spark, data_dir, json_rows(_t(spark, data_dir, "project_records")))
    return d.select("rec_no", "source", F.col("_rid").alias("id"), "legalbasis", *LIST_COLUMNS)


def fill_blank_legal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON record's legal basis, filled from its first legal-basis row when missing."""
    parents = json_rows(_t(spark, data_dir, "project_records"))
    recs = parents.select("rec_no", "source", "legalBasis", alias_id(parents).alias("id"))
    lb = rollup.first_legal_basis(_t(spark, data_dir, "legal_records")).withColumnRenamed(
        "legalbasis", "_child")
    j = recs.join(lb, ["source", "id"], "left")
    fill = ((F.col("legalBasis").isNull() | (F.col("legalBasis") == ""))
            & F.col("_child").isNotNull() & (F.col("_child") != ""))
    return j.select("rec_no", "id", F.when(fill, F.col("_child")).otherwise(F.col("legalBasis"))
                    .alias("legalbasis"))


def cleaned_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 30-column table with ``rec_no``, ``priority`` and ``removed`` kept."""
    parents = surviving_parents(json_rows(_t(spark, data_dir, "project_records")), programmes(spark, data_dir))
    return clean_projects(with_children(spark, data_dir, parents))


def normalize_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 30-column project table, one row per id.  The number of
    duplicate rows removed is reported once the table has been computed."""
    cleaned, _ = report_on_completion(
        cleaned_projects(spark, data_dir), "normalize_projects",
        "normalize_projects: {rows} rows kept, {removed} duplicate rows removed",
        rows=F.count(F.lit(1)), removed=F.coalesce(F.sum("removed"), F.lit(0)))
    return cleaned.select(*OUTPUT_COLUMNS)


def denormalize_csv_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV project records as delivered, with the lists of their child rows.

    One row per record, repeats included.  A list is NULL when its child table has no row
    for the project, and '' when those rows have no value.
    """
    def lists(name: str, **fields) -> DataFrame:
        rows = rollup.with_child_key(csv_rows(_t(spark, data_dir, name)))
        return rollup.rollup_lists(rows, ["source", "id"], "rec_no", list(fields.items()))

    leads = F.lower(strip(F.col("role"))) == "coordinator"
    records = csv_rows(_t(spark, data_dir, "project_records"))
    out = records.withColumn("_key", alias_id(records)).drop("id", "projectID").withColumnRenamed("_key", "id")
    for found in (
            lists("org_records", org_names=F.col("name"), coordinator_names=F.when(leads, F.col("name")),
                  roles=F.col("role"), org_countries=F.col("country")),
            lists("topic_records", topics_codes=F.col("code"), topics_desc=F.col("description")),
            lists("vocab_records", euroscivoc_codes=F.col("code"), euroscivoc_labels=F.col("label")),
            lists("link_records", project_urls=F.col("physUrl"))):
        out = out.join(found, ["source", "id"], "left")
    return out.withColumnRenamed("source", "programmesource").select("rec_no", *[F.col(c).alias(c) for c in CSV_COLUMNS])
