"""Reports a data team runs on the cleaned projects and the organisation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import canonical_id, strip
from keelson.operators.lookup import country_key
from keelson.plans.projects import normalize_projects
from keelson.sources.tables import read_table


def funding_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme source and framework programme of the cleaned projects:
    projects, projects with a maximum EC contribution, its total and mean, and
    the total cost (money rounded to cents)."""
    p = normalize_projects(spark, data_dir)
    return p.groupBy("programmesource", "frameworkprogramme").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count("ecmaxcontribution").alias("with_contribution"),
        F.round(F.sum("ecmaxcontribution"), 2).alias("total_contribution"),
        F.round(F.avg("ecmaxcontribution"), 2).alias("mean_contribution"),
        F.round(F.sum("totalcost"), 2).alias("total_cost"))


def org_roles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code and role (both normalised; blank as NULL) of all
    organisation rows: rows, distinct projects and distinct organisations."""
    o = read_table(spark, data_dir, "org_records")
    k = o.select(F.nullif(country_key(F.col("country")), F.lit("")).alias("country"),
                 F.nullif(F.lower(strip(F.col("role"))), F.lit("")).alias("role"),
                 canonical_id(F.col("projectID")).alias("pid"), "organisationID")
    return k.groupBy("country", "role").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pid").alias("projects"),
        F.count_distinct("organisationID").alias("organisations"))
