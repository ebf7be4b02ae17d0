"""Who takes part in the funded projects: organisations, countries and fields of science."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import canonical_id, is_blank, strip, to_date_strict, to_number
from keelson.functions.casefold import normal_name
from keelson.operators.influence import walk_scores
from keelson.operators.lookup import with_country_name
from keelson.operators.masters import master_records
from keelson.operators.projects import surviving_parents
from keelson.operators.rollup import vocabulary_code, vocabulary_label
from keelson.sources import json_members as jm
from keelson.sources.tables import programmes, read_table


def _organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation rows with ``project``, their canonical project key, and ``country_name``."""
    rows = read_table(spark, data_dir, "org_records").withColumn("project", canonical_id(F.col("projectID")))
    return with_country_name(rows, read_table(spark, data_dir, "country_names"))


def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of each project that a load keeps, of all programmes, with its key as ``project``."""
    records = read_table(spark, data_dir, "project_records")
    return surviving_parents(records, programmes(spark, data_dir), key="project")


def _participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation rows of the kept project records, with ``project`` and ``start_year``.

    Rows that repeat another one in everything but their number count once, the first of them.
    """
    projects = _projects(spark, data_dir).select("source", "project", F.year(to_date_strict(F.col("startDate"))).alias("start_year"))
    rows = read_table(spark, data_dir, "org_records")
    rows = rows.groupBy(*[c for c in rows.columns if c != "rec_no"]).agg(F.min("rec_no").alias("rec_no"))
    return rows.withColumn("project", canonical_id(F.col("projectID"))).join(projects, ["source", "project"])


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of countries works together.

    ``projects`` counts those with organisations of both, and ``strength`` is their share
    of all projects with either.  Projects are first counted by their set of countries, so
    neither many organisations nor many projects with the same partners multiply the pairs.
    """
    rows = _organisations(spark, data_dir).where("project is not null and country_name != ''")
    sets = (rows.select("project", "country_name").distinct()
            .groupBy("project").agg(F.sort_array(F.collect_set("country_name")).alias("countries"))
            .groupBy("countries").agg(F.count(F.lit(1)).alias("n")))
    totals = (sets.select(F.explode("countries").alias("country"), "n")
              .groupBy("country").agg(F.sum("n").alias("total")))
    pairs = (sets.select("countries", "n", F.posexplode("countries").alias("at", "country_a"))
             .select("country_a", F.explode(F.slice("countries", F.col("at") + 2, F.size("countries"))).alias("country_b"), "n")
             .groupBy("country_a", "country_b").agg(F.sum("n").alias("projects")))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("country").alias(f"country_{side}"), F.col("total").alias(f"total_{side}")),
                           f"country_{side}")
    either = F.col("total_a") + F.col("total_b") - F.col("projects")
    return pairs.select("country_a", "country_b", "projects", (F.col("projects") / either).alias("strength"))


def organisation_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per organisation: its most frequent name, country, city and URL,
    and the numbers of its projects and of those that it coordinates."""
    rows = _organisations(spark, data_dir).where(strip(F.col("organisationID")) != "")
    found = master_records(rows, "organisationID", {
        "name": F.col("name"), "country": F.col("country_name"), "city": F.col("city"), "url": F.col("organizationURL"),
    }, F.col("project"), F.lower(strip(F.col("role"))) == "coordinator")
    return found.withColumnsRenamed({"activities": "projects", "led": "coordinated"})


def organisation_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each organisation is: projects shared with well-connected partners count for more."""
    rows = read_table(spark, data_dir, "org_records").select(
        "organisationID", canonical_id(F.col("projectID")).alias("project"))
    return walk_scores(rows, "organisationID", "project").withColumnRenamed("groups", "projects")


def field_of_science_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects and funding per field of science at every level of the classification.

    A term counts for its own field and all fields above it, and each project once per field.
    """
    projects = _projects(spark, data_dir).select("source", "project", to_number(F.col("ecMaxContribution")).alias("money"))
    vocab = read_table(spark, data_dir, "vocab_records")
    terms = vocab.select("source", canonical_id(F.col("projectID")).alias("project"),
                         F.filter(F.split(strip(vocabulary_code(vocab)), "/"), lambda x: x != "").alias("path"),
                         strip(vocabulary_label(vocab)).alias("label")).where(F.size("path") > 0)

    def field(level):
        return F.concat(F.lit("/"), F.array_join(F.slice("path", F.lit(1), level), "/"))

    # One row per project and term, with how often the term is given; repeats go before the join.
    terms = terms.groupBy("source", "project", "path", "label").agg(F.count(F.lit(1)).alias("n")).join(
        projects, ["source", "project"])
    fields = (terms.select("project", "money", "path", F.explode(F.sequence(F.lit(1), F.size("path"))).alias("level"))
              .select("project", "money", field(F.col("level")).alias("field"), "level").distinct()
              .groupBy("field", "level").agg(F.count(F.lit(1)).alias("projects"), F.sum("money").alias("contribution")))
    labels = (terms.where("label != ''").groupBy(field(F.size("path")).alias("field"), "label").agg(F.sum("n").alias("n"))
              .groupBy("field").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("label")))
    return fields.join(labels, "field", "left").select("field", "level", "label", "projects", "contribution")


def country_funding_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding that reaches each country per programme and project start year.

    Only the record that a load keeps counts for a project that several programmes deliver,
    and organisation rows that repeat another one count once.
    """
    rows = with_country_name(_participations(spark, data_dir), read_table(spark, data_dir, "country_names"))
    return (rows.groupBy("source", "start_year", F.col("country_name").alias("country"))
            .agg(F.count_distinct("project").alias("projects"), F.count_distinct("organisationID").alias("organisations"),
                 F.sum(to_number(F.col("ecContribution"))).alias("contribution")))


def participation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who takes part in which project, as what and for how much money.

    One row per project and organisation.  Name, city, activity and country are the first
    ones given, and ``share`` is the organisation's part of all contributions to the project.
    """
    rows = with_country_name(_participations(spark, data_dir).where(~is_blank("organisationID")),
                             read_table(spark, data_dir, "country_names"))

    def first(column: str):
        value = strip(F.col(column))
        return F.min(F.when(value != "", F.struct("rec_no", value.alias("value"))))["value"]

    members = rows.groupBy(F.col("project").alias("id"), "organisationID", "source").agg(
        first("name").alias("name"), first("country_name").alias("country"), first("city").alias("city"),
        first("activityType").alias("activity"),
        F.coalesce(F.max(F.lower(strip(F.col("role"))) == "coordinator"), F.lit(False)).alias("coordinator"),
        F.sum(to_number(F.col("ecContribution"))).alias("contribution"))
    # A join and not a window, so that the organisations of a very large project stay spread.
    totals = members.groupBy("id").agg(F.sum("contribution").alias("total"))
    return members.join(totals, "id").withColumn("share", F.col("contribution") / F.nullif("total", F.lit(0.0))).drop("total")


def participant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations by the year in which they first took part, followed through later years.

    Rows whose ``start_year`` is the ``first_year`` count the newcomers, later ones those who came back.
    """
    rows = _participations(spark, data_dir).where(F.col("start_year").isNotNull() & ~is_blank("organisationID"))
    taken = rows.groupBy("organisationID", "start_year", "project").agg(F.sum(to_number(F.col("ecContribution"))).alias("money"))
    entered = rows.groupBy("organisationID").agg(F.min("start_year").alias("first_year"))
    return taken.join(entered, "organisationID").groupBy("first_year", "start_year").agg(
        F.count_distinct("organisationID").alias("organisations"), F.count_distinct("project").alias("projects"),
        F.sum("money").alias("contribution"))


def embedded_organisation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the organisations embedded in raw JSON records, recognised by name and country.

    ``candidates`` counts the known participants with the same name and country; only
    a single one gives its id.  Case and white space of either don't matter.
    """
    countries = read_table(spark, data_dir, "country_names")
    known = with_country_name(read_table(spark, data_dir, "org_records").where(~is_blank("organisationID")), countries)
    known = (known.select(normal_name(F.col("name")).alias("_name"), F.col("country_name").alias("_country"), "organisationID")
             .where("_name != '' and _country != ''").groupBy("_name", "_country")
             .agg(F.count_distinct("organisationID").alias("_n"), F.min("organisationID").alias("_id")))

    def text(field: str):
        value = F.col("organisation")[field]
        return F.when(jm.json_type(value) == "string", F.try_variant_get(value, "$", "string"))

    records = jm.project_objects(jm.parse_members(read_table(spark, data_dir, "json_members")))
    found = (records.select("member_no", "pos", F.posexplode(jm.items_of(jm.get_ci(F.col("obj"), "organizations"))).alias("item", "value"))
             .withColumn("organisation", F.try_variant_get("value", "$", "map<string,variant>"))
             .where(F.col("organisation").isNotNull())
             .select("member_no", "pos", "item", normal_name(text("name")).alias("_name"), text("country").alias("country")))
    found = with_country_name(found, countries, out="_country").join(known, ["_name", "_country"], "left")
    return found.select("member_no", "pos", "item", F.when(F.col("_n") == 1, F.col("_id")).alias("organisationID"),
                        F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"))
