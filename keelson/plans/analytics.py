"""Analytics over the child records: approximate distinct counts, quantiles and
top-k, collaboration clusters and classification-code suggestions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import canonical_id, strip, to_number
from keelson.operators.graph import connected_components
from keelson.operators.lookup import country_key
from keelson.operators.projects import alias_id
from keelson.operators.rollup import vocabulary_code
from keelson.sources.tables import json_rows, read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orgs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: estimated distinct organisations (HLL sketch) and exact rows."""
    orgs = read_table(spark, data_dir, "org_records")
    keyed = orgs.select(country_key(F.col("country")).alias("country"), "organisationID")
    keyed = keyed.where(F.col("country").isNotNull() & (F.col("country") != ""))
    return keyed.groupBy("country").agg(
        F.approx_count_distinct("organisationID", DISTINCT_RSD).alias("approx_orgs"),
        F.count(F.lit(1)).alias("rows"))


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme: approximate median, 90th and 99th percentile of organisation
    contributions (values taken from the data), with the exact count."""
    qs = [0.5, 0.9, 0.99]
    orgs = read_table(spark, data_dir, "org_records")
    vals = orgs.select("source", to_number(F.col("ecContribution")).alias("v")).where(F.col("v").isNotNull())
    agg = vals.groupBy("source").agg(
        F.percentile_approx("v", qs, QUANTILE_ACCURACY).alias("p"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("p").alias("value"))
    return agg.select("source", F.inline(pairs), "n").select("source", "q", "value", "n")


def approx_top_organisations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` organisations in the most distinct (programme, project) pairs.

    Counts are exact (a distributed distinct on the triple, then a count per
    organisation), which is within any error bound; the top-k is a partial
    ``TakeOrderedAndProject``.
    """
    orgs = read_table(spark, data_dir, "org_records")
    pairs = orgs.select("organisationID", "source", canonical_id(F.col("projectID")).alias("pid")).where(
        F.col("organisationID").isNotNull() & F.col("pid").isNotNull()).distinct()
    counts = pairs.groupBy("organisationID").agg(F.count(F.lit(1)).alias("est_projects"))
    return counts.orderBy(F.col("est_projects").desc(), F.col("organisationID")).limit(k)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects grouped into clusters linked by shared organisations."""
    orgs = read_table(spark, data_dir, "org_records")
    edges = orgs.select(canonical_id(F.col("projectID")).alias("id"), F.col("organisationID").alias("org")).where(
        F.col("id").isNotNull() & F.col("org").isNotNull())
    comp = connected_components(edges, "id", "org")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


def tokens(text) -> F.Column:
    """Lower-case word tokens (letters only, two or more) of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda t: F.length(t) >= 2)


def labelled_projects(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(projects with title/objective text, their classification codes) for JSON programmes."""
    pr = json_rows(read_table(spark, data_dir, "project_records"))
    projects = pr.select("source", alias_id(pr).alias("id"),
                         F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("objective", F.lit("")))
                         .alias("text")).where(F.col("id").isNotNull())
    projects = projects.groupBy("source", "id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    vocab = json_rows(read_table(spark, data_dir, "vocab_records"))
    codes = vocab.select("source", canonical_id(F.col("projectID")).alias("id"),
                         strip(vocabulary_code(vocab)).alias("code"))
    codes = codes.where(F.col("id").isNotNull() & F.col("code").isNotNull() & (F.col("code") != "")).distinct()
    return projects, codes


def train_code_model(projects: DataFrame, codes: DataFrame, features: int = 1 << 12) -> PipelineModel:
    """Complement naive Bayes over hashed words, from projects with text and their codes.

    The model has ``features`` weights for each code of the classification, however many
    projects it learns from, so it goes whole to every task that suggests codes.
    """
    rows = projects.join(codes, ["source", "id"]).select(tokens(F.col("text")).alias("words"), "code")
    return Pipeline(stages=[StringIndexer(inputCol="code", outputCol="label"),
                            HashingTF(inputCol="words", outputCol="features", numFeatures=features),
                            NaiveBayes(modelType="complement")]).fit(rows)


def suggest_codes(model: PipelineModel, projects: DataFrame) -> DataFrame:
    """Best code per project: (source, id, suggested_code, score in [0, 1]).

    A project without words gets the commonest code."""
    indexer, *classify = model.stages
    rows = projects.select("source", "id", tokens(F.col("text")).alias("words"))
    for stage in (*classify, IndexToString(inputCol="prediction", outputCol="suggested_code", labels=indexer.labels)):
        rows = stage.transform(rows)
    return rows.select("source", "id", "suggested_code", F.array_max(vector_to_array("probability")).alias("score"))


def vocabulary_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested classification code for each JSON project without one."""
    projects, codes = labelled_projects(spark, data_dir)
    unlabelled = projects.join(codes.select("source", "id").distinct(), ["source", "id"], "left_anti")
    return suggest_codes(train_code_model(projects, codes), unlabelled)
