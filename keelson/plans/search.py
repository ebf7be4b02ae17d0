"""Search over the funded projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import strip
from keelson.operators.projects import surviving_parents
from keelson.operators.search import best_matches
from keelson.sources.tables import programmes, read_table


def project_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten projects whose title, acronym and objective fit the wording of each call topic best."""
    projects = surviving_parents(read_table(spark, data_dir, "project_records"), programmes(spark, data_dir), key="project")
    texts = projects.select(F.col("project").alias("id"), F.concat_ws(" ", "title", "acronym", "objective").alias("text"))
    topics = read_table(spark, data_dir, "topic_records").select(F.explode(F.array("title", "description")).alias("topic"))
    return best_matches(texts, topics.select(strip("topic").alias("query")).where("query != ''").distinct())
