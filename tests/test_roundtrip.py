"""Round trip: parent records written as JSON archive members in every envelope,
read back through the member reader, give the same records."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.functions import canonical_id
from keelson.sources import json_members as jm


def test_json_members_round_trip(spark, data_dir):
    pr = spark.read.parquet(os.path.join(data_dir, "project_records.parquet"))
    rows = pr.select("rec_no", "source", "id", "projectID", "title", "totalCost")
    grouped = rows.withColumn("chunk", F.floor(F.col("rec_no") / 25))
    w = Window.partitionBy("source", "chunk").orderBy("rec_no")
    grouped = grouped.withColumn("pos", F.row_number().over(w) - 1)
    recs = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", F.to_json(
        F.struct("id", "projectID", "title", "totalCost")).alias("j")))), lambda x: x["j"]), ",")
    bodies = grouped.groupBy("source", "chunk").agg(F.concat(F.lit("["), recs, F.lit("]")).alias("arr"))
    # Every third member uses each envelope: a bare array, {"projects": [...]}, {"project": [...]}.
    env = F.col("chunk") % 3
    body = (F.when(env == 0, F.col("arr"))
             .when(env == 1, F.concat(F.lit('{"projects": '), F.col("arr"), F.lit("}")))
             .otherwise(F.concat(F.lit('{"project": '), F.col("arr"), F.lit("}"))))
    members = bodies.select((F.col("chunk") * 10 + F.dense_rank().over(Window.orderBy("source")))
                            .alias("member_no"), "source", F.lit("project.json").alias("member"),
                            body.alias("body"), "chunk")
    back = jm.member_records(jm.parse_members(members.drop("chunk")))
    got = back.select("member_no", "pos", "id", jm.value_text(F.col("obj")["title"]).alias("title"),
                      jm.value_text(F.col("obj")["totalCost"]).alias("totalcost"))
    keyed = grouped.join(members.select("member_no", "source", "chunk"), ["source", "chunk"])
    want = keyed.select("member_no", F.col("pos").cast("int").alias("pos"),
                        canonical_id(F.coalesce("id", "projectID")).alias("id"), "title",
                        F.col("totalCost").alias("totalcost"))
    assert got.count() == pr.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
