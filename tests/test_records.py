"""Raw-record and table-layout jobs checked against Python and made-up frames."""

import os
import re
from collections import defaultdict

import duckdb

from keelson.plans import loads


def test_create_target_table_keeps_existing(spark, data_dir, tmp_path):
    path = str(tmp_path / "target")
    layout = loads.create_target_table(spark, data_dir, path).collect()
    assert [r["column_name"] for r in layout][:2] == ["id", "acronym"] and len(layout) == 32
    assert [r["nullable"] for r in layout if r["column_name"] == "id"] == [False]
    assert {r["data_type"] for r in layout if r["column_name"] in ("startdate", "totalcost", "created_at")} == {
        "date", "double", "timestamp"}
    # A row written into the table survives a second create.
    row = loads.read_target_table(spark, path).limit(0).unionByName(
        spark.createDataFrame([("X1", "AURORA")], "id string, programmesource string"), allowMissingColumns=True)
    row.write.mode("append").partitionBy("programmesource").parquet(path)
    again = loads.create_target_table(spark, data_dir, path).collect()
    assert again == layout
    assert loads.read_target_table(spark, path).count() == 1


def test_lowercase_layout_is_idempotent(spark):
    df = spark.createDataFrame([("1", "2024-01-01", "keep", "x")],
                               "id string, contentUpdateDate string, title string, Title string")
    once = loads.lowercase_layout(df)
    assert once.columns == ["id", "contentupdatedate", "title", "org_country_names"]
    assert once.first()["title"] == "keep"
    twice = loads.lowercase_layout(once)
    assert twice.columns == once.columns and twice.collect() == once.collect()
