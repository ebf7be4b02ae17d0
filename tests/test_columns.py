"""Column-level operators on small made-up rows, odd ones included."""

from pyspark.sql import functions as F

from keelson.operators.columns import (
    delete_where, fill_blanks, select_allowed, union_by_name,
)


def test_select_allowed_keeps_order_and_skips_absent(spark):
    df = spark.createDataFrame([(1, "a", "b")], "z int, title string, id string")
    assert select_allowed(df, ["id", "missing", "title"]).columns == ["id", "title"]


def test_fill_blanks(spark):
    parent = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "p")], "k int, v string")
    child = spark.createDataFrame([(k, "c") for k in (1, 2, 3, 4)], "k int, v string")
    out = {r["k"]: r["v"] for r in fill_blanks(parent, child, ["k"], ["v"]).collect()}
    assert out == {1: "c", 2: "c", 3: " ", 4: "p"}


def test_union_by_name_aligns_types(spark):
    a = spark.createDataFrame([(1, 5)], "id int, cost bigint")
    b = spark.createDataFrame([("x", "7.5", "t")], "id string, cost string, title string")
    out = union_by_name([a, b])
    assert dict(out.dtypes)["cost"] == "string"
    assert sorted((r["id"], r["cost"], r["title"]) for r in out.collect()) == [("1", "5", None), ("x", "7.5", "t")]


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([("TEST-1",), ("a",), (None,)], "id string")
    kept = delete_where(df, F.col("id").startswith("TEST-"))
    assert sorted(r["id"] or "" for r in kept.collect()) == ["", "a"]
