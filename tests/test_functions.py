"""Column functions on literal cases, including odd and made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions import (
    canonical_id, clean_text, clean_text_legacy, strip, to_date_strict, to_number,
)
from keelson.functions.casefold import casefold
from keelson.functions.render import double_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,expected", [
    ("105617.0", "105617"), ("105617", "105617"), ("abc123", "abc123"), (None, None), ("NaN", None),
    ("", ""), ("0.0", "0"), ("0", "0"), ("007", "7"), ("12.7", "12"), ("-0.5", "0"), ("1e3", "1000"),
    ("inf", None), ("-Infinity", None), ("9007199254740993", "9007199254740993"),
    ("9223372036854775808", "9223372036854775808"), (" 42 ", "42"), ("-12.9", "-12"), (".5", "0"),
    ("1_000", "1_000"), ("12d", "12d"),
])
def test_canonical_id(spark, raw, expected):
    assert one(spark, canonical_id, raw) == expected


def test_canonical_id_idempotent(spark):
    vals = ["105617.0", "007", "-3.2", "1e3", "x", "", " 5"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    once = df.select(canonical_id(F.col("x")).alias("a"))
    twice = once.select(F.col("a"), canonical_id(F.col("a")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in twice)


def test_clean_text(spark):
    assert one(spark, clean_text, " a\r\nb\tc ") == "a  b\tc"
    assert one(spark, clean_text, "  　\x1c ") is None
    assert one(spark, clean_text, "\x00") is None
    long = "x" * 10001
    out = one(spark, clean_text, long)
    assert len(out) == 10000 and out.endswith("...")
    assert one(spark, clean_text, " lead") == "lead"


def test_clean_text_legacy(spark):
    assert one(spark, clean_text_legacy, " a\r\nb\tc ") == " a b c "
    out = one(spark, clean_text_legacy, "y" * 50001)
    assert len(out) == 50003
    assert one(spark, clean_text_legacy, "") is None
    assert one(spark, clean_text_legacy, "  ") == "  "


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-02 10:11:12", dt.date(2024, 1, 2)), ("2024-02-30", None), ("2024-01-02 junk", None),
    ("2024-13-01", None), ("2024-01-02T00:00:00", dt.date(2024, 1, 2)), ("n/a", None), ("", None),
    (" 2024-01-02 ", dt.date(2024, 1, 2)), ("2024-01-02 25:00", None), ("2024-01-02 10:11:12.5", dt.date(2024, 1, 2)),
])
def test_dates(spark, raw, expected):
    assert one(spark, to_date_strict, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("1e3", 1000.0), ("1234,56", None), ("12d", None), ("0", 0.0), ("", None), (" -2.5 ", -2.5),
    ("1e400", None), ("nan", None), (".5", 0.5),
])
def test_numbers(spark, raw, expected):
    assert one(spark, to_number, raw) == expected


def test_strip_unicode(spark):
    assert one(spark, strip, " x \x1f") == "x"


def test_casefold(spark):
    assert one(spark, casefold, "Straße ΣΑΣ") == "strasse σασ"


@pytest.mark.parametrize("value,text", [(12345678.5, "12345678.5"), (0.25, "0.25"), (3.0, "3.0"),
                                        (1e20, "1.0E20"), (1e300, "1.0E300"), (-2.5e-7, "-2.5E-7"),
                                        (float("nan"), "nan"), (float("inf"), "Infinity"), (-0.0, "-0.0")])
def test_double_text(spark, value, text):
    assert one(spark, double_text, value, "double") == text


def test_keys_with_line_breaks_and_long_fractions(spark):
    from keelson.functions import canonical_id

    want = {"105617\n": "105617", "105617\r\n": "105617", "105617 ": "105617", "9.99999999999999999999e0": "9",
            "12345e-2": "123", "-1.29e1": "-12", "0.00e99": "0", "1e99": "1e99", "5e-9": "0", "-5e-9": "0", "1e3": "1000"}
    df = spark.createDataFrame([(k,) for k in want], "k string")
    assert {r[0]: r[1] for r in df.select("k", canonical_id("k")).collect()} == want


def test_tables_are_read_as_they_are_now(spark, tmp_path):
    from keelson.sources.tables import read_table

    path = str(tmp_path / "t.parquet")
    for n in (10, 20):
        spark.range(10).write.mode("append").parquet(path)
        assert read_table(spark, str(tmp_path), "t").count() == n
