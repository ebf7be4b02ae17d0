"""Archives and CSV members, from small made-up files."""

import io
import json
import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import types as T
from keelson.sources.csv_members import csv_texts, read_csv_members
from keelson.sources.json_members import find_records, records_at, split_records


def test_csv_fields_are_taken_by_header_name(spark, tmp_path):
    (tmp_path / "m.csv").write_text('name;other;id\n"Ann";"x";"1"\n"Bo"\n')
    fields = [("id", T.LongType()), ("name", T.StringType()), ("absent", T.StringType())]
    rows, skipped = read_csv_members(spark, str(tmp_path / "m.csv"), fields)
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, "Ann", None), (None, "Bo", None)]
    assert skipped.count() == 0


def test_all_tasks_share_a_large_csv_member(spark, tmp_path):
    """Made-up lines with quoted line breaks, separators and quotes, cut at many places."""
    names = ["plain", "a\nb", ';"\n";', '"', "\n\n", '5" pipe', '";"\n"', "x" * 90]
    want = [(n, names[n * n % 7 if n % 5 else 7]) for n in range(400)]
    lines = ['"%d";%s' % (n, name if name == '5" pipe' else '"%s"' % name.replace('"', '""')) for n, name in want]
    (tmp_path / "m.csv").write_text("\n".join(["id;name", *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97b", "1000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert csv_texts(spark, str(tmp_path / "m.csv")).count() == 401
            rows, skipped = read_csv_members(spark, str(tmp_path / "m.csv"), [("id", T.LongType()), ("name", T.StringType())])
            assert sorted(map(tuple, rows.collect())) == want and skipped.count() == 0
            assert spark.read.text(str(tmp_path / "m.csv")).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1 << 20])
def test_records_read_in_pieces_are_those_of_the_whole_text(piece, monkeypatch):
    """Made-up texts, valid and not, cut at every place."""
    monkeypatch.setattr("keelson.sources.json_members.JsonText.__init__.__defaults__", (piece,))
    texts = ["[]", " [ ] ", "{}", "5", "-1.5e+10", '"a"', "null", "", " ", "[1,]", "[,1]", "[1 2]", "[1", "[1] x", "[NaN]", "{,}", "{1: 2}",
             '{"a" 1}', '{"a": 1,}', '[-1.5e+10, 12, true, "\\u00e9\\n\\"]"]', '[{"id": 1}, {"id": "}"}]', '{"id": 7, "b": [1, {"c": 2}]}',
             '{"projects": [{"id": 1}, 5], "project": [{"id": 2}]}', '{"project": {"id": 1}, "a": 2}', '{"projects": null, "project": [1]}',
             '{"projects": 5}', '{"projects": [1], "projects": [2, 3]}', '{"project": [[1], [2]]}', '{"projects": []}', '{"projects": [1}']
    for text in texts:
        try:
            want = [json.loads(t) for t in split_records(text)]
        except ValueError:
            with pytest.raises(ValueError):
                find_records(io.StringIO(text))
            continue
        assert list(records_at(io.StringIO(text), find_records(io.StringIO(text)))) == want, text
