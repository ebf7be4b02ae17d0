"""The whole run from archives to the report, on made-up deliveries."""

import json
import os
import zipfile

import pytest

from keelson import cli
from keelson.plans import quality


@pytest.fixture
def delivered(spark, tmp_path):
    """Made-up archives for the test: a good one, an empty one, one with a broken member,
    one cut short and one of another format."""
    def archive(name, **members):
        with zipfile.ZipFile(tmp_path / name, "w") as z:
            for member, text in members.items():
                z.writestr(f"{member}.json", text)

    full = {"id": "1", "title": "t", "acronym": "a", "objective": "o", "status": "SIGNED", "startDate": "2021-01-01"}
    archive("a.zip", project=json.dumps([full, full, {"id": "2", "title": "u"}, {"id": "3"}]),
            organization=json.dumps([{"projectID": "1", "name": "Org", "country": "DE"}]),
            euroSciVoc=json.dumps([{"projectID": "1.0", "euroSciVocCode": "/1"}]))
    archive("b.zip", project=json.dumps([{"id": "2", "title": "later programme"}, {"id": "4", "title": "v"}]), organization="[{")
    archive("c.zip")
    (tmp_path / "d.zip").write_bytes((tmp_path / "a.zip").read_bytes()[:200])
    archive("x.zip", project=json.dumps([{"id": "9", "title": "not ours"}]))
    spark.createDataFrame([("A", 1, "json", "a.zip"), ("B", 2, "json", "b.zip"), ("C", 3, "json", "c.zip"), ("D", 5, "json", "d.zip"), ("X", 4, "csv", "x.zip")],
                          "label string, priority int, archive_format string, archive_name string").write.parquet(f"{tmp_path}/programmes.parquet")
    spark.createDataFrame([("DE", "Germany")], "code string, name string").write.parquet(f"{tmp_path}/country_names.parquet")
    return tmp_path


def test_archives_to_report(spark, delivered):
    # Most columns are empty, so the run ends with a failure status.
    assert cli.main(["produce", f"{delivered}/*.zip", str(delivered), f"{delivered}/out"]) == 1
    found = {r["source"]: r for r in spark.read.parquet(f"{delivered}/out/programmes").collect()}
    assert {s: tuple(r)[1:5] for s, r in found.items()} == {"A": (4, 2, 1, 1), "B": (2, 1, 0, 0), "C": (0, 0, 0, 0), "D": (0, 0, 0, 0)}
    assert found["C"]["quality"] == 0 < found["B"]["quality"] < found["A"]["quality"]
    problems = spark.read.json(f"{delivered}/out/records/problems").collect()
    assert {(os.path.basename(r["archive"]), r["name"]) for r in problems} == {("b.zip", "organization.json"), ("d.zip", None)}
    summary = spark.read.json(f"{delivered}/out/load/target_status/summary").first()
    assert summary["rows_loaded"] == 3 and summary["rows_failed"] == 0
