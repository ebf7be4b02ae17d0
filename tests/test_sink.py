"""Batches, the batched sink with row-by-row retry, and the quality report document."""

import json
import os
import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from keelson.operators import loadlog
from keelson.operators.projects import load_order
from keelson.plans import loads, projects, quality


@dataclass(frozen=True)
class RejectingTransport:
    """Made-up endpoint for the test: rejects any payload holding one given id."""
    bad_id: str

    def send(self, payload: bytes):
        rows = json.loads(payload)
        if any(r["id"] == self.bad_id for r in rows):
            return 400, "rejected"
        return 201, ""


def test_batches_follow_load_order(spark, data_dir):
    cleaned = projects.cleaned_projects(spark, data_dir)
    b = loads.json_batches(spark, data_dir, size=50).orderBy("batch_no").collect()
    ordered = [r["id"] for r in cleaned.orderBy(*load_order()).select("id").collect()]
    assert sum(r["rows"] for r in b) == len(ordered)
    for r in b:
        start = r["batch_no"] * 50
        assert r["first_id"] == ordered[start]
        assert r["last_id"] == ordered[start + r["rows"] - 1]
        assert r["payload_bytes"] > 0 and r["oversize"] is False


def test_one_bad_row_is_dead_lettered(spark, data_dir):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cleaned = projects.cleaned_projects(spark, data_dir)
    ordered = [r["id"] for r in cleaned.orderBy(*load_order()).select("id").limit(60).collect()]
    bad = ordered[7]
    status = loads.batched_sink(spark, data_dir, size=50, transport=RejectingTransport(bad)).cache()
    first = status.where(F.col("batch_no") == 0)
    assert first.where("attempt_kind = 'batch'").select("status_code").distinct().collect()[0][0] == 400
    rows = first.where("attempt_kind = 'row'")
    assert rows.count() == 50
    assert rows.where("status_code = 201").count() == 49
    log = status.withColumn("run_id", F.lit(1)).withColumn("attempt_id", F.monotonically_increasing_id()) \
        .withColumn("attempted_at", F.current_timestamp())
    dead = loadlog.dead_letters(log).collect()
    assert [r["id"] for r in dead] == [bad]
    summary = loadlog.run_summary(log).first()
    assert summary["rows_failed"] == 1 and summary["batches_failed"] == 1


def test_quality_report_document(spark, data_dir, tmp_path):
    path = str(tmp_path / "report")
    row = quality.quality_report(spark, data_dir, report_path=path).first()
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    doc = json.loads(open(os.path.join(path, files[0])).read())
    assert doc["rows"] == row["rows"] and doc["passed"] == row["passed"]
    assert len(doc["completeness"]) == 29 and len(doc["category_scores"]) == 8
    assert {d["column_name"] for d in doc["distribution"]} == {"programmesource", "frameworkprogramme"}
    assert len(doc["list_columns"]) == 12


class CountingTransport:
    """Refuses a few batches and notes every call in a file."""

    def __init__(self, path):
        self.path = path

    def send(self, payload):
        with open(self.path, "a") as f:
            f.write("x")
        return (500 if len(payload) % 3 == 0 else None if len(payload) % 3 == 1 else 200), ""


def test_every_batch_is_sent_once(spark, small_dir, tmp_path):
    from keelson.plans import loads

    calls = tmp_path / "calls"
    total = loads.sink_status_summary(spark, small_dir, CountingTransport(str(calls)))
    r = total.first()
    total.collect()
    assert len(calls.read_text()) == r["batches"] and r["rows_attempted"] == r["rows_loaded"] + r["rows_failed"] > 0
    assert r["success_pct"] == 100 * r["rows_loaded"] / r["rows_attempted"]
