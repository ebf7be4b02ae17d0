"""Keyed loads: laws of upsert, insert-only and delete; streaming equals batch."""

import os

from pyspark.sql import functions as F
from keelson.plans import loads, quality


def test_insert_only_partition(spark, data_dir, tmp_path):
    out = loads.insert_only_with_rejects(spark, data_dir, str(tmp_path / "ins"))
    recs = spark.read.parquet(os.path.join(data_dir, "project_records.parquet")).where(F.col("member").endswith(".json"))
    assert out.count() == recs.count()
    ins = out.where("outcome = 'inserted'")
    assert ins.count() == ins.select("id").distinct().count()


def test_sanitize_is_idempotent(spark, data_dir):
    once = quality.sanitize_table(spark, data_dir)
    twice = quality.sanitize(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_streaming_rollup_equals_batch(spark, data_dir, tmp_path):
    from keelson.plans.projects import rollup_organizations
    from keelson.streaming.jobs import rollup_orgs_incrementally
    src = tmp_path / "orgs"
    df = spark.read.parquet(os.path.join(data_dir, "org_records.parquet"))
    # Rows arrive in several files, in an order unrelated to rec_no.
    df.orderBy(F.rand(7)).repartition(6).write.parquet(str(src))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 2).parquet(str(src))
    countries = spark.read.parquet(os.path.join(data_dir, "country_names.parquet"))
    got = rollup_orgs_incrementally(stream, countries, str(tmp_path / "job"))
    want = rollup_organizations(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streaming_monitor_equals_summary(spark, data_dir, tmp_path):
    from keelson.streaming.jobs import monitor_load_log
    src = tmp_path / "log"
    df = spark.read.parquet(os.path.join(data_dir, "load_attempts.parquet"))
    df.orderBy(F.rand(3)).repartition(4).write.parquet(str(src))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    got = monitor_load_log(stream, str(tmp_path / "job"))
    want = loads.load_summary(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_resume_sends_only_unacknowledged_rows(spark, data_dir, tmp_path):
    out = str(tmp_path / "log")
    pending = loads.resume_interrupted_load(spark, data_dir, out_path=out)
    old = spark.read.parquet(os.path.join(data_dir, "load_attempts.parquet"))
    new = spark.read.parquet(out)
    last = old.agg(F.max("run_id")).first()[0]
    appended = new.join(old.select("attempt_id"), "attempt_id", "left_anti")
    # Only listed ids are sent, all in the interrupted run, with fresh ids and batch numbers.
    assert {r[0] for r in appended.select("id").distinct().collect()} == {r[0] for r in pending.select("id").collect()}
    assert appended.where(F.col("run_id") != last).count() == 0
    assert appended.select("attempt_id").distinct().count() == appended.count()
    old_batches = {r[0] for r in old.where(F.col("run_id") == last).select("batch_no").distinct().collect()}
    assert not old_batches & {r[0] for r in appended.select("batch_no").distinct().collect()}
    # Old lines are untouched, and nothing is left unacknowledged afterwards.
    assert old.exceptAll(new.select(*old.columns)).count() == 0
    acked = new.where((F.col("run_id") == last) & F.col("status_code").isin(200, 201, 204)).select("id").distinct()
    assert pending.join(acked, "id", "left_anti").count() == 0
