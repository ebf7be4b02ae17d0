"""Load jobs: merge the cleaned projects into the keyed target table, and
analyse the load log.  Written tables go to fresh folders under the shared
checkpoint root (or a path the caller gives); nothing overwrites its input."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.config import OUTPUT_COLUMNS, SUCCESS_CODES, TARGET_COLUMNS
from keelson.functions import clean_text_legacy
from keelson.operators import delivery, loading, loadlog, ordering, sink
from keelson.operators.projects import (
    alias_id, clean_projects, dedup_ranked, load_order, with_priority,
)
from keelson.operators.rollup import coordinator_names as coordinator_rollup, rollup_lists, with_child_key
from keelson.plans.projects import cleaned_projects
from keelson.plans.quality import describe
from keelson.session import checkpoint_root, completed, exists, rows_at_once, run_folder
from keelson.sources.tables import csv_rows, json_rows, programmes, read_table

log = logging.getLogger(__name__)

# Default load timestamp, so that repeated runs of a job give the same result.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ts(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts or DEFAULT_RUN_TS).cast("timestamp")


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_projects")


def write_and_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_by_key(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the cleaned projects into the target by id; adds ``action``."""
    merged = loading.upsert(_target(spark, data_dir), cleaned_projects(spark, data_dir).select(*OUTPUT_COLUMNS))
    written = write_and_read(merged, out_path or run_folder(spark, "upsert_by_key"))
    return written.select(*OUTPUT_COLUMNS, "action")


def upsert_with_audit(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge with audit timestamps: inserts set both, updates refresh updated_at."""
    merged = loading.upsert(_target(spark, data_dir), cleaned_projects(spark, data_dir).select(*OUTPUT_COLUMNS))
    return loading.with_audit(merged, _ts(run_ts)).select("id", "action", "created_at", "updated_at")


def _json_records_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    pr = json_rows(read_table(spark, data_dir, "project_records"))
    return with_priority(pr.withColumn("_key", alias_id(pr)), programmes(spark, data_dir))


def insert_only_with_rejects(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Plain keyed insert of the JSON records: outcome per record; inserted rows appended."""
    checkpoint_root(spark)
    recs = _json_records_in_load_order(spark, data_dir)
    target = _target(spark, data_dir)
    outcomes = loading.insert_outcomes(recs, target.select(F.col("id").alias("_key")), load_order(), key="_key")
    outcomes = outcomes.checkpoint(eager=True)
    inserted = clean_projects(outcomes.where(F.col("outcome") == "inserted")
                              .withColumn("_rid", F.col("_key")).withColumn("legalbasis", F.col("legalBasis")))
    run_ts = _ts(None)
    new_rows = inserted.select(*OUTPUT_COLUMNS).withColumn("created_at", run_ts).withColumn("updated_at", run_ts)
    appended = target.unionByName(new_rows.select(*target.columns))
    write_and_read(appended, out_path or run_folder(spark, "insert_only"))
    rejected = outcomes.where(F.col("outcome") != "inserted").groupBy("outcome").count()
    for r in rejected.collect():
        log.info("insert rejected %s rows: %s", r["count"], r["outcome"])
    return outcomes.select("rec_no", F.col("_key").alias("id"), "outcome")


def delete_test_rows(spark: SparkSession, data_dir: str, prefix: str = "TEST-",
                     out_path: str | None = None) -> DataFrame:
    """Remove rows whose id starts with ``prefix``; the table is rewritten elsewhere."""
    target = _target(spark, data_dir)
    kept = write_and_read(loading.delete_prefix(target, prefix), out_path or run_folder(spark, "delete_rows"))
    log.info("deleted %d rows with id prefix %r", target.count() - kept.count(), prefix)
    return kept.select("id", "title", "updated_at")


def json_batches(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Cleaned rows cut into load-order batches of ``size``, with payload sizes."""
    cleaned = cleaned_projects(spark, data_dir)
    return sink.batches(cleaned, load_order(), size).select(
        "batch_no", "rows", "first_id", "last_id", "payload_bytes", "oversize")


def batched_sink(spark: SparkSession, data_dir: str, size: int = 50, transport=None,
                 retry_rows: bool = True) -> DataFrame:
    """Post the cleaned rows in batches, once; one written status row per id per attempt.

    Without a transport, the endpoint named by ``KEELSON_SINK_URL`` is used when
    set, and a dry run that validates each payload otherwise.
    """
    import os
    if transport is None:
        transport = sink.HttpTransport() if os.environ.get("KEELSON_SINK_URL") else sink.DryRunTransport()
    cleaned = cleaned_projects(spark, data_dir)
    b = sink.batches(cleaned, load_order(), size, with_items=True)
    with rows_at_once(spark, sink.HELD_BATCHES):
        return write_and_read(sink.post_batches(b, transport, retry_rows), run_folder(spark, "sink_status"))


def sink_status_summary(spark: SparkSession, data_dir: str, transport) -> DataFrame:
    """Send all cleaned rows through ``transport`` and total up the answers received."""
    return sink.status_totals(batched_sink(spark, data_dir, transport=transport, retry_rows=False))


def planned_batches(spark: SparkSession, data_dir: str, folder: str, size: int = 50) -> DataFrame:
    """The batches of the load in ``folder``: made by its first run, read again by later ones."""
    done = completed(spark, f"{folder}/batches")
    path = f"{folder}/batches/{min(done) if done else uuid.uuid4().hex}"
    if not done:
        sink.batches(cleaned_projects(spark, data_dir), load_order(), size, with_items=True).write.parquet(path)
    return spark.read.parquet(path)


def restart_safe_load(spark: SparkSession, data_dir: str, folder: str, transport=None, size: int = 50) -> DataFrame:
    """Send all cleaned rows; after a stop, call it again with the same ``folder`` to finish.

    No answered request is sent twice.  Each finished run writes its view of the whole load
    under ``folder``/runs: ``requests`` (one row each, with the answer), ``dead_letters`` (refused rows)
    and ``summary``.  Returns the requests.
    """
    batches = planned_batches(spark, data_dir, folder, size)
    spread = batches.repartition(spark.sparkContext.defaultParallelism, "batch_no").sortWithinPartitions("batch_no")
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    with rows_at_once(spark, sink.HELD_BATCHES):
        answers = write_and_read(delivery.deliver(spread, transport or sink.DryRunTransport(), f"{folder}/ledger"), f"{run}/requests")
    delivery.refused_rows(answers, batches).write.parquet(f"{run}/dead_letters")
    delivery.delivery_summary(answers).write.json(f"{run}/summary")
    return answers


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: rows and batches attempted, loaded and failed, success percent."""
    return loadlog.run_summary(loadlog.distinct_lines(read_table(spark, data_dir, "load_attempts")))


def dead_letter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lost by a load: batch failed, and no attempt of the run loaded them."""
    return loadlog.dead_letters(loadlog.distinct_lines(read_table(spark, data_dir, "load_attempts")))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_projects(spark, data_dir)
    return ordering.global_positions(cleaned, load_order(), "load_position")


def unacknowledged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows (with load positions) that the last run of the log never got acknowledged."""
    attempts = read_table(spark, data_dir, "load_attempts")
    last_run = attempts.agg(F.max("run_id").alias("run_id"))
    acked = (attempts.join(last_run, "run_id").where(loadlog.is_success())
                     .select("id").distinct())
    return _positions(spark, data_dir).join(acked, "id", "left_anti")


def resume_load(pending: DataFrame, attempts: DataFrame, transport, size: int = 50) -> DataFrame:
    """Send ``pending`` rows in load-position order and return the load log with
    their attempts appended to the last run (new batch numbers after the run's
    last batch, new attempt ids after the log's last one)."""
    b = sink.batches(pending, [F.col("load_position")], size, with_items=True)
    with rows_at_once(pending.sparkSession, sink.HELD_BATCHES):
        status = sink.post_batches(b, transport).checkpoint(eager=True)
    last = attempts.agg(F.max("run_id").alias("run_id"), F.max("attempt_id").alias("_max_attempt"))
    last_batch = attempts.join(last.select("run_id"), "run_id").agg(F.max("batch_no").alias("_max_batch"))
    numbered = ordering.global_positions(status, [F.col("batch_no"), F.col("attempt_kind"), F.col("id")], "_n")
    new = numbered.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(last_batch)).select(
        (F.col("_max_attempt") + F.col("_n")).alias("attempt_id"), "run_id",
        (F.col("_max_batch") + 1 + F.col("batch_no")).cast("int").alias("batch_no"), "attempt_kind", "id",
        F.col("status_code").cast("int"), F.current_timestamp().alias("attempted_at"), "payload_bytes",
        F.col("message"))
    return attempts.unionByName(new.select(*attempts.columns))


def resume_interrupted_load(spark: SparkSession, data_dir: str, transport=None, size: int = 50,
                            out_path: str | None = None) -> DataFrame:
    """Cleaned rows the last (interrupted) run never got acknowledged, with load
    positions; only these are sent again, and their attempts are appended to the
    run's log (written to a new folder)."""
    pending = unacknowledged_rows(spark, data_dir).checkpoint(eager=True)
    attempts = read_table(spark, data_dir, "load_attempts")
    resumed = resume_load(pending, attempts, transport or sink.DryRunTransport(), size)
    resumed.write.mode("errorifexists").parquet(out_path or run_folder(spark, "resumed_load_log"))
    return pending.select("id", "load_position")


def trial_load_first_rows(spark: SparkSession, data_dir: str, n: int = 1000,
                          out_path: str | None = None) -> DataFrame:
    """Test-mode load: the first ``n`` cleaned rows in load order, upserted (with
    audit timestamps) into a copy of the target written to a new folder."""
    first = ordering.first_rows(cleaned_projects(spark, data_dir), load_order(), n, "load_position")
    first = first.checkpoint(eager=True)
    merged = loading.with_audit(loading.upsert(_target(spark, data_dir), first.select(*OUTPUT_COLUMNS)), _ts(None))
    write_and_read(merged.select(*TARGET_COLUMNS), out_path or run_folder(spark, "trial_load"))
    return first.select("load_position", "id", "programmesource", "title")


def changed_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that are new to the target or differ from it in some column."""
    return loading.changed_rows(cleaned_projects(spark, data_dir), _target(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose incoming record is older than the target row by content update date."""
    inc = cleaned_projects(spark, data_dir).select("id", F.col("contentupdatedate").alias("incoming_date"))
    tgt = _target(spark, data_dir).select("id", F.col("contentupdatedate").alias("target_date"))
    j = inc.join(tgt, "id").where(F.col("incoming_date") < F.col("target_date"))
    return j.select("id", "incoming_date", "target_date",
                    F.datediff("target_date", "incoming_date").cast("int").alias("days_older"))


def checkpoint_catalogue(spark: SparkSession, data_dir: str) -> str:
    """Folder that holds the checkpoints of the tables under ``data_dir``."""
    tables = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cleaned_checkpoints/{tables}"


def newest_checkpoint(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete checkpoint of the tables under ``data_dir``, or None."""
    folder = checkpoint_catalogue(spark, data_dir)
    names = completed(spark, folder)
    return f"{folder}/{max(names)}" if names else None


def write_checkpoint(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the cleaned JSON-programme table as the load checkpoint; returns its path.

    Without a ``path`` it goes to the catalogue, where later runs find it.  Names start with the
    time, so the newest comes last; one that a stopped run left unfinished is never taken."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = path or f"{checkpoint_catalogue(spark, data_dir)}/{started}-{uuid.uuid4().hex[:8]}"
    cleaned = cleaned_projects(spark, data_dir)
    cleaned.select(*OUTPUT_COLUMNS, "rec_no", "priority", "removed").write.mode("errorifexists").parquet(path)
    stats = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"),
                                         F.coalesce(F.sum("removed"), F.lit(0)).alias("removed")).first()
    log.info("checkpoint written at %s: %d rows, %d duplicate rows removed", path, stats["rows"], stats["removed"])
    report_programmes(spark, data_dir, spark.read.parquet(path))
    return path


def report_programmes(spark: SparkSession, data_dir: str, cleaned: DataFrame) -> DataFrame:
    """JSON programmes with their cleaned row counts; a programme that delivered
    no usable project is reported as skipped (logged) and loads nothing."""
    progs = programmes(spark, data_dir).where(F.col("archive_format") == "json")
    counts = cleaned.groupBy(F.col("programmesource").alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    out = progs.join(counts, "source", "left").select("source", F.coalesce("rows", F.lit(0)).alias("rows"))
    for r in out.where(F.col("rows") == 0).collect():
        log.warning("programme %s skipped: no usable project records", r["source"])
    return out


def load_checkpoint(spark: SparkSession, target: DataFrame, checkpoint: str,
                    run_ts: dt.datetime | None, out_path: str, status_path: str | None = None,
                    transport=None) -> DataFrame:
    """Upsert a cleaned checkpoint into ``target`` with audit timestamps, write the
    result, post it in batches (by default a dry run that validates each), and write
    the answer to every batch plus a load summary."""
    cleaned = target.sparkSession.read.parquet(checkpoint)
    merged = loading.with_audit(loading.upsert(target, cleaned.select(*OUTPUT_COLUMNS)), _ts(run_ts))
    written = write_and_read(merged.select(*TARGET_COLUMNS), out_path)
    status_path = status_path or out_path.rstrip("/") + "_status"
    sent = sink.batches(cleaned, load_order(), 50, with_items=True)
    with rows_at_once(target.sparkSession, sink.HELD_BATCHES):
        answers = write_and_read(sink.post_batches(sent, transport or sink.DryRunTransport()), status_path + "/rows")
    sent.select("batch_no", "first_id", "last_id").join(sink.batch_status(answers), "batch_no").write.mode(
        "errorifexists").parquet(status_path + "/batches")
    sink.status_totals(answers).write.mode("errorifexists").json(status_path + "/summary")
    return written


def json_archive_load(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                      root: str | None = None) -> DataFrame:
    """Whole JSON job: denormalise, normalise, checkpoint, then upsert into the target.

    Writes ``target`` and ``target_status`` under ``root`` (a new folder under the checkpoint
    root by default).  The checkpoint goes to the catalogue, from which
    ``reload_from_checkpoint`` can repeat the load."""
    root = root or run_folder(spark, "json_archive_load")
    checkpoint = write_checkpoint(spark, data_dir)
    return load_checkpoint(spark, _target(spark, data_dir), checkpoint, run_ts, root + "/target")


def reload_from_checkpoint(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           run_ts: dt.datetime | None = None) -> DataFrame:
    """Re-run only the load step, from ``checkpoint`` or else the newest complete one of
    these tables.  Neither archives nor record tables are read.  Raises LookupError when no load
    has saved a checkpoint yet."""
    checkpoint = checkpoint or newest_checkpoint(spark, data_dir)
    if checkpoint is None:
        raise LookupError(f"no checkpoint of the tables under {data_dir} has been saved")
    return load_checkpoint(spark, _target(spark, data_dir), checkpoint, run_ts, run_folder(spark, "reload") + "/target")


CSV_COLUMNS = (
    "id", "acronym", "status", "title", "objective", "startdate", "enddate", "frameworkprogramme",
    "legalbasis", "mastercall", "subcall", "fundingscheme", "ecmaxcontribution", "totalcost",
    "org_names", "coordinator_names", "org_countries", "topics_codes", "topics_desc",
    "euroscivoc_labels", "euroscivoc_codes", "project_urls", "contentupdatedate", "rcn", "grantdoi",
    "programmesource",
)


def csv_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV programmes: children rolled up and joined, legacy cleaning, last record per id wins."""
    def t(name):
        return csv_rows(read_table(spark, data_dir, name))
    keys = ["source", "id"]
    orgs = with_child_key(t("org_records"))
    org_lists = rollup_lists(orgs, keys, "rec_no", [("org_names", F.col("name")),
                                                   ("org_countries", F.col("country"))])
    coords = coordinator_rollup(t("org_records")).drop("coordinators")
    topics = rollup_lists(with_child_key(t("topic_records")), keys, "rec_no",
                          [("topics_codes", F.col("code")), ("topics_desc", F.col("description"))])
    vocab = rollup_lists(with_child_key(t("vocab_records")), keys, "rec_no",
                         [("euroscivoc_codes", F.col("code")), ("euroscivoc_labels", F.col("label"))])
    links = rollup_lists(with_child_key(t("link_records")), keys, "rec_no", [("project_urls", F.col("physUrl"))])
    pr = t("project_records")
    parents = with_priority(pr.withColumn("_rid", alias_id(pr)).where(F.col("_rid").isNotNull()),
                            programmes(spark, data_dir))
    last = dedup_ranked(parents, "_rid", [F.col("rec_no")], last=True).withColumn("legalbasis", F.col("legalBasis"))
    cleaned = clean_projects(last, text_cleaner=clean_text_legacy).drop(*[
        c for c in ("org_names", "org_countries", "topics_codes", "topics_desc", "euroscivoc_labels",
                    "euroscivoc_codes", "project_urls", "roles", "org_country_names", "organization_urls",
                    "contact_forms", "cities")])
    out = cleaned.withColumn("source", F.col("programmesource"))
    for r in (org_lists, coords, topics, vocab, links):
        out = out.join(r, keys, "left")
    lists = ["org_names", "coordinator_names", "org_countries", "topics_codes", "topics_desc",
             "euroscivoc_labels", "euroscivoc_codes", "project_urls"]
    out = out.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in lists else F.col(c)
                       for c in CSV_COLUMNS])
    return out


def csv_archive_load(spark: SparkSession, data_dir: str, size: int = 25, transport=None,
                     root: str | None = None) -> DataFrame:
    """Whole CSV job: cleaned CSV projects, upserted into the target by id (written to
    ``root``/target), then posted in batches with row-by-row retry (status and dead
    letters under ``root``; a new folder under the checkpoint root by default)."""
    checkpoint_root(spark)
    rows = csv_projects(spark, data_dir).checkpoint(eager=True)
    root = root or run_folder(spark, "csv_archive_load")
    target = _target(spark, data_dir)
    shared = [c for c in CSV_COLUMNS if c in target.columns]
    merged = loading.with_audit(loading.upsert(target, rows.select(*shared), columns=shared), _ts(None))
    write_and_read(merged.select(*target.columns), root + "/target")
    transport = transport or sink.DryRunTransport()
    b = sink.batches(rows.withColumn("_p", F.lit(4)), [F.col("_p"), F.col("id")], size,
                     columns=CSV_COLUMNS, with_items=True)
    with rows_at_once(spark, sink.HELD_BATCHES):
        sink.post_batches(b, transport).write.mode("errorifexists").parquet(root + "/status")
    dead = spark.read.parquet(root + "/status").withColumn("run_id", F.lit(1)).withColumn(
        "attempt_id", F.monotonically_increasing_id()).withColumn("attempted_at", F.current_timestamp())
    loadlog.dead_letters(dead).write.mode("errorifexists").parquet(root + "/dead_letters")
    return rows


def target_schema() -> T.StructType:
    """Declared layout of the target table."""
    dates = {"startdate", "enddate", "contentupdatedate"}
    money = {"ecmaxcontribution", "totalcost"}
    fields = []
    for c in (*OUTPUT_COLUMNS, "created_at", "updated_at"):
        t = (T.DateType() if c in dates else T.DoubleType() if c in money
             else T.TimestampType() if c in ("created_at", "updated_at") else T.StringType())
        fields.append(T.StructField(c, t, nullable=(c != "id")))
    return T.StructType(fields)


def create_target_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Create the typed target table, partitioned by programme, unless it exists;
    returns the table's layout."""
    path = path or run_folder(spark, "target_table")
    layout_path = path.rstrip("/") + "_layout"
    if not exists(spark, path):
        schema = target_schema()
        spark.createDataFrame([], schema).write.partitionBy("programmesource").parquet(path)
        spark.createDataFrame([(schema.json(),)], "layout string").write.text(layout_path)
    return describe(spark, target_layout(spark, path))


def target_layout(spark: SparkSession, path: str) -> T.StructType:
    """Declared layout of the target table at ``path`` (its stored schema when it
    was not created by ``create_target_table``)."""
    layout_path = path.rstrip("/") + "_layout"
    if exists(spark, layout_path):
        return T.StructType.fromJson(json.loads(spark.read.text(layout_path).first()[0]))
    return spark.read.parquet(path).schema


def read_target_table(spark: SparkSession, path: str) -> DataFrame:
    """The target table at ``path`` read with its declared layout, so an empty
    table (no data files yet) reads as an empty frame."""
    return spark.read.schema(target_layout(spark, path)).parquet(path)


def lowercase_layout(df: DataFrame) -> DataFrame:
    """Column names lower-cased (a lower-case column wins over its camelCase twin),
    and ``org_country_names`` added as NULL text when absent."""
    names: dict[str, int] = {}
    for i, c in enumerate(df.columns):
        low = c.lower()
        if low not in names or c == low:
            names[low] = i
    # Names that differ only in case are ambiguous to Spark, so columns are taken by position.
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    out = positional.select(*[F.col(f"_c{i}").alias(low) for low, i in names.items()])
    if "org_country_names" not in out.columns:
        out = out.withColumn("org_country_names", F.lit(None).cast("string"))
    return out


def schema_migration_lowercase(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Repeatable migration of the target to lower-case names, written to a new folder."""
    migrated = write_and_read(lowercase_layout(_target(spark, data_dir)),
                              out_path or run_folder(spark, "migrated_target"))
    return migrated.select("id", "org_country_names", "contentupdatedate", "updated_at")


