"""Streaming jobs.  Each takes ``(spark, data_dir)``, reads the named table as a
file stream, processes every available micro-batch and returns the result
table as it stands afterwards.  ``root`` may name an existing job folder to
resume it; by default a new folder under the shared checkpoint root is used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import OUTPUT_COLUMNS
from keelson.functions import canonical_id
from keelson.operators import loading, loadlog
from keelson.operators.projects import alias_id, clean_projects, denormalize, surviving_parents
from keelson.operators.rollup import org_list_fields, finish_lists, partial_lists
from keelson.session import run_folder
from keelson.sources import json_members as jm
from keelson.sources.tables import json_rows, programmes, read_table
from keelson.streaming.incremental import (
    bucket_versions, committed_batches, read_all, read_buckets, run_until_caught_up, write_once,
)


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream of arriving Parquet files."""
    folder = data_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        # A table stored as a folder: new files landing in it are new micro-batches.
        return reader.parquet(path)
    # A table stored as one file: stream the folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


RECORD_SCHEMA = "member_no bigint, pos int, is_object boolean, id string"
QUARANTINE_SCHEMA = "member_no bigint, source string, member string"


def ingest_members(stream: DataFrame, root: str) -> DataFrame:
    """Append the records of arriving JSON members exactly once; quarantine
    members that fail to parse.  Returns the records table."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = jm.parse_members(batch).cache()
        recs = jm.member_records(parsed).select("member_no", "pos", "is_object", "id")
        write_once(recs, root, "records", batch_id)
        write_once(parsed.where(~F.col("parsed")).select("member_no", "source", "member"),
                   root, "quarantine", batch_id)
        parsed.unpersist()

    run_until_caught_up(stream, process, root + "/_checkpoint")
    return read_all(spark, root, "records", RECORD_SCHEMA).dropDuplicates(["member_no", "pos"])


def streaming_member_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records of JSON members ingested continuously, each exactly once."""
    return ingest_members(table_stream(spark, data_dir, "json_members"), root or run_folder(spark, "member_ingest"))


def rollup_orgs_incrementally(stream: DataFrame, countries: DataFrame, root: str) -> DataFrame:
    """Organisation lists kept current as rows arrive in any order.

    The state is one row per (source, id, list, value) with the value's smallest
    record number -- a merge of two states is a ``min`` -- so a late row with a
    small record number moves to the front of its lists.  The state is split
    into key buckets and versioned per micro-batch: a batch rewrites only the
    buckets its rows touch, so its cost follows the batch, not the table.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, root, "result"):
            return
        part = partial_lists(json_rows(batch), countries, org_list_fields()).withColumn(
            "bucket", bucket_of(F.col("id"))).cache()
        touched = [r[0] for r in part.select("bucket").distinct().collect()]
        versions = {b: v for b, v in bucket_versions(spark, root, "state").items() if v < batch_id}
        old = read_buckets(spark, root, "state", versions, touched)
        merged = part if old is None else old.unionByName(part).groupBy("source", "id", "f", "v", "bucket").agg(
            F.min("o").alias("o"))
        write_once(merged, root, "state", batch_id, partition_by="bucket")
        # The result table is refreshed for the touched buckets in the same batch.
        state = spark.read.parquet(f"{root}/state/batch={batch_id:012d}")
        lists = finish_lists(state, ["source", "id"], names).withColumn("bucket", bucket_of(F.col("id")))
        write_once(lists, root, "result", batch_id, partition_by="bucket")
        part.unpersist()

    names = [n for n, _ in org_list_fields()]
    run_until_caught_up(stream, process, root + "/_checkpoint")
    result = read_buckets(spark, root, "result", bucket_versions(spark, root, "result"))
    if result is None:
        return spark.createDataFrame([], "source string, id string")
    return result.select("source", "id", *names)


def streaming_org_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-project organisation lists maintained while organisation rows arrive."""
    return rollup_orgs_incrementally(table_stream(spark, data_dir, "org_records"),
                                     read_table(spark, data_dir, "country_names"),
                                     root or run_folder(spark, "org_rollup"))


SUMMARY_SCHEMA = ("run_id int, rows_attempted bigint, rows_loaded bigint, rows_failed bigint, "
                  "batches bigint, batches_failed bigint, success_pct double")


def monitor_load_log(stream: DataFrame, root: str) -> DataFrame:
    """Per-run load figures refreshed as log lines arrive (late and repeated lines
    included); each batch lands its lines once and recomputes the runs it touched."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # Lines land partitioned by run, so a batch re-reads only the runs it touched.
        write_once(batch, root, "lines", batch_id, partition_by="run_id")
        lines = spark.read.parquet(f"{root}/lines").drop("batch")
        touched = [r[0] for r in batch.select("run_id").distinct().collect()]
        figures = loadlog.run_summary(loadlog.distinct_lines(lines.where(F.col("run_id").isin(touched))))
        write_once(figures.withColumn("_batch", F.lit(batch_id)), root, "figures", batch_id)

    run_until_caught_up(stream, process, root + "/_checkpoint")
    figures = read_all(spark, root, "figures", SUMMARY_SCHEMA + ", _batch int")
    latest = figures.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in figures.columns if c != "run_id"]),
                                                     F.col("_batch")).alias("r"))
    return latest.select("run_id", *[F.col("r")[c].alias(c) for c in figures.columns
                                     if c not in ("run_id", "_batch")])


def streaming_load_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live per-run load statistics from the load log."""
    return monitor_load_log(table_stream(spark, data_dir, "load_attempts"),
                            root or run_folder(spark, "load_monitor"))


# Number of key buckets the landed rows are partitioned by.
KEY_BUCKETS = 256


def bucket_of(key):
    """Bucket of a project key (NULL keys go to bucket -1)."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int"), F.lit(-1))


CHILD_NAMES = ("org_records", "topic_records", "vocab_records", "legal_records", "link_records")


def streaming_target_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Project and child records merged continuously into the target by id.

    Each arriving row lands once; every micro-batch then recomputes the cleaned
    row of each id it touched from everything landed so far (so a child arriving
    before its parent, or a better-priority record arriving late, is applied)
    and merges those rows into a new version of the target.
    """
    root = root or run_folder(spark, "target_upsert")
    names = ("project_records",) + CHILD_NAMES
    schemas = {n: spark.read.parquet(f"{data_dir.rstrip('/')}/{n}.parquet").schema for n in names}
    progs = programmes(spark, data_dir)
    countries = read_table(spark, data_dir, "country_names")
    base_target = read_table(spark, data_dir, "target_projects").select(*OUTPUT_COLUMNS)

    streams = []
    for n in names:
        s = table_stream(spark, data_dir, n)
        streams.append(s.select(F.lit(n).alias("table"), F.to_json(F.struct(*s.columns)).alias("row")))
    arriving = reduce(DataFrame.unionByName, streams)

    def key_of(name: str, row: DataFrame):
        return alias_id(row) if name == "project_records" else canonical_id(F.col("projectID"))

    def landed(name: str, buckets: list[int]) -> DataFrame:
        raw = read_all(spark, root, f"landing/{name}", "table string, row string, bucket int")
        raw = raw.where(F.col("bucket").isin(buckets))
        return raw.select(F.from_json("row", schemas[name]).alias("r")).select("r.*")

    def process(batch: DataFrame, batch_id: int) -> None:
        done = committed_batches(spark, root, "target")
        if batch_id in done:
            return
        batch = batch.cache()
        keyed = {}
        for n in names:
            rows = batch.where(F.col("table") == n).select(
                "table", "row", F.from_json("row", schemas[n]).alias("r")).select("table", "row", "r.*")
            k = key_of(n, rows)
            keyed[n] = rows.select("table", "row", k.alias("_key"), bucket_of(k).alias("bucket"))
            # Rows land partitioned by key bucket, so a batch re-reads only the buckets it touched.
            write_once(keyed[n].select("table", "row", "bucket"), root, f"landing/{n}", batch_id,
                       partition_by="bucket")
        keys = reduce(DataFrame.unionByName, [k.select("_key", "bucket") for k in keyed.values()]).where(
            F.col("_key").isNotNull()).distinct().cache()
        buckets = [r[0] for r in keys.select("bucket").distinct().collect()]
        rows = {n: json_rows(landed(n, buckets)) for n in names}
        keys = keys.select("_key")
        parents = rows["project_records"].withColumn("_key", alias_id(rows["project_records"])).join(
            keys, "_key", "left_semi").drop("_key")
        kids = [r.withColumn("_key", canonical_id(F.col("projectID"))).join(keys, "_key", "left_semi").drop("_key")
                for r in (rows[n] for n in CHILD_NAMES)]
        cleaned = clean_projects(denormalize(surviving_parents(parents, progs), *kids, countries)).select(*OUTPUT_COLUMNS)
        # Only the touched buckets of the target are merged and rewritten.
        versions = {b: v for b, v in bucket_versions(spark, root, "target").items() if v < batch_id}
        current = target_buckets(versions, buckets)
        merged = loading.upsert(current, cleaned).select(*OUTPUT_COLUMNS)
        write_once(merged.withColumn("bucket", bucket_of(F.col("id"))), root, "target", batch_id,
                   partition_by="bucket")
        batch.unpersist()

    def target_buckets(versions: dict[int, int], buckets: list[int] | None) -> DataFrame:
        """The target's rows in ``buckets`` (all when None): each bucket at its
        latest version, or from the starting table if no batch has touched it."""
        updated = read_buckets(spark, root, "target", versions, buckets)
        wanted = base_target.withColumn("bucket", bucket_of(F.col("id")))
        if buckets is not None:
            wanted = wanted.where(F.col("bucket").isin(buckets))
        untouched = wanted.where(~F.col("bucket").isin(list(versions))) if versions else wanted
        parts = untouched.drop("bucket")
        if updated is not None:
            parts = parts.unionByName(updated.drop("bucket").select(*OUTPUT_COLUMNS))
        return parts

    run_until_caught_up(arriving, process, root + "/_checkpoint")
    return target_buckets(bucket_versions(spark, root, "target"), None)
