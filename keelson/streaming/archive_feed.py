"""Record tables that follow the archives which programmes deliver again and again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.versioned import newest_version
from keelson.plans.intake import RECORD_COLUMNS, read_archives, report_problems
from keelson.sources.archives import members_of
from keelson.streaming.incremental import run_until_caught_up

FILES = "path string, modificationTime timestamp, length bigint, content binary"
CURRENT = "source string, delivery int, folder string"
RECORDS = "entity string, source string, member string, rec_no bigint, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS) + ", delivery int"
#: File name of a delivery: its number, a hyphen and the programme's archive name.
DELIVERY = r"([0-9]+)-([^/]+)$"


def archive_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Paths of the ZIP archives that arrive in ``folder``."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", "*.zip")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Only the path, so that no archive is read as a whole.
    return reader.load(folder).select("path")


def current_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivery that counts for each programme now, and the folder with its records."""
    version = newest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], CURRENT)
    return spark.read.schema(CURRENT).parquet(f"{root}/versions/version={version}")


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """All records of each programme's current delivery."""
    current = current_deliveries(spark, root)
    # One folder for each programme at most.
    folders = [r[0] for r in current.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).parquet(*folders).join(F.broadcast(current.select("source", "delivery")), ["source", "delivery"], "left_semi")


def follow_archives(stream: DataFrame, programmes: DataFrame, root: str) -> DataFrame:
    """Process all arrived archives; each programme's newest readable delivery replaces older ones.

    stream: ``archive_stream``, of files named ``<number>-<archive name>``; programmes: source and
    archive_name.  The new records of a micro-batch are written first and then published
    together, so readers see a delivery completely or not at all, and a batch repeated after a stop changes
    nothing.  An archive that isn't a complete ZIP file leaves the older delivery in place; it and
    unreadable members are logged and written to ``root``/problems.  Returns the current records.
    """
    spark = programmes.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        before = current_deliveries(spark, root)
        listing = members_of(batch)
        cut_short = listing.where(F.col("name").isNull())
        report_problems(cut_short.select("archive", "name", F.lit("not a complete ZIP archive").alias("problem")),
                        f"{root}/problems/{uuid.uuid4().hex}")
        arrived = batch.select(
            F.col("path").alias("archive"), F.regexp_extract("path", DELIVERY, 1).try_cast("int").alias("delivery"),
            F.regexp_extract("path", DELIVERY, 2).alias("archive_name"))
        newest = (arrived.where(F.col("delivery").isNotNull()).join(cut_short, "archive", "left_anti")
                  .join(programmes.select("source", "archive_name"), "archive_name")
                  .groupBy("source").agg(F.max(F.struct("delivery", "archive")).alias("newest")).select("source", "newest.*"))
        newer = newest.join(before.select("source", F.col("delivery").alias("held")), "source", "left").where("held is null or delivery > held")
        # One row for each programme at most.
        chosen = [tuple(r) for r in newer.select("source", "delivery", "archive").collect()]
        if not chosen:
            return
        taken = F.broadcast(spark.createDataFrame(chosen, "source string, delivery int, archive string"))
        records, problems = read_archives(listing.join(taken, "archive", "left_semi"))
        report_problems(problems, f"{root}/problems/{uuid.uuid4().hex}")
        folder = f"{root}/records/{uuid.uuid4().hex}"
        records.join(taken, "archive").select("entity", "source", "member", "rec_no", *RECORD_COLUMNS, "delivery").write.parquet(folder)
        now = {r["source"]: (r["delivery"], r["folder"]) for r in before.collect()} | {s: (n, folder) for s, n, _ in chosen}
        version = newest_version(spark, root)
        (spark.createDataFrame([(s, *held) for s, held in now.items()], CURRENT).coalesce(1)
         .write.parquet(f"{root}/versions/version={0 if version is None else version + 1}"))

    run_until_caught_up(stream, process, f"{root}/checkpoint")
    return read_feed(spark, root)
