"""Load-log analysis: per-run summaries and lost (dead-letter) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.config import SUCCESS_CODES


def distinct_lines(log: DataFrame) -> DataFrame:
    """Drop repeated log lines (copies share their attempt_id)."""
    return log.dropDuplicates(["attempt_id"])


def is_success(status: str = "status_code"):
    return F.coalesce(F.col(status).isin(*SUCCESS_CODES), F.lit(False))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: rows attempted, loaded and failed, batches, failed batches, success %."""
    ok = is_success()
    failed_batch = (F.col("attempt_kind") == "batch") & ~ok
    per_run = log.groupBy("run_id").agg(
        F.count_distinct("id").alias("rows_attempted"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("rows_loaded"),
        F.count_distinct("batch_no").alias("batches"),
        F.count_distinct(F.when(failed_batch, F.col("batch_no"))).alias("batches_failed"))
    pct = F.when(F.col("rows_attempted") > 0, 100.0 * F.col("rows_loaded") / F.col("rows_attempted"))
    return per_run.select(
        "run_id", F.col("rows_attempted").cast("bigint"), F.col("rows_loaded").cast("bigint"),
        (F.col("rows_attempted") - F.col("rows_loaded")).cast("bigint").alias("rows_failed"),
        F.col("batches").cast("bigint"), F.col("batches_failed").cast("bigint"), pct.alias("success_pct"))


def dead_letters(log: DataFrame) -> DataFrame:
    """Per (run, id): rows whose batch failed and that no attempt in the run loaded."""
    ok = is_success()
    is_row = F.col("attempt_kind") == "row"
    per_id = log.groupBy("run_id", "id").agg(
        F.count_if(ok).alias("_ok"),
        F.min(F.when((F.col("attempt_kind") == "batch") & ~ok, F.col("batch_no"))).alias("batch_no"),
        F.count_distinct(F.when(is_row, F.col("attempt_id"))).cast("int").alias("row_attempts"),
        F.max(F.when(is_row, F.struct("attempted_at", "attempt_id", "status_code")))["status_code"]
         .alias("last_status"))
    return per_id.where((F.col("_ok") == 0) & F.col("batch_no").isNotNull()).select(
        "run_id", "id", F.col("batch_no").cast("int"), "row_attempts", F.col("last_status").cast("int"))
