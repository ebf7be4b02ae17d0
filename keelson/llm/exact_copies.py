"""Exact duplicate texts, found by merging sorted runs of digests as a tree.

Every input partition turns its texts into one run: a row per distinct digest
with the identifier to keep and the number of rows.  Runs then meet in rounds.
In each round ``FAN_IN`` neighbouring runs merge into one by a sorted aggregate
on (run, digest), so a text copied a billion times is one row per run from the
first round on, and no task ever gathers a group of copies.  The last round
leaves one row per distinct text.  Only digests travel, never texts.

Two texts count as equal when their SHA-256 digests and their byte lengths are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import settle

FAN_IN = 32


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8; NULL counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def _length(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0))


def merge_runs(rows: DataFrame, runs: int) -> DataFrame:
    """(digest, length, best, group_size) from rows (run, digest, length, best) by rounds of merging."""
    merged = rows.groupBy("run", "digest", "length").agg(
        F.max("best").alias("best"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int") if runs > 1 else F.lit(0))
                        .groupBy("run", "digest", "length")
                        .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size")))
    return merged.drop("run")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    The row with the largest id of each group of equal texts stays.  NULL texts
    equal empty ones.  A NULL id is smaller than any other.  If several rows
    share the largest id, exactly one of them stays.  An empty input gives no rows.
    """
    digests = settle(docs.select(
        F.col(id_col).alias("id"), text_digest(text_col).alias("digest"), _length(text_col).alias("length"),
        F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")), "exact_copies")
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    best = merge_runs(digests.select("run", "digest", "length", F.struct("id", "row").alias("best")), runs)
    return (digests.drop("run").join(best, ["digest", "length"])
            .select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    # Inside a struct a NULL id equals another, so the join and the removal of repeated
    # rows have the same plain keys and the documents are shuffled once for both.
    stay = (find_copies(docs, id_col, text_col).where("kept")
            .select(F.struct(F.col(id_col).alias("id")).alias("keep_id"), F.col("text_sha256").alias("keep_digest")))
    # Packed into one column, the documents' own names cannot clash with these.
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                         F.struct(F.col(id_col).alias("id")).alias("id"), text_digest(text_col).alias("digest"))
    return (packed.join(stay, (F.col("digest") == F.col("keep_digest")) & (F.col("id") == F.col("keep_id")), "left_semi")
                  .dropDuplicates(["digest", "id"]).select("doc.*"))
