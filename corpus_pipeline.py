"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with
their own columns.  The last one returns the packed pieces.  ``run`` writes every
stage's result to the shared work folder before the next one reads it.  A NULL text
counts as empty, further columns pass through, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import exact_copies, jobs, mixing, packing, simhash, toxicity
from keelson.operators.graph import settle


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject texts that are predicted toxic; none when there are no labels to learn from."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, labels, F.lit(False))


def drop_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, NULL and empty ones being equal."""
    return exact_copies.drop_copies(docs)


def drop_near_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words are one group."""
    return simhash.drop_near_copies(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to meet its target size; rows without a source are one source."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens; an empty text is its end mark."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), size=4096, end=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_equal),
    ("near copies", drop_near_equal),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
