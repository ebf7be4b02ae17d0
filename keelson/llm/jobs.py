"""Whole jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (collocations, exact_copies, language_id, licenses, mixing, near_vectors, packing, ppm, simhash,
                         token_counts, toxicity, url_templates, vector_codes)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _held_out(parts: int):
    """Every row whose id, as text, has a CRC-32 that leaves 2 when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among embedding vectors: links, group and the vector to keep."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, for budgets and statistics."""
    pieces = token_counts.sentencepiece_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(_table(spark, data_dir, "documents"), token_counts.rank_scores(pieces))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to take, by URL alone."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), LICENSE_PHRASES)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the row of each that stays."""
    return exact_copies.find_copies(_table(spark, data_dir, "documents"))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of sources takes."""
    return mixing.mix_sizes(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts whose fingerprints differ in at most four bits."""
    return simhash.near_copies(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every text under a model learned from the others."""
    return ppm.score_texts(_table(spark, data_dir, "documents"), _held_out(7))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every text, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _held_out(4))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  size=4096, end=1, content=F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the labelled ones."""
    return language_id.predict_language(_table(spark, data_dir, "documents"), _held_out(4))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors in four bytes each, with what that loses."""
    return vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))
