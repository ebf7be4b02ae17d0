"""Full-text search of many queries at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.graph import settle
from keelson.session import ship_code

#: Texts and queries that meet in one block.
TEXTS, QUERIES = 5000, 1000


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, F.lower)


def _best_of_blocks(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` texts of each block for each query: terms, id and score."""
    for batch in batches:
        for n in range(len(batch)):
            held = batch.column("held").slice(n, 1).flatten()
            word, text = (pc.dictionary_encode(held.field(c)) for c in ("word", "id"))
            # Parts are added in order of size, so that texts with equal parts have exactly equal scores.
            part = held.field("part").to_numpy()
            order = np.argsort(part, kind="stable")
            part, owner, words = part[order], text.indices.to_numpy()[order], word.indices.to_numpy()[order]
            ids = text.dictionary
            place = np.empty(len(ids), np.int64)
            place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            by_word = np.argsort(words, kind="stable")
            holders = dict(zip(word.dictionary.to_pylist(), np.split(by_word, np.cumsum(np.bincount(words, minlength=len(word.dictionary)))[:-1])))
            for terms in batch.column("queries")[n].as_py():
                found = [holders[t] for t in terms if t in holders]
                if not found:
                    continue
                found = np.sort(np.concatenate(found))
                scores = np.bincount(owner[found], part[found], len(ids))
                least = np.partition(scores, -top)[-top] if len(ids) > top else 0.0
                best = np.flatnonzero((scores >= least) & (scores > 0))
                best = best[np.lexsort((place[best], -scores[best]))][:top]
                yield pa.RecordBatch.from_arrays([pa.array([terms] * len(best), pa.list_(pa.string())), ids.take(pa.array(best)), pa.array(scores[best])],
                                                 ["terms", "id", "score"])


def best_matches(texts: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` texts that fit each query best: query, rank from 1, id and score (BM25).

    texts: id and text; queries: distinct values of ``query``.  A word counts for more the rarer it is and the
    more often a text holds it, and for less in longer texts.  Only texts that share a word with the
    query are found, and equal scores rank by id.  Queries of the same words are scored once.

    Only words that some query holds leave the scan of the texts.  Texts and queries meet in blocks, each of
    which gives the best texts of each query, so no pair of a text and a query is stored or shuffled.
    """
    asked = queries.select("query", F.array_sort(F.array_distinct(words(F.col("query")))).alias("terms")).where(F.size("terms") > 0)
    docs = settle(texts.select("id", words(F.col("text")).alias("words")), "search_words")
    size = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("length")).first()
    if not size["length"]:
        return docs.limit(0).select(F.lit("").alias("query"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score"))

    terms = asked.select("terms").distinct().select("terms", F.explode("terms").alias("word"))
    held = (docs.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .join(terms.select("word").distinct(), "word", "left_semi")
            .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("f")))
    held = settle(held, "search_index")
    rarity = held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (size["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    part = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / size["length"])
    weighted = held.join(rarity, "word").select("word", "id", part.alias("part"))
    ship_code()
    blocks = weighted.groupBy(F.pmod(F.xxhash64("id"), F.lit(size["n"] // TEXTS + 1)).alias("block")).agg(
        F.collect_list(F.struct("word", "id", "part")).alias("held"))
    distinct = settle(asked.select("terms").distinct(), "search_queries")
    groups = distinct.groupBy(F.pmod(F.xxhash64("terms"), F.lit(distinct.count() // QUERIES + 1)).alias("group")).agg(
        F.collect_list("terms").alias("queries"))
    best = blocks.crossJoin(groups).select("held", "queries").mapInArrow(
        partial(_best_of_blocks, top=top), T.StructType([T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("id", texts.schema["id"].dataType),
                                                         T.StructField("score", T.DoubleType())]))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("terms").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= top).join(asked, "terms").select("query", "rank", "id", "score")
