"""Mix document sources to target sizes by repeating and thinning out documents.

Sizes are summed per source, each source gets a target, and target over size is
its repetition rate.  A document is taken floor(rate) times, plus once more when
a number drawn from a hash of its identifier and a seed falls below the rate's
fraction.  For every source a few seeds are tried in one aggregate, and the seed
whose draws come nearest to the target is used; runs over the same rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import settle
from keelson.operators.ordering import global_positions

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: str) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code point order, NULL last, take ``weights`` in turn and divide
    ``share`` of the total size.  No target exceeds ``most`` times its source's
    size; what is left over goes to the other sources by weight, again and again
    until no target is above its limit.
    """
    ranked = global_positions(sizes, [F.col("source").isNull(), F.col("source")], "place")
    ranked = settle(ranked.select(
        "source", "source_size", (F.col("source_size") * most).alias("limit"),
        F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
        .cast("double").alias("weight")), "mixing")
    total = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full_before = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.lit(per_weight) * F.col("weight")
        full, taken, rest = ranked.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))),
            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if full == full_before or not rest:
            break
        full_before, per_weight = full, max(per_weight, (total - (taken or 0.0)) / rest)
    return ranked.select("source", "source_size",
                         F.least("limit", F.lit(per_weight) * F.col("weight")).alias("target"))


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """Whole copies plus the drawn one.  The draw is uniform over [0, 1)."""
    drawn = F.pmod(F.xxhash64(key, seed), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_plan(docs: DataFrame, weights: list[int], share: float, most: float = 2.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """(measured documents, plan): id, size and source of every row, and per source
    its source_size, target, rate and seed.  Sources without any words have rate 0."""
    measured = settle(docs.select(F.col(id_col).alias("id"), word_count(text_col).alias("size"),
                                  F.col(source_col).cast("string").alias("source")), "mixing")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sizes, weights, share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most)))
        .otherwise(F.lit(0.0)))
    rates = settle(rates, "mixing")
    drawn = (measured.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .groupBy("source").agg(*[F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(s))).alias(f"s{s}")
                                      for s in range(SEEDS)]))
    tried = rates.join(drawn.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed"))
                                 for s in range(SEEDS)]))
    plan = tried.select("source", "source_size", "target", "rate", best["seed"].alias("seed"))
    return measured, settle(plan, "mixing")


def mix_sizes(docs: DataFrame, weights: list[int], share: float, most: float = 2.0, **columns: str) -> DataFrame:
    """One row per document: id, size, source_size, target, taken (words taken, repeats
    counted), copies and source.  NULL and empty texts have size 0 and take nothing."""
    measured, plan = mixing_plan(docs, weights, share, most, **columns)
    copies = _copies(F.col("rate"), F.col("id"), F.col("seed"))
    return (measured.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies)
            .select(F.col("id").alias(columns.get("id_col", "doc_id")), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"))


def mix(docs: DataFrame, weights: list[int], share: float, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed collection: every document as often as it is taken, with its own columns."""
    _, plan = mixing_plan(docs, weights, share, most, id_col, text_col, source_col)
    # Packed into one column, the documents' own names cannot clash with the plan's.
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                         F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("from"))
    copies = _copies(F.col("rate"), F.col("id"), F.col("seed"))
    return (packed.join(plan, F.col("from").eqNullSafe(F.col("source")))
                  .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("doc.*"))
