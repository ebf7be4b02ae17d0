"""Near-copy groups of texts by SimHash fingerprints within a few differing bits.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
hashes of the text's word shingles.  Pairs within ``distance`` bits are found by
covering locality-sensitive hashing: every bit position gets a vector over
GF(2) with ``distance + 1`` entries, and table v keeps the bits whose vector has
an odd product with v.  Any ``distance`` positions leave at least one v that
drops them all, so each pair within the distance falls into one bucket of some
table -- none is missed.

Buckets hold distinct fingerprints only, and each is compared within itself.
Fingerprints of buckets with more than ``BUCKET`` members are linked by ball
keys instead: each lists every value within half the distance of itself, and
fingerprints that share a value are linked through the smallest of them.  Such
a group cannot exceed the ball's size, so the work stays in proportion to the
number of fingerprints however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import text_bytes
from keelson.operators.graph import link_components, settle

BITS = 64
BUCKET = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        starts = [0, *ends]
        hashes = [xxhash.xxh64_intdigest(joined[s:e - 1], 42) for s, e in zip(starts, ends[shingle - 1:])]
    bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at:at + 65536], dtype="<u8")
        bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) per row.  Words are separated by white space, with A-Z lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def covering_masks(distance: int) -> list[int]:
    """One signed 64-bit mask per table."""
    vectors = range(1, 1 << (distance + 1))
    masks = []
    for v in vectors:
        mask = sum(1 << i for i in range(BITS) if bin(vectors[i % len(vectors)] & v).count("1") % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def close_pairs(fp: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) within the distance inside runs of equal ``group`` values."""
    left, right = [], []
    step, at = 1, np.arange(len(fp))
    while True:
        at = at[at + step < len(fp)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= distance]
        left.append(near)
        right.append(near + step)
        step += 1
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def link_buckets(batches: Iterator[pa.RecordBatch], distance: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from rows (table, key, fp) sorted by bucket; members of buckets with
    more than ``most`` rows come out alone, as (fp, NULL).  Holds one bucket at a time."""
    def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        second = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), second], ["a", "b"])

    held = np.empty((3, 0), dtype=np.uint64)
    crowded = None
    for batch in batches:
        new = np.stack([batch.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("table", "key", "fp")])
        rows = np.concatenate([held, new], axis=1)
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)])
        last = starts[-1]
        sizes = np.diff(np.r_[starts, rows.shape[1]])
        group = np.repeat(np.arange(len(starts)), sizes)
        large = sizes > most
        if crowded is not None and (rows[:2, 0] == crowded).all():
            large[0] = True
        crowded = rows[:2, -1].copy() if large[-1] else None
        if large.any():
            yield out(rows[2, large[group]], None)
        if crowded is None:
            held, rows, group = rows[:, last:], rows[:, :last], group[:last]
        else:
            held = np.empty((3, 0), dtype=np.uint64)
        small = ~large[group]
        fp, group = rows[2, small], group[small]
        i, j = close_pairs(fp, group, distance)
        if len(i):
            yield out(fp[i], fp[j])
    i, j = close_pairs(held[2], np.zeros(held.shape[1]), distance)
    if len(i):
        yield out(held[2][i], held[2][j])


def ball_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the distance, by shared ball values."""
    inner, outer = distance // 2, distance - distance // 2
    flips = [(sum(1 << i for i in c), n <= inner) for n in range(outer + 1) for c in combinations(range(BITS), n)]
    values, near = np.array([f for f, _ in flips], dtype=np.uint64), np.array([x for _, x in flips])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy().view(np.uint64)
            for at in range(0, len(fps), 256):
                part = fps[at:at + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.bitwise_xor.outer(part, values).ravel().view(np.int64)),
                     pa.array(np.repeat(part, len(values)).view(np.int64)),
                     pa.array(np.tile(near, len(part)))], ["z", "fp", "near"])

    balls = crowded.mapInArrow(run, "z bigint, fp bigint, near boolean")
    groups = balls.groupBy("z").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("hub"),
                                    F.collect_set("fp").alias("members"))
    return (groups.where((F.size("members") > 1) & F.col("hub").isNotNull())
                  .select(F.col("hub").alias("a"), F.explode("members").alias("b")).where("a != b").distinct())


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                text_col: str = "text", bucket: int = BUCKET) -> DataFrame:
    """One row per document: id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest id reachable over fingerprints at most ``distance`` bits apart.

    NULL and empty texts share the fingerprint zero.  Repeated rows come out as
    often as they come in.  An empty input gives no rows.
    """
    rows = settle(fingerprints(docs, shingle, id_col, text_col), "simhash")
    classes = settle(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash")
    tables = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(distance)])
    found = settle(classes.select("fp", F.posexplode(tables).alias("table", "key"))
                   .repartition("table", "key").sortWithinPartitions("table", "key")
                   .select("table", "key", "fp")
                   .mapInArrow(lambda b: link_buckets(b, distance, bucket), "a bigint, b bigint"), "simhash")
    crowded = found.where(F.col("b").isNull()).select(F.col("a").alias("fp")).distinct()
    links = found.where(F.col("b").isNotNull()).unionByName(ball_links(crowded, distance))
    parts = classes.join(link_components(links, "a", "b"), F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("part"))
    parts = settle(parts, "simhash")
    smallest = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return (rows.join(parts.join(smallest, "part").select("fp", "component_id"), "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with all their columns."""
    stay = (near_copies(docs, shingle, distance, id_col, text_col)
            .where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("keep_id")))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"))
    return packed.join(stay, F.col("id").eqNullSafe(F.col("keep_id")), "left_semi").select("doc.*")
