"""Near-copy groups of vectors by cosine, found by counting collisions of projections.

Every vector is projected onto many random directions.  A direction is the sum
of one from each of two small sets, so a few hundred projections give many
thousands.  Each vector takes part only where it lies furthest out, in its
``PICKS`` largest projections, because windows there hold few other vectors.
Per direction the values are sorted, and a window around each vector collects
the vectors near it.  Collisions are counted per pair over all directions, and
pairs reaching a count are verified by their cosine in double precision.

The count is calibrated on random pairs that lie exactly at the limit: it is the
largest one that misses at most ``MISS`` of them.  Chances depend only on a
pair's cosine, so this holds for any data.  The number of directions follows the
number of vectors, which keeps windows equally short at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import link_components, settle

PICKS = 32
CROWD = 8
MISS = 0.001


class Projections:
    """The directions for ``n`` vectors of ``width`` numbers, and the window and count for ``cosine``."""

    def __init__(self, n: int, width: int, cosine: float, seed: int = 17) -> None:
        rng = np.random.default_rng(seed)
        self.half = max(6, int(np.ceil(np.sqrt(n * PICKS / CROWD) / 2)))
        self.first = rng.normal(size=(width, self.half)).astype(np.float32)
        self.second = rng.normal(size=(width, self.half)).astype(np.float32)
        self.window = np.float32(4 * np.sqrt(2 - 2 * cosine))
        self.ranks = np.array([(a, b) for a in range(PICKS) for b in range(PICKS)
                               if (a + 1) * (b + 1) <= PICKS and max(a, b) < 2 * self.half]).T
        self.count = self._calibrate(rng, width, cosine)

    def outermost(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Direction numbers and values of the PICKS largest projections of each unit vector."""
        sides = []
        for matrix in (self.first, self.second):
            z = rows @ matrix
            z = np.concatenate([z, -z], axis=1)
            order = np.argsort(-z, axis=1)[:, :PICKS]
            sides.append((order, np.take_along_axis(z, order, 1)))
        (a, za), (b, zb) = sides
        values = (za[:, self.ranks[0]] + zb[:, self.ranks[1]]) / np.float32(np.sqrt(2))
        number = a[:, self.ranks[0]].astype(np.int64) * (2 * self.half) + b[:, self.ranks[1]]
        top = np.argpartition(-values, PICKS - 1, axis=1)[:, :PICKS]
        return np.take_along_axis(number, top, 1), np.take_along_axis(values, top, 1)

    def _calibrate(self, rng: np.random.Generator, width: int, cosine: float, pairs: int = 4000) -> int:
        x = rng.normal(size=(pairs, width))
        x /= np.linalg.norm(x, axis=1)[:, None]
        off = rng.normal(size=(pairs, width))
        off -= (off * x).sum(1)[:, None] * x
        off /= np.maximum(np.linalg.norm(off, axis=1), 1e-12)[:, None]
        y = cosine * x + np.sqrt(max(0.0, 1 - cosine ** 2)) * off
        (nx, zx), (ny, zy) = self.outermost(x.astype(np.float32)), self.outermost(y.astype(np.float32))
        met = (nx[:, :, None] == ny[:, None, :]) & (np.abs(zx[:, :, None] - zy[:, None, :]) <= self.window)
        return max(1, int(np.quantile(met.sum((1, 2)), MISS, method="lower")))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long float lists as a float64 matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def window_pairs(batches: Iterator[pa.RecordBatch], window: float) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b), a < b, of vectors whose values in one direction lie within the window.
    Rows (direction, value, id) come sorted; only the last window is held back."""
    held = (np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, np.int64))
    for batch in batches:
        new = [batch.column(c).to_numpy() for c in ("direction", "value", "id")]
        old = len(held[0])
        d, z, ids = (np.concatenate([h, n]) for h, n in zip(held, new))
        step, at = 1, np.arange(len(d))
        while True:
            at = at[at >= step]
            at = at[(d[at] == d[at - step]) & (z[at] - z[at - step] <= window)]
            if not len(at):
                break
            fresh = at[at >= old]
            a, b = ids[fresh], ids[fresh - step]
            if len(fresh):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            step += 1
        keep = np.flatnonzero((d == d[-1]) & (z >= z[-1] - window)) if len(d) else np.empty(0, int)
        held = (d[keep], z[keep], ids[keep])


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b), a < b, between distinct vectors (id bigint, vector array<float>) with at
    least this cosine."""
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not size[0]:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    shape = Projections(size[0], size[1], cosine)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = matrix(part.column("vector"))
                rows /= np.linalg.norm(rows, axis=1)[:, None]
                number, value = shape.outermost(rows.astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.ravel()), pa.array(value.ravel()),
                     pa.array(np.repeat(part.column("id").to_numpy(), PICKS))], ["direction", "value", "id"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch.column("x")), matrix(batch.column("y"))
            cos = (x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(cos >= cosine))

    values = vectors.mapInArrow(project, "direction bigint, value float, id bigint")
    met = (values.repartition("direction").sortWithinPartitions("direction", "value")
           .mapInArrow(lambda b: window_pairs(b, shape.window), "a bigint, b bigint"))
    often = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= shape.count)
    pairs = (often.select("a", "b")
             .join(vectors.select(F.col("id").alias("a"), F.col("vector").alias("x")), "a")
             .join(vectors.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b"))
    return pairs.select("a", "b", "x", "y").mapInArrow(verify, "a bigint, b bigint")


def near_vectors(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    n_links counts the other rows whose vector has at least this cosine to the
    row's own, component_id is the smallest id reachable over such links, and
    kept is true where that is the row's own id.  Vectors that are NULL, empty or
    zero, or that hold NULL, NaN or infinite numbers, link with nothing.  Equal
    vectors are compared once and counted as often as they occur.
    """
    vector = F.col(vector_col).cast("array<float>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda v: v != 0)
    read = settle(rows.select(F.col(id_col).alias("id"), vector.alias("vector"))
                  .withColumn("usable", F.coalesce(usable, F.lit(False)))
                  .withColumn("key", F.when(F.col("usable"), F.sha2(F.to_json("vector").cast("binary"), 256))),
                  "near_vectors")
    classes = settle(read.where("usable").groupBy("key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows"), F.first("vector").alias("vector"))
        .withColumn("class", F.monotonically_increasing_id()), "near_vectors")
    links = None
    for (width,) in classes.select(F.size("vector")).distinct().collect():
        same = vector_links(classes.where(F.size("vector") == width).select(F.col("class").alias("id"), "vector"), cosine)
        links = same if links is None else links.unionByName(same)
    if links is None:
        links = classes.select(F.col("class").alias("a"), F.col("class").alias("b"))
    links = settle(links, "near_vectors")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sizes = classes.select(F.col("class").alias("b"), "rows")
    linked = both.join(sizes, "b").groupBy("a").agg(F.sum("rows").alias("others"))
    parts = settle(classes.select("key", "class", "first_id", "rows")
                   .join(linked, F.col("class") == F.col("a"), "left")
                   .join(link_components(links, "a", "b"), F.col("class") == F.col("node"), "left")
                   .select("key", "first_id", (F.col("rows") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                           F.coalesce("component", "class").alias("part")), "near_vectors")
    smallest = parts.groupBy("part").agg(F.min("first_id").alias("smallest"))
    known = parts.join(smallest, "part").select("key", "links", "smallest")
    return (read.select("id", "key").join(known, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("smallest", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
