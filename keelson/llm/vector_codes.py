"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so distances, codebooks and codes are exact and come out the
same on every run.  The nearest entry is found by slicing and intersecting.  For every
dimension a codebook keeps its entries' coordinates in order, and for each place in that
order a bitmask of the entries before it.  A radius around a vector's coordinate selects a
range of the order, and the masks at its two ends give the entries inside.  The masks of
all dimensions, ANDed, leave the entries in a box around the vector, and only these are
measured.  An entry no farther than the radius is always in the box, so the search ends as
soon as the best one measured is that near.  Otherwise it goes on with the radius that is
known to reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.graph import settle

#: Largest size of a component as a whole number; larger ones are held to it, so that sums of squares stay exact.
LARGEST = 1 << 26
#: Vectors searched together.
ROWS = 128


def whole_numbers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """floor(scale * component) of vectors of ``dims`` components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.floor(values * scale).clip(-LARGEST, LARGEST).astype(np.int64)


class Slices:
    """One part's codebook with its ordered coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        bits = np.zeros((*order.shape, -(-len(entries) // 64) * 64), dtype=np.uint8)
        np.put_along_axis(bits, order[:, :, None], 1, axis=2)
        before = np.cumsum(bits, axis=1, dtype=np.uint8)
        before = np.concatenate([np.zeros_like(before[:, :1]), before], axis=1)
        self.masks = np.packbits(before, axis=2, bitorder="little").view(np.uint64)
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        apart = apart[apart > 0]
        #: A first radius: as far as different entries usually are from the next one.
        self.radius = int(np.sqrt(np.median(apart))) // 2 + 1 if len(apart) else 1

    def inside(self, vectors: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, entry) of every entry in the box around each vector, in order."""
        found = np.full((len(vectors), self.masks.shape[2]), ~np.uint64(0))
        for d, places in enumerate(self.sorted):
            low = np.searchsorted(places, vectors[:, d] - radius, "left")
            high = np.searchsorted(places, vectors[:, d] + radius, "right")
            found &= self.masks[d, low] ^ self.masks[d, high]
        return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each vector, the lowest of equally near ones, and its squared distance."""
        entry, error = np.zeros((2, len(vectors)), dtype=np.int64)
        for at in range(0, len(vectors), ROWS):
            left = np.arange(at, min(at + ROWS, len(vectors)))
            radius = np.full(len(left), self.radius)
            while len(left):
                row, near = self.inside(vectors[left], radius)
                apart = vectors[left[row]] - self.entries[near]
                far = np.einsum("ij,ij->i", apart, apart)
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                some, sizes = row[starts], np.diff(starts, append=len(row))
                best = np.minimum.reduceat(far, starts) if len(some) else far
                least = np.zeros(len(left), dtype=np.int64)
                least[some] = best
                ties = np.flatnonzero(far == np.repeat(best, sizes))
                first = ties[np.diff(row[ties], prepend=-1) > 0]
                entry[left[some]], error[left[some]] = near[first], best
                met = np.zeros(len(left), dtype=bool)
                met[some] = True
                done = met & (least <= radius ** 2)
                radius = np.where(met, np.sqrt(least).astype(np.int64) + 1, radius * 2)[~done]
                left = left[~done]
        return entry, error


def _parts(numbers: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.split(numbers, parts, axis=1)


def refine(vectors: DataFrame, books: list[np.ndarray], dims: int, scale: int) -> list[np.ndarray]:
    """Codebooks with every entry moved to the floored mean of the parts nearest to it."""
    slices = [Slices(b) for b in books]
    width = dims // len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), width + 1), dtype=np.int64) for b in books]
        for batch in batches:
            for part, numbers in enumerate(_parts(whole_numbers(batch.column("vector"), dims, scale), len(books))):
                entry, _ = slices[part].nearest(numbers)
                np.add.at(total[part], entry, np.append(numbers, np.ones((len(numbers), 1), dtype=np.int64), axis=1))
        for part, found in enumerate(total):
            entry, place = np.nonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place), pa.array(found[entry, place])],
                ["part", "entry", "place", "total"])

    # One number for each component of the codebooks, however many vectors there are.
    sums = (vectors.select("vector").mapInArrow(run, "part bigint, entry bigint, place bigint, total bigint")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros((len(books), len(books[0]), width + 1), dtype=np.int64)
    total[tuple(sums.column(c).to_numpy() for c in ("part", "entry", "place"))] = sums.column("total").to_numpy()
    count = total[:, :, -1:]
    return [np.where(n > 0, t // np.maximum(n, 1), b) for b, t, n in zip(books, total[:, :, :-1], count)]


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, code, error, label_error and codebooks_sha256.

    code has two hexadecimal digits for each of the ``parts`` equal parts of a vector, the
    number of the nearest of at most 256 ``entries``.  error is the squared distance to the
    entries in units of 1 / ``scale``; label_error sums it over the rows of a label, rows
    without one together.  Codebooks start as the vectors with the smallest ids and are
    refined over all vectors in each of ``rounds``.  codebooks_sha256 tells whether two
    results used the same ones.

    Vectors that are NULL or hold NULL or non-finite components are left out, and so are
    those whose length isn't the usual one.  Repeated rows are all kept.  The usual length
    must be a multiple of ``parts``.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.where(vector.isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    dims = rows.agg(F.mode(F.size("vector"), True)).first()[0] or parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == dims)
    start = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = _parts(whole_numbers(start.column("vector").combine_chunks(), dims, scale), parts)
    if len(start):
        for _ in range(rounds):
            books = refine(rows, books, dims, scale)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    slices = [Slices(b) for b in books] if len(start) else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _parts(whole_numbers(batch.column("vector"), dims, scale), parts)
            found = [s.nearest(n) for s, n in zip(slices, numbers)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    coded = settle(rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint"), "codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
