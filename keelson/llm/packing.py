"""Pack tokenised documents into sequences of a fixed length with little room left over.

Documents become pieces of at most the sequence length.  How to combine pieces
depends only on how many there are of each length, and that table has no more
rows than a sequence has tokens.  So the layout is planned from the table alone,
whatever the number of documents:

1. Long pieces are sorted and cut into groups of equal size, and lengths are
   rounded up to the longest of their group (linear grouping).
2. For these few lengths, the fullest combination around the longest one left is
   repeated as long as pieces last.
3. Real lengths take their places, which leaves a little more room.
4. Short pieces go, longest first, where they leave the least room (best fit).

Spark then numbers the pieces of each length and looks up every piece's place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.words import Numbering, blocks
from keelson.operators.graph import settle

GROUPS = 200
LARGE = 4


@dataclass
class Row:
    """``bins`` sequences that are filled alike: items are (length, first rank, copies in each)."""
    bins: int
    room: int
    items: list[tuple[int, int, int]]

    def split(self, n: int) -> tuple[Row, Row]:
        rest = [(size, rank + n * k, k) for size, rank, k in self.items]
        return Row(n, self.room, list(self.items)), Row(self.bins - n, self.room, rest)


def fullest(lengths: list[int], left: list[int], size: int) -> dict[int, int]:
    """The combination with the longest length left that fills a sequence best: index to copies."""
    first = next(i for i, n in enumerate(left) if n)
    reach = np.full(size + 1, -1, dtype=np.int64)
    reach[lengths[first]] = first
    for i, length in enumerate(lengths):
        for _ in range(min(left[i] - (i == first), (size - lengths[first]) // length)):
            fresh = np.flatnonzero((reach[:-length] >= 0) & (reach[length:] < 0) & (reach[:-length] <= i)) + length
            if not len(fresh):
                break
            reach[fresh] = i
    at = int(np.flatnonzero(reach >= 0)[-1])
    used: dict[int, int] = {}
    while at > 0:
        i = int(reach[at])
        used[i] = used.get(i, 0) + 1
        at -= lengths[i]
    return used


def plan_layout(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Places for all pieces from the number of pieces of each length.

    A row (length, rank, count, copies, sequence, offset) places ``count`` pieces of
    that length from that rank on, ``copies`` side by side in each sequence."""
    large = sorted((n for n in counts if n * LARGE > size), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // GROUPS))
    lengths, left, runs = [], [], []
    for length in large:
        rank, n = 0, counts[length]
        while n:
            if not left or left[-1] == share:
                lengths.append(length)
                left.append(0)
                runs.append([])
            take = min(n, share - left[-1])
            left[-1] += take
            runs[-1].append([length, rank, take])
            rank, n = rank + take, n - take
    rows: list[Row] = []
    while any(left):
        use = fullest(lengths, left, size)
        bins = min(left[i] // k for i, k in use.items())
        if not bins:
            use = {next(i for i, n in enumerate(left) if n): 1}
            bins = left[next(iter(use))]
        same = [Row(bins, size, [])]
        for i, k in use.items():
            left[i] -= bins * k
            for _ in range(k):
                filled = []
                for row in same:
                    while row.bins:
                        length, rank, n = runs[i][0]
                        part, row = row.split(min(n, row.bins))
                        part.items.append((length, rank, 1))
                        part.room -= length
                        filled.append(part)
                        runs[i][0] = [length, rank + part.bins, n - part.bins]
                        if n == part.bins:
                            runs[i].pop(0)
                same = filled
        rows += same
    rooms: dict[int, list[Row]] = {}
    for row in rows:
        rooms.setdefault(row.room, []).append(row)
    order = sorted(rooms)
    for length in sorted((n for n in counts if n * LARGE <= size), reverse=True):
        rank, n = 0, counts[length]
        while n:
            at = bisect_left(order, length)
            if at == len(order):
                row = Row(-(-n // (size // length)), size, [])
            else:
                row = rooms[order[at]].pop()
                if not rooms[order[at]]:
                    del rooms[order.pop(at)]
            copies = min(row.room // length, n)
            part, rest = row.split(min(row.bins, n // copies))
            part.items.append((length, rank, copies))
            part.room -= copies * length
            rank, n = rank + part.bins * copies, n - part.bins * copies
            for back in (part, rest):
                if back.bins:
                    if back.room not in rooms:
                        order.insert(bisect_left(order, back.room), back.room)
                    rooms.setdefault(back.room, []).append(back)
    places, sequence = [], 0
    for row in (r for room in order for r in rooms[room]):
        offset = 0
        for length, rank, copies in row.items:
            places.append((length, rank, row.bins * copies, copies, sequence, offset))
            offset += length * copies
        sequence += row.bins
    return pd.DataFrame(places, columns=["length", "rank", "count", "copies", "sequence", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the others for the code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordTokens:
    """Token ids of texts by a lower-casing tokenizer that drops white space, asked once per
    distinct word.  Words are remembered from one call to the next, up to ``most`` of them."""

    def __init__(self, text: str, most: int = 400_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.letters, self.most = Tokenizer.from_str(text), byte_letters(), most
        self.marks = {m: self._ids(m)[0] for m in (b".", b",")}
        self._forget()

    def _forget(self) -> None:
        self.stems, self.size, self.pool = Numbering(), np.empty(0, np.int64), np.zeros(1, np.uint32)

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Nothing to prepare: the word goes straight to the merges.
            return [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, known: int) -> None:
        ids = [self._ids(w) for w in islice(self.stems, known, None)]
        self.size = np.append(self.size, np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        fresh = np.fromiter(chain.from_iterable(ids), dtype=np.uint32)
        self.pool = np.concatenate([self.pool[:-1], fresh, np.zeros(1, np.uint32)])

    def encode(self, texts: list[bytes], end: int) -> Iterator[np.ndarray]:
        """Ids of each text, followed by ``end``."""
        if len(self.stems) > self.most:
            self._forget()
        numbers, known = Numbering(), len(self.stems)
        # Texts that may hold one of the tokenizer's special tokens are left as they are.
        coded = [numbers.encode((t if b"<|" in t else t.lower()).split()) for t in texts]
        # A full stop or comma after a letter is a token of its own.
        mark = np.fromiter((self.marks.get(w[-1:], 0) if w[-2:-1].isalpha() else 0 for w in numbers),
                           dtype=np.uint32, count=len(numbers))
        stem = self.stems.encode([w[:-1] if m else w for w, m in zip(numbers, mark.tolist())])
        self._learn(known)
        start = (np.cumsum(self.size) - self.size)[stem]
        size = self.size[stem] + (mark > 0)
        for c in coded:
            n = size[c]
            into = np.cumsum(n)
            out = np.empty((into[-1] if len(c) else 0) + 1, dtype=np.uint32)
            out[:-1] = self.pool[np.arange(len(out) - 1) + np.repeat(start[c] - into + n, n)]
            last = mark[c]
            out[into[last > 0] - 1] = last[last > 0]
            out[-1] = end
            yield out


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end: int, id_col: str = "doc_id", text_col: str = "text",
                 block: int = 1 << 23) -> DataFrame:
    """One row per piece: id, piece, start, length, ids (little-endian 32-bit numbers), and
    task and rank, which number the pieces of each length within a task."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, words = TaskContext.get().partitionId(), None
        seen = np.zeros(size + 1, dtype=np.int64)
        for table, texts in blocks(batches, "text", block):
            words = words or WordTokens(shared.value)
            rows, piece, start, length, ids = [], [], [], [], []
            for row, tokens in enumerate(words.encode(texts, end)):
                for at in range(0, len(tokens), size):
                    part = tokens[at:at + size]
                    rows.append(row)
                    piece.append(at // size)
                    start.append(at)
                    length.append(len(part))
                    ids.append(part.tobytes())
            sizes = np.array(length, dtype=np.int64)
            rank = seen[sizes] + pd.Series(sizes).groupby(sizes).cumcount().to_numpy()
            seen += np.bincount(sizes, minlength=size + 1)
            yield from pa.table({
                "id": table.column("id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids": pa.array(ids, pa.binary()), "task": pa.array(np.full(len(rows), task, np.int32)),
                "rank": pa.array(rank)}).to_batches(max_chunksize=5000)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary, task int, rank bigint")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", content: Column | None = None) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file whose tokenizer drops white space.
    Each document ends with the id ``end``; only longer documents are cut.  Pieces of
    a sequence lie side by side from offset 0.  ``content`` is an expression over ids
    to return instead of the ids themselves.  NULL and empty texts are the end id alone.
    """
    pieces = settle(token_pieces(docs, tokenizer, size, end, id_col, text_col).select(
        "id", "piece", "start", "length", F.col("ids") if content is None else content, "task", "rank"), "packing")
    counts = settle(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "packing")
    # At most ``size`` rows.
    plan = plan_layout({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and moves the pieces only when this table is large:
    # it has at most ``size`` rows for each task that read documents.
    earlier = settle(counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")),
                     "packing")
    keys = plan["length"].to_numpy(np.int64) * (1 << 48) + plan["rank"].to_numpy(np.int64)

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        row = plan.iloc[at]
        inside = rank.to_numpy() - row["rank"].to_numpy()
        copies = row["copies"].to_numpy()
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + inside // copies,
                             "offset": row["offset"].to_numpy() + inside % copies * length.to_numpy()})

    return (pieces.join(earlier, ["length", "task"])
            .withColumn("place", place("length", F.col("rank") + F.col("earlier")))
            .drop("task", "rank", "earlier").select(F.col("id").alias(id_col), "piece", "start", "length",
                                                     *[c for c in pieces.columns[4:5]], "place.sequence_id", "place.offset"))
