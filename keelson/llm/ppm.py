"""Score texts by prediction by partial matching, learned from the collection itself.

A text is its words in lower case, one space between them, and one end mark.  The
model predicts every byte of it from a trie of contexts: first after the ``ORDER``
bytes before it, which run across the borders of words, then, after an escape,
after one byte fewer, and at last as one of all byte values.

An escape is as likely as the number of different symbols seen in a context
(method C), and symbols that a longer context could have predicted are excluded
from the shorter ones.  The longest contexts count a symbol as often as training
texts hold it, a shorter one once for each longer context that had it.

Contexts and word counts are of any size and stay distributed: tasks list the
distinct contexts and words of their blocks of texts, each is scored once, and
scores go back only to the blocks that hold it.  Contexts that end in the same
``SHARED`` bytes are scored together.  Those of fewer bytes are at most 256 ** 3
numbers however large the collection is, which is what makes them safe to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import Numbering, blocks
from keelson.operators.graph import settle

#: Bytes of the longest context; with the symbol after it, a context is one number of eight bytes at most.
ORDER = 5
SHARED = 3
SYMBOLS = 256
#: White space parts words, so no word holds the end mark.
END = b"\n"
#: Text bytes and contexts that a task looks at together.
PIECE = 1 << 22
CHUNK = 1 << 20


def contexts(texts: list[bytes]) -> np.ndarray:
    """For every byte and end mark of the texts, the ORDER bytes before it and itself as one number."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + ORDER + 1
    joined = np.frombuffer(b"".join(END * ORDER + t + END for t in texts), dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    keep = np.ones(len(joined), dtype=bool)
    for i in range(ORDER):
        keep[starts + i] = False
    at = max(len(joined) - ORDER, 0)
    codes = np.zeros(at, dtype=np.int64)
    for i in range(ORDER + 1):
        codes <<= 8
        codes |= joined[i:i + at]
    return codes[keep[ORDER:]]


def add_equal(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, each with the sum of its counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class Level(NamedTuple):
    """Contexts of one length.  Every array but codes and contexts ends in a zero, for what is not found."""

    codes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    #: Count, in the context that is one byte shorter, of the symbols seen in this one.
    passed: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted number in the ordered keys, or their length."""
    at = np.searchsorted(keys, wanted)
    there = at < len(keys)
    there[there] = keys[at[there]] == wanted[there]
    return np.where(there, at, len(keys))


def _low(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes cut to contexts of ``size`` bytes."""
    return codes & ((1 << 8 * (size + 1)) - 1)


def grow(levels: list[Level], codes: np.ndarray, counts: np.ndarray, size: int) -> list[Level]:
    """``levels`` and those of longer contexts up to ``size`` bytes, from the distinct codes of the longest."""
    found = [(codes, counts)]
    for k in range(size - 1, len(levels) - 1, -1):
        found.append(np.unique(_low(found[-1][0], k), return_counts=True))
    out = list(levels)
    for codes, counts in reversed(found):
        starts = np.flatnonzero(np.diff(codes >> 8, prepend=-1))
        shorter = out[-1].counts[_find(out[-1].codes, _low(codes, len(out) - 1))] if out else np.zeros_like(counts)
        total, passed = (np.add.reduceat(c, starts) if len(starts) else c for c in (counts, shorter))
        out.append(Level(codes, np.append(counts, 0), codes[starts] >> 8, np.append(total, 0),
                         np.append(np.diff(starts, append=len(codes)), 0), np.append(passed, 0)))
    return out


def log_probabilities(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log10 probability of each code's last byte after the bytes before it.

    A symbol seen in a context is also seen in every shorter one, so what is excluded
    from a context is what the context one byte longer has seen.
    """
    out, left = np.zeros(len(codes)), np.ones(len(codes), dtype=bool)
    passed = known = np.zeros(len(codes), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level, code = levels[k], _low(codes, k)
        count, at = level.counts[_find(level.codes, code)], _find(level.contexts, code >> 8)
        total, kinds = level.total[at] - passed, level.kinds[at] - known
        passed, known = level.passed[at], level.kinds[at]
        hit, miss = left & (count > 0), left & (count == 0) & (kinds > 0)
        out[hit] += np.log10(count[hit] / (total + np.where(known < SYMBOLS, kinds, 0))[hit])
        out[miss] += np.log10(kinds[miss] / (total + kinds)[miss])
        left &= count == 0
    out[left] -= np.log10(SYMBOLS - known[left])
    return out


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their high bytes apart from their low ones."""
    return zlib.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Rows of each block as few rows, every other column packed into one value.

    Whole numbers are packed as steps from one to the next, which are small where rows come in order."""
    columns = [c for c in rows.columns if c != "block"]

    def squeeze(values: pa.Array) -> bytes:
        if pa.types.is_binary(values.type):
            return zlib.compress(b" ".join(values.to_pylist()), 1)
        numbers = values.to_numpy()
        return _pack(np.diff(numbers, prepend=0) if numbers.dtype == np.int64 else numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pack() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            block = table.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            table, block = table.take(order), block[order]
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            parts = [table.slice(a, n).combine_chunks() for a, n in zip(starts, np.diff(starts, append=len(block)))]
            packed = [pa.array([squeeze(p.column(c).combine_chunks()) for p in parts], pa.binary()) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(block[starts]), *packed], ["part", *columns])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                yield pack()
                held = []
        if held:
            yield pack()

    return rows.mapInArrow(run, "part bigint, " + ", ".join(f"{c} binary" for c in columns))


def _pieces(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Texts in lists of about PIECE bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def _block_contexts(texts: list[bytes], counted: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes of texts, piece by piece, with their counts, or zeros for texts not to learn from."""
    for piece in _pieces(b" ".join(t.lower().split()) for t in texts):
        codes, counts = np.unique(contexts(piece), return_counts=True)
        yield codes, counts * counted


def number_words(docs: DataFrame, held_out: Column, id_col: str, text_col: str, block: int) -> DataFrame:
    """Texts as numbers, the numbered words, and the byte contexts, in one table.

    Document rows have id, held_out and codes; word rows have code, word and seen, its
    count in training texts; context rows have context and seen.  All name their block of texts."""
    schema = docs.select(F.col(id_col).alias("id")).schema
    kind = schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for table, texts in blocks(batches, "text", block):
            numbers = Numbering()
            coded = [numbers.encode(t.lower().split()) for t in texts]
            out = table.column("held_out").to_pylist()
            learnt = [c for c, o in zip(coded, out) if not o]
            seen = np.bincount(np.concatenate([np.empty(0, np.int32), *learnt]), minlength=len(numbers))
            found = [x for held in (False, True)
                     for x in _block_contexts([t for t, o in zip(texts, out) if o == held], not held)]
            context, times = add_equal(*map(np.concatenate, zip(*found)))
            names = ["block", "id", "held_out", "codes", "code", "word", "context", "seen"]
            types = [pa.int64(), table.schema.field("id").type, pa.bool_(), pa.binary(), pa.int32(), pa.binary(),
                     pa.int64(), pa.int64()]

            def rows(n: int, **columns: pa.Array) -> pa.Table:
                columns["block"] = pa.array(np.full(n, number))
                return pa.table([columns.get(c, pa.nulls(n, t)) for c, t in zip(names, types)], names=names)

            yield from rows(len(coded), id=table.column("id"), held_out=table.column("held_out"),
                            codes=pa.array(map(_pack, coded), pa.binary())).to_batches(max_chunksize=2000)
            yield from rows(len(numbers), code=pa.array(np.arange(len(numbers), dtype=np.int32)),
                            word=pa.array(list(numbers), pa.binary()),
                            seen=pa.array(seen.astype(np.int64))).to_batches(max_chunksize=100_000)
            yield from rows(len(context), context=pa.array(context),
                            seen=pa.array(times)).to_batches(max_chunksize=100_000)
            number += 1

    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"block bigint, id {kind}, held_out boolean, codes binary, code int, word binary, "
                                "context bigint, seen bigint")


def score_contexts(counts: DataFrame) -> DataFrame:
    """Log10 probability of every context's last byte.  counts: context, seen."""
    shared = F.shiftright("context", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    short = (counts.where("seen > 0").select(F.col("context").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("context"))
             .distinct().groupBy(F.col("context").bitwiseAND((1 << 8 * SHARED) - 1).alias("context"))
             .agg(F.count(F.lit(1)).alias("n")).toArrow())
    base = grow([], *add_equal(short.column("context").to_numpy(), short.column("n").to_numpy()), SHARED - 1)
    levels = counts.sparkSession.sparkContext.broadcast([tuple(level) for level in base])

    def score(codes: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        learnt = seen > 0
        trie = grow([Level(*level) for level in levels.value], *add_equal(codes[learnt], seen[learnt]), ORDER)
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(log_probabilities(trie, codes))], ["context", "log"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = seen = np.empty(0, dtype=np.int64)
        for batch in batches:
            codes = np.append(codes, batch.column("context").to_numpy())
            seen = np.append(seen, batch.column("seen").to_numpy())
            if len(codes) >= CHUNK:
                # The last group may go on in the next batch.
                group = codes >> 8 & ((1 << 8 * SHARED) - 1)
                end = int(np.searchsorted(group, group[-1]))
                if end:
                    yield score(codes[:end], seen[:end])
                    codes, seen = codes[end:], seen[end:]
        if len(codes):
            yield score(codes, seen)

    return (counts.select("context", "seen").repartition(shared).sortWithinPartitions(shared)
            .mapInArrow(run, "context bigint, log double"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                block: int = 1 << 25) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``held_out`` marks the rows that the model must not learn from.  score is the
    model's log10 probability of the text.  base_score is that of a word model
    which adds one to every count and keeps one place for unknown words.  Tokens are
    words and end marks.  NULL and empty texts consist of the end mark alone.
    """
    table = settle(number_words(docs, F.coalesce(held_out, F.lit(False)), id_col, text_col, block), "ppm")
    texts = table.where(F.col("codes").isNotNull()).select("block", "id", "held_out", "codes")
    words = table.where(F.col("word").isNotNull()).select("block", "code", "word", "seen")
    found = table.where(F.col("context").isNotNull()).select("block", "context", "seen")
    counts = settle(words.groupBy("word").agg(F.sum("seen").alias("total")), "ppm")
    end = texts.where(~F.col("held_out")).count()
    seen, kinds = counts.agg(F.sum("total"), F.count_if(F.col("total") > 0)).first()
    total, kinds = (seen or 0) + end, (kinds or 0) + (end > 0)
    scored = score_contexts(settle(found.groupBy("context").agg(F.sum("seen").alias("seen")), "ppm"))

    slices = pack_blocks(words.select("block", F.col("code").cast("bigint").alias("code"), "word").join(counts, "word")).unionByName(
        pack_blocks(found.select("block", "context").join(scored, "context")), allowMissingColumns=True)

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        def unpacked(column: str) -> np.ndarray:
            parts = [_unpack(p, np.float64 if column == "log" else np.int64) for p in right.column(column).drop_null().to_pylist()]
            return np.concatenate([np.empty(0, np.int64), *(p if column == "log" else np.cumsum(p) for p in parts)])

        order = np.argsort(unpacked("code"))
        known = unpacked("total")[order]
        listed = [w for p in right.column("word").drop_null().to_pylist() for w in zlib.decompress(p).split(b" ")]
        names = np.array(listed if len(order) else [], dtype=object)[order]
        codes = unpacked("context")
        order = np.argsort(codes)
        codes, logs = codes[order], unpacked("log")[order]
        base = np.log10((known + 1) / (total + kinds + 1))
        end_base = np.log10((end + 1) / (total + kinds + 1))
        rows = [_unpack(c, np.int32) for c in left.column("codes").to_pylist()]
        score = []
        for piece in _pieces(b" ".join(names[r]) for r in rows):
            sizes = np.fromiter(map(len, piece), dtype=np.int64, count=len(piece)) + 1
            score.append(np.add.reduceat(logs[np.searchsorted(codes, contexts(piece))], np.cumsum(sizes) - sizes))
        return pa.table({
            "id": left.column("id"), "held_out": left.column("held_out"),
            "n_tokens": pa.array([len(r) + 1 for r in rows], pa.int64()),
            "n_known": pa.array([int((known[r] > 0).sum()) + (end > 0) for r in rows], pa.int64()),
            "train_tokens": pa.array([total] * len(rows), pa.int64()),
            "base_score": pa.array([float(base[r].sum() + end_base) for r in rows], pa.float64()),
            "score": pa.array(np.concatenate([np.empty(0), *score]))})

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(slices.groupBy("part")).applyInArrow(
        add_up, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double").withColumnRenamed("id", id_col))
