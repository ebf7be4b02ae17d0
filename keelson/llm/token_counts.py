"""Count tokens under a unigram vocabulary without writing the tokens out.

A text is cut at white space, and each word is segmented into the pieces with the
best total score.  Tasks number the distinct words of their texts, put them into
a trie and compute the best score once per trie node, so words that begin alike
share the work.  The token count found at a word's last node is stored and added
up over the text.  The trie is a set of arrays, filled level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import Numbering, blocks

SPACE = "▁".encode()
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
#: Words up to this many bytes are compared as rows of a matrix; longer ones go one by one.
WIDE = 64
PENALTY = 10.0


def rank_scores(pieces: list[str]) -> dict[bytes, float]:
    """Log probabilities for pieces listed from frequent to rare, by Zipf's law."""
    total = np.log((1.0 / np.arange(1, len(pieces) + 1)).sum())
    return {p.encode(): float(-np.log(r) - total) for r, p in enumerate(pieces, 1)}


def sentencepiece_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model file, in its order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Vocabulary:
    """Pieces by a 64-bit polynomial hash of their bytes, read from the last byte back.

    Any single byte may stand as a token of its own at the lowest score less
    ``PENALTY``, so every text can be segmented."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        low = min(scores.values(), default=0.0) - PENALTY
        scores = {bytes([b]): low for b in range(256)} | scores
        self.longest = max(map(len, scores))
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)], dtype=np.uint64)
        hashes = np.array([self.hash(p) for p in scores], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(scores.values()))[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces share a hash")
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.plain = scores

    def hash(self, piece: bytes) -> int:
        return sum((b + 1) * int(p) for b, p in zip(piece[::-1], self.powers)) % (1 << 64)

    def one(self, word: bytes) -> int:
        """Token count of one word by plain dynamic programming."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[start][0] + self.plain[piece], best[start][1] - 1)
                            for start in range(max(0, end - self.longest), end)
                            if (piece := word[start:end]) in self.plain))
        return -best[-1][1]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Token count of each distinct word.  Of equally good segmentations the shorter counts."""
        out = np.zeros(len(words), dtype=np.int64)
        short = [i for i, w in enumerate(words) if len(w) <= WIDE]
        for i in range(len(words)) if len(short) < len(words) else ():
            if len(words[i]) > WIDE:
                out[i] = self.one(words[i])
        short.sort(key=words.__getitem__)
        for at in range(0, len(short), 200_000):
            part = short[at:at + 200_000]
            out[part] = self._trie([words[i] for i in part])
        return out

    def _trie(self, words: list[bytes]) -> np.ndarray:
        n = len(words)
        size = np.fromiter(map(len, words), dtype=np.int64, count=n)
        text = np.zeros((n, WIDE + 1), dtype=np.uint8)
        text[np.repeat(np.arange(n), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = \
            np.frombuffer(b"".join(words), dtype=np.uint8)
        shared = np.zeros(n, dtype=np.int64)
        differ = text[1:] != text[:-1]
        first = np.where(differ.any(1), differ.argmax(1), WIDE + 1)
        shared[1:] = np.minimum(first, np.minimum(size[1:], size[:-1]))
        nodes = int((size - shared).sum()) + 1
        parent, byte = np.zeros(nodes, dtype=np.int32), np.zeros(nodes, dtype=np.uint64)
        best, tokens = np.full(nodes, -np.inf), np.zeros(nodes, dtype=np.int32)
        best[0], made = 0.0, 1
        at = np.zeros(n, dtype=np.int32)
        for depth in range(1, int(size.max(initial=0)) + 1):
            live = np.flatnonzero(size >= depth)
            new = shared[live] < depth
            own = np.arange(made, made + new.sum(), dtype=np.int32)
            begins = live[new]
            parent[own], byte[own] = at[begins], text[begins, depth - 1]
            at[live] = own[np.cumsum(new) - 1]
            made += len(own)
            above, hashed = own, np.zeros(len(own), dtype=np.uint64)
            top, fewest = best[own], tokens[own]
            for length in range(1, min(depth, self.longest) + 1):
                hashed += (byte[above] + np.uint64(1)) * self.powers[length - 1]
                above = parent[above]
                hit = np.flatnonzero(self.maybe[hashed >> np.uint64(64 - FILTER_BITS)])
                where = np.minimum(np.searchsorted(self.hashes, hashed[hit]), len(self.hashes) - 1)
                real = self.hashes[where] == hashed[hit]
                hit, where = hit[real], where[real]
                score, count = best[above[hit]] + self.scores[where], tokens[above[hit]] + 1
                better = (score > top[hit]) | ((score == top[hit]) & (count < fewest[hit]))
                top[hit[better]], fewest[hit[better]] = score[better], count[better]
            best[own], tokens[own] = top, fewest
        return tokens[at]


def token_counts(docs: DataFrame, scores: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text",
                 block: int = 1 << 25) -> DataFrame:
    """(id, n_words, n_tokens) per row.  NULL and empty texts have no tokens."""
    vocabulary = Vocabulary(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, texts in blocks(batches, "text", block):
            numbers = Numbering()
            coded = [numbers.encode(t.split()) for t in texts]
            counts = vocabulary.counts([SPACE + w for w in numbers])
            found = pa.table([table.column("id"), pa.array([len(c) for c in coded], pa.int64()),
                              pa.array([int(counts[c].sum()) for c in coded], pa.int64())],
                             ["id", "n_words", "n_tokens"])
            yield from found.to_batches()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_col)
