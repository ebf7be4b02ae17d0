"""Texts as numbered words: each task numbers the distinct words of its texts once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL is the empty text."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


#: Rows looked at before a block's size is checked again.
ROWS = 256


class Numbering(defaultdict):
    """Maps each new word to the next number, in order of first sight."""

    def __init__(self) -> None:
        super().__init__(int)

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[tuple[pa.Table, list[bytes]]]:
    """Arrow batches gathered into tables of about ``limit`` text bytes, each with its texts.

    A table holds at least one row, so a single longer text still comes whole.
    """
    held: list[pa.RecordBatch] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            new = text_bytes(part.column(text))
            held.append(part)
            texts += new
            size += sum(map(len, new))
            if size >= limit:
                yield pa.Table.from_batches(held), texts
                held, texts, size = [], [], 0
    if held:
        yield pa.Table.from_batches(held), texts
