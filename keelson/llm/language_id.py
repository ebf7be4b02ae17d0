"""Tell the languages of texts by hyperdimensional profiles.

Every letter, and the gap between words, has a random vector of ``SIZE`` signs.  Three
letters in a row are bound into one vector: the first letter's signs moved by two places,
times the second's moved by one, times the third's.  A text is the sum of the vectors of
all its letter triples.  So is a language, over all its labelled texts.  A text belongs to
the language whose sum has the largest cosine with its own.

Vectors of different triples are nearly at right angles, so the cosine of two sums follows
the triples they share.  A language takes ``SIZE`` numbers, however many texts it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024
#: Texts and characters that a task looks at together, and distinct triples that it bundles at once.
ROWS = 256
PIECE = 1 << 20
TRIPLES = 4096
#: Largest table of triples that is looked up by place instead of sorted.
TABLE = 1 << 22
GAP = 32
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For every code point the letter it is in lower case, or a gap."""
    out = np.full(0x110000, GAP, dtype=np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            small = chr(code).lower()
            out[code] = ord(small) if len(small) == 1 else code
    return out


@cache
def letter_vector(letter: int) -> np.ndarray:
    """Signs of a code point, the same in every task."""
    drawn = shake_128(letter.to_bytes(4, "little")).digest(SIZE // 8)
    return np.unpackbits(np.frombuffer(drawn, np.uint8)).astype(np.int8) * 2 - 1


def spelled(text: str) -> Iterator[np.ndarray]:
    """The letters of a text with one gap around every word.

    Long texts come in parts that share two places, so that no triple is lost or counted twice.
    """
    last = np.array([GAP], dtype=np.uint32)
    for at in range(0, len(text), PIECE):
        part = text[at:at + PIECE] + (" " if at + PIECE >= len(text) else "")
        found = np.append(last, letters()[np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)])
        gap = found == GAP
        found = found[~np.append(False, gap[1:] & gap[:-1])]
        yield found
        last = found[-2:]


def distinct(codes: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes below ``top`` in order, and the place of each code among them."""
    if top > TABLE:
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(top, dtype=bool)
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


def _pieces(texts: list[str], owners: list[int]) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Spelled texts in lists of about PIECE letters, each with its owner."""
    held, whose, size = [], [], 0
    for text, owner in zip(texts, owners):
        for part in spelled(text):
            held.append(part)
            whose.append(owner)
            size += len(part)
            if size >= PIECE:
                yield held, whose
                held, whose, size = [], [], 0
    if held:
        yield held, whose


def bundle(texts: list[str], owners: list[int], n: int) -> np.ndarray:
    """Sums of the letter triples' vectors over the texts of each of ``n`` owners."""
    out = np.zeros((n, SIZE), dtype=np.float64)
    for held, whose in _pieces(texts, owners):
        used, code = distinct(np.concatenate(held), 0x110000)
        signs = np.stack([letter_vector(int(x)) for x in used])
        text = np.repeat(np.arange(len(held)), [len(t) for t in held])
        # A gap in the middle would join two words that may stand in any order.
        inside = (text[:-2] == text[2:]) & (used[code[1:-1]] != GAP)
        triples = ((code[:-2] * len(used) + code[1:-1]) * len(used) + code[2:])[inside]
        owner = np.array(whose)[text[:-2][inside]]
        kinds, which = distinct(triples, len(used) ** 3)
        for at in range(0, len(kinds), TRIPLES):
            some = kinds[at:at + TRIPLES]
            here = slice(None) if len(kinds) <= TRIPLES else (which >= at) & (which < at + TRIPLES)
            counts = np.bincount(owner[here] * len(some) + which[here] - at, minlength=n * len(some))
            first, second, third = some // len(used) ** 2, some // len(used) % len(used), some % len(used)
            vectors = np.roll(signs, 2, 1)[first] * np.roll(signs, 1, 1)[second] * signs[third]
            out += counts.reshape(n, -1).astype(np.float32) @ vectors.astype(np.float32)
    return out


def language_vectors(texts: DataFrame) -> dict[str, np.ndarray]:
    """Sum of each language's triple vectors.  texts: lang and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            for name, found in zip(names, bundle(batch.column("text").to_pylist(), langs.indices.to_pylist(),
                                                 len(names))):
                total[name] = total.get(name, 0) + found
        for name, found in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * SIZE), pa.array(range(SIZE), pa.int32()), pa.array(found)], ["lang", "place", "total"])

    # SIZE numbers for every language that has a label.
    found = (texts.select("lang", "text").mapInArrow(run, "lang string, place int, total double")
             .groupBy("lang", "place").agg(F.sum("total").alias("total")).toArrow().to_pydict())
    out: dict[str, np.ndarray] = {}
    for lang, place, total in zip(found["lang"], found["place"], found["total"]):
        out.setdefault(lang, np.zeros(SIZE))[place] = total
    return out


def predict_language(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """One row per document: id, held_out, lang_pred and score, the cosine with that language (0 to 1).

    ``held_out`` marks rows whose language must not be learned from.  Rows without a
    language teach nothing but are predicted like all others.  Equal cosines go to the
    first language by name.  NULL texts and texts without a letter are ``und`` with score
    0, and so is every text when no language could be learned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(lang_col).cast("string").alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    learned = language_vectors(rows.where("not held_out and lang is not null"))
    names = sorted(learned)
    vectors = np.array([learned[n] / max(np.linalg.norm(learned[n]), 1e-9) for n in names]).reshape(-1, SIZE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                found = bundle(batch.column("text").to_pylist(), list(range(len(batch))), len(batch))
                size = np.linalg.norm(found, axis=1)
                lang, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
                told = size > 0 if names else np.zeros(len(batch), dtype=bool)
                if told.any():
                    near = found[told] @ vectors.T / size[told, None]
                    lang[told] = np.array(names, dtype=object)[near.argmax(1)]
                    score[told] = near.max(1).clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("held_out"), pa.array(lang, pa.string()), pa.array(score)],
                    ["id", "held_out", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.select("id", "held_out", "text")
            .mapInArrow(run, f"id {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col))
