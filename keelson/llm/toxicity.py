"""Score texts for toxicity after undoing disguised spelling.

Insults are often written around filters: ``1d10t``, ``i d i o t``, ``idiooot``.
Such tokens are read as a noisy channel.  Every character stands for itself or
for letters it resembles, separators and repeats may be noise, and a Viterbi
search picks the reading that is likeliest under a character model of all texts.

The restored words are scored by word parts: runs of five characters, word edges
included, that labelled toxic texts share and clean ones lack.  They are chosen
on at most ``SAMPLE`` labelled texts and weighed there by logistic regression.
Parts must hold up in both halves of the sample, and equal texts always fall into
the same half, so wording that only copies of one text share does not count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import Numbering, blocks, text_bytes
from keelson.operators.graph import settle

SAMPLE = 20_000
PART = 5
#: Letters that a sign may stand for.
LOOKS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
         "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e"}
NOISE = set(".-_*~'`^,:;/\\#%&=")
SWAP, DROP, REPEAT = -1.0, -0.5, -0.2
KINDS = 28
NOTHING: frozenset[str] = frozenset()


def _letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0


class CharacterModel:
    """Log probability of a letter after two others; kinds are edge, a to z and other letters."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        table = np.full(KINDS ** 3, 0.1)
        table[codes] += counts
        table = table.reshape(KINDS, KINDS, KINDS)
        self.log = np.log(table / table.sum(2, keepdims=True)).tolist()

    def restore(self, token: str) -> str:
        """The likeliest plain reading of a token."""
        paths = {(0, 0): (0.0, "")}
        before = ""
        for c in token:
            readings = [(x, SWAP) for x in LOOKS.get(c, "")] or ([("", DROP)] if c in NOISE else [(c, 0.0)])
            if c == before:
                readings.append(("", REPEAT))
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for x, cost in readings:
                    k = _letter(x) if x else b
                    state = (b, k) if x else (a, b)
                    new = score + cost + (self.log[a][b][k] if x else 0.0)
                    if state not in step or new > step[state][0]:
                        step[state] = (new, text + x)
            paths, before = step, c
        return max((score + self.log[a][b][0], text) for (a, b), (score, text) in paths.items())[1]


def character_model(texts: DataFrame) -> CharacterModel:
    """Count letter triples over all texts (column text)."""
    kinds = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b > 127 else 0
                      for b in range(256)], dtype=np.uint16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KINDS ** 3, dtype=np.int64)
        for batch in batches:
            joined = b"  ".join([b"", *text_bytes(batch.column("text")), b""])
            for at in range(0, len(joined) - 2, 1 << 20):
                k = kinds[np.frombuffer(joined[at:at + (1 << 20) + 2], dtype=np.uint8)]
                total += np.bincount((k[:-2] * KINDS + k[1:-1]) * KINDS + k[2:], minlength=KINDS ** 3)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])

    found = texts.select("text").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel(found.column("code").to_numpy(), found.column("n").to_numpy())


def restored(token: bytes, model: CharacterModel) -> str:
    """A token in lower case, without signs around it, and restored where it looks disguised."""
    word = token.decode(errors="replace").lower()
    bare = word.strip(".,;:!?\"'()[]{}*#%&$-_=<>|~/\\")
    if not bare.isalpha():
        letters = sum(map(str.isalpha, word))
        return model.restore(word if word[:1] in LOOKS or word[-1:] in LOOKS else bare) if letters >= 2 else bare
    for a, b, c in zip(bare, bare[1:], bare[2:]):
        if a == b == c:
            return model.restore(bare)
    return bare


def parts(word: str) -> set[str]:
    edged = f"^{word}$"
    return {edged[i:i + PART] for i in range(max(1, len(edged) - PART + 1))}


def spaced_words(codes: np.ndarray, single: np.ndarray, words: list[str]) -> list[str]:
    """Words written as three or more single characters with spaces between them."""
    alone = single[codes]
    if alone.sum() < 3:
        return []
    edges = np.flatnonzero(np.diff(np.r_[False, alone, False]))
    return ["".join(words[c] for c in codes[a:b]) for a, b in zip(edges[::2], edges[1::2]) if b - a >= 3]


def _read(texts: list[bytes], model: CharacterModel) -> tuple[list[np.ndarray], list[str], list[list[str]]]:
    """Numbered words of each text, the restored words by number, and each text's spaced words."""
    numbers = Numbering()
    coded = [numbers.encode(t.lower().split()) for t in texts]
    words = [restored(w, model) for w in numbers]
    single = np.fromiter((len(w) == 1 and w.isalnum() for w in words), dtype=bool, count=len(words))
    return coded, words, [[model.restore(w) for w in spaced_words(c, single, words)] for c in coded]


def _parts_found(texts: list[bytes], model: CharacterModel, only: frozenset[str] | None) -> list[set[str]]:
    """The word parts of each text, or those among ``only``."""
    coded, words, spaced = _read(texts, model)
    found = [parts(w) if only is None else parts(w) & only or NOTHING for w in words]
    telling = np.fromiter(map(bool, found), dtype=bool, count=len(found))
    out = []
    for codes, more in zip(coded, spaced):
        own = set().union(*(found[c] for c in np.unique(codes[telling[codes]])), *map(parts, more))
        out.append(own if only is None else own & only)
    return out


def candidate_parts(sample: DataFrame, model: CharacterModel) -> frozenset[str]:
    """Word parts that are far likelier in toxic texts than in clean ones."""
    def count(label: int, only: frozenset[str] | None, least: int) -> dict[str, int]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from zlib import crc32

            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for batch in batches:
                texts = text_bytes(batch.column("text"))
                for at in range(0, len(texts), 200):
                    some = texts[at:at + 200]
                    for text, own in zip(some, _parts_found(some, model, only)):
                        seen[crc32(text) & 1].update(own)
            both = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), *(pa.array([s[p] for p in both], pa.int64()) for s in seen)],
                ["part", "n0", "n1"])

        found = (sample.where(F.col("label") == label).select("text")
                 .mapInArrow(run, "part string, n0 bigint, n1 bigint")
                 .groupBy("part").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
                 .where(F.least("n0", "n1") >= least).toArrow().to_pydict())
        return {p: a + b for p, a, b in zip(found["part"], found["n0"], found["n1"])}

    n = dict(sample.groupBy("label").count().collect())
    toxic, clean = n.get(1, 0), n.get(0, 0)
    common = count(1, None, max(1, toxic // 400))
    other = count(0, frozenset(common), 0)
    return frozenset(p for p, k in common.items() if np.log((k + 0.5) / (toxic + 1)) -
                     np.log((other.get(p, 0) + 0.5) / (clean + 1)) >= 2.5)


def fit_weights(texts: list[list[int]], labels: np.ndarray, n: int, steps: int = 400) -> np.ndarray:
    """Weights of ``n`` parts, then the intercept, by ridge logistic regression on present parts."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    part = np.fromiter((p for t in texts for p in t), dtype=np.int64, count=len(row))
    weights, moved = np.zeros(n + 1), np.full(n + 1, 1e-8)
    for _ in range(steps):
        raw = weights[n] + np.bincount(row, weights[part], minlength=len(texts))
        off = 1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels
        slope = np.append(np.bincount(part, off[row], minlength=n) + 0.3 * weights[:n], off.sum())
        moved += slope ** 2
        weights -= 0.5 * slope / np.sqrt(moved)
    return weights


def toxic_parts(sample: DataFrame, model: CharacterModel) -> tuple[dict[str, float], float]:
    """(weights, intercept) of a logistic model over word parts.  sample has text and label (0 or 1).

    Without texts of both labels there is nothing to tell toxic texts by, and none is."""
    number = {p: i for i, p in enumerate(sorted(candidate_parts(sample, model)))}
    known = frozenset(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _parts_found(text_bytes(batch.column("text")), model, known)
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(number[p] for p in f) for f in found], pa.list_(pa.int32())), batch.column("label")],
                ["parts", "label"])

    # One narrow row for each of the sample's texts.
    rows = sample.mapInArrow(run, "parts array<int>, label int").toArrow()
    labels = rows.column("label").to_numpy().astype(float)
    if not 0 < labels.sum() < len(labels):
        return {}, -50.0
    weights = fit_weights(rows.column("parts").to_pylist(), labels, len(number))
    return {p: float(weights[i]) for p, i in number.items()}, float(weights[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str,
                    label_col: str, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` labelled rows, picked by a hash of the id."""
    picked = (labels.where(learn & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(size))
    # At most ``size`` narrow rows, so they can go to every task.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return settle(texts.join(F.broadcast(picked), F.col("id") == F.col("label_id")).select("text", "label"), "toxicity")


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, limit: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE,
                   block: int = 1 << 23) -> DataFrame:
    """One row per document: id, held_out, score (0 to 1) and predicted (1 from ``limit`` on).

    ``held_out`` is an expression over the id that marks rows whose labels must not
    be learned from.  NULL and empty texts score as a text without any evidence.
    Without labels of both kinds every text scores 0.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"),
                        F.col(text_col).cast("string").alias("text"))
    model = character_model(texts)
    weights, intercept = toxic_parts(
        labelled_sample(docs, labels, ~held_out, id_col, text_col, label_col, sample), model)
    known = frozenset(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows in blocks(batches, "text", block):
            total = [intercept + sum(map(weights.__getitem__, sorted(own))) for own in _parts_found(rows, model, known)]
            score = 1 / (1 + np.exp(-np.clip(np.array(total, dtype=np.float64), -50, 50)))
            found = pa.table([table.column("id"), table.column("held_out"), pa.array(score),
                              pa.array((score >= limit).astype(np.int32))], ["id", "held_out", "score", "predicted"])
            yield from found.to_batches()

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, held_out: Column, limit: float = 0.3, id_col: str = "doc_id",
               **options: str) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns.

    NULL and empty texts stay, repeated rows stay or go together, as do all rows of one id,
    and everything stays when ``labels`` doesn't hold both toxic and clean texts.
    """
    bad = (score_toxicity(docs, labels, held_out, limit, id_col, **options).where("predicted = 1")
           .select(F.col(id_col).alias("bad_id")))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"))
    return packed.join(bad, F.col("id").eqNullSafe(F.col("bad_id")), "left_anti").select("doc.*")
