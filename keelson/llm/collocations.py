"""Find collocations: phrases whose words stand together more often than their parts would suggest.

Phrases are counted one length after the other.  A phrase can only be frequent if the two
phrases one word shorter that it consists of are, so all others are left out before they
are counted.  A sieve, a field of bits of fixed size, remembers the frequent ones.  When many phrases
share it, it lets more through to be counted, but never holds back a frequent one.

Each task counts in a shallow trie over word numbers whose leaves are hash tables.  A table
that grows too large bursts into several by the words to come.  When the trie is full, its
subtrees are handed on as runs sorted by words.  The runs of all tasks are merged phrase by
phrase, each phrase in one place, so a very common prefix spreads over many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.words import Numbering, blocks
from keelson.operators.graph import settle

#: Bits of a word's number; three words fit into one number.
BITS = 21
#: Bits of a number that a level of the trie takes.
STEP = 7
LONGEST = 3
#: Entries of a hash table before it bursts.
BURST = 1 << 14
#: Phrases in a task's whole trie, and different words, before it is written out.
FULL = 1 << 20
WORDS = 1 << 19
#: Text bytes that a task cuts into words at once.
PIECE = 1 << 20
#: Phrases written out at once.
ROWS = 100_000
SIEVE_BITS = 1 << 27
#: Stands between pieces of text; no UTF-8 text holds this byte.
EDGE = b"\xff"
#: Piece ends become line breaks, tabs spaces.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")



def add(node: dict, codes: np.ndarray, shift: int) -> dict:
    """Count sorted phrase codes below a node and return the node that takes its place.

    A leaf is a Counter of codes.  When it grows too large it bursts into leaves by the
    STEP bits from ``shift`` on, so rare words share a leaf and common ones get a subtree."""
    if isinstance(node, Counter):
        node.update(codes.tolist())
        if shift < 0 or len(node) <= BURST:
            return node
        codes = np.fromiter(node.keys(), np.int64, len(node))
        order = np.argsort(codes)
        codes, counts = codes[order], np.fromiter(node.values(), np.int64, len(node))[order]
        return {head: Counter(dict(zip(codes[a:b].tolist(), counts[a:b].tolist()))) for head, a, b in groups(codes >> shift)}
    for head, a, b in groups(codes >> shift):
        node[head] = add(node.get(head) or Counter(), codes[a:b], shift - STEP)
    return node


def groups(heads: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each of the sorted numbers with its first place and the one after its last."""
    starts = np.flatnonzero(np.diff(heads, prepend=-1))
    return zip(heads[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(heads)])


def leaves(node: dict) -> Iterator[Counter]:
    """Every leaf below a node."""
    if isinstance(node, Counter):
        yield node
    else:
        for child in node.values():
            yield from leaves(child)


def sorted_run(node: dict, names: np.ndarray, size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """All phrases below a node in the order of their words, and their counts, ROWS at a time."""
    found = list(leaves(node))
    codes = np.concatenate([np.fromiter(c.keys(), np.int64, len(c)) for c in found])
    counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in found])
    shifts = [BITS * k for k in range(size - 1, -1, -1)]
    last = (1 << BITS) - 1
    used = np.zeros(len(names), dtype=bool)
    for k in shifts:
        used[codes >> k & last] = True
    words = pa.array(names, pa.binary())
    order = np.flatnonzero(used)
    order = order[pc.sort_indices(words.take(pa.array(order)))]
    rank = np.zeros(len(names), dtype=np.int64)
    rank[order] = np.arange(len(order))
    place = np.argsort(sum(rank[codes >> k & last] << k for k in shifts))
    for at in range(0, len(place), ROWS):
        some = codes[place[at:at + ROWS]]
        yield pc.binary_join_element_wise(*(words.take(pa.array(some >> k & last)) for k in shifts), b" "), counts[place[at:at + ROWS]]


def place_in_sieve(hashes: list[np.ndarray], lang: str) -> np.ndarray:
    """Bit of each phrase, from the hashes of its first words, second words and so on."""
    out = np.full(len(hashes[0]), crc32(lang.encode()), dtype=np.uint64)
    for h in hashes:
        out = (out ^ h) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out % np.uint64(SIEVE_BITS)).astype(np.int64)


def make_sieve(frequent: DataFrame) -> np.ndarray:
    """Bits of the frequent phrases (lang, phrase), eight to a byte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                same = pc.equal(batch.column("lang"), lang)
                phrases = batch.column("phrase").filter(same).cast(pa.binary()).to_pylist()
                hashes = np.array([list(map(crc32, p.split(b" "))) for p in phrases], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(place_in_sieve(list(hashes.T), lang) + 1)], ["bit"])

    # At most SIEVE_BITS bits, however many phrases there are.
    found = (frequent.select("lang", "phrase").mapInArrow(run, "bit bigint")
             .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    out = np.zeros(SIEVE_BITS // 8, dtype=np.uint8)
    for bucket, bits in zip(found.column("bucket").to_pylist(), found.column("bits").to_pylist()):
        out[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def cut_words(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    """Words and edges of texts, about PIECE bytes at a time.

    Each list starts with the last ``size`` - 1 words of the one before, so no phrase is lost."""
    text = b"\n".join([b"", *texts, b""]).lower().translate(MARKS).replace(b"\n", b" " + EDGE + b" ")
    at, words = 0, []
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        words = words[len(words) - size + 1:] + text[at:end].split()
        yield words
        at = end


def number_words(number: Numbering, words: list[bytes]) -> np.ndarray:
    """Numbers of many words.  Arrow finds the different ones, so only those are looked up."""
    found = pa.array(words, pa.binary()).dictionary_encode()
    return number.encode(found.dictionary.to_numpy(zero_copy_only=False)).astype(np.int64)[found.indices.to_numpy()]


def phrase_codes(ids: np.ndarray, size: int) -> list[np.ndarray]:
    """First words, second words and so on of all phrases in numbered words; edges are number 0."""
    places = [ids[k:max(len(ids) - size + 1, 0) + k] for k in range(size)]
    inside = np.all([p > 0 for p in places], axis=0)
    return [p[inside] for p in places]


def phrase_runs(docs: DataFrame, size: int, frequent: DataFrame | None = None) -> DataFrame:
    """Counts of the phrases of ``size`` words as sorted runs (lang, phrase, n), several for a phrase.

    docs: lang and text.  Where ``frequent`` has the frequent phrases that are one word
    shorter, phrases without them may be left out.
    """
    sieve = None if frequent is None else docs.sparkSession.sparkContext.broadcast(make_sieve(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, dict] = {}
        number, hashes = Numbering(), np.empty(0, np.uint64)

        def write_out() -> Iterator[pa.RecordBatch]:
            names = np.array(list(number), dtype=object)
            for lang, trie in tries.items():
                for phrases, n in sorted_run(trie, names, size):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

        def maybe_frequent(places: list[np.ndarray], lang: str) -> np.ndarray:
            bits = place_in_sieve([hashes[p] for p in places], lang)
            return sieve.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 > 0

        for table, texts in blocks(batches, "text", 4 * PIECE):
            langs = table.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                for words in cut_words([t for t, of in zip(texts, langs) if of == lang], size):
                    if sum(len(leaf) for trie in tries.values() for leaf in leaves(trie)) > FULL or len(number) > WORDS:
                        yield from write_out()
                        tries, number, hashes = {}, Numbering(), hashes[:0]
                    places = phrase_codes(number_words(number, [EDGE, *words]), size)
                    if sieve is not None:
                        hashes = np.append(hashes, np.fromiter(map(crc32, islice(number, len(hashes), None)), np.uint64))
                        kept = maybe_frequent(places[:-1], lang) & maybe_frequent(places[1:], lang)
                        places = [p[kept] for p in places]
                    codes = sum(p << BITS * k for k, p in enumerate(reversed(places)))
                    tries[lang] = add(tries.get(lang) or Counter(), np.sort(codes), BITS * size - STEP)
        yield from write_out()

    return docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, n bigint")


def merge_runs(runs: DataFrame, least: int = 1) -> DataFrame:
    """Occurrences (a) of each phrase of a language, from its runs; only phrases with ``least`` or more."""
    # Phrases hardly repeat within a task, so they are summed only where they meet.
    merged = runs.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return settle(merged.where(F.col("a") >= least), "collocations")


def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = 10, covered: int = 50, top: int = 2000,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at punctuation marks and line breaks, and phrases of 2 to ``longest`` words (3
    at most) lie within a piece.  A phrase counts from ``least`` occurrences (a) on.  Its score
    is a million times a * a / (l * r), rounded down, where l and r count its first words and
    the rest, cut where that is lowest.  A phrase is dropped when a longer one around it has
    ``covered`` percent of its occurrences.  n is the number of the language's words.

    Equal scores are ranked by a, then by the phrase.  Rows without a language form the language
    ``und``.  NULL and empty texts have no words, repeated rows count each time, and a
    language without frequent phrases has no rows.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases can have 2 to {LONGEST} words")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    words = merge_runs(phrase_runs(texts, 1))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = words.where(F.col("a") >= least)
    counts = frequent.withColumn("size", F.lit(1))
    for size in range(2, longest + 1):
        frequent = merge_runs(phrase_runs(texts, size, frequent), least)
        counts = counts.unionByName(frequent.withColumn("size", F.lit(size)))

    split = F.split("phrase", " ")
    cuts = (counts.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice(split, F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice(split, F.col("k") + 1, F.col("size") - F.col("k")), " ")))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000BD div "
                   "(cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "size")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    within = (counts.where("size > 2").select("lang", "a", "size", split.alias("words"))
              .select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
              .groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"))
              .agg(F.max("a").alias("around")))
    kept = scored.join(within, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("around") * 100 < F.col("a") * covered, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
