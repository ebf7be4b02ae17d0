"""Languages, vector codes and collocations against brute force and held-out rows."""

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import collocations, language_id, vector_codes

# Made-up texts in two invented spellings.
SPELLINGS = {"aa": "lorem dolomu remolu moredo", "bb": "kitska zikta tsakik iktaz"}


@pytest.fixture(scope="module")
def told(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(SPELLINGS[lang].split(), 12)), lang)
            for i, lang in enumerate(["aa", "aa", "bb"] * 30)]
    rows += [(200, None, "aa"), (201, "", "bb"), (202, "12 !?", "aa"), (203, "KITSKA-zikta\n", None),
             (204, "lorem " * 300_000, None), (205, "Ω", None), (203, "KITSKA-zikta\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x")).repartition(4)
    return rows, language_id.predict_language(docs, F.col("doc_id") % 5 == 2).collect()


def test_languages_of_held_out_texts(told):
    rows, found = told
    lang = {i: x for i, _, x in rows}
    assert len(found) == len(rows)
    assert all(r["lang_pred"] == lang[r["doc_id"]] for r in found if r["doc_id"] < 200 and r["held_out"])
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_have_no_language(told):
    by_id = {r["doc_id"]: r["lang_pred"] for r in told[1]}
    assert [by_id[i] for i in range(200, 206)] == ["und", "und", "und", "bb", "aa", by_id[205]]
    assert by_id[205] in SPELLINGS


def test_no_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "lorem", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.predict_language(docs, F.lit(False)).collect()] == [(1, False, "und", 0.0)]
    assert language_id.predict_language(docs.limit(0), F.lit(False)).count() == 0


def test_long_texts_lose_no_triple(monkeypatch):
    text = "some words,  and -- more of them" * 9
    whole = language_id.bundle([text], [0], 1)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(language_id, "PIECE", size)
        assert np.array_equal(language_id.bundle([text], [0], 1), whole)


def test_slices_find_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (2, 400):
        entries = rng.integers(-spread, spread, (256, 8))
        vectors = np.concatenate([rng.integers(-spread, spread, (500, 8)), entries[:50], [[10 ** 7] * 8]])
        entry, error = vector_codes.Slices(entries).nearest(vectors)
        apart = ((vectors[:, None] - entries) ** 2).sum(2)
        assert np.array_equal(entry, apart.argmin(1)) and np.array_equal(error, apart.min(1))


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)], [None, 1, 2][i % 3]) for i in range(300)]
    # Made-up rows without a usable vector, then repeated ones.
    rows += [(301, None, 1), (302, [0.1] * 7 + [None], 1), (303, [float("nan")] * 8, 1), (304, [float("inf")] * 8, 1),
             (305, [0.5] * 3, 2), (306, [], 2), (299, rows[299][1], rows[299][2])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit(1))
    found = vector_codes.compress_vectors(table.repartition(3), parts=2, entries=20, rounds=2).collect()

    kept = rows[:300] + rows[-1:]
    numbers = np.floor(1024 * np.array([v for _, v, _ in kept])).astype(int)
    code, error, books = [], np.zeros(len(kept), dtype=int), []
    for part in (numbers[:, :4], numbers[:, 4:]):
        book = part[:20].copy()
        for step in range(3):
            apart = ((part[:, None] - book) ** 2).sum(2)
            near = apart.argmin(1)
            if step < 2:
                for e in set(near):
                    book[e] = part[near == e].sum(0) // (near == e).sum()
        code.append(near)
        error += apart.min(1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    of_label = collections.Counter()
    for (_, _, label), e in zip(kept, error):
        of_label[label] += int(e)
    want = [(i, "".join(f"{c[n]:02x}" for c in code), int(error[n]), of_label[label], digest)
            for n, (i, _, label) in enumerate(kept)]
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0


def collocations_by_hand(rows, least, top):
    seen, words = collections.defaultdict(collections.Counter), collections.Counter()
    small = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(small)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            seen[lang or "und"].update(tuple(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    out = []
    for lang, f in seen.items():
        ranked = []
        for p, a in f.items():
            around = max((b for q, b in f.items() if len(q) > len(p) and p in (q[:-1], q[1:])), default=0)
            if len(p) > 1 and a >= least and (around < least or 100 * around < 50 * a):
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = np.random.default_rng(11)
    vocabulary = ["New", "york", "city", "é", "the", "of", "x y", "\x01", "THE"]
    rows = [(["aa", None, "und", "bb"][i % 4],
             "".join(w + s for w, s in zip(rng.choice(vocabulary, 40), rng.choice([" ", "  ", "\t", ", ", ".\n", " "], 40))))
            for i in range(60)]
    rows += [("aa", None), ("cc", ""), ("aa", "new york city " * 50)] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(0)).repartition(5)
    found = sorted(tuple(r) for r in collocations.find_collocations(docs, top=30).collect())
    assert found == collocations_by_hand(rows, 10, 30)
    assert collocations.find_collocations(docs.limit(0)).count() == 0


def test_trie_bursts_and_long_texts_keep_every_phrase(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 5)
    monkeypatch.setattr(collocations, "PIECE", 16)
    rng = np.random.default_rng(13)
    words = [b"w%d" % i for i in rng.integers(0, 6, 400)]
    names = np.array([collocations.EDGE] + sorted(set(words), reverse=True), dtype=object)
    number = {w: i for i, w in enumerate(names)}
    trie = collections.Counter()
    for part in collocations.cut_words([b" ".join(words)], 3):
        a, b, c = collocations.phrase_codes(np.array([number[w] for w in part]), 3)
        trie = collocations.add(trie, np.sort(a << 42 | b << 21 | c), 56)
    monkeypatch.setattr(collocations, "ROWS", 7)
    phrase, n = map(np.concatenate, zip(*collocations.sorted_run(trie, names, 3)))
    want = collections.Counter(b" ".join(words[i:i + 3]) for i in range(398))
    assert dict(zip(phrase, n)) == want and list(phrase) == sorted(want)


def test_words_are_looked_up_once_a_block():
    class Counting(collocations.Numbering):
        lookups = 0

        def __getitem__(self, word):
            Counting.lookups += 1
            return super().__getitem__(word)

    number = Counting()
    assert collocations.number_words(number, [b"b", b"a", b"b", b"\xff", b"b"] * 1000).tolist() == [0, 1, 0, 2, 0] * 1000
    assert collocations.number_words(number, [b"c", b"a"]).tolist() == [3, 1]
    assert Counting.lookups == 5
