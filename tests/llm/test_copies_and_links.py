"""Exact copies, near copies of texts and near copies of vectors against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import exact_copies, near_vectors, simhash
from keelson.operators.graph import link_components


def components(nodes, links):
    """Smallest reachable node of each node, by repeated merging."""
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    found = dict(link_components(df, "a", "b").collect())
    want = components({n for link in links for n in link}, links)
    assert found == want


# Made-up texts: copies, a NULL, an empty text and texts that differ in case or spaces only.
TEXTS = [(1, "same words"), (2, "same words"), (9, "same words"), (3, "Same words"), (4, "same  words"),
         (5, None), (6, ""), (7, "x"), (None, "x")]


def test_exact_copies_keep_largest_id(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(5)
    rows = exact_copies.find_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = dict(TEXTS)[r["doc_id"]] or ""
        group = [i for i, t in TEXTS if (t or "") == text]
        best = max((i for i in group if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(group), r["doc_id"] == best)
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_runs_merge_over_several_rounds(spark):
    rows = spark.range(3000).select((F.col("id") % 1500).cast("int").alias("run"), (F.col("id") % 7).cast("string").alias("digest"),
                                    F.lit(1).alias("length"), F.col("id").alias("best"))
    merged = {r["digest"]: (r["best"], r["group_size"]) for r in exact_copies.merge_runs(rows, 1500).collect()}
    assert merged == {str(k): (max(range(k, 3000, 7)), len(range(k, 3000, 7))) for k in range(7)}


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a", "x", 1), (2, "a", "y", 2), (2, "a", "y", 2), (3, None, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, id int")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "a", "y", 2), (3, None, "z", 3)]


def noisy_texts(seed, n=160):
    """Made-up texts around a few originals with words swapped at random."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(60)]
    bases = [[rng.choice(words) for _ in range(120)] for _ in range(6)]
    out = [None, "", "One", "one", "two words", "A b  c\td"]
    while len(out) < n:
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append(" ".join(text))
    return out


def plain_fingerprint(text):
    import xxhash

    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [512, 3])
def test_simhash_groups_match_all_pairs(spark, bucket):
    texts = noisy_texts(5)
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string").repartition(3)
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts, 10)}
    links = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 4]
    want = components(fps, links)
    rows = simhash.near_copies(docs, bucket=bucket).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == fps
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert len(set(want.values())) < len(texts) - 10


def test_every_close_pair_shares_a_table():
    rng = random.Random(3)
    masks = [m % (1 << 64) for m in simhash.covering_masks(4)]
    for _ in range(2000):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    rows = [c + rng.normal(size=24) * s for c in centres for s in (0, 0.1, 0.2, 0.25, 0.3)]
    vectors = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(rows)]
    vectors += [(900, vectors[0][1]), (901, None), (902, [0.0] * 24), (903, [float("nan")] + [1.0] * 23),
                (904, [None] + [1.0] * 23), (905, []), (906, [2 * x for x in vectors[7][1]])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    good = {i: np.array(v, dtype=float) for i, v in vectors if i < 901 or i == 906}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    want = components(dict(vectors), links)
    count = {i: sum(i in link for link in links) for i, _ in vectors}
    rows = near_vectors.near_vectors(df).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == {
        i: (count[i], want[i], want[i] == i) for i, _ in vectors}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.find_copies(docs).count() == 0
    assert simhash.near_copies(docs).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
