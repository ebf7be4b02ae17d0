"""Licences, toxicity, likelihood, token counts, URL verdicts, mixing and packing on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import licenses, mixing, packing, ppm, token_counts, toxicity, url_templates

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_license_places_and_labels(spark):
    rows = [(1, "Under the MIT License. mit-license!"), (2, None), (3, ""), (4, "summit license"), (5, "Lizenz: é MIT\nLICENSE"),
            (6, "Licensed under CC BY-NC 4.0."), (7, "This work is licensed under the GNU General Public License, version 3."),
            (8, "Licensed under the Apache License, Version 2.0.")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), PHRASES).collect()}
    assert tuple(found[1])[1:6] == (6, 2, 2, 4, "mit")
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[4]["n_base"], found[5]["first_word"], found[5]["base_labels"]) == (0, 2, "mit")
    assert (found[6]["base_labels"], found[6]["labels"]) == ("", "cc-by-nc-4.0")
    assert found[7]["labels"] == "gpl,gpl-3.0"
    assert found[8]["labels"] == "apache,apache-2.0"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def shortest_texts(parsed):
    """A text for every choice between alternatives in a parsed pattern, with as few repeats as it allows."""
    texts = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            kind, first = value[0]
            more = [chr(first) if str(kind) == "LITERAL" else "2"]
        elif name == "BRANCH":
            more = [t for part in value[1] for t in shortest_texts(part)]
        elif name == "SUBPATTERN":
            more = shortest_texts(value[-1])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            more = [t * value[0] for t in shortest_texts(value[2])] if value[0] else [""]
        else:
            more = ["x"]
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_license_rule_is_reached():
    scanner = licenses.Scanner({})
    missed = {text for _, _, pattern in licenses.rules() for text in shortest_texts(re._parser.parse(pattern))
              if not scanner.scan(text.encode())[-1]}
    assert not missed
    found = scanner.scan(b"May not be reproduced without the prior written consent of X.")
    assert found[-2:] == ("proprietary", pytest.approx(0.9))


def test_disguised_words_are_restored():
    plain = b" the idiot was a clown and this idiot is worthless the clown "
    kinds = [toxicity._letter(chr(b)) for b in plain]
    counts = Counter((a * 28 + b) * 28 + c for a, b, c in zip(kinds, kinds[1:], kinds[2:]))
    model = toxicity.CharacterModel(np.array(list(counts)), np.array(list(counts.values())))
    # Deliberately disguised spellings, made up for the test.
    for token in (b"1d10t", b"id-i.o.t", b"idiooot", b"!d!ot"):
        assert toxicity.restored(token, model) == "idiot"
    assert toxicity.restored(b"(Clown),", model) == "clown"
    codes, words = np.array([0, 1, 2, 1, 3, 4]), ["i", "d", "o", "t", "clown"]
    single = np.array([True, True, True, True, False])
    assert toxicity.spaced_words(codes, single, words) == ["idodt"]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows, labels = [(0, None), (1, "")], []
    for i in range(2, 900):
        words = rng.choices(plain, k=40)
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(40), rng.choice(["blockhead", "bl0ckhead", "dunderhead", "dunderheeead"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, marks, held).collect()}
    assert len(found) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    tested = [(found[i]["predicted"], y) for i, y in labels if found[i]["held_out"]]
    assert sum(p == y for p, y in tested) / len(tested) > 0.98
    assert found[0]["score"] == found[1]["score"] < 0.3
    assert toxicity.score_toxicity(docs, marks.limit(0), held).where("score between 0 and 1").count() == len(rows)


def partial_matching(train, order=5):
    """Plain search of the longest context first: a function from (bytes before, byte) to its probability."""
    counts = [{} for _ in range(order + 1)]
    for text in train:
        padded = b"\n" * order + text + b"\n"
        for i in range(order, len(padded)):
            counts[order].setdefault(padded[i - order:i], Counter())[padded[i]] += 1
    for k in range(order, 0, -1):
        for context, symbols in counts[k].items():
            counts[k - 1].setdefault(context[1:], Counter()).update(dict.fromkeys(symbols, 1))

    def probability(before, symbol):
        escape, excluded = 1.0, set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in counts[k].get(before[order - k:], {}).items() if s not in excluded}
            if symbol in left:
                return escape * left[symbol] / (sum(left.values()) + len(left))
            if left:
                escape *= len(left) / (sum(left.values()) + len(left))
            excluded |= set(left)
        return escape / (256 - len(excluded))

    return probability


def test_likelihood_matches_plain_search(spark):
    texts = {1: "The cat", 2: None, 3: "the the dog", 4: "", 5: "cat Dog new\tword é", 6: "the cat sat on the  mat"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    rows = {r["doc_id"]: r for r in ppm.score_texts(docs, F.col("doc_id") == 5, block=10).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i != 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    plain = {i: b" ".join(t[:-1]) for i, t in tokens.items()}
    probability = partial_matching([t for i, t in plain.items() if i != 5])
    assert math.isclose(sum(probability(b"\nthe ", s) for s in range(256)), 1)
    for i, t in tokens.items():
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        padded = b"\n" * 5 + plain[i] + b"\n"
        assert math.isclose(r["score"], sum(math.log10(probability(padded[j - 5:j], padded[j])) for j in range(5, len(padded))))


def test_likelihood_depends_on_the_order_of_words(spark):
    rows = [(i, "one two three four five six") for i in range(20)] + [(20, "one two three four five six"), (21, "four one six three five two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs, F.col("doc_id") >= 20).collect()}
    assert score[20] > score[21] + 1


def test_token_counts_match_plain_search(spark):
    rng = random.Random(2)
    pieces = ["▁"] + sorted({"▁" * rng.randrange(2) + "".join(rng.choice("abé") for _ in range(rng.randrange(1, 5))) for _ in range(60)})
    scores = {p.encode(): -rng.random() * 9 for p in pieces}
    vocabulary = token_counts.Vocabulary(scores)
    words = sorted({("▁" + "".join(rng.choice("abéz") for _ in range(rng.randrange(0, 12)))).encode() for _ in range(500)})
    words += [b"\x00a\x00", ("ab" * 80).encode()]
    assert vocabulary.counts(words).tolist() == [vocabulary.one(w) for w in words]
    docs = spark.createDataFrame([(1, "ab\tabé ab"), (2, None), (3, "  ")], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.token_counts(docs, scores).collect()}
    assert found == {1: (3, sum(vocabulary.one(w.encode()) for w in ("▁ab", "▁abé", "▁ab"))), 2: (0, 0), 3: (0, 0)}


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_url_rules(spark):
    urls = {1: "http://A.example.NET/en/1?x", 2: "https://b.net/en/", 3: "https://b.net", 4: None, 5: "no url", 6: "x://example.com/de/a#b",
            7: "http://notexample.com/de/1", 8: "http://w.org/fr/?q=http://a/b", 9: "http://example.net/EN/1", 10: "http://h?a/b"}
    rows = {r["page_id"]: r for r in url_templates.judge_urls(
        spark.createDataFrame(list(urls.items()), "page_id long, url string"), RULES).collect()}
    assert {i: (r["host"], r["path"], r["rule"]) for i, r in rows.items()} == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("b.net", "/en/", "net/"), 3: ("b.net", "", None),
        4: ("", "", None), 5: ("", "", None), 6: ("example.com", "/de/a", "example.com/de/"),
        7: ("notexample.com", "/de/1", None), 8: ("w.org", "/fr/", "org/fr/"), 9: ("example.net", "/EN/1", "net/"),
        10: ("h", "", None)}
    assert (rows[1]["verdict"], rows[2]["verdict"], rows[4]["verdict"]) == ("allow", "block", "allow")


def test_similar_branches_share_a_verdict(spark):
    """On one made-up host every listed section is blocked, so an unlisted generated page is too."""
    urls = [f"http://h.com/{s}/{i}" for s in ("ads", "promo") for i in range(40)] + [f"http://h.com/news/{i}" for i in range(40)]
    rules = {f"h.com/{s}/{d}": "block" for s in ("ads", "promo") for d in (1, 2, 3)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in url_templates.judge_urls(pages, rules, purity=0.8).collect()}
    assert verdicts["http://h.com/ads/9"] == "block"
    assert verdicts["http://h.com/news/9"] == "allow"


@pytest.mark.parametrize("sections", [5, 80])
def test_rare_sections_without_examples_stay_allowed(spark, sections):
    """On a made-up host one rare section is blocked; the verdicts of the others do not depend on their number."""
    urls = [f"http://h.com/de/{i}" for i in range(40)] + [f"http://h.com/s{k}/{i}" for k in range(sections) for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, {"h.com/de/": "block"}).collect()
    assert {urls[r["page_id"]] for r in rows if r["verdict"] == "block"} == set(urls[:40])


def test_generated_sections_stay_apart_from_blocked_ones(spark):
    """On a made-up host two sections are blocked alike; numbered ones without examples are not."""
    urls = [f"http://h.com/{s}/{i}" for s in ("ads", "promo", "2024") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, {"h.com/ads/": "block", "h.com/promo/": "block"}).collect()
    assert {urls[r["page_id"]] for r in rows if r["verdict"] == "block"} == set(urls[:80])


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_blocked_sections_never_cover_their_neighbours(spark, depth):
    """On a made-up host one section below others is blocked by a rule; its neighbours have none."""
    above = "h.com/" + "".join(f"s{k}/" for k in range(depth - 1))
    urls = [f"http://{above}{s}/{i}" for s in ("ads", "news") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judge_urls(pages, {above + "ads/": "block"}).collect()
    assert {urls[r["page_id"]] for r in rows if r["verdict"] == "block"} == set(urls[:60])


def filled(caps, weights, total):
    """Targets by filling all sources in step until each is full."""
    level = 0.0
    for _ in range(len(caps) + 1):
        full = [c <= level * w for c, w in zip(caps, weights)]
        rest = sum(w for w, f in zip(weights, full) if not f)
        if not rest:
            break
        level = (total - sum(c for c, f in zip(caps, full) if f)) / rest
    return [min(c, level * w) for c, w in zip(caps, weights)]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "é", "Z", None]), " ".join(["w"] * rng.randrange(0, 60))) for i in range(3000)]
    rows += [(5000, "a", None), (5001, "void", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix_sizes(docs, [5, 2, 1], 1.5).collect()
    size = Counter()
    for _, source, text in rows:
        size[source] += len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, filled([2 * size[s] for s in order], [[5, 2, 1][i % 3] for i in range(len(order))], 1.5 * sum(size.values()))))
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == size[r["source"]] and math.isclose(r["target"], want[r["source"]], abs_tol=1e-6)
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] + 1 for s in want)
    mixed = mixing.mix(docs.withColumn("rate", F.lit(1)), [5, 2, 1], 1.5)
    assert mixed.columns == [*docs.columns, "rate"]
    copies = {r["doc_id"]: r["copies"] for r in found}
    assert Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == Counter({i: n for i, n in copies.items() if n})


def test_layout_places_every_piece_once():
    rng = random.Random(6)
    for size in (10, 64, 500):
        counts = Counter(min(size, int(rng.lognormvariate(math.log(size) - 1.5, 1)) + 1) for _ in range(3000))
        places = packing.plan_layout(dict(counts), size)
        room, seen = Counter(), Counter()
        spans = {}
        for p in places.itertuples():
            for i in range(p.count):
                at = (p.sequence + i // p.copies, p.offset + i % p.copies * p.length)
                spans.setdefault(at[0], []).append((at[1], p.length))
                room[at[0]] += p.length
            seen[p.length] += p.count
        assert seen == counts and max(room.values()) <= size
        for span in spans.values():
            ends = [0, *np.cumsum([n for _, n in sorted(span)])]
            assert [a for a, _ in sorted(span)] == ends[:-1]
        assert len(spans) <= math.ceil(sum(room.values()) / size) * 1.02 + 1


@pytest.fixture()
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_are_the_tokenizers(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = ["Été. élan, it's a <|endoftext|> <|ENDOFTEXT|> a..b .. ß, 日本. İI. ΟΔΟΣ. don't \x00 b\x00.", None, "", "word " * 50, "A\u0301 b. ,. x1."]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer, size=16).collect()
    known = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted({(r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows if r["doc_id"] == i})
        assert pieces == [(k, s, len(ids[s:s + 16]), np.array(ids[s:s + 16], "<u4").tobytes())
                          for k, s in enumerate(range(0, len(ids), 16))]
    places = Counter((r["sequence_id"], r["offset"]) for r in rows)
    assert max(places.values()) == 1 and sum(r["doc_id"] == 3 for r in rows) == 2 * math.ceil(51 / 16)


def test_empty_documents_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert licenses.scan_licenses(docs, PHRASES).count() == 0
    assert toxicity.score_toxicity(docs, labels, F.lit(False)).count() == 0
    assert ppm.score_texts(docs, F.lit(False)).count() == 0
    assert mixing.mix_sizes(docs, [5, 2, 1], 1.5).count() == 0
    assert packing.pack_documents(docs, tokenizer).count() == 0
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
