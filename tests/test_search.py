"""Search against a plain scoring of every text."""

import collections
import math

import pytest
import regex

from keelson.operators.projects import surviving_parents
from keelson.operators.search import best_matches
from keelson.plans import search
from keelson.sources.tables import programmes, read_table


def words(text):
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]


def plain(texts, queries, top=10):
    docs = {i: collections.Counter(words(t)) for i, t in texts}
    length = {i: sum(c.values()) for i, c in docs.items()}
    mean = sum(length.values()) / len(docs)
    n = collections.Counter(w for c in docs.values() for w in c)
    for q in queries:
        asked = set(words(q))
        scores = {i: math.fsum(math.log(1 + (len(docs) - n[w] + .5) / (n[w] + .5)) * 2.2 * c[w] / (c[w] + .3 + .9 * length[i] / mean)
                               for w in asked & c.keys()) for i, c in docs.items() if asked & c.keys()}
        # Rounded, so that equal scores rank by id here as well.
        for rank, i in enumerate(sorted(scores, key=lambda i: (-round(scores[i], 10), i))[:top], 1):
            yield q, rank, i, scores[i]


def check(found, want):
    found, want = {tuple(r)[:3]: r[3] for r in found}, {r[:3]: r[3] for r in want}
    assert found.keys() == want.keys() and found == pytest.approx(want)


def test_projects_for_each_topic(spark, small_dir):
    kept = surviving_parents(read_table(spark, small_dir, "project_records"), programmes(spark, small_dir), key="project")
    texts = [(r["project"], " ".join(r[c] or "" for c in ("title", "acronym", "objective"))) for r in kept.collect()]
    topics = {v.strip() for r in read_table(spark, small_dir, "topic_records").collect() for v in (r["title"], r["description"]) if v and v.strip()}
    found = search.project_search(spark, small_dir).collect()
    assert found
    check(found, plain(texts, topics))


def test_ties_case_order_and_texts_without_words(spark):
    # Made-up texts for the test.
    texts = [("b", "Solar power"), ("a", "power SOLAR"), ("c", "solar solar cells of Ångström 2"), ("d", None), ("e", "--"), ("f", "wind")]
    queries = ["solar power", "POWER, solar!", "ångström", "2", "nothing", "?"]
    frame = spark.createDataFrame(texts, "id string, text string")
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    found = best_matches(frame, asked, 2).collect()
    check(found, plain(texts, queries, 2))
    assert [r["id"] for r in sorted(found) if r["query"] == "POWER, solar!"] == ["a", "b"]
    assert best_matches(frame.limit(0), asked).count() == best_matches(frame, asked.limit(0)).count() == 0


def test_texts_and_queries_in_many_blocks(spark, monkeypatch):
    # Made-up texts for the test.
    texts = [(f"t{n:02}", " ".join(w for d, w in ((1, "wind"), (2, "solar"), (3, "power"), (5, "grid")) if n % d == 0)) for n in range(40)]
    queries = ["solar power", "grid", "wind grid", "power"]
    monkeypatch.setattr("keelson.operators.search.TEXTS", 7)
    monkeypatch.setattr("keelson.operators.search.QUERIES", 2)
    found = best_matches(spark.createDataFrame(texts, "id string, text string"), spark.createDataFrame([(q,) for q in queries], "query string"), 3)
    # No row for each pair of a query and a text: every block gives its best ones only.
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    check(found.collect(), plain(texts, queries, 3))
