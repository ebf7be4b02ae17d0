"""Property tests: list rollups equal a brute-force fold, whatever the physical
partitioning and row order."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from keelson.functions import canonical_id
from keelson.operators.projects import dedup_ranked, load_order
from keelson.operators.rollup import rollup_lists

# Made-up values for the test: keys in several raw spellings, names with padding,
# case variants, blanks and NULLs.
KEYS = ["1", "1.0", " 1", "2", "002", "x-7", None]
NAMES = ["a", " a", "A", "b ", "", "  ", None, "é", "a b"]


def canon(k):
    if k is None:
        return None
    s = k.strip()
    try:
        if s.replace(".", "", 1).isdigit():
            return str(int(float(s)))
    except ValueError:
        pass
    return k


def brute(rows):
    groups = {}
    for rec_no, key, name, role in sorted(rows):
        k = canon(key)
        if k is None:
            continue
        g = groups.setdefault(k, ([], []))
        for lst, v in zip(g, (name, role)):
            if v is not None and v.strip() and v.strip() not in lst:
                lst.append(v.strip())
    return {(k, " | ".join(a), " | ".join(b)) for k, (a, b) in groups.items()}


row = st.tuples(st.sampled_from(KEYS), st.sampled_from(NAMES), st.sampled_from(NAMES))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7), st.integers(0, 10_000))
def test_rollup_matches_brute_force_under_any_split(spark, rows, parts, seed):
    data = [(i, k, n, r) for i, (k, n, r) in enumerate(rows)]
    shuffled = data[:]
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "rec_no long, projectID string, name string, role string")
    df = df.repartition(parts)
    keyed = df.withColumn("id", canonical_id(F.col("projectID"))).where(F.col("id").isNotNull())
    out = rollup_lists(keyed.withColumn("source", F.lit("S")), ["source", "id"], "rec_no",
                       [("names", F.col("name")), ("roles", F.col("role"))])
    got = {(r["id"], r["names"], r["roles"]) for r in out.collect()}
    assert got == brute(data)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r", "s"]), st.sampled_from([1, 2, 3, None])),
                min_size=1, max_size=40), st.integers(1, 7), st.booleans())
def test_dedup_matches_brute_force(spark, rows, parts, last):
    data = [(i, k, prio) for i, (k, prio) in enumerate(rows)]
    df = spark.createDataFrame(data, "rec_no long, id string, priority int").repartition(parts)
    got = {(r["id"], r["rec_no"], r["removed"]) for r in dedup_ranked(df, "id", load_order(), last=last).collect()}
    want = set()
    for k in {k for _, k, _ in data}:
        group = sorted((p if p is not None else 1 << 30, i) for i, kk, p in data if kk == k)
        pick = group[-1] if last else group[0]
        want.add((k, pick[1], len(group) - 1))
    assert got == want
