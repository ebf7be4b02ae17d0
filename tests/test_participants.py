"""Reports on organisations, countries and fields of science against plain readings of the tables."""

import collections
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.functions import canonical_id, to_date_strict, to_number
from keelson.operators.influence import walk_scores
from keelson.operators.masters import master_records
from keelson.plans import participants, projects
from keelson.sources.tables import read_table


def table(data_dir, name):
    rows = duckdb.sql(f"select * from read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return [dict(zip(rows.columns, r)) for r in rows.fetchall()]


def close(found, want):
    assert len(found) == len(want)
    for a, b in zip(sorted(found, key=str), sorted(want, key=str)):
        assert a == pytest.approx(b, rel=1e-9) if all(isinstance(x, (int, float)) for x in a) else all(
            x == pytest.approx(y, rel=1e-9) if isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module")
def keys(spark, small_dir):
    """Canonical form of every project key in the tables; the function has tests of its own."""
    found = {None: None}
    for name in ("project_records", "org_records", "vocab_records"):
        rows = read_table(spark, small_dir, name)
        for column in {"id", "projectID"} & set(rows.columns):
            found.update((r[0], r[1]) for r in rows.select(column, canonical_id(F.col(column))).distinct().collect())
    return found


@pytest.fixture(scope="module")
def organisations(small_dir, keys):
    names = {r["code"]: r["name"] for r in table(small_dir, "country_names")}
    rows = table(small_dir, "org_records")
    for r in rows:
        code = (r["country"] or "").strip().upper()
        r["project"], r["where"] = keys[r["projectID"]], names.get(code, code)
    return rows


@pytest.fixture(scope="module")
def kept(spark, small_dir, keys):
    """The kept record of each project by its key, with its year and money."""
    best = {r["label"]: r["priority"] for r in table(small_dir, "programmes")}
    records = read_table(spark, small_dir, "project_records")
    typed = {r[0]: r for r in records.select("rec_no", F.year(to_date_strict(F.col("startDate"))), to_number(F.col("ecMaxContribution"))).collect()}
    out = {}
    for r in sorted(table(small_dir, "project_records"), key=lambda r: (best[r["source"]], r["rec_no"])):
        key = keys[r["id"]] if r["id"] else keys[r["projectID"]]
        if key is not None and any((r[c] or "").replace("\0", "").strip() for c in ("title", "acronym", "objective")):
            out.setdefault(key, (r["source"], typed[r["rec_no"]][1], typed[r["rec_no"]][2]))
    return out


def test_country_collaboration(spark, small_dir, organisations):
    at = collections.defaultdict(set)
    for r in organisations:
        if r["project"] is not None and r["where"]:
            at[r["where"]].add(r["project"])
    want = [(a, b, len(at[a] & at[b]), len(at[a] & at[b]) / len(at[a] | at[b])) for a in at for b in at if a < b and at[a] & at[b]]
    close([tuple(r) for r in participants.country_collaboration(spark, small_dir).collect()], want)


def test_organisation_directory(spark, small_dir, organisations):
    rows = collections.defaultdict(list)
    for r in organisations:
        if (r["organisationID"] or "").strip():
            rows[r["organisationID"]].append(r)

    def usual(some, field):
        n = collections.Counter(v for v in ((r[field] or "").strip() for r in some) if v)
        return min(n, key=lambda v: (-n[v], v.encode())) if n else None

    want = [(key, *(usual(some, f) for f in ("name", "where", "city", "organizationURL")),
             len({r["project"] for r in some} - {None}),
             len({r["project"] for r in some if (r["role"] or "").strip().lower() == "coordinator"} - {None}))
            for key, some in rows.items()]
    found = participants.organisation_directory(spark, small_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_most_frequent_values_and_ties(spark):
    rows = spark.createDataFrame([("a", "x", "1", True), ("a", " x", "1", None), ("a", "b", "2", False), ("a", "c", "2", None),
                                  ("b", None, None, True), ("c", "z", None, None), ("c", "Z", "3", None)],
                                 "key string, name string, job string, lead boolean")
    found = master_records(rows, "key", {"name": F.col("name")}, F.col("job"), F.col("lead")).collect()
    assert sorted(map(tuple, found)) == [("a", "x", 2, 1), ("b", None, 0, 0), ("c", "Z", 1, 0)]


def walk(pairs, follow=0.85):
    """Scores by solving the walk's equations directly."""
    members, groups = (sorted(set(x)) for x in zip(*pairs))
    held = np.zeros((len(members), len(groups)))
    for m, g in pairs:
        held[members.index(m), groups.index(g)] = 1
    step = (held / held.sum(1, keepdims=True)) @ (held / held.sum(0)).T
    n = len(members)
    return dict(zip(members, np.linalg.solve(np.eye(n) - follow * step.T, np.full(n, (1 - follow) / n))))


def test_influence_equals_a_direct_solution(spark, small_dir, organisations):
    want = walk({(r["organisationID"], r["project"]) for r in organisations
                 if r["organisationID"] is not None and r["project"] is not None})
    found = {r["organisationID"]: r["score"] for r in participants.organisation_influence(spark, small_dir).collect()}
    assert found == pytest.approx(want, rel=1e-3) and sum(found.values()) == pytest.approx(1)


def test_influence_of_chains_hubs_and_loners(spark):
    pairs = [(f"m{i}", f"g{i}") for i in range(30)] + [(f"m{i + 1}", f"g{i}") for i in range(30)]
    pairs += [(f"h{i}", "hub") for i in range(300)] + [("m0", "hub"), ("alone", "own"), ("m0", "hub")]
    rows = spark.createDataFrame(pairs + [(None, "hub"), ("x", None)], "member string, g string")
    found = {r["member"]: r["score"] for r in walk_scores(rows, "member", "g").collect()}
    assert found == pytest.approx(walk(set(pairs)), rel=1e-3)
    assert walk_scores(rows.limit(0), "member", "g").count() == 0


def test_field_of_science_totals(spark, small_dir, keys, kept):
    inside, label, exact = collections.defaultdict(set), collections.defaultdict(collections.Counter), {}
    for r in table(small_dir, "vocab_records"):
        key = keys[r["projectID"]]
        code = next((r[c] for c in ("euroSciVocCode", "code", "euroSciVoc") if r[c] is not None), "")
        name = next((r[c] for c in ("euroSciVocTitle", "title", "label", "euroSciVocLabel") if r[c] is not None), "").strip()
        path = [p for p in code.strip().split("/") if p]
        if key in kept and kept[key][0] == r["source"]:
            for n in range(1, len(path) + 1):
                inside["/" + "/".join(path[:n])].add(key)
            if path and name:
                label["/" + "/".join(path)][name] += 1
    for field, found in inside.items():
        money = [kept[k][2] for k in found if kept[k][2] is not None]
        n = label[field]
        exact[field] = (field, field.count("/"), min(n, key=lambda v: (-n[v], v.encode())) if n else None, len(found),
                        float(sum(money)) if money else None)
    close([tuple(r) for r in participants.field_of_science_totals(spark, small_dir).collect()], list(exact.values()))


def test_country_funding_timeline(spark, small_dir, organisations, kept):
    money = {r[0]: r[1] for r in read_table(spark, small_dir, "org_records").select("rec_no", to_number(F.col("ecContribution"))).collect()}
    rows = {tuple(v for k, v in r.items() if k != "rec_no"): r for r in organisations}
    groups = collections.defaultdict(list)
    for r in rows.values():
        if r["project"] in kept and kept[r["project"]][0] == r["source"]:
            groups[r["source"], kept[r["project"]][1], r["where"]].append(r)
    want = []
    for group, some in groups.items():
        given = [money[r["rec_no"]] for r in some if money[r["rec_no"]] is not None]
        want.append((*group, len({r["project"] for r in some}), len({r["organisationID"] for r in some} - {None}),
                     float(sum(given)) if given else None))
    close([tuple(r) for r in participants.country_funding_timeline(spark, small_dir).collect()], want)


def test_csv_projects_keep_their_records_and_fold_children(spark, data_dir):
    rows = {r["rec_no"]: r for r in projects.denormalize_csv_projects(spark, data_dir).collect()}
    records = {r["rec_no"]: r for r in table(data_dir, "project_records") if r["member"].endswith(".csv")}
    assert rows.keys() == records.keys()
    canon = {None: None}
    for name in ("org_records", "link_records"):
        canon.update(map(tuple, read_table(spark, data_dir, name).select("projectID", canonical_id(F.col("projectID"))).distinct().collect()))
    names, urls = collections.defaultdict(dict), collections.defaultdict(dict)
    for found, name, field in ((names, "org_records", "name"), (urls, "link_records", "physUrl")):
        for r in sorted(table(data_dir, name), key=lambda r: r["rec_no"]):
            if r["member"].endswith(".csv") and canon[r["projectID"]] is not None:
                found[r["source"], canon[r["projectID"]]].setdefault((r[field] or "").strip())
    for no, r in rows.items():
        assert (r["title"], r["totalcost"], r["legalbasis"]) == tuple(records[no][c] for c in ("title", "totalCost", "legalBasis"))
        for column, found in (("org_names", names), ("project_urls", urls)):
            values = found.get((r["programmesource"], r["id"]))
            assert r[column] == (None if values is None else " | ".join(v for v in values if v))
