"""Approximate and graph jobs against exact brute-force answers."""

import os
from collections import defaultdict

import duckdb

from keelson.plans import analytics


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("org_records", "project_records", "vocab_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_orgs_within_bound(spark, data_dir):
    got = {r["country"]: (r["approx_orgs"], r["rows"]) for r in
           analytics.approx_distinct_orgs_by_country(spark, data_dir).collect()}
    exact = _duck(data_dir, """SELECT upper(trim(country, chr(9)||chr(10)||chr(13)||' '||chr(160))) c,
        count(DISTINCT organisationID), count(*) FROM org_records GROUP BY 1 HAVING c IS NOT NULL AND c <> ''""")
    assert len(got) == len(exact)
    for c, n, rows in exact:
        est, r = got[c]
        assert r == rows
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    from keelson.functions import to_number
    from pyspark.sql import functions as F
    orgs = spark.read.parquet(os.path.join(data_dir, "org_records.parquet"))
    vals = defaultdict(list)
    for r in orgs.select("source", to_number(F.col("ecContribution")).alias("v")).collect():
        if r["v"] is not None:
            vals[r["source"]].append(r["v"])
    for r in analytics.approx_contribution_quantiles(spark, data_dir).collect():
        xs = vals[r["source"]]
        n = len(xs)
        assert r["n"] == n and r["value"] in xs
        rank = sum(1 for x in xs if x <= r["value"])
        assert (r["q"] - 0.01) * n <= rank <= (r["q"] + 0.01) * n


def test_top_organisations(spark, data_dir):
    exact = dict(_duck(data_dir, """SELECT organisationID, count(*) FROM (SELECT DISTINCT organisationID, source,
        CAST(TRY_CAST(trunc(TRY_CAST(trim(projectID) AS DOUBLE)) AS BIGINT) AS VARCHAR) AS pid FROM org_records)
        WHERE organisationID IS NOT NULL AND pid IS NOT NULL GROUP BY 1"""))
    got = {r["organisationID"]: r["est_projects"] for r in analytics.approx_top_organisations(spark, data_dir).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    for org, est in got.items():
        assert abs(est - exact[org]) <= 0.01 * exact[org]
        assert exact[org] >= 0.98 * kth
    assert all(org in got for org, n in exact.items() if n >= 1.02 * kth)


def test_components_match_union_find(spark, data_dir):
    got = {r["id"]: (r["component"], r["size"]) for r in analytics.collaboration_components(spark, data_dir).collect()}
    from keelson.functions import canonical_id
    from pyspark.sql import functions as F
    edges = spark.read.parquet(os.path.join(data_dir, "org_records.parquet")).select(
        canonical_id(F.col("projectID")).alias("p"), "organisationID").where("p IS NOT NULL AND organisationID IS NOT NULL").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_org = {}
    for p, o in edges:
        find(p)
        if o in by_org:
            parent[find(p)] = find(by_org[o])
        else:
            by_org[o] = p
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            expected[m] = (smallest, len(members))
    assert got == expected


def test_suggestion_beats_majority_on_held_out(spark, data_dir):
    from pyspark.sql import functions as F
    projects, codes = analytics.labelled_projects(spark, data_dir)
    held = F.col("id").endswith("0")
    model = analytics.train_code_model(projects.where(~held), codes.where(~held))
    test = projects.where(held).join(codes.select("source", "id").distinct(), ["source", "id"])
    sugg = analytics.suggest_codes(model, test)
    truth = codes.where(held).groupBy("source", "id").agg(F.collect_set("code").alias("codes"))
    j = truth.join(sugg, ["source", "id"], "left").collect()
    hits = sum(1 for r in j if r["suggested_code"] in r["codes"])
    top = codes.where(~held).groupBy("code").count().orderBy(F.col("count").desc(), "code").first()["code"]
    base = sum(1 for r in j if top in r["codes"])
    assert hits >= 2 * max(base, 1), (hits, base, len(j))
