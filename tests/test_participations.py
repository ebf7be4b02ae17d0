"""Participations, cohorts and recognised organisations against plain readings of the tables."""

import collections
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from keelson.functions import canonical_id, to_date_strict, to_number
from keelson.operators.projects import surviving_parents
from keelson.plans import participants
from keelson.sources.json_members import split_records
from keelson.sources.tables import programmes, read_table


def table(data_dir, name):
    rows = duckdb.sql(f"select * from read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return [dict(zip(rows.columns, r)) for r in rows.fetchall()]


def country(names, code):
    code = (code or "").strip().upper()
    return names.get(code, code)


@pytest.fixture(scope="module")
def taking_part(spark, small_dir):
    """Participations as dicts with their project, year, country and money."""
    kept = surviving_parents(read_table(spark, small_dir, "project_records"), programmes(spark, small_dir), key="project")
    years = {(r[0], r[1]): r[2] for r in kept.select("source", "project", F.year(to_date_strict(F.col("startDate")))).collect()}
    typed = {r[0]: r for r in read_table(spark, small_dir, "org_records").select(
        "rec_no", canonical_id(F.col("projectID")), to_number(F.col("ecContribution"))).collect()}
    names = {r["code"]: r["name"] for r in table(small_dir, "country_names")}
    seen, out = set(), []
    for r in sorted(table(small_dir, "org_records"), key=lambda r: r["rec_no"]):
        same = tuple(v for k, v in r.items() if k != "rec_no")
        _, project, money = typed[r["rec_no"]]
        if same not in seen and (r["source"], project) in years and (r["organisationID"] or "").strip():
            out.append(r | {"project": project, "year": years[r["source"], project], "money": money, "where": country(names, r["country"])})
        seen.add(same)
    return out


def total(values):
    given = [v for v in values if v is not None]
    return sum(given) if given else None


def test_participation_table(spark, small_dir, taking_part):
    groups, sums = collections.defaultdict(list), collections.defaultdict(list)
    for r in taking_part:
        groups[r["project"], r["organisationID"]].append(r)
        sums[r["project"]].append(r["money"])
    found = {(r["id"], r["organisationID"]): r for r in participants.participation_table(spark, small_dir).collect()}
    assert found.keys() == groups.keys() and found
    for key, rows in groups.items():
        r = found[key]
        for column, field in (("name", "name"), ("city", "city"), ("activity", "activityType"), ("country", "where")):
            assert r[column] == next((v.strip() for v in (x[field] for x in rows) if v and v.strip()), None)
        assert r["source"] == rows[0]["source"]
        assert r["coordinator"] == any((x["role"] or "").strip().lower() == "coordinator" for x in rows)
        money, whole = total(x["money"] for x in rows), total(sums[key[0]])
        assert r["contribution"] == pytest.approx(money)
        assert r["share"] == (pytest.approx(money / whole) if money is not None and whole else None)


def test_participant_cohorts(spark, small_dir, taking_part):
    first = {}
    rows = [r for r in taking_part if r["year"] is not None]
    for r in rows:
        first[r["organisationID"]] = min(r["year"], first.get(r["organisationID"], 9999))
    groups = collections.defaultdict(list)
    for r in rows:
        groups[first[r["organisationID"]], r["year"]].append(r)
    found = participants.participant_cohorts(spark, small_dir).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in found} == {
        k: (len({r["organisationID"] for r in g}), len({r["project"] for r in g}), pytest.approx(total(r["money"] for r in g)))
        for k, g in groups.items()}
    assert sum(r["organisations"] for r in found if r["first_year"] == r["start_year"]) == len(first)


def recognised(data_dir):
    """Ids by a plain reading of the members."""
    names = {r["code"]: r["name"] for r in table(data_dir, "country_names")}

    def key(name, code):
        if not isinstance(name, str) or not isinstance(code, str) or not name.strip() or not code.strip():
            return None
        return " ".join(name.split()).casefold(), country(names, code)

    known = collections.defaultdict(set)
    for r in table(data_dir, "org_records"):
        if (r["organisationID"] or "").strip():
            known[key(r["name"], r["country"])].add(r["organisationID"])
    known.pop(None, None)
    for m in table(data_dir, "json_members"):
        try:
            texts = split_records(m["body"]) if m["member"] == "project.json" else []
        except ValueError:
            continue
        for pos, text in enumerate(texts):
            record = json.loads(text)
            held = record.get("organizations") if isinstance(record, dict) else None
            for item, o in enumerate(held if isinstance(held, list) else [held]):
                if isinstance(o, dict):
                    ids = known.get(key(o.get("name"), o.get("country")), set())
                    yield m["member_no"], pos, item, next(iter(ids)) if len(ids) == 1 else None, len(ids)


def test_embedded_organisation_ids(spark, data_dir):
    want = set(recognised(data_dir))
    found = participants.embedded_organisation_ids(spark, data_dir).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_names_that_are_no_text_match_nothing(spark, tmp_path):
    # Made-up organisations for the test.
    spark.createDataFrame([("DE", "Germany")], "code string, name string").write.parquet(f"{tmp_path}/country_names.parquet")
    spark.createDataFrame([("o1", "Big  House", "DE"), ("o1", "big house", " de"), ("o2", "5", "DE"), (" ", "Big House", "DE"),
                           ("o3", "Twins", "FR"), ("o4", "TWINS ", "fr"), ("o5", None, "DE"), ("o6", "No place", " ")],
                          "organisationID string, name string, country string").write.parquet(f"{tmp_path}/org_records.parquet")
    body = json.dumps([{"id": 1, "organizations": [7, {"name": " BIG\thouse", "country": "De"}, {"name": 5, "country": "DE"},
                                                   {"name": "twins", "country": "FR"}, {"name": "No place", "country": ""}, {}]},
                       {"id": 2, "organizations": {"name": "5", "country": "DE"}}, {"organizations": None}, 3])
    spark.createDataFrame([(9, "A", "project.json", body)], "member_no bigint, source string, member string, body string").write.parquet(
        f"{tmp_path}/json_members.parquet")
    found = participants.embedded_organisation_ids(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(9, 0, 1, "o1", 1), (9, 0, 2, None, 0), (9, 0, 3, None, 2), (9, 0, 4, None, 0),
                                         (9, 0, 5, None, 0), (9, 1, 0, "o2", 1)]
