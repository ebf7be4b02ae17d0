"""JSON member jobs against a brute-force reading with Python's json module."""

import json

import duckdb
import os

import pytest

from keelson.plans import participants


def _canon(v):
    if v is None:
        return None
    s = str(v).strip()
    try:
        if s.lower().lstrip("+-") in ("nan", "inf", "infinity"):
            return None
        f = float(s)
        if "e" not in s.lower():
            sign = "-" if s.startswith("-") else ""
            digits = s.lstrip("+-").split(".")[0] or "0"
            n = int(sign + digits)
        else:
            n = int(f)
        if -2**63 <= n < 2**63:
            return str(n)
    except ValueError:
        pass
    return v


def _records(doc):
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        for k in ("projects", "project"):
            if k in doc:
                v = doc[k]
                return v if isinstance(v, list) else [v] if isinstance(v, dict) else []
        return [doc]
    return []


def _brute(data_dir):
    rows = duckdb.sql(f"select member_no, source, member, body from read_parquet('{os.path.join(data_dir, 'json_members.parquet')}')").fetchall()
    scan, recs = {}, set()
    for no, source, member, body in rows:
        if not member.endswith(".json"):
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            scan[no] = (False, None)
            continue
        rs = _records(doc)
        scan[no] = (True, len(rs))
        for i, r in enumerate(rs):
            if isinstance(r, dict):
                raw = next((r[k] for k in ("id", "projectID", "projectid") if r.get(k) is not None), None)
                key = None if raw is None else _canon(raw if isinstance(raw, str) else json.dumps(raw))
                recs.add((no, i, True, key))
            else:
                recs.add((no, i, False, None))
    return scan, recs


def _text(v):
    """Python's text of a parsed JSON value (numbers as the producer wrote them)."""
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return None
    return str(v) if not isinstance(v, bool) else ("true" if v else "false")


def _get_ci(obj, key):
    if key in obj:
        return obj[key]
    for k, v in obj.items():
        if k.lower() == key.lower():
            return v
    return None


def test_large_and_deep_members_lose_no_record(spark):
    """Made-up members: many records in one text, one deep record, and one too deep to read."""
    from keelson.sources import json_members as jm

    many = '{"projects": [' + ", ".join('{"id": %d, "text": "%s"}' % (i, "x" * 4000) for i in range(35000)) + "]}"
    deep = '[{"id": 1}, {"id": 2, "a": ' + "[" * 2000 + "]" * 2000 + "}]"
    texts = [(1, deep, 2), (2, "[" * 200_000 + "]" * 200_000, None), (3, '{"id": 5} x', None), (4, " [ ] ", 0),
             (5, '{"project": {"id": 1}, "a": 2}', 1), (6, '{"projects": null, "project": [1]}', 0), (7, "[1,]", None)]
    assert len(many) > 128 * 1024 * 1024 and len(jm.split_records(many)) == 35000
    df = spark.createDataFrame([(n, "s", "project.json", t) for n, t, _ in texts],
                               "member_no long, source string, member string, body string")
    parsed = jm.parse_members(df)
    found = {n: None if t is None else len(t) for n, t in parsed.select("member_no", "texts").collect()}
    assert found == {n: want for n, _, want in texts}
    assert jm.member_records(parsed).where("member_no = 1").count() == 2


@pytest.mark.parametrize("job", [
    participants.embedded_organisation_ids,
])
def test_members_reach_python_in_small_batches(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
