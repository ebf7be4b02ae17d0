"""Complete flattening of nested records against a recursive reading, and keys of very deep records."""

import json

import pytest

from keelson.operators.flatten import flatten_all
from keelson.sources.json_members import parse_members


@pytest.fixture
def flat(spark):
    countries = spark.createDataFrame([("FR", "France"), ("UK", "United Kingdom")], "code string, name string")

    def run(*texts):
        rows = spark.createDataFrame([(7, i, t) for i, t in enumerate(texts)], "member_no long, pos int, text string")
        out = [{} for _ in texts]
        for r in flatten_all(rows, countries).collect():
            assert r["field"] not in out[r["pos"]]
            out[r["pos"]][r["field"]] = r["value"]
        return out
    return run


def test_values_at_any_depth(flat):
    deep = '{"a":' * 300 + "1" + "}" * 300
    assert flat('{"Title":" x ","n":1.50,"big":12345678901234567890,"e":1E3,"t":true,"none":null,"empty":"","o":{},"l":[]}',
                '{"a":{"B":{"c":[1,0,"",null,"x ","x "]},"d":{"E":false}}}', deep, "{}") == [
        {"title": " x ", "n": "1.50", "big": "12345678901234567890", "e": "1E3", "t": "true", "empty": ""},
        {"a_b_c": "1 | x  | x ", "a_d_e": "false"}, {"_".join("a" * 300): "1"}, {}]


def test_lists_with_objects_are_joined_by_their_labels(flat):
    text = {"tags": [{"name": "", "title": " one "}, "one", 2, {"other": 3}, {"value": 4}], "none": [0, None, ""], "x": [[1, "a"]]}
    assert flat(json.dumps(text)) == [{"tags": "one | 2 | 4", "none": "", "x": '[1,"a"]'}]


def test_synonyms_only_at_the_top_and_only_if_free(flat):
    assert flat('{"projectID":1,"doi":"d","deep":{"budget":2}}', '{"budget":3,"TotalCost":4}', '{"call":{"name":"c"}}') == [
        {"id": "1", "grantdoi": "d", "deep_budget": "2"}, {"budget": "3", "totalcost": "4"}, {"mastercall_name": "c"}]


def test_child_records_become_list_columns_at_any_depth(flat):
    text = {"x": {"y": {"organizations": [{"name": "A ", "country": " fr"}, {"name": "A", "country": "xx", "city": "P"}]}},
            "topics": {"code": 1, "topic": "t", "title": "d"}, "webLinks": [{"url": "", "physUrl": "p"}, {"url": "u", "physUrl": "q"}]}
    assert flat(json.dumps(text)) == [{
        "org_names": "A", "org_countries": "fr | xx", "org_country_names": "France | XX", "cities": "P",
        "topics_codes": "1 | t", "topics_desc": "d", "project_urls": "p | u"}]


def test_a_record_too_deep_for_variants_keeps_its_id(spark):
    deep = '{"x":' + "[" * 900 + "]" * 900 + ',"projectID":"12.0"}'
    rows = spark.createDataFrame([(1, "A", "project.json", f"[{deep},{{\"id\":5}}]")], "member_no long, source string, member string, body string")
    from keelson.sources.json_members import member_records
    assert [r["id"] for r in member_records(parse_members(rows)).orderBy("pos").collect()] == ["12", "5"]
