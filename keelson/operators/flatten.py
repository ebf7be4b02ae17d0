"""Flatten nested JSON records completely: one row per field, whatever their fields and depth."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.config import SEP
from keelson.session import ship_code

#: Top-level fields that go by another name unless the record has that one as well.
SYNONYMS = {"projectid": "id", "programme": "frameworkprogramme", "call": "mastercall",
            "maxcontribution": "ecmaxcontribution", "budget": "totalcost", "doi": "grantdoi"}
#: Rows of a country lookup that go to every task.
MOST_COUNTRIES = 10_000
LABEL_KEYS = ("name", "title", "label", "description", "value")
#: Lists of child records, and the columns that their items' fields are gathered in.
CHILD_LISTS = {
    "organizations": {"org_names": ["name"], "roles": ["role"], "org_countries": ["country"],
                      "organization_urls": ["organizationURL"], "contact_forms": ["contactForm"], "cities": ["city"]},
    "topics": {"topics_codes": ["code", "topic"], "topics_desc": ["description", "title"]},
    "euroscivoc": {"euroscivoc_codes": ["code", "euroSciVocCode"], "euroscivoc_labels": ["label", "euroSciVocTitle"]},
    "weblinks": {"project_urls": ["url", "physUrl"]},
}


class Number(str):
    """A JSON number as written."""


def read_record(text: str):
    """A JSON value with its numbers as written."""
    return json.loads(text, parse_int=Number, parse_float=Number)


def present(value) -> bool:
    """Whether a value is more than null, '', false, zero or an empty list or object."""
    return float(value) != 0 if isinstance(value, Number) else bool(value)


def written(value) -> str:
    """A value as JSON text."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{written(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def as_text(value) -> str:
    return str(value) if isinstance(value, str) else written(value)


def distinct_texts(values: list) -> list[str]:
    """Texts of present values, stripped, without blanks and repeats."""
    return list(dict.fromkeys(t for t in (as_text(v).strip() for v in values if present(v)) if t))


def joined_list(items: list) -> str:
    """Labels of a list with objects in it, else all its present items."""
    if any(isinstance(i, dict) for i in items):
        return SEP.join(distinct_texts([next((i[k] for k in LABEL_KEYS if present(i.get(k))), None)
                                        if isinstance(i, dict) else i for i in items]))
    return SEP.join(as_text(i) for i in items if present(i))


def child_lists(kind: str, value, countries: Mapping[str, str]) -> Iterator[tuple[str, str]]:
    """List columns of child records; a lone object is a list of one."""
    items = [i for i in (value if isinstance(value, list) else [value]) if isinstance(i, dict)]
    for column, keys in CHILD_LISTS[kind].items():
        found = [[i.get(k) for k in keys] for i in items]
        if kind == "weblinks":
            found = [[next(filter(present, f), None)] for f in found]
        yield column, SEP.join(distinct_texts([v for f in found for v in f]))
    if kind == "organizations":
        codes = [as_text(i["country"]).strip().upper() for i in items if present(i.get("country"))]
        yield "org_country_names", SEP.join(distinct_texts([countries.get(c, c) for c in codes]))


def flat_fields(record: dict, countries: Mapping[str, str]) -> dict[str, str]:
    """Every non-null value of a record under its keys from the top, joined with '_'."""
    out: dict[str, str] = {}
    names = {k.lower() for k in record}
    left = [("", record)]
    while left:
        above, fields = left.pop()
        for key, value in fields.items():
            name = key.lower()
            if not above and SYNONYMS.get(name, name) not in names:
                name = SYNONYMS[name]
            path = f"{above}{name}"
            if key.lower() in CHILD_LISTS and isinstance(value, (dict, list)):
                out.update((column, text) for column, text in child_lists(key.lower(), value, countries) if text)
            elif isinstance(value, dict):
                left.append((path + "_", value))
            elif isinstance(value, list):
                if value:
                    out[path] = joined_list(value)
            elif value is not None:
                out[path] = as_text(value)
    return out


def country_dictionary(countries: DataFrame) -> dict[str, str]:
    """The names of a country lookup by code, small enough to go to every task."""
    rows = countries.select("code", "name").limit(MOST_COUNTRIES + 1).collect()
    if len(rows) > MOST_COUNTRIES:
        raise ValueError(f"a country lookup of more than {MOST_COUNTRIES} rows is too large to hand to every task")
    return {r["code"]: r["name"] for r in rows}


def flatten_all(records: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per record and field with a value: member_no, pos, field and value.

    records: member_no, pos and text, a JSON object.  Nested objects give their keys one
    after the other, as in ``details_title``; lists become one joined text.  Lists of
    organisations, topics, classification terms and web links give the list columns of
    the project table at any depth.  NULL values and empty lists and objects give no row, and
    of two fields with the same name one stays.
    """
    names = country_dictionary(countries)
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = [(no, pos, field, value) for no, pos, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))
                        for field, value in flat_fields(read_record(text), names).items()]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string()))],
                    ["member_no", "pos", "field", "value"])

    return records.select(F.col("member_no").cast("bigint"), F.col("pos").cast("int"), "text").mapInArrow(
        run, "member_no bigint, pos int, field string, value string")
