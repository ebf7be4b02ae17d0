"""Cleaned project rows from raw nested records, driven by a mapping of their fields."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.config import DATE_COLUMNS, LIST_COLUMNS, MONEY_COLUMNS, OUTPUT_COLUMNS
from keelson.functions import canonical_id, clean_text, to_date_strict, to_number
from keelson.functions.coerce import is_truthy_money, is_truthy_text
from keelson.operators.flatten import CHILD_LISTS, SYNONYMS, child_lists, country_dictionary, read_record
from keelson.operators.lookup import bounded_broadcast
from keelson.session import ship_code
from keelson.sources.json_members import written_key

#: Columns that come from a record's own fields.
FIELD_COLUMNS = tuple(c for c in OUTPUT_COLUMNS if c not in ("id", "programmesource", *LIST_COLUMNS))
#: Column -> the source fields that it is taken from, best first.
DEFAULT_MAPPING = {c: (c, *(field for field, column in SYNONYMS.items() if column == c)) for c in FIELD_COLUMNS}


def _cleaned(column: str, fields: Sequence[str]) -> Column:
    """The first of the source fields with a value, else the first field, in the column's type."""
    truthy = is_truthy_money if column in MONEY_COLUMNS else is_truthy_text
    values = [F.col("values")[field.lower()] for field in fields]
    value = F.coalesce(*[F.when(truthy(v), v) for v in values], values[0]) if len(values) > 1 else values[0]
    if column in MONEY_COLUMNS:
        return to_number(value)
    if column in DATE_COLUMNS:
        return to_date_strict(value)
    return canonical_id(value) if column == "rcn" else clean_text(value)


def extract_projects(records: DataFrame, programmes: DataFrame, countries: DataFrame,
                     mapping: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The cleaned project table from JSON records, one row per id.

    records: member_no, pos, source and text, a JSON object.  mapping: for each column the
    top-level fields that may hold it, best first; their case doesn't matter, and only texts and
    numbers, as written, count as values.  A column without fields stays NULL.  The list
    columns come from the embedded child records.  Records without an id, or without title,
    acronym and objective, are dropped; of the others with the same id the one of the best programme
    stays, then the first.
    """
    mapping = DEFAULT_MAPPING if mapping is None else mapping
    if unknown := set(mapping) - set(FIELD_COLUMNS):
        raise ValueError(f"not columns that a field can fill: {sorted(unknown)}")
    wanted = {field.lower() for fields in mapping.values() for field in fields}
    names = country_dictionary(countries)
    ship_code()

    def read(text: str) -> tuple[str | None, list[tuple[str, str]], list[tuple[str, str]]]:
        record = read_record(text)
        values = {k.lower(): v for k, v in record.items() if isinstance(v, str) and k.lower() in wanted}
        children = {k.lower(): v for k, v in record.items() if k.lower() in CHILD_LISTS}
        lists = {column: value for kind, held in children.items() for column, value in child_lists(kind, held, names)}
        return written_key(text), [(k, str(v)) for k, v in values.items()], list(lists.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                keys, values, lists = zip(*map(read, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("member_no", "pos", "source")), pa.array(keys, pa.string()),
                     pa.array(values, texts), pa.array(lists, texts)],
                    ["member_no", "pos", "source", "key", "values", "lists"])

    read_rows = records.select(F.col("member_no").cast("bigint"), F.col("pos").cast("int"), "source", "text").mapInArrow(
        run, "member_no bigint, pos int, source string, key string, values map<string,string>, lists map<string,string>")
    columns = {"id": canonical_id(F.col("key")), "programmesource": F.col("source"),
               **{c: clean_text(F.col("lists")[c]) for c in LIST_COLUMNS},
               **{c: _cleaned(c, mapping[c]) if mapping.get(c) else F.lit(None).cast("string") for c in FIELD_COLUMNS}}
    rows = read_rows.select("member_no", "pos", *[columns[c].alias(c) for c in OUTPUT_COLUMNS])
    rows = rows.where(F.col("id").isNotNull() & F.coalesce("title", "acronym", "objective").isNotNull())
    ranked = rows.join(bounded_broadcast(programmes.select(F.col("source").alias("programmesource"), "priority")), "programmesource", "left")
    order = F.struct(F.coalesce("priority", F.lit(1 << 30)), "member_no", "pos")
    return ranked.groupBy("id").agg(F.min_by(F.struct(*OUTPUT_COLUMNS[1:]), order).alias("row")).select("id", "row.*")
