"""JSON archive members: strict validity, envelopes and records, as Spark variants.

A member is one whole file held in one row; members are read in parallel across
tasks.  The reading task checks the exact JSON grammar (Spark's parser accepts
trailing text) and cuts the member into its records, one at a time, so a member
may be of any size.  Each record then becomes a Spark ``variant``, on which
fields and their types are read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import canonical_id
from keelson.functions.render import double_text
from keelson.session import ship_code


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def strict() -> json.JSONDecoder:
    """Reads exactly the JSON grammar."""
    return json.JSONDecoder(parse_constant=_reject_constant)


def _next(text: str, at: int) -> int:
    """Position of the next character that is not white space."""
    while text[at:at + 1] in (" ", "\t", "\n", "\r"):
        at += 1
    return at


def _spans(text: str, at: int, decode) -> tuple[list[tuple[str | None, int, int]], int]:
    """(key, start, end) of each value directly inside the array or object at ``at``, and its end."""
    named, close = text[at] == "{", "}" if text[at] == "{" else "]"
    found: list[tuple[str | None, int, int]] = []
    at = _next(text, at + 1)
    while text[at:at + 1] != close or found:
        key = None
        if named:
            if text[at:at + 1] != '"':
                raise ValueError("a key must be a string")
            key, at = decode(text, at)
            at = _next(text, at)
            if text[at:at + 1] != ":":
                raise ValueError("a key needs a colon")
            at = _next(text, at + 1)
        _, end = decode(text, at)
        found.append((key, at, end))
        at = _next(text, end)
        if text[at:at + 1] == close:
            break
        if text[at:at + 1] != ",":
            raise ValueError("values need a comma between them")
        at = _next(text, at + 1)
    return found, at + 1


def split_records(text: str) -> list[str]:
    """The project records of one JSON text, each as written.

    They are a top-level array's items; else what stands under 'projects', else under
    'project'; else the object itself.  Scalars give none.  Raises ValueError where
    the text is not exactly one JSON value.
    """
    decode = strict().raw_decode
    at = _next(text, 0)
    if text[at:at + 1] not in ("[", "{"):
        records, end = [], decode(text, at)[1]
    else:
        inner, end = _spans(text, at, decode)
        records = [(a, b) for _, a, b in inner]
        if text[at] == "{":
            fields = {key: (a, b) for key, a, b in inner}
            held = fields.get("projects", fields.get("project"))
            records = [(at, end)] if held is None else [held] if text[held[0]] == "{" else []
            if held is not None and text[held[0]] == "[":
                records = [(a, b) for _, a, b in _spans(text, held[0], decode)[0]]
    if _next(text, end) != len(text):
        raise ValueError("text after the value")
    return [text[a:b] for a, b in records]


class JsonText:
    """A JSON text read piece by piece, so that only the value in hand is in memory."""

    SPACE = re.compile(r"[ \t\n\r]*")

    def __init__(self, file: TextIO, piece: int = 1 << 20):
        self.file, self.piece = file, piece
        self.text, self.at, self.ended = "", 0, False
        self.decode = strict().raw_decode

    def _more(self) -> None:
        # At least as much again, so that a long value is not tried too often.
        piece = self.file.read(max(self.piece, len(self.text) - self.at))
        self.text, self.at, self.ended = self.text[self.at:] + piece, 0, not piece

    def next(self) -> str:
        """Go to the next character that is not white space and return it; '' at the end."""
        while True:
            self.at = self.SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or self.ended:
                return self.text[self.at:self.at + 1]
            self._more()

    def skip(self, character: str) -> None:
        if self.next() != character:
            raise ValueError(f"{character!r} expected")
        self.at += 1

    def value(self):
        """The value that comes next."""
        self.next()
        while True:
            try:
                found, end = self.decode(self.text, self.at)
                # A number may go on in the next piece, at most two characters ('e+') after what was read of it.
                if self.ended or end + 2 < len(self.text):
                    self.at = end
                    return found
            except json.JSONDecodeError as e:
                # Only an open string, or a fault within the last characters, may come from the piece's end.
                if self.ended or not (e.msg.startswith("Unterminated") or e.pos > len(self.text) - 16):
                    raise
            self._more()

    def inside(self, close: str) -> Iterator[None]:
        """Stop at each entry of the array or object that comes next; the caller reads the entry."""
        self.at += 1
        if self.next() != close:
            yield
            while self.next() != close:
                self.skip(",")
                yield
        self.at += 1

    def items(self) -> Iterator:
        """The values of an array, one by one; any other value as the only one."""
        if self.next() != "[":
            yield self.value()
            return
        for _ in self.inside("]"):
            yield self.value()

    def keys(self) -> Iterator[str]:
        """The keys of an object; the caller reads the value after each."""
        for _ in self.inside("}"):
            if self.next() != '"':
                raise ValueError("a key must be a string")
            key = self.value()
            self.skip(":")
            yield key


def find_records(file: TextIO) -> int | None:
    """Where the records of a JSON text are, as ``records_at`` takes it.  Reads and checks all of the text."""
    text, held = JsonText(file), {}
    start, place = text.next(), 0
    if start == "{":
        for n, key in enumerate(text.keys(), 1):
            held[key if key in ("projects", "project") else ""] = (n, text.next())
            for _ in text.items():
                pass
        place, start = held.get("projects", held.get("project", (0, "{")))
    else:
        for _ in text.items():
            pass
    if text.next():
        raise ValueError("text after the value")
    return place if start in ("[", "{") else None


def records_at(file: TextIO, place: int | None) -> Iterator:
    """The same records as ``split_records`` gives, as Python values and one at a time: those of the whole
    text for place 0, else of the object's value with that number; none for None."""
    text = JsonText(file)
    if place is None:
        return
    if text.next() == "{" and place:
        for n, _ in enumerate(text.keys(), 1):
            if n == place:
                yield from text.items()
                return
            for _ in text.items():
                pass
    else:
        yield from text.items()


# A member may be a whole file, so members come in Spark's small row batches and not in Arrow's large ones.
@F.udf(T.ArrayType(T.StringType()), useArrow=False)
def member_texts(body: str | None) -> list[str] | None:
    """Records of a member as text; NULL for a member that is not valid JSON, or that
    nests too deeply to be read."""
    try:
        return None if body is None else split_records(body)
    except (ValueError, RecursionError):
        return None


def written_key(text: str) -> str | None:
    """The first non-null one of a record's 'id', 'projectID' and 'projectid', as text."""
    decode = json.JSONDecoder().raw_decode
    fields = {key: text[a:b] for key, a, b in _spans(text, _next(text, 0), decode)[0]}
    for key in ("id", "projectID", "projectid"):
        value = fields.get(key, "null")
        if value != "null":
            return json.loads(value) if value.startswith('"') else value
    return None


@F.udf(T.StringType(), useArrow=False)
def written_keys(text: str | None) -> str | None:
    """Key of a record given as text; NULL for NULL."""
    return None if text is None else written_key(text)


def record_texts(parsed: DataFrame) -> DataFrame:
    """Object records of members named 'project.json' as text: member_no, source, pos and text."""
    return (parsed.where(F.col("parsed") & (F.col("member") == "project.json"))
            .select("member_no", "source", F.posexplode("texts").alias("pos", "text")).where(F.col("text").startswith("{")))


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable, so a
    body that refers to it several times does not recompute it."""
    return F.get(F.transform(F.array(value), body), 0)


def number_text(x: Column) -> Column:
    """A JSON number as written by the producer of the archives: integers as
    digits, numbers with a fraction or exponent in shortest round-trip form
    ('587290.0', '1.5', '1000.0').  The variant keeps integer tokens within
    64 bits as BIGINT and all others as DECIMAL or DOUBLE."""
    t = F.schema_of_variant(x)
    as_long = F.try_variant_get(x, "$", "bigint")
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        t.startswith("DECIMAL") & t.endswith(",0)") & as_long.isNull())
    return F.when(integral, F.try_variant_get(x, "$", "string")).otherwise(
        double_text(F.try_variant_get(x, "$", "double")))


def value_text(x: Column) -> Column:
    """Text of a JSON value: strings unquoted, numbers as written, other scalars
    as printed, objects and arrays as JSON; NULL for JSON null or absence."""
    def text(v):
        scalar = F.try_variant_get(v, "$", "string")
        is_number = F.schema_of_variant(v).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
        return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
                 .when(is_number, number_text(v))
                 .otherwise(F.coalesce(scalar, F.to_json(v))))
    return bind(x, text)


def json_type(x: Column) -> Column:
    """JSON type name of a value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(x)
    return (F.when(x.isNull() | F.is_variant_null(x), "null")
             .when(t.startswith("OBJECT"), "object")
             .when(t.startswith("ARRAY"), "array")
             .when(t == "STRING", "string")
             .when(t == "BOOLEAN", "boolean")
             .otherwise("number"))


def is_truthy(x: Column) -> Column:
    """Python-style truthiness of a JSON value: not null, '', 0 or false."""
    def truthy(v):
        t = json_type(v)
        return ~((t == "null")
                 | ((t == "string") & (F.try_variant_get(v, "$", "string") == ""))
                 | ((t == "boolean") & ~F.try_variant_get(v, "$", "boolean"))
                 | ((t == "number") & (F.try_variant_get(v, "$", "double") == 0)))
    return bind(x, truthy)


def get_ci(obj: Column, key: str) -> Column:
    """Value under ``key`` in a map<string,variant>, matched exactly first and
    otherwise ignoring case."""
    low = key.lower()
    loose = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == low)
    return F.coalesce(obj[key], F.get(loose, 0)["value"])


def items_of(x: Column) -> Column:
    """Items of a list-valued field: an array's items; a lone object as one item."""
    empty = F.array().cast("array<variant>")
    return (F.when(x.isNull(), empty)
             .when(_as_array(x).isNotNull(), _as_array(x))
             .when(_as_object(x).isNotNull(), F.array(x))
             .otherwise(empty))


def record_id(obj: Column) -> Column:
    """Canonical key of a record: its 'id', else 'projectID', else 'projectid' value."""
    return canonical_id(F.coalesce(value_text(obj["id"]), value_text(obj["projectID"]),
                                   value_text(obj["projectid"])))


def parse_members(members: DataFrame) -> DataFrame:
    """JSON members (name ending '.json', case-sensitive) with ``texts``, their records as
    text, and ``parsed``, which is false when the member could not be read."""
    ship_code()
    spark = members.sparkSession
    # Objects with repeated keys are valid JSON; the last occurrence wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    m = members.where(F.col("member").endswith(".json")).withColumn("texts", member_texts(F.col("body"))).drop("body")
    return m.withColumn("parsed", F.col("texts").isNotNull())


def member_records(parsed: DataFrame) -> DataFrame:
    """One row per record of each parsed member: ``pos`` (from 0), ``rec`` (variant),
    ``obj`` (its fields when it is an object), ``is_object`` and ``id``.

    A record nested deeper than Spark's variants go has an id but no other fields."""
    r = parsed.where(F.col("parsed")).select(
        "member_no", "source", "member", F.posexplode("texts").alias("pos", "text"))
    r = r.withColumn("is_object", F.col("text").startswith("{")).withColumn("rec", F.try_parse_json("text"))
    r = r.withColumn("obj", _as_object(F.col("rec")))
    o = F.col("obj")
    # The raw key text is its own column, so canonicalising it does not re-derive it.
    r = r.withColumn("_raw_id", F.coalesce(value_text(o["id"]), value_text(o["projectID"]),
                                           value_text(o["projectid"])))
    # Only records that no variant can hold reach Python here; for all others the text is NULL.
    r = r.withColumn("_key", written_keys(F.when(F.col("is_object") & F.col("rec").isNull(), F.col("text"))))
    return r.select("member_no", "source", "member", F.col("pos").cast("int"), "rec", "obj", "is_object",
                    F.when(F.col("is_object"), canonical_id(F.coalesce("_raw_id", "_key"))).alias("id"))


def project_objects(parsed: DataFrame) -> DataFrame:
    """Object records of members named 'project.json'."""
    return member_records(parsed.where(F.col("member") == "project.json")).where(F.col("is_object"))


__all__ = ["split_records", "parse_members", "member_records", "record_texts", "project_objects", "value_text", "json_type", "is_truthy", "get_ci", "items_of", "record_id"]
