"""CSV archive members: ';'-separated, '"'-quoted, with a header, lines ending in a line feed.

Quoted separators, quotes and line breaks are kept.  All tasks share the work on
one large member: each reads some of its lines, and lines that a quoted line break
separates are put together again.  Spark flags every record whose field count
differs from the header as malformed and keeps its raw text; the field count of
those (rare) records is computed from the raw text with the quoted sections
removed, so short ones are kept (padded with NULL) and long ones are skipped and
reported.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.graph import settle

CORRUPT = "_malformed_line"
QUOTED = r'"[^"]*(?:""[^"]*)*"'
#: Text that starts outside a quoted field and ends inside one.
OPEN = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^;]*+|[^";][^;]*+)?+;)*+"[^"]*+(?:""[^"]*+)*+\z'


def _quotes(parts: DataFrame, order: WindowSpec) -> DataFrame:
    """Whether the text up to the end of each part ends inside a quoted field: ``out`` if it started outside one,
    ``within`` if inside.  The same columns of ``parts`` say so of each part alone."""
    turns = parts.withColumn("_turns", F.count_if(F.col("out") & ~F.col("within")).over(order))
    # The last part that ends the same way however it starts, and the turns since then.
    last = turns.withColumn("_last", F.last(F.when(F.col("out") == F.col("within"), F.struct("out", "_turns")), ignorenulls=True).over(order))
    odd = (F.col("_turns") - F.coalesce(F.col("_last._turns"), F.lit(0))) % 2 == 1
    return last.withColumns({"out": F.coalesce(F.col("_last.out"), F.lit(False)) != odd,
                             "within": F.coalesce(F.col("_last.out"), F.lit(True)) != odd}).drop("_turns", "_last")


def csv_texts(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Records of the CSV members at ``path`` as written: member, number (from 1, the header) and text."""
    file = F.col("_metadata.file_path")
    block, text = ["member", "file", "block"], F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        (F.regexp_replace(file, "/[^/]*$", "") if in_parts else file).alias("member"), file.alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value",
        text.rlike(OPEN).alias("out"), F.concat(F.lit('"'), text).rlike(OPEN).alias("within"))
    order = Window.partitionBy(*block).orderBy("line")
    lines = _quotes(lines, order).withColumns({"_out": F.lag("out", 1, False).over(order), "_within": F.lag("within", 1, True).over(order)})
    # One row for each block that a task reads.
    blocks = lines.groupBy(*block).agg(F.max_by("out", "line").alias("out"), F.max_by("within", "line").alias("within"),
                                       F.count_if(~F.col("_out")).alias("_n"), F.count_if(~F.col("_within")).alias("_m"))
    along = Window.partitionBy("member").orderBy("file", "block")
    blocks = _quotes(blocks, along).withColumn("inside", F.lag("out", 1, False).over(along))
    earlier = F.sum(F.when(F.col("inside"), F.col("_m")).otherwise(F.col("_n"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.join(F.broadcast(blocks.select(*block, "inside", F.coalesce(earlier, F.lit(0)).alias("earlier"))), block)
    lines = lines.select(*block, "line", "value", "earlier", F.when(F.col("inside"), F.col("_within")).otherwise(F.col("_out")).alias("goes_on"),
                         F.when(F.col("inside"), F.col("within")).otherwise(F.col("out")).alias("open"))
    lines = lines.withColumn("number", F.col("earlier") + F.count_if(~F.col("goes_on")).over(order))
    several = F.col("goes_on") | F.col("open")
    joined = lines.where(several).groupBy("member", "number").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("file", "block", "line", "value")))["value"], "\n").alias("text"))
    return lines.where(~several).select("member", "number", text.alias("text")).unionByName(joined)


def read_csv_members(spark: SparkSession, path: str, fields: Sequence[tuple[str, T.DataType]],
                     in_parts: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read CSV members at ``path``, taking ``fields`` by their names in the header.

    Returns (rows, skipped): rows have the fields (empty text read as NULL, the
    text 'NA' kept, a field that the header lacks NULL); skipped are the over-long
    lines with their raw text.  All members at ``path`` share one header; another
    one stops the job.  With ``in_parts``, the files of a folder are one member, cut
    between lines, in the order of their names.
    """
    texts = settle(csv_texts(spark, path, in_parts), "csv_members")
    heads = [r["text"] for r in texts.where("number = 1").select("text").distinct().collect()]
    csv.field_size_limit(sys.maxsize)
    headers = {tuple(next(csv.reader([h.rstrip("\r")], delimiter=";"), ())) for h in heads}
    if len(headers) != 1:
        raise ValueError(f"the CSV members at {path} have {len(headers)} different headers")
    names, types = headers.pop(), dict(fields)
    # A column without a name of its own can't be asked for.
    header = [n if n and names.count(n) == 1 else f"_c{at}" for at, n in enumerate(names)]
    schema = ", ".join(f"`{n.replace('`', '``')}` {t.simpleString()}" for n, t in
                       [*((n, types.get(n, T.StringType())) for n in header), (CORRUPT, T.StringType())])
    text = F.col("text")
    if heads[0].endswith("\r"):
        text = F.regexp_replace(F.regexp_replace(text, "\r$", ""), "\r\n", "\n")
    options = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "nullValue": ""}
    raw = (texts.where("number > 1").select(text.alias("text")).where("text != ''")
           .select(F.from_csv("text", schema, options).alias("record")).select("record.*"))
    n_fields = F.size(F.split(F.regexp_replace(F.col(CORRUPT), QUOTED, ""), ";", -1))
    too_long = F.col(CORRUPT).isNotNull() & (n_fields > len(header))
    rows = raw.where(~too_long).select(*[
        (F.lit(None).cast(t) if n not in header else F.nullif(F.col(n), F.lit("")) if isinstance(t, T.StringType)
         else F.col(n)).alias(n) for n, t in fields])
    skipped = raw.where(too_long).select(F.col(CORRUPT).alias("line"))
    return rows, skipped
