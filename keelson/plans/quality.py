"""Quality report and profiles of the loaded target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.config import AUDIT_COLUMNS, LIST_COLUMNS, OUTPUT_COLUMNS, SUCCESS_CODES
from keelson.functions import clean_text, strip
from keelson.functions.render import double_text, utc_date_text
from keelson.operators import profile
from keelson.session import run_folder
from keelson.sources.tables import read_table


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_projects")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped column: rows holding a real value, percent and status."""
    return profile.completeness(_target(spark, data_dir))


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean completeness per column category, rated and ranked best first."""
    return profile.category_scores(completeness(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall score (mean of category scores), rating and pass at 70."""
    return profile.overall_score(category_scores(spark, data_dir))


def quality_report_tables(target: DataFrame) -> dict[str, DataFrame]:
    """Every part of the quality report, computed over the whole table."""
    compl = profile.completeness(target)
    scores = profile.category_scores(compl)
    return {
        "completeness": compl,
        "category_scores": scores,
        "overall": profile.overall_score(scores),
        "distribution": profile.value_distribution(target, ["programmesource", "frameworkprogramme"]),
        "list_columns": profile.multivalue_profile(target),
    }


def quality_report_summary(target: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row: rows, overall score, rating, pass flag and populated columns."""
    populated = parts["completeness"].agg(F.count_if(F.col("percent") > 0).cast("int").alias("populated_columns"))
    rows = target.agg(F.count(F.lit(1)).alias("rows"))
    overall = parts["overall"].select(F.col("score").alias("overall_score"), "rating", "passed")
    return rows.crossJoin(overall).crossJoin(populated)


def write_quality_report(parts: dict[str, DataFrame], summary: DataFrame, path: str) -> None:
    """Write completeness, distribution, category scores, list-column profile and
    the verdict as one JSON document (a single small row) at ``path``."""
    doc = summary
    for name, df in parts.items():
        if name == "overall":
            continue
        doc = doc.crossJoin(df.agg(F.collect_list(F.struct(*df.columns)).alias(name)))
    doc.coalesce(1).write.mode("errorifexists").json(path)


def quality_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Score the loaded table and write the report document; one summary row."""
    target = _target(spark, data_dir)
    parts = quality_report_tables(target)
    summary = quality_report_summary(target, parts)
    write_quality_report(parts, summary, report_path or run_folder(spark, "quality_report"))
    return summary


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the loaded table and the non-NULL count of each column."""
    return profile.row_counts(_target(spark, data_dir))


def programme_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per programme source and per framework programme, ranked."""
    return profile.value_distribution(_target(spark, data_dir), ["programmesource", "frameworkprogramme"])


def country_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme source: projects, with country codes, with country names, percent."""
    t = _target(spark, data_dir)
    def filled(c):
        return F.col(c).isNotNull() & (strip(F.col(c)) != "")
    out = t.groupBy("programmesource").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(filled("org_countries")).alias("with_codes"),
        F.count_if(filled("org_country_names")).alias("with_names"))
    return out.withColumn("pct", 100.0 * F.col("with_names") / F.col("projects"))


def multivalue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list column: populated cells, multi-valued cells and an example."""
    return profile.multivalue_profile(_target(spark, data_dir))


def split_multivalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every list cell, with its position."""
    return profile.split_list_cells(_target(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the loaded table in order, with type and nullability."""
    return describe(spark, _target(spark, data_dir).schema)


def describe(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: ordinal, column name, lower-case type, nullable."""
    rows = [(i + 1, f.name, profile.type_name(f.dataType), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected output columns present or missing, and extra actual columns."""
    return schema_check(spark, _target(spark, data_dir).columns)


def schema_check(spark: SparkSession, actual_columns, expected=OUTPUT_COLUMNS) -> DataFrame:
    actual_lower = {c.lower() for c in actual_columns}
    expected_lower = {c.lower() for c in expected}
    rows = [(c, "present" if c.lower() in actual_lower else "missing") for c in expected]
    rows += [(c, "extra") for c in actual_columns
             if c.lower() not in expected_lower and c.lower() not in AUDIT_COLUMNS]
    df = spark.createDataFrame(rows, "column_name string, status string")
    passed = F.count_if(F.col("status") == "missing").over(Window.partitionBy()) == 0
    return df.select("column_name", "status", passed.alias("passed"))


def value_text(df: DataFrame, name: str):
    """A column's values as text: dates ISO, doubles shortest round-trip, others cast."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    if isinstance(dtype, T.TimestampType):
        return c.cast("string")
    return c.cast("string")


def sample_values(spark: SparkSession, data_dir: str, k: int = 3, width: int = 100) -> DataFrame:
    """The first ``k`` non-NULL values of each column in id order, cut to ``width``."""
    t = _target(spark, data_dir)
    long = t.select(F.col("id").alias("_order"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_text(t, c).alias("value")) for c in t.columns])))
    long = long.where(F.col("value").isNotNull())
    # Partial top-k: Spark keeps at most k rows per column in each task before the shuffle.
    w = Window.partitionBy("column_name").orderBy(F.col("_order"))
    ranked = long.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    cut = F.when(F.length("value") > width, F.concat(F.substring("value", 1, width), F.lit("..."))).otherwise(
        F.col("value"))
    return ranked.select("column_name", F.col("position").cast("int"), cut.alias("value"))


def payload_audit(spark: SparkSession, data_dir: str, max_chars: int = 1_000_000) -> DataFrame:
    """Cells that would break a JSON load: NUL characters, non-finite numbers, over-long text."""
    t = _target(spark, data_dir)
    checks = []
    for f in t.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            checks.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("nul_byte").alias("issue"),
                                   c.contains("\x00").alias("bad"), F.length(c).cast("bigint").alias("length")))
            checks.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("too_long").alias("issue"),
                                   (F.length(c) > max_chars).alias("bad"), F.length(c).cast("bigint").alias("length")))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            checks.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("non_finite").alias("issue"),
                                   (F.isnan(c) | (F.abs(c) == float("inf"))).alias("bad"),
                                   F.lit(None).cast("bigint").alias("length")))
    long = t.select("id", F.inline(F.filter(F.array(*checks), lambda x: F.coalesce(x["bad"], F.lit(False)))))
    return long.select("id", "column_name", "issue", "length")


def sanitize(df: DataFrame) -> DataFrame:
    """Every cell safe to serialise: text cleaned, non-finite doubles NULL,
    dates as 'YYYY-MM-DD', timestamps as their UTC date."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(clean_text(c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(utc_date_text(c).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                        else F.to_date(c).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(c.cast("int").alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return df.select(*cols)


def sanitize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded table with every cell made safe to serialise."""
    return sanitize(_target(spark, data_dir))


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load verdict: columns present, not empty, lists readable, acknowledged rows present."""
    t = _target(spark, data_dir)
    attempts = read_table(spark, data_dir, "load_attempts")
    lower = {c.lower() for c in t.columns}
    missing = [c for c in OUTPUT_COLUMNS if c not in lower]
    cols_row = spark.createDataFrame(
        [("columns_present", not missing, "missing: " + ", ".join(missing) if missing else "all present")],
        "check string, passed boolean, detail string")
    lists = [c for c in LIST_COLUMNS if c in t.columns]
    bad_cell = F.lit(False)
    for c in lists:
        cell = F.col(c)
        bad = cell.isNotNull() & (cell != "") & F.exists(F.split(cell, r"\|"), lambda x: strip(x) == "")
        bad_cell = bad_cell | F.coalesce(bad, F.lit(False))
    stats = t.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad_cell).alias("bad"))
    acked = attempts.where(F.col("status_code").isin(*SUCCESS_CODES)).select("id").distinct()
    lost = acked.join(t.select("id"), "id", "left_anti").agg(F.count(F.lit(1)).alias("lost"))
    checks = stats.crossJoin(lost).select(F.inline(F.array(
        F.struct(F.lit("not_empty").alias("check"), (F.col("n") > 0).alias("passed"),
                 F.concat(F.col("n").cast("string"), F.lit(" rows")).alias("detail")),
        F.struct(F.lit("lists_readable").alias("check"), (F.col("bad") == 0).alias("passed"),
                 F.concat(F.col("bad").cast("string"), F.lit(" unreadable rows")).alias("detail")),
        F.struct(F.lit("acknowledged_present").alias("check"), (F.col("lost") == 0).alias("passed"),
                 F.concat(F.col("lost").cast("string"), F.lit(" acknowledged ids missing")).alias("detail")),
    )))
    return cols_row.unionByName(checks)
