"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io
import re

from keelson.plans import cleaning, projects, quality


def plan_text(df) -> str:
    """The formatted physical plan, which lists each scan's read schema."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rollup_combines_before_shuffle_and_prunes(spark, data_dir):
    df = projects.rollup_organizations(spark, data_dir)
    text = df._jdf.queryExecution().toString()
    assert "partial_min" in text
    assert "StringEndsWith(member,.json)" in text
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(df))
    assert schemas and all("ecContribution" not in s for s in schemas)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_cleaning_jobs_have_no_python(spark, data_dir):
    for job in (cleaning.canonical_ids, cleaning.clean_text, cleaning.coerce_dates, projects.normalize_projects,
                quality.completeness):
        text = job(spark, data_dir)._jdf.queryExecution().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_dedup_is_an_aggregate_not_a_sort(spark, data_dir):
    text = cleaning.dedup_keep_first(spark, data_dir)._jdf.queryExecution().toString()
    assert "partial_min" in text
    assert "Window" not in text


def test_scale_settings_grow_with_input():
    from keelson.session import scale_settings
    small = scale_settings(10 * 1024 * 1024, 8)
    huge = scale_settings(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 100_000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
