"""Loads that start from what earlier ones left: checkpoints and versioned tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from keelson.operators import versioned
from keelson.plans import loads

COLUMNS = ["id", "programmesource", "title", "cost"]
LAYOUT = "id string, programmesource string, title string, cost double"


def files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(f"{root}/data") for f in names if f.endswith(".parquet")}


@pytest.fixture
def table(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = [(str(i), "AB"[i % 2], "t", float("nan") if i % 3 else None) for i in range(200)]
    versioned.create_versioned(spark.createDataFrame(rows, LAYOUT).withColumn("note", F.lit("n")), root, buckets=16)

    def sync(changes):
        return versioned.sync(spark.createDataFrame(changes, LAYOUT), root, columns=COLUMNS, buckets=16)
    return root, rows, sync


def rows_of(spark, root, version=None):
    return {r["id"]: r.asDict() for r in versioned.read_version(spark, root, version).collect()}


def printed(rows):
    """Rows as text, in which NaN equals NaN."""
    return {key: str(row) for key, row in rows.items()}


def test_sync_inserts_updates_withdraws_and_returns(spark, table):
    root, rows, sync = table
    only_a = [r for r in rows if r[1] == "A"]
    assert sync(only_a[1:] + [("new", "A", None, 1.0), (None, "A", "x", 2.0)]) == 1
    now = rows_of(spark, root)
    assert len(now) == 201 and {i for i, r in now.items() if r["withdrawn"]} == {"0"}
    assert {i for i, r in now.items() if r["changed_by"] == 1} == {"0", "new"} and now["1"]["note"] == "n"
    sync([("0", "A", "t", None), *[(i, s, "changed" if i == "2" else t, c) for i, s, t, c in only_a[1:]]])
    now = rows_of(spark, root)
    assert {i for i, r in now.items() if r["changed_by"] == 2} == {"0", "2", "new"}
    assert (now["0"]["withdrawn"], now["2"]["title"], now["new"]["withdrawn"]) == (False, "changed", True)
    assert "new" not in rows_of(spark, root, 0)


def test_repeating_a_sync_writes_and_changes_nothing(spark, table):
    root, rows, sync = table
    sync(rows[:50])
    before, held = rows_of(spark, root), files(root)
    sync(rows[:50])
    assert printed(rows_of(spark, root)) == printed(before)
    assert files(root) == held


def test_a_small_change_leaves_other_buckets_alone(spark, table):
    root, rows, sync = table
    before = versioned.bucket_folders(spark, root, 0)
    sync([("7", "B", "other", None), *[r for r in rows if r[0] != "7"]])
    after = versioned.bucket_folders(spark, root, 1)
    assert len([b for b in before if before[b] != after[b]]) == 1 and len(before) == 16


def test_a_load_that_dies_before_it_is_published_changes_nothing(spark, table, monkeypatch):
    root, rows, sync = table
    before = printed(rows_of(spark, root))

    def die(*args):
        raise RuntimeError("killed for the test")
    with monkeypatch.context() as m:
        m.setattr(versioned, "publish", die)
        with pytest.raises(RuntimeError):
            sync(rows[:10])
    assert printed(rows_of(spark, root)) == before
    assert sync(rows[:10]) == 1


def test_a_reload_reads_no_record_table(spark, small_dir, tmp_path):
    data = str(tmp_path / "tables")
    shutil.copytree(small_dir, data)
    # The copy of a read-only folder is read-only too.
    os.chmod(data, 0o700)
    with pytest.raises(LookupError):
        loads.reload_from_checkpoint(spark, data)
    first = loads.json_archive_load(spark, data)
    kept = sorted(map(str, first.collect()))
    # A later checkpoint without its success marker is one that a stopped run left behind.
    unfinished = loads.checkpoint_catalogue(spark, data) + "/99999999T000000"
    spark.range(1).write.parquet(unfinished)
    os.remove(unfinished.removeprefix("file:") + "/_SUCCESS")
    for name in os.listdir(data):
        if name != "target_projects.parquet":
            os.remove(os.path.join(data, name))
    assert sorted(map(str, loads.reload_from_checkpoint(spark, data).collect())) == kept


def test_the_record_with_the_largest_number_wins_among_csv_programmes(spark, small_dir, tmp_path):
    """Two made-up CSV programmes deliver the same project."""
    for name in ("org_records", "topic_records", "vocab_records", "link_records", "programmes"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    records = spark.read.parquet(f"{small_dir}/project_records.parquet").limit(1).select("*")
    one = records.withColumns({"member": F.lit("project.csv"), "id": F.lit("0"), "projectID": F.lit("77")})
    rows = one.withColumns({"rec_no": F.lit(10).cast("long"), "source": F.lit("DELTA")}).unionByName(
        one.withColumns({"rec_no": F.lit(20).cast("long"), "source": F.lit("AURORA")}))
    rows.write.parquet(str(tmp_path / "project_records.parquet"))
    assert [(r["id"], r["programmesource"]) for r in loads.csv_projects(spark, str(tmp_path)).collect()] == [("0", "AURORA")]


def test_row_digests_tell_rows_apart_as_the_sync_does(spark):
    # Made-up rows for the test.
    rows = [(1, "a", None, 0.0), (1, "a", None, -0.0), (2, None, "a", 0.0), (3, "a", "", 0.0), (4, "a", None, None), (5, "a", None, float("nan")), (5, "a", None, float("nan"))]
    df = spark.createDataFrame(rows, "n int, x string, y string, z double")
    found = df.select("n", versioned.row_digest(df, ("x", "y", "z")).alias("digest")).distinct().collect()
    assert sorted(r["n"] for r in found) == [1, 2, 3, 4, 5] and len({r["digest"] for r in found}) == 5
