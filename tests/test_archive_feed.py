"""Archives that arrive one by one, in any order and again after a stop."""

import json
import zipfile

import pytest

from keelson.streaming.archive_feed import archive_stream, follow_archives


def deliver(folder, name, ids, cut=False):
    """A made-up delivery for the test."""
    folder.mkdir(exist_ok=True)
    with zipfile.ZipFile(folder / "new.part", "w") as z:
        z.writestr("project.json", json.dumps([{"id": i, "name": "not a project field"} for i in ids]))
    data = (folder / "new.part").read_bytes()
    (folder / "new.part").unlink()
    (folder / name).write_bytes(data[:len(data) // 2] if cut else data)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_order_restart_and_repeats_change_nothing(spark, tmp_path, order):
    programmes = spark.createDataFrame([("A", "a.zip"), ("B", "b.zip")], "source string, archive_name string")
    arrivals = [("1-a.zip", "12", False), ("2-a.zip", "34", False), ("1-b.zip", "5", False), ("2-b.zip", "67", True)]
    feed, root = tmp_path / "in", f"{tmp_path}/feed"
    for half in (order[:2], order[2:]):
        for i in half:
            deliver(feed, *arrivals[i])
        found = follow_archives(archive_stream(spark, str(feed), 1), programmes, root)
    want = [("A", "3", None, 2), ("A", "4", None, 2), ("B", "5", None, 1)]
    assert sorted((r["source"], r["id"], r["name"], r["delivery"]) for r in found.collect()) == want
    again = follow_archives(archive_stream(spark, str(feed)), programmes, root)
    assert again.count() == 3
    problems = spark.read.option("recursiveFileLookup", True).json(f"{root}/problems").collect()
    assert {r["archive"].rsplit("/", 1)[-1] for r in problems} == {"2-b.zip"}
