"""Local folders are listed as they are on disk."""

import datetime as dt
import os

from booksmith.operators.manifests import match_manifests
from booksmith.sources.listings import list_folders


def test_every_file_is_listed(spark, tmp_path):
    names = ["a.txt", "_hidden.xlsx", ".dot", "é [1] %20?.csv", " space ", "A.txt"]
    for folder in (".", "books", "books/2024 [old]", "_more"):
        (tmp_path / folder).mkdir(exist_ok=True)
        for i, name in enumerate(names):
            (tmp_path / folder / name).write_text("x" * i)
            os.utime(tmp_path / folder / name, ns=(0, 1_700_000_000_123_456_789 + i * 10**9))
    (tmp_path / "empty").mkdir()
    expected = {(folder, name, dt.datetime(2023, 11, 14, 22, 13, 20, 123_000) + dt.timedelta(seconds=i), i)
                for folder in (".", "books", "books/2024 [old]", "_more") for i, name in enumerate(names)}
    for path in (str(tmp_path), tmp_path.as_uri()):
        rows = [tuple(r) for r in list_folders(spark, path).collect()]
        assert len(rows) == len(expected) and set(rows) == expected
    assert list_folders(spark, str(tmp_path / "empty")).collect() == []
    cloud = spark.createDataFrame([("1", "books", "_hidden.xlsx", "2024-01-01T00:00:00Z", False)], "file_id string, folder_id string, title string, modified_date string, trashed boolean")
    assert match_manifests(cloud, list_folders(spark, str(tmp_path))).count() == 1


def test_many_folders_share_tasks(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}").mkdir()
        (tmp_path / f"{i}" / "file").touch()
    listed = list_folders(spark, str(tmp_path))
    assert {r.folder_id for r in listed.collect()} == {f"{i}" for i in range(300)} and listed.count() == 300
    assert listed.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism + 1
