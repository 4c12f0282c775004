"""Tests that executors list file paths and sizes in a single pass, in bounded batches."""

import os
from pathlib import Path

import pyarrow as pa
from pyarrow import fs as arrow_fs

from tabflow.sources import folders
from tabflow.sources.folders import Listing, find_files, list_files
from tests.support.compare import multiset, rows


def make_files(folder: Path, sizes: dict[str, int]) -> None:
    for path, size in sizes.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"1" * size)


def bounds(listing: Listing) -> tuple[int, int, int]:
    return listing.n_files, listing.n_bytes, listing.longest


def walk_folder(folder: Path, extension: str | None):
    return folders._walk_folders(
        f"file:{folder}", extension, 100, [pa.record_batch({"path": [""]})]
    )


def test_large_folder_is_listed_by_multiple_tasks(spark, tmp_path):
    size_by_name = {"empty": 0, "x y": 2}
    sizes = {
        f"{a}/{b}/{name}": size_by_name[name]
        for a in "abc"
        for b in "de"
        for name in size_by_name
    }
    make_files(tmp_path, sizes := sizes | {"top": 5})
    listing = list_files(spark, str(tmp_path), entries_per_task=2)
    assert rows(listing.files, "path", "length") == multiset(*sizes.items())
    assert listing.files.rdd.getNumPartitions() > 3
    assert bounds(listing) == (13, 17, 5)


def test_find_files_returns_only_matching_files_with_sizes(spark, tmp_path):
    expected_sizes = {"a.csv": 3, "sub/é.csv": 7, "table.csv/part-0.csv": 0}
    make_files(
        tmp_path,
        expected_sizes | dict.fromkeys(["b.txt", ".c.csv", "sub/_old/d.csv"], 99),
    )
    listing = find_files(spark, str(tmp_path), "csv")
    assert rows(listing.files, "path", "length") == multiset(*expected_sizes.items())
    assert bounds(listing) == (3, 10, 7)
    assert bounds(find_files(spark, f"{tmp_path}/b.txt", "csv")) == (1, 99, 99)
    empty_listing = find_files(spark, str(tmp_path), "xlsx")
    assert bounds(empty_listing) == (0, 0, 0) and empty_listing.n_tasks() == 1


def test_hidden_folders_are_not_scanned(tmp_path, monkeypatch):
    make_files(tmp_path, {"_replaced/run/a.csv": 1, "new/b.csv": 1})
    scanned, original_scandir = [], os.scandir
    with monkeypatch.context() as patch:
        patch.setattr(
            os,
            "scandir",
            lambda folder: scanned.append(folder) or original_scandir(folder),
        )
        list(walk_folder(tmp_path, "csv"))
    assert list(map(Path, scanned)) == [tmp_path, tmp_path / "new"]


def test_flat_folder_listing_yields_batches_lazily(tmp_path, monkeypatch):
    entries = ((f"{i}.csv", 1) for i in range(10**6))
    monkeypatch.setattr(folders, "_children", lambda filesystem, folder: entries)
    assert len(next(walk_folder(tmp_path, "csv"))) == 2000 and next(entries) == (
        "2000.csv",
        1,
    )


def test_local_and_other_filesystems_return_same_listing(tmp_path):
    make_files(tmp_path, {"site/a": 2, "site/empty": 0, "site/sub/b": 1})
    local_fs = arrow_fs.LocalFileSystem()
    subtree_fs = arrow_fs.SubTreeFileSystem(str(tmp_path), local_fs)
    expected = {"a": 2, "empty": 0, "sub": None}
    assert dict(folders._children(local_fs, f"{tmp_path}/site")) == expected
    assert dict(folders._children(subtree_fs, "site")) == expected


def test_task_count_scales_with_bytes_and_is_capped_by_split_count(spark):
    listing = Listing(spark.range(0), n_files=3, n_bytes=1 << 40, longest=1 << 39)
    assert listing.n_tasks() == 3
    assert listing.n_tasks(split_bytes=8 << 20) == 1 << 16
