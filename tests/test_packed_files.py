"""Compressed CSV files are read in splits and match plain CSV; corrupt files are quarantined."""

import bz2
import gzip
from collections import Counter

import pyarrow as pa
import pytest

from tabflow.plans.summary import summarise_tables
from tabflow.settings import MAX_FILE_BYTES
from tabflow.sources import folders, unpacking
from tabflow.sources.fact_files import FactFiles, malformed, well_formed
from tests.support.compare import multiset, read_json_records, rows
from tests.support.running import configured

RECORDS = (b'"North,\nfar",2020,%d\r\n' % value for value in range(300))
CONTENT = b"province_territory,year,value\r\n" + b"".join(RECORDS)


def test_all_codecs_match_plain_csv_and_read_in_parallel(spark, tmp_path):
    files = {
        "1_pr.csv": CONTENT,
        "1_pr.csv.gz": gzip.compress(CONTENT),
        "2_pr.csv.gz": gzip.compress(CONTENT[:1001]) + gzip.compress(CONTENT[1001:]),
        "3_pr.csv.bz2": bz2.compress(CONTENT),
        "4_pr.csv.zst": pa.compress(CONTENT, "zstd", asbytes=True),
        "5_pr.csv.gz": gzip.compress(b""),
        "6_pr.tar.gz": gzip.compress(CONTENT),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    with configured(spark, {MAX_FILE_BYTES: 500}):
        records_df = FactFiles(spark, str(tmp_path)).records()
    columns = (
        "release_id",
        "province_territory",
        "value",
        "spark_partition_id() AS task",
    )
    actual = records_df.selectExpr(*columns).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (release_id, "North,\nfar", value)
        for release_id in (1, 2, 3, 4)
        for value in range(300)
    )
    assert len({row.task for row in actual if row.release_id == 2}) > 1


def test_corrupt_files_yield_no_facts_and_are_reported_with_reason(spark, tmp_path):
    # Synthetic, deliberately corrupt files.
    (tmp_path / "1_pr.csv.gz").write_bytes(gzip.compress(CONTENT)[:-200])
    (tmp_path / "2_pr.csv.zst").write_bytes(CONTENT)
    (tmp_path / "3_hc.csv.gz").write_bytes(gzip.compress(CONTENT))
    files = FactFiles(spark, str(tmp_path))
    corrupt_names = ["1_pr.csv.gz", "2_pr.csv.zst"]
    assert rows(well_formed(files.records()), "release_id") == {(3,): 300}
    for errors in (malformed(files.records()).collect(), files.unchartable().collect()):
        assert sorted(row.file for row in errors) == corrupt_names
        assert all(
            row.reason.startswith("the file cannot be unpacked") for row in errors
        )
    assert rows(files.recoveries(), "reason", "recovered") == {("damaged", False): 2}


def test_compressed_tables_are_summarised(spark, tmp_path):
    (tmp_path / "facts_imp.csv.gz").write_bytes(gzip.compress(CONTENT))
    (tmp_path / "facts_tfw.csv.bz2").write_bytes(bz2.compress(CONTENT)[:-20])
    summary_df = summarise_tables(spark, str(tmp_path), str(tmp_path))
    assert rows(summary_df) == multiset((0, "imp", 2020, sum(range(300))))
    (quarantined,) = read_json_records(tmp_path / "quarantine/facts_tfw_records.json")
    assert quarantined["path"].endswith("/facts_tfw.csv.bz2")


def test_storage_error_is_not_treated_as_file_corruption(tmp_path, monkeypatch):
    def raise_fetch_error(reader, buffer):
        raise folders.FetchError("timed out")

    (tmp_path / "facts.csv.gz").write_bytes(gzip.compress(CONTENT))
    monkeypatch.setattr(folders._StorageReader, "readinto", raise_fetch_error)
    with pytest.raises(folders.FetchError):
        unpacking._decompress_file(
            f"file:{tmp_path}/facts.csv.gz", f"file:{tmp_path}/copy"
        )
