"""Test that CSV parsing is independent of split boundaries and does not shuffle lines."""

import re
from collections import Counter
from random import Random

import pytest

from tabflow.settings import MAX_FILE_BYTES
from tabflow.sources import csv_ranges
from tabflow.sources.csv_files import CsvFiles, parse_header
from tests.support.compare import rows
from tests.support.running import configured


def parse_reference_records(text: str) -> list[tuple[str, ...]]:
    """Parse CSV text character by character and return the fields of each record."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = []
    pos = 0
    while pos < len(text):
        end = pos + 1
        while end < len(text) and (text[end] != '"' or text[end + 1] == '"'):
            end += 1 + (text[end] == '"')
        is_quoted = text[pos] == '"' and text.startswith(('",', '"\n', '"\r\n'), end)
        delimiter = re.compile(",|\r?\n").search(text, end if is_quoted else pos)
        unescaped = text[pos + 1 : end].replace('""', '"')
        fields.append(unescaped if is_quoted else text[pos : delimiter.start()])
        pos = delimiter.end()
        if delimiter[0] != ",":
            records += [tuple(fields)] if fields != [""] or is_quoted else []
            fields = []
    return records


@pytest.fixture(scope="module")
def random_files(tmp_path_factory):
    # Synthetic files that are deliberately malformed.
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("random")
    fragments = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 45)) for n in range(700)]
    texts += [f"\ufeff{text}" for text in texts[:45]] + [
        'a,b\n"yy\r\ny\n", " ,"',
        "\n" * 40 + "a",
    ]
    for i, text in enumerate(texts):
        (data_dir / f"{i}.csv").write_bytes(text.encode())
    return data_dir, texts


@pytest.mark.parametrize("split_bytes", [2, 7, 30, 10**6])
def test_records_match_reference_for_any_split_size(spark, random_files, split_bytes):
    data_dir, texts = random_files
    with configured(spark, {MAX_FILE_BYTES: split_bytes}):
        files = CsvFiles(spark, str(data_dir))
    expected = {
        f"file:{data_dir}/{i}.csv": parse_reference_records(text)
        for i, text in enumerate(texts)
    }

    headers = Counter(
        (path, names and tuple(names)) for path, names in files.headers().collect()
    )
    assert headers == Counter(
        (path, next(iter(records), None)) for path, records in expected.items()
    )
    actual = files.records([]).select("path", "record_no", "fields").collect()
    assert Counter(
        (path, record_no, tuple(fields)) for path, record_no, fields in actual
    ) == Counter(
        (path, *record)
        for path, records in expected.items()
        for record in enumerate(records[1:], 1)
    )


def test_parse_header_matches_reference_on_content_column(spark, random_files):
    contents = spark.createDataFrame(zip(random_files[1]), "content string")
    for text, header in contents.select(
        "content", parse_header(contents.content)
    ).collect():
        assert (header and tuple(header)) == next(
            iter(parse_reference_records(text)), None
        )


def test_unclosed_quote_does_not_corrupt_other_records(tmp_path):
    records = [b'1,"open', b"2,b", b'3,"c\nd"']
    length = (tmp_path / "facts.csv").write_bytes(b"\n".join(records))
    assert (
        csv_ranges.read_records(f"file:{tmp_path}/facts.csv", 0, length).to_pylist()
        == records
    )


def test_shuffles_only_one_summary_per_split(spark, tmp_path, capsys):
    path = tmp_path / "large.csv"
    path.write_text("label,value\n" + '"two\nlines",5\n' * 5000)
    with configured(spark, {MAX_FILE_BYTES: 1000}):
        CsvFiles(spark, str(path)).records(["label"]).explain()
    assert not re.search("Exchange|Sort|Window|Join", capsys.readouterr().out)

    listing = spark.createDataFrame(
        [(f"file:{path}", 70_012)], "path string, length long"
    )
    ranges = csv_ranges.compute_record_ranges(listing, 1000, n_tasks=4)
    sizes = rows(ranges.selectExpr("end - start"))
    assert sizes.total() == 70 and max(sizes) < (1015,)


def test_reads_header_of_any_length_without_full_scan(tmp_path, monkeypatch):
    original_read, read_sizes = csv_ranges._read, []

    def spy_read(path, start, end):
        read_sizes.append(end - start)
        return original_read(path, start, end)

    monkeypatch.setattr(csv_ranges, "_read", spy_read)
    for header in (b"year,value", b'year,"%b"' % (b"a long\nname " * 2000)):
        length = (tmp_path / "facts.csv").write_bytes(
            b"\n%b\r\n" % header + b"2020,5\n" * 10**5
        )
        assert (
            csv_ranges.read_first_record(f"file:{tmp_path}/facts.csv", 0, length)
            == header
        )
    assert read_sizes == [4096, 4096, 32768]
