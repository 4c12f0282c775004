"""Test that shards are complete, balanced, stratified by source and deterministic."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabflow.llm import corpus, queries
from tabflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.plain_draws import uniform
from tests.support.compare import rows


def collect_and_check_shards(assigned, n_shards):
    """Assert contiguous slots and balanced shards, then return each shard's rows in slot order."""
    shards = defaultdict(list)
    for row in sorted(assigned, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row)
    sizes = [len(shards[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    return [shards[shard] for shard in range(n_shards)]


def test_shards_and_slot_ranges_preserve_source_proportions(spark):
    source_counts = {"hot": 1200, "warm": 601, "cold": 40, None: 160}
    input_rows = [
        (i, "text", source)
        for i, source in enumerate(Counter(source_counts).elements())
    ]
    docs = documents(spark, input_rows)
    assigned = assign_shards(docs, 7).collect()
    for shard in collect_and_check_shards(assigned, 7):
        for segment in (shard, shard[:50], shard[100:180]):
            actual, fraction = Counter(row.source for row in segment), len(
                segment
            ) / len(input_rows)
            assert all(
                abs(actual[source] - n * fraction) < 3
                for source, n in source_counts.items()
            )
        ids = [row.doc_id for row in shard if row.source == "hot"]
        assert ids != sorted(ids)

    assert rows(assign_shards(docs.repartition(5), 7)) == Counter(map(tuple, assigned))
    assert rows(assign_shards(docs, 7, seed=1)) != Counter(map(tuple, assigned))


def test_slots_match_global_sort_by_fractional_rank(spark):
    input_rows = [
        (i * i, "", ["hot", "hot", "warm", None, f"rare{i % 9}"][i % 5])
        for i in range(703)
    ]
    fractional_ranks = {}
    for source in {row[2] for row in input_rows}:
        ids = [doc_id for doc_id, _, doc_source in input_rows if doc_source == source]
        ids.sort(key=lambda doc_id: uniform(3, "rank", doc_id, doc_id, 0))
        phase = uniform(3, "phase", source)
        fractional_ranks |= {
            doc_id: (rank + phase) / len(ids) for rank, doc_id in enumerate(ids)
        }
    expected = [[] for _ in range(6)]
    for pos, doc_id in enumerate(sorted(fractional_ranks, key=fractional_ranks.get)):
        expected[pos * 6 // len(input_rows)].append(doc_id)
    shards = collect_and_check_shards(
        assign_shards(documents(spark, input_rows), 6, seed=3).collect(), 6
    )
    assert [[row.doc_id for row in shard] for shard in shards] == expected


def test_edge_case_rows_are_assigned_slots_and_round_trip_through_parquet(
    odd_docs, tmp_path
):
    assigned = assign_shards(odd_docs, 4)
    shards = collect_and_check_shards(assigned.collect(), 4)
    assert rows(assigned, "doc_id", "text", "source") == Counter(make_edge_case_rows())
    assert sorted(assigned.columns) == sorted(odd_docs.columns)

    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=2)
    files = sorted(tmp_path.glob("shards/shard=*/slots_from=*/*.parquet"))
    stored = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert stored == [row.text for shard in shards for row in shard]


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(
        session, [(None, "flood")] * 600 + [(i, "text") for i in range(100)]
    )
    expected = rows(assign_shards(docs, 4))

    monkeypatch.setattr(corpus, "_COPIES_PER_TASK", 10)
    assigned = assign_shards(docs, 4).select("*", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in assigned) == expected
    assert max(Counter(row[-1] for row in assigned).values()) < 200


def test_fewer_rows_than_shards(spark, no_docs):
    collect_and_check_shards(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), 8).collect(), 8
    )
    assert assign_shards(no_docs, 8).collect() == []


def test_sample_manifest(spark, sample_dir, sample_rows):
    manifest = queries.stratified_shards(spark, sample_dir).collect()
    collect_and_check_shards(manifest, 8)
    assert Counter((*row[:4], row.grown_shard) for row in manifest) == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in sample_rows
    )
