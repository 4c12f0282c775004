"""Test source mixing: target allocation, the splitting tree and block contents."""

import math
from collections import Counter, defaultdict
from itertools import batched

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import mixing, presets, queries, splitting_tree
from tabflow.llm.mixing import Mixture, MixtureConfig, allocate_capped_targets
from tabflow.llm.splitting_tree import hypergeometric, permute, split_quotas
from tests.llm.corpora import documents, make_edge_case_rows, split_on_whitespace
from tests.llm.plain_draws import spark_hash, uniform
from tests.support.compare import rows


def assert_targets_are_met(usage, input_rows):
    sizes = Counter(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in input_rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == sizes
    by_source = defaultdict(list)
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
    targets = {
        source: source_rows[0].target for source, source_rows in by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))
    return targets


def test_excess_is_redistributed_until_targets_are_within_caps(spark):
    sources = spark.createDataFrame(
        zip([1, 2, 3, 0], [900, 36, 30, 900]), "weight int, cap int"
    )
    assert [row.target for row in allocate_capped_targets(sources, 100).collect()] == [
        34,
        36,
        30,
        0,
    ]
    assert [row.target for row in allocate_capped_targets(sources, 5000).collect()] == [
        900,
        36,
        30,
        0,
    ]


def test_samples_follow_multivariate_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    samples = Counter(tuple(hypergeometric(counts, 4, rng)) for _ in range(20_000))
    for sample, frequency in samples.items():
        expected_prob = math.prod(map(math.comb, counts, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and frequency / 20_000 == pytest.approx(
            expected_prob, abs=0.01
        )


def test_split_quotas_is_exact_for_billions_of_blocks():
    quotas = np.array([9_000_000_000, 0, 3, 2_000_000_001])
    sizes = [2_200_000_001] * 4
    allocated = np.zeros((5, 4), np.int64)
    for shard, sources, counts in split_quotas(quotas, [*sizes, 2_200_000_000], 0):
        allocated[shard, sources] = counts
    assert (allocated.sum(axis=0) == quotas).all() and allocated.sum(axis=1)[
        :4
    ].tolist() == sizes


def permutation(size: int, key: int) -> list[int]:
    return permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()


def test_permutation_contains_each_index_once():
    for size in (0, 1, 2, 5, 64, 1000):
        assert sorted(permutation(size, 7)) == list(range(size))
    assert permutation(64, 7) != permutation(64, 8)


def expected_sampled_blocks(input_rows, source, target: int, width: int) -> list[tuple]:
    """Return a source's sampled blocks, each as a tuple with one document ID per word."""
    source_docs = [
        (doc_id, len(text.split()))
        for doc_id, text, doc_source in input_rows
        if doc_source == source
    ]
    source_docs.sort(key=lambda doc: uniform(0, "stream", doc[0], doc[0], 0))
    word_doc_ids = [doc_id for doc_id, size in source_docs for _ in range(size)]
    by_epoch, sampled = defaultdict(list), []
    for index, block in enumerate(
        batched(word_doc_ids * math.ceil(target / len(word_doc_ids)), width)
    ):
        by_epoch[index * width // len(word_doc_ids)].append(block)
    for epoch, (*blocks, last) in by_epoch.items():
        order = permutation(len(blocks), spark_hash(0, source, epoch))
        sampled += [*(blocks[index] for index in order), last]
    return [
        block[:remaining] for block, remaining in zip(sampled, range(target, 0, -width))
    ]


def expected_usage(input_rows, targets, width: int, n_shards: int) -> Counter:
    blocks = {
        name: expected_sampled_blocks(input_rows, name, round(size), width)
        for name, size in targets.items()
    }
    buckets = defaultdict(list)
    for source in sorted(filter(blocks.get, blocks)):
        buckets[spark_hash(None, source) % (math.isqrt(len(targets)) + 1)].append(
            source
        )
    buckets = dict(sorted(buckets.items()))
    totals = np.array(
        [sum(len(blocks[source]) for source in bucket) for bucket in buckets.values()]
    )
    capacities = defaultdict(dict)
    sizes = np.diff(totals.sum() * np.arange(n_shards + 1) // n_shards)
    for shard, indices, counts in split_quotas(totals, sizes, 0, 0):
        for index, count in zip(indices, counts):
            capacities[list(buckets)[index]][shard] = count

    shards = defaultdict(list)
    for bucket, sources in buckets.items():
        quotas = np.array([len(blocks[source]) for source in sources])
        for leaf, indices, counts in split_quotas(
            quotas, list(capacities[bucket].values()), 0, bucket + 1
        ):
            for index in np.repeat(indices, counts):
                for doc_id in blocks[sources[index]].pop(0):
                    shards[doc_id].append(list(capacities[bucket])[leaf])
    return Counter(
        (i, len(shards[i]), *sorted(set(shards[i]))) for i, _, _ in input_rows
    )


def test_usage_is_determined_by_splitting_tree_and_block_permutation(
    spark, monkeypatch
):
    input_rows = [
        (i, "word " * (i * 7 % 45), "aaabbcdeefg"[i % 11]) for i in range(300)
    ]
    weights = dict(zip("abcdef", [1, 2, 9, 1.5, 0.3, 2]))
    docs = documents(spark, input_rows)
    config = MixtureConfig(weights, block_words=32, n_shards=5)

    def collect_usage(mixture):
        usage = mixture.usage().collect()
        targets = {row.source: row.target for row in usage}
        return Counter((row.doc_id, row.taken, *row.shards) for row in usage), targets

    mixture = Mixture(docs, config)
    actual, targets = collect_usage(mixture)
    assert actual == expected_usage(input_rows, targets, 32, 5)

    with monkeypatch.context() as patch:
        patch.setattr(mixing, "permuted", lambda index, size, key: index)
        unshuffled = Mixture(docs, config)
    assert {row[:2] for row in collect_usage(unshuffled)[0]} != {
        row[:2] for row in actual
    }
    assert rows(unshuffled.documents(), "doc_id") != rows(mixture.documents(), "doc_id")

    def sample_in_order(counts, n_samples, rng):
        return np.diff(np.minimum(np.cumsum(counts), n_samples), prepend=0)

    monkeypatch.setattr(splitting_tree, "hypergeometric", sample_in_order)
    assert collect_usage(Mixture(docs, config))[0] != actual


def test_high_cardinality_sources_are_not_collected_to_driver(spark, monkeypatch):
    source_expr = "IF(id % 3 = 0, 'hot', format_string('%07d.example', id)) AS source"
    docs = spark.range(300_003).selectExpr(
        "id AS doc_id", "'a b c' AS text", source_expr
    )
    original_collect = type(docs).collect

    def collect_at_most_one_row(df):
        collected = original_collect(df)
        assert len(collected) <= 1
        return collected

    monkeypatch.setattr(type(docs), "collect", collect_at_most_one_row)
    usage = Mixture(docs, presets.build_cyclic_mixture_config(docs)).usage()
    sources = usage.groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    stats = sources.selectExpr(
        "count(*)", "sum(target)", "max(abs(taken - target)) <= 0.5"
    )
    assert stats.first() == (200_003, pytest.approx(900_009), True)


def test_blocks_contain_exactly_the_sampled_words(spark):
    input_rows = [
        (i, " ".join(f"{i}.{j}" for j in range(i % 37)), "aabbbc"[i % 6])
        for i in range(200)
    ]
    docs = documents(spark, input_rows)
    config = MixtureConfig({"a": 5, "b": 1}, block_words=16, n_shards=3)
    mixture = Mixture(docs, config)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    targets = assert_targets_are_met(usage, input_rows)
    assert (targets["a"], targets["c"]) == (pytest.approx(5 * targets["b"]), 0)

    words = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(".")[0]) for word in words.elements())
    assert words_per_doc == +Counter({row.doc_id: row.taken for row in usage})
    assert max(words.values()) == 3
    assert sum(len(block.text.split()) != 16 for block in blocks) <= 2
    sizes = Counter(block.shard for block in blocks)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {block[:2] for block in blocks} == {
        (s, i) for s in range(3) for i in range(sizes[s])
    }
    assert rows(Mixture(docs.repartition(5), config).blocks()) == Counter(
        map(tuple, blocks)
    )

    words_per_source = Counter()
    for row in mixture.documents().collect():
        words_per_source[row.source] += len(row.text.split())
    assert all(
        abs(words_per_source[source] - target) <= 19
        for source, target in targets.items()
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    config = presets.build_cyclic_mixture_config(odd_docs)
    assert dict(config.weights.collect()) == {
        "": 1,
        "books": 2,
        "web": 3,
        "Ünï": 1,
        None: 2,
    }
    mixture = Mixture(odd_docs, config)
    assert (
        assert_targets_are_met(mixture.usage().collect(), make_edge_case_rows())[None]
        == 3
    )
    assert mixture.documents().columns == odd_docs.columns
    assert rows(mixture.documents(), "doc_id")[8,] == 6
    assert (
        Mixture(no_docs, presets.build_cyclic_mixture_config(no_docs)).usage().collect()
        == []
    )


def test_sample_mixture(spark, sample_dir, sample_rows):
    usage = queries.source_mixture(spark, sample_dir).collect()
    targets = assert_targets_are_met(usage, sample_rows)
    min_target = min(targets.values())
    weights = [targets[source] / min_target for source in sorted(targets)]
    assert weights == pytest.approx([1 + i % 3 for i in range(len(targets))])
