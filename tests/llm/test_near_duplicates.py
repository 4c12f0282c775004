"""Test the metric-space similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import near_duplicates, neighbourhoods, queries, thinning
from tabflow.llm.near_duplicates import NearDuplicates
from tabflow.llm.shingles import Sets
from tabflow.llm.voronoi import self_join_region
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    documents,
    replace_random_words,
    lower,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import rows


def shingles(text):
    words = split_on_whitespace(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def all_links(sets, percent=75):
    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        n_common = len(a & b)
        return 100 * n_common >= percent * (len(a) + len(b) - n_common)

    return {
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    }


def expected_components(input_rows):
    sets = [shingles(row[1]) for row in input_rows]
    groups = [{i} for i in range(len(input_rows))]
    for i, j in all_links(sets):
        if groups[i] is not groups[j]:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return Counter(
        (
            row[0],
            len(doc_shingles),
            min({input_rows[i][0] for i in group} - {None}, default=None),
        )
        for row, doc_shingles, group in zip(input_rows, sets, groups)
    )


def collect_components(components):
    return rows(components, "doc_id", "n_shingles", "component_id")


def make_near_duplicate_texts():
    """Build a dense cluster, a long chain, clusters sharing a passage, and borderline pairs."""
    chain = generate_text(2, 500).split()
    passage = generate_text(3, 60)
    borderline = generate_text(4, 44).split()
    texts = [
        *(
            replace_random_words(generate_text(1, 150), seed, 1 + seed % 6)
            for seed in range(120)
        ),
        *(" ".join(chain[start : start + 80]) for start in range(0, 420, 4)),
        *(
            replace_random_words(
                f"{passage} {generate_text(i % 6, i % 6 * 5)}", i, 1 + i % 2
            )
            for i in range(200, 260)
        ),
        *(" ".join(borderline[:n]) for n in (44, 34, 26)),
        *(generate_text(seed, 12 + seed % 30, 2) for seed in range(150)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [40, 75, 90])
def test_voronoi_self_join_matches_brute_force(percent):
    texts = make_near_duplicate_texts()
    sets = Sets.of_texts(pa.array(texts), 5)
    indices = np.arange(len(texts))
    pairs = self_join_region(sets, indices, indices >= 0, Fraction(percent, 100))
    assert set(zip(*np.sort(pairs, axis=0))) == all_links(
        list(map(shingles, texts)), percent
    )


@pytest.mark.parametrize("part_docs", [6, 256])
def test_links_and_components_are_independent_of_region_partitioning(
    spark, tiny_tasks, part_docs
):
    input_rows = list(
        enumerate(make_near_duplicate_texts() + ["The same short text"] * 150)
    )
    duplicates = NearDuplicates(documents(spark, input_rows), part_docs=part_docs)
    assert collect_components(duplicates.components()) == expected_components(
        input_rows
    )

    sets = [shingles(text) for _, text in input_rows]
    token_lists = [split_on_whitespace(lower(text)) for _, text in input_rows]
    class_ids = [token_lists.index(tokens) for tokens in token_lists]
    assert rows(duplicates.components(), "doc_id", "class_id") == Counter(
        enumerate(class_ids)
    )
    class_links = {
        (i, j) for i, j in all_links(sets) if (class_ids[i], class_ids[j]) == (i, j)
    }
    assert rows(duplicates.links()) == Counter(class_links)


def test_multi_hop_routing_and_common_shingle_limit_preserve_components(
    spark, short_hops, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "MAX_COMMON_SHINGLES", 200)
    input_rows = list(enumerate(make_near_duplicate_texts()))
    duplicates = NearDuplicates(documents(spark, input_rows))
    assert collect_components(duplicates.components()) == expected_components(
        input_rows
    )


def test_distinguishes_words_with_colliding_hashes(spark):
    texts = [f"{word} " * 50 for word in HASH_COLLISION_PAIR]
    texts += [
        " ".join(random.Random(seed).choices(HASH_COLLISION_PAIR, k=60))
        for seed in range(20)
    ]
    input_rows = list(enumerate(texts))
    actual = collect_components(
        NearDuplicates(documents(spark, input_rows)).components()
    )
    assert actual == expected_components(input_rows) and actual[1, 1, 1]


def make_templated_pages(n_pages: int, n_values: int) -> list[str]:
    """Build pages from an 11-slot template. Two are near-duplicates if at least 7 slots match."""
    rng = random.Random(n_values)
    parts = [generate_text(slot, 15) for slot in range(12)]
    return [
        "".join(f"{part} v{rng.randrange(n_values)} " for part in parts[:-1])
        + parts[-1]
        for _ in range(n_pages)
    ]


@pytest.mark.parametrize(
    "max_entries", [thinning.MAX_ENTRIES, 1200], ids=["in tasks", "by Spark"]
)
def test_pruning_templated_pages_preserves_links(spark, monkeypatch, max_entries):
    monkeypatch.setattr(thinning, "MAX_ENTRIES", max_entries)
    pages = make_templated_pages(500, 16)
    pages += [
        replace_random_words(page, seed, 2 + seed % 5)
        for seed, page in enumerate(pages[::4])
    ]
    links = NearDuplicates(
        documents(spark, list(enumerate(pages))), part_docs=40
    ).links()
    expected = all_links(list(map(shingles, pages)))
    assert len(expected) > 80 and rows(links) == Counter(expected)


def test_most_templated_pages_are_pruned_before_comparison(spark, monkeypatch):
    original_with_texts = near_duplicates._with_texts
    fetch_counts = []

    def spy_with_texts(members, texts):
        fetch_counts.append(members.count())
        return original_with_texts(members, texts)

    monkeypatch.setattr(near_duplicates, "_with_texts", spy_with_texts)
    NearDuplicates(
        documents(spark, list(enumerate(make_templated_pages(4000, 40)))), part_docs=8
    )
    assert fetch_counts[0] < 2000


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    duplicates = NearDuplicates(odd_docs)
    assert collect_components(duplicates.components()) == expected_components(
        make_edge_case_rows()
    )
    deduplicated = duplicates.kept()
    assert deduplicated.columns == odd_docs.columns
    assert rows(deduplicated, "doc_id") == Counter(
        (i,) for i in (-3, 1, 2, 3, 4, *range(6, 13), None)
    )
    assert NearDuplicates(no_docs).components().collect() == []


def test_sample_groups(spark, sample_dir, sample_rows):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_components(groups) == expected_components(sample_rows)
