"""Test recompression signature consistency and check substring deduplication by brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import plain_sql, queries
from tabflow.llm.arrays import hash_uint64
from tabflow.llm.recompression import compute_window_signatures
from tabflow.llm.substring_dedup import deduplicate_substrings
from tabflow.llm.words import TokenizedTexts
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import assert_matches_sql, rows


def expected_deduplicated(input_rows, width):
    texts = [
        (i, float("inf") if i is None else i, split_on_whitespace(text))
        for i, text, *_ in input_rows
    ]
    first_seen = {}
    for _, sort_key, words in texts:
        for i in range(len(words) - width + 1):
            window = " ".join(words[i : i + width])
            first_seen[window] = min(first_seen.get(window, sort_key), sort_key)
    results = Counter()
    for doc_id, sort_key, words in texts:
        starts = range(len(words) - width + 1)
        duplicate_starts = (
            i for i in starts if first_seen[" ".join(words[i : i + width])] < sort_key
        )
        removed = {pos for i in duplicate_starts for pos in range(i, i + width)}
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, len(words), len(removed), remaining_text] += 1
    return results


def collect_deduplicated(docs, width):
    deduplicated = deduplicate_substrings(docs, width, keep_layout=False)
    return rows(deduplicated, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("width", [1, 2, 7, 50])
@pytest.mark.parametrize("vocabulary", [2, 3, 1000])
def test_identical_windows_have_same_signature_in_any_context(width, vocabulary):
    rng = random.Random(width)
    words = [0]
    signature_by_window = {}
    while len(words) < 20_000:
        start = rng.randrange(len(words))
        words += words[start : start + rng.randrange(3 * width)]
        words += rng.choices(range(vocabulary), k=rng.randrange(6)) * rng.choice(
            [1, 1, 9]
        )
    for part in (words, words[777:5000]):
        signatures = compute_window_signatures(
            hash_uint64(np.array(part, np.uint64)), width
        )
        assert len(signatures) == len(part) - width + 1
        for i, signature in enumerate(signatures):
            assert (
                signature_by_window.setdefault(tuple(part[i : i + width]), signature)
                == signature
            )


def test_most_adjacent_windows_share_a_signature():
    signatures = compute_window_signatures(
        hash_uint64(np.arange(20_000, dtype=np.uint64)), 50
    )
    assert len(set(signatures)) < len(signatures) / 15


@pytest.mark.parametrize("width", [4, 50])
def test_deduplicates_copied_edited_and_periodic_text(spark, tiny_tasks, width):
    base = generate_text(1, 400)
    passage = generate_text(2, 50)
    texts = [
        *(replace_random_words(base, seed, seed % 7) for seed in range(15)),
        *(
            f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, seed % 4)}"
            for seed in range(10, 160)
        ),
        *(" ".join(passage.split()[offset:]) for offset in (0, 1)),
        *(
            "a " * n + "b c " * m
            for n, m in ((60, 0), (49, 1), (200, 40), (0, 26), (30, 30))
        ),
        *(generate_text(seed, 300, 2) for seed in range(5)),
        f"{generate_text(3, 60)} {generate_text(3, 60)}",
    ]
    random.Random(0).shuffle(texts)
    input_rows = list(enumerate(texts))
    assert collect_deduplicated(
        documents(spark, input_rows), width
    ) == expected_deduplicated(input_rows, width)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_deduplicated(odd_docs, 50) == expected_deduplicated(
        make_edge_case_rows(), 50
    )
    assert not collect_deduplicated(no_docs, 50)


def test_preserves_layout_of_remaining_text(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, " x\n\na  b\tc y\nz a b c"), (3, "A b c\n")]
    )
    actual = {
        row.doc_id: (row.text, row.spans)
        for row in deduplicate_substrings(docs, 3).collect()
    }
    assert actual == {
        1: ("a b c", []),
        2: (" x\n\ny\nz ", [(1, 4), (6, 9)]),
        3: ("A b c\n", []),
    }


def test_sample_matches_reference_sql(spark, sample_dir, sample_db):
    result = queries.repeated_passages(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_db, plain_sql.REPEATED_PASSAGES)


def test_distinguishes_words_with_colliding_hashes(spark):
    assert len(set(TokenizedTexts(pa.array(HASH_COLLISION_PAIR)).hashes())) == 1
    texts = [f"{word} " * 50 for word in (*HASH_COLLISION_PAIR, HASH_COLLISION_PAIR[1])]
    texts += [
        f"{generate_text(1, 60)} {word} {generate_text(2, 40)}"
        for word in HASH_COLLISION_PAIR
    ]
    deduplicated = deduplicate_substrings(documents(spark, list(enumerate(texts))))
    assert rows(deduplicated, "doc_id", "n_removed") == Counter(
        enumerate([0, 0, 50, 0, 60])
    )
