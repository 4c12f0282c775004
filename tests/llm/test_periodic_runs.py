"""Test periodic run detection against a brute-force search over all periods."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import period_blocks, periods
from tabflow.llm.long_texts import LongText
from tabflow.llm.period_blocks import find_runs_in_blocks
from tabflow.llm.periodic_runs import collapse_runs
from tabflow.llm.periods import find_runs, assign_ngram_ids, find_seeds
from tabflow.llm.words import TokenizedTexts
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.llm.plain_runs import remove_repeated_runs, find_reference_runs


def collect_runs(symbols, min_length=12) -> list[tuple]:
    runs = find_runs(np.array(symbols, np.int64), min_length)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small alphabet, with partial periods and random mutations."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    pattern = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ]
    symbols = (pattern * 40)[
        : int(len(pattern) * rng.choice([1, 2, 2.5, 3.3, 40 / depth**3]))
    ]
    if rng.random() < 0.3:
        symbols[rng.randrange(len(symbols))] = 3
    return symbols


@pytest.mark.parametrize("min_length", [2, 12, 50])
def test_runs_in_nested_repeats_match_brute_force(min_length):
    rng, longest_period = random.Random(min_length), 0
    for _ in range(100):
        symbols = generate_nested_repeats(rng, 3)[:700]
        expected = find_reference_runs(symbols, min_length)
        assert collect_runs(symbols, min_length) == expected
        longest_period = max([longest_period, *(period for _, _, period in expected)])
    assert longest_period > 256


def fibonacci(length: int) -> list[int]:
    shorter, longer = [0], [0, 1]
    while len(longer) < length:
        shorter, longer = longer, longer + shorter
    return longer[:length]


HARD_CASES = {
    "one symbol": lambda n: [0] * n,
    "broken once": lambda n: [0] * (n // 2) + [1] + [0] * (n // 2),
    "slipped phase": lambda n: ([0, 1] * (n // 4) + [0]) * 2,
    "growing blocks": lambda n: [
        s for k in range(int((2 * n) ** 0.5)) for s in [0] * k + [1]
    ],
    "fibonacci": fibonacci,
    "thue-morse": lambda n: [pos.bit_count() % 2 for pos in range(n)],
}


@pytest.mark.parametrize("name", HARD_CASES)
def test_highly_repetitive_sequences_match_brute_force_with_bounded_seed_count(name):
    assert collect_runs(HARD_CASES[name](3000)) == find_reference_runs(
        HARD_CASES[name](3000)
    )
    symbols = np.array(HARD_CASES[name](100_000))
    for level, ngram_ids in enumerate(assign_ngram_ids(symbols)):
        assert sum(
            len(earlier) for earlier, _ in find_seeds(ngram_ids, 1 << level)
        ) <= 4 * len(symbols)


def test_runs_are_independent_of_seed_batch_size(monkeypatch):
    monkeypatch.setattr(periods, "_SEEDS_AT_ONCE", 7)
    assert collect_runs(fibonacci(2000)) == find_reference_runs(fibonacci(2000))


def test_run_requires_two_full_periods():
    for period in (*range(6, 140), 255, 256, 257, 5000):
        symbols = [-1, *range(period), *range(period)]
        assert collect_runs(symbols) == [(1, 2 * period, period)]
        assert collect_runs(symbols[:-1]) == []


def collect_blockwise_runs(symbols, gram, min_length=12) -> list[tuple]:
    runs = find_runs_in_blocks(np.array(symbols, np.int32), min_length, gram)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


def generate_phase_shifted_repeats(rng: random.Random) -> list[int]:
    """Concatenate phase-shifted runs of one short pattern, sometimes repeating the whole result."""
    repeated = rng.choices(range(3), k=rng.randint(2, 4)) * 40
    parts = (
        repeated[rng.randrange(4) :][: rng.choice([9, 30, 31, 60])] for _ in range(4)
    )
    return [symbol for part in parts for symbol in part] * rng.randint(1, 2)


@pytest.mark.parametrize(("gram", "min_length"), [(2, 12), (5, 2), (8, 12), (16, 50)])
def test_blockwise_search_matches_brute_force(gram, min_length):
    rng = random.Random(gram)
    cases = [[], [0], *(build(500) for build in HARD_CASES.values())]
    cases += [
        case
        for _ in range(25)
        for case in (
            generate_nested_repeats(rng, 3)[:500],
            generate_phase_shifted_repeats(rng),
        )
    ]
    for symbols in cases:
        assert collect_blockwise_runs(symbols, gram, min_length) == find_reference_runs(
            symbols, min_length
        )


def test_ngram_hash_collisions_do_not_affect_runs(monkeypatch):
    original_hashes = period_blocks._hashes
    monkeypatch.setattr(
        period_blocks, "_hashes", lambda *args: original_hashes(*args) % 2
    )
    for symbols in (
        fibonacci(200),
        *(
            generate_phase_shifted_repeats(random.Random(seed))[:200]
            for seed in range(3)
        ),
    ):
        assert collect_blockwise_runs(symbols, gram=8) == find_reference_runs(symbols)


@pytest.mark.parametrize("passage_bytes", [1, 7, 10**6])
def test_chunked_tokenization_matches_unchunked(passage_bytes):
    for text in (
        "  \n",
        "one",
        f" \tÉcole\u00a0x  {generate_text(1, 40, 5)}\r\n\n{generate_text(2, 9)} ",
    ):
        column = pa.array(["before", text, "after"])[1:2]
        unchunked = TokenizedTexts(column)
        chunked = LongText(column, passage_bytes)
        assert chunked.symbols.tolist() == unchunked.encoded().indices.to_pylist()
        keep_mask = np.arange(len(unchunked)) % 9 > 4
        assert (
            chunked.joined(keep_mask).to_pylist()
            == unchunked.joined(keep_mask).to_pylist()
        )
        assert (
            chunked.in_layout(keep_mask).to_pylist()
            == unchunked.in_layout(keep_mask).to_pylist()
        )


def test_finds_periods_longer_than_a_block_in_partition_with_short_texts(spark):
    page = generate_text(7, 600_000)
    short_text = "ha " * 12
    input_rows = [
        (1, short_text),
        (2, f"{page} {page} {'ho ' * 700_000}"),
        (3, short_text),
        (4, None),
    ]
    docs = spark.createDataFrame(input_rows, "doc_id long, text string").coalesce(1)
    actual = collapse_runs(docs, keep_layout=False).collect()
    assert [row.text for row in actual] == ["ha", f"{page} ho", "ha", ""]
    assert list(map(tuple, actual[1].runs)) == [
        (0, 1_200_000, 600_000),
        (1_200_000, 700_000, 1),
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text(5, 700)
    input_rows = [row for row in make_edge_case_rows() if row[0] != 10] + [
        (20, "ha " * 11),
        (21, "ha " * 12),
        (22, "ha Ha " * 6),
        (23, f"start {passage} {passage}\n{passage} end"),
        (24, passage),
        (25, passage),
        (None, " ".join(HASH_COLLISION_PAIR * 30)),
    ]
    expected = Counter()
    for doc_id, text, *_ in input_rows:
        words = split_on_whitespace(text)
        runs = find_reference_runs(words)
        remaining_words = remove_repeated_runs(words, runs)
        expected[
            doc_id,
            len(words),
            tuple(runs),
            len(words) - len(remaining_words),
            " ".join(remaining_words),
        ] += 1
    actual = collapse_runs(documents(spark, input_rows), keep_layout=False).collect()
    assert (
        Counter((*row[:2], tuple(map(tuple, row.runs)), *row[3:]) for row in actual)
        == expected
    )


def test_collapsing_long_run_preserves_layout(spark):
    page = f"top\t{generate_text(6, 100_000)}\n\n"
    (row,) = collapse_runs(
        documents(spark, [(1, f" Title\n{page * 3}End\n")])
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 300_003, 100_001)]
    assert row.text == f" Title\n{page}End\n"


def test_empty_input_has_no_runs(no_docs):
    assert collapse_runs(no_docs).collect() == []
