"""Check token counts against the reference tokenizers library."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tabflow.llm import presets, queries
from tabflow.llm.token_counts import (
    count_tokens,
    load_tokenizer,
    find_single_token_strings,
)
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support.compare import rows

TEXT_FRAGMENTS = (
    *(
        "the",
        "The",
        "it's",
        "'",
        "'S",
        "ll",
        "12",
        "!",
        "...",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
    ),
    *("e\u0301", "\u0301", "İ", "Σ", "ß", "à", "語", "\U0001f600", "\u200b"),
    *(".", ",", "\u1680", "\x00", "½", "ﬁ"),
)


def expected_counts(path, input_rows):
    tokenizer = Tokenizer.from_file(path)
    texts = [(row[0], row[1] or "") for row in input_rows]
    return Counter(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_on_edge_case_texts(spark, name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    input_rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 30))) for i in range(3000)
    ]
    counts = count_tokens(documents(spark, input_rows), path)
    assert rows(counts, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        path, input_rows
    )


def test_single_token_strings_exclude_tokens_unreachable_by_merges():
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="span"):
        load_tokenizer(str(tmp_path / "spanning.json"))


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs, presets.resolve_tokenizer_path()).collect() == []


def test_sample_counts(spark, sample_dir, sample_rows):
    counts = queries.token_counts(spark, sample_dir).collect()
    expected = expected_counts(presets.resolve_tokenizer_path(), sample_rows)
    assert Counter(row[:3] for row in counts) == expected
    assert all(row.over_limit == (row.n_tokens > 2048) for row in counts)
    assert 0 < sum(row.n_whole for row in counts) < sum(row.n_tokens for row in counts)
