"""Tests that licence templates are detected by their key phrases and never without them."""

import math
import random
import re
from collections import Counter

import pytest

from tabflow.llm import queries
from tabflow.llm.licence_templates import TEMPLATES, Template
from tabflow.llm.licences import scan_licences
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    split_normalised_words,
    generate_text,
)

BASELINE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def expected_baseline(input_rows):
    results = Counter()
    for doc_id, text, *_ in input_rows:
        words = split_normalised_words(text)
        hits = [
            (i, label)
            for phrase, label in zip(
                map(str.split, BASELINE_PHRASES), BASELINE_PHRASES.values()
            )
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        positions = [i for i, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        first = min(positions, default=None)
        last = max(positions, default=None)
        results[doc_id, len(words), len(hits), first, last, labels] += 1
    return results


def assert_baseline_matches(notices, input_rows):
    assert Counter(row[:6] for row in notices) == expected_baseline(input_rows)
    for row in notices:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_every_template_embedded_in_other_text(spark):
    texts = [
        f"{generate_text(i, 20)} {t.text} {generate_text(-i, 9)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for row in scan_licences(documents(spark, list(enumerate(texts)))).collect():
        assert (row.labels, row.score) == ([TEMPLATES[row.doc_id].label], 1)


def test_fuzzy_match_requires_exact_key_phrases(spark):
    template = Template(
        "toy", "you may {copy this work} and share it with friends {free of charge}"
    )
    texts = [
        "You may COPY this work, and share it with your best friends free of charge.",
        "so you may copy this work and share it with family free of charge",
        "you may copy this work and share it with friends free of any charge",
        "copy this work free of charge",
        f"you may copy this work and share it with friends {generate_text(0, 30)} free of charge",
        "you may copy this work and share",
        "it with friends free of charge",
    ]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    matches_by_doc = {
        row.doc_id: row.matches for row in scan_licences(docs, [template]).collect()
    }
    assert [doc_id for doc_id, matches in matches_by_doc.items() if matches] == [0, 1]
    assert matches_by_doc[0] == [(2, 0, "toy", 1.0)]
    assert matches_by_doc[1][0].start == 3 and 0.8 < matches_by_doc[1][0].score < 1


def expected_template_scores(
    words: list[str], template: Template, idf, slack: int = 6
) -> list[float]:
    """Return the template's score at every position where all of its key phrases match."""
    parts = [split_normalised_words(part) for part in re.split("[{}]", template.text)]
    template_words = [word for part in parts for word in part]
    phrases = [(sum(map(len, parts[:n])), parts[n]) for n in range(1, len(parts), 2)]
    anchor_offset, anchor = max(phrases, key=lambda phrase: max(map(idf, phrase[1])))

    def occurs_near(phrase: list[str], position: int, slack: int) -> bool:
        starts = range(max(position - slack, 0), position + slack + 1)
        return any(words[start : start + len(phrase)] == phrase for start in starts)

    scores = []
    for origin in range(-anchor_offset, len(words)):
        phrase_matches = (
            occurs_near(phrase, origin + offset, slack) for offset, phrase in phrases
        )
        if occurs_near(anchor, origin + anchor_offset, 0) and all(phrase_matches):
            matched_words = (
                word
                for offset, word in enumerate(template_words)
                if occurs_near([word], origin + offset, slack)
            )
            scores.append(sum(map(idf, matched_words)) / sum(map(idf, template_words)))
    return scores


def test_labels_and_scores_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(200):
        notices = " ".join(
            template.text for template in rng.sample(TEMPLATES, 1 + seed % 2)
        )
        texts.append(
            f"{generate_text(seed, seed % 9)} {replace_random_words(notices, seed, notices.count(' ') // 9)}"
        )
    doc_freq = Counter(
        word for text in texts for word in set(split_normalised_words(text))
    )

    def idf(word: str) -> float:
        return 1 + math.log((len(texts) + 1) / (doc_freq[word] + 1))

    results = scan_licences(documents(spark, list(enumerate(texts)))).collect()
    assert len(results) == len(texts) and sum(0 < row.score < 1 for row in results) > 10
    for row in results:
        words = split_normalised_words(texts[row.doc_id])
        scored = (
            (t.label, score)
            for t in TEMPLATES
            for score in expected_template_scores(words, t, idf)
        )
        matches = [(label, score) for label, score in scored if score >= 0.7]
        assert row.labels == sorted({label for label, _ in matches})
        assert row.score == pytest.approx(
            max((score for _, score in matches), default=0)
        )


def test_baseline_phrases_in_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *BASELINE_PHRASES,
        "CC-BY-NC",
        "cc by",
        "nc",
        "under the",
        "MIT",
        "license",
        "é",
        "2.0",
    ]
    texts = (rng.choice(" _\n").join(rng.choices(parts, k=i % 9)) for i in range(400))
    input_rows = make_edge_case_rows() + list(enumerate(texts, 100))
    documents(spark, input_rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_baseline_matches(
        queries.licence_notices(spark, str(tmp_path)).collect(), input_rows
    )


def test_empty_input_and_template_without_key_phrases(no_docs):
    assert scan_licences(no_docs).collect() == []
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(no_docs, [Template("vague", "no phrase is marked")])


def test_sample_notices(spark, sample_dir, sample_rows):
    notices = queries.licence_notices(spark, sample_dir).collect()
    assert_baseline_matches(notices, sample_rows)
    assert {row.doc_id for row in notices if "gpl-3" in row.labels} == {
        doc_id
        for doc_id, text, _ in sample_rows
        if "GNU General Public License, version 3" in text
    }


def test_keyword_hash_collision_is_not_a_match(spark):
    # Two synthetic words that collide under the fast hash.
    docs = documents(spark, [(1, "the qgpo3al licence"), (2, "the moaqskra licence")])
    results = scan_licences(
        docs, [Template(label="own", text="the {qgpo3al licence}")]
    ).collect()
    assert {row.doc_id: row.labels for row in results} == {1: ["own"], 2: []}
