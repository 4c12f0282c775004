"""Tests for language identification against reference n-gram vectors and held-out documents."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import presets, queries
from tabflow.llm.hypervectors import PASSAGE_LENGTH, HypervectorSpace
from tabflow.llm.language_id import LanguageProfiles, LanguagePrototypes
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.compare import rows

FEATURE_SPACE = HypervectorSpace(dimensions=1024)

# Synthetic training sentences.
EXAMPLES = [
    ("en", "The weather is nice, and the children are playing with their friends."),
    ("en", "One of them thinks that it will rain."),
    ("en", "One of them thinks that it will rain."),
    ("de", "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden."),
    ("ru", "Погода хорошая, и дети играют со своими друзьями."),
    ("hi", "मौसम अच्छा है और बच्चे खेल रहे हैं"),
    ("zh", "天气很好，孩子们在和朋友玩"),
    ("digits", "12 345"),
    ("blank", None),
    (None, "Nobody said which language this is."),
]


def make_examples_df(spark, labelled=EXAMPLES):
    return spark.createDataFrame(labelled, "lang string, text string")


def extract_ngrams(text: str | None, width: int = 3) -> list[str]:
    chars = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    padded = f" {''.join(chars)} ".ljust(width)
    return [padded[start : start + width] for start in range(len(padded) - width + 1)]


def bundle(ngrams: list[str], space: HypervectorSpace = FEATURE_SPACE) -> np.ndarray:
    total = np.zeros(space.dimensions)
    for ngram, count in Counter(ngrams).items():
        if any(map(str.isalpha, ngram)):
            signs = 1.0 - 2 * np.unpackbits(
                space.letter_bits(np.array([*map(ord, ngram)])), axis=1
            )
            rotated = [
                np.roll(vector, 8 * shift) for shift, vector in enumerate(signs[::-1])
            ]
            total += round(4 * count**0.5) * np.prod(rotated, axis=0)
    return total


def profile(text: str | None, space: HypervectorSpace = FEATURE_SPACE) -> np.ndarray:
    ngrams = extract_ngrams(text, space.width)
    starts = range(0, len(ngrams), PASSAGE_LENGTH)
    return sum(
        bundle(ngrams[start : start + PASSAGE_LENGTH], space) for start in starts
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_profiles_match_reference_binding_and_bundling(width):
    space = HypervectorSpace(dimensions=128, width=width, seed=width)
    texts = [
        "",
        "a",
        "42 \u0301!",
        "École İx ǅ",
        generate_text(1, 70_000),
        *(["ab ba"] * 70),
    ]
    assert np.array_equal(
        space.profiles(texts), [profile(text, space) for text in texts]
    )


def test_count_table_size_is_bounded_for_large_alphabets():
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (70, 4000))
    space = HypervectorSpace(dimensions=64)
    texts = ["".join(map(chr, row)) for row in code_points]
    assert max(group.counts.size for group in space.count_grams(texts)) <= 1 << 21
    profiles = space.profiles(texts)
    assert np.array_equal(profiles, [space.profiles([text])[0] for text in texts])
    assert np.array_equal(profiles[33], profile(texts[33], space))


def test_bundles_large_counts_without_precision_loss():
    ngrams = np.array([[97, 98, 99], [99, 98, 97]])
    counts = np.array([[10**14, 9]])
    expected = 10**7 * bundle(["abc"]) + 3 * bundle(["cba"])
    assert np.array_equal(FEATURE_SPACE.bundle(ngrams, counts), [expected])


def test_ngram_encoding_is_order_sensitive():
    forward = bundle(["abc"])
    backward = bundle(["cba"])
    assert abs(forward @ backward) < 0.15 * forward @ forward


@pytest.mark.parametrize(
    "fixtures", [[], ["tiny_tasks"]], ids=["broadcast", "in passes"]
)
def test_assigns_nearest_prototype_to_edge_case_rows(spark, request, fixtures):
    for name in fixtures:
        request.getfixturevalue(name)
    ngrams_by_lang = defaultdict(list)
    for lang, text in EXAMPLES[:7]:
        ngrams_by_lang[lang] += extract_ngrams(text)
    prototypes = {
        lang: bundle(ngrams) for lang, ngrams in sorted(ngrams_by_lang.items())
    }

    def predict_language(text):
        vec = profile(text)
        if not vec.any():
            return "und", 0
        cosines = {
            lang: vec @ v / (vec @ vec * (v @ v)) ** 0.5
            for lang, v in prototypes.items()
        }
        return max(cosines, key=cosines.get), round(max(0, *cosines.values()), 9)

    texts = {
        20: "DIE KINDER",
        21: "дети",
        22: "बच्चे",
        23: "孩子们",
        24: "the rain",
        25: "1 + 2 ½",
    }
    assert [predict_language(text)[0] for text in texts.values()] == [
        "de",
        "ru",
        "hi",
        "zh",
        "en",
        "und",
    ]
    input_rows = [*make_edge_case_rows(), *texts.items()]
    predictions = LanguageProfiles(make_examples_df(spark), FEATURE_SPACE).identify(
        documents(spark, input_rows)
    )
    assert rows(predictions.withColumn("score", F.round("score", 9))) == Counter(
        (doc_id, *predict_language(text)) for doc_id, text, *_ in input_rows
    )


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark):
    # Synthetic texts with deliberately invalid UTF-8.
    input_rows = [(1, "en", b"the\xffrain"), (2, None, b"the rain"), (3, "de", b"\xc3")]
    docs = spark.createDataFrame(input_rows, "doc_id long, lang string, text binary")
    docs = docs.withColumn("text", docs.text.cast("string"))
    predictions = (
        LanguageProfiles(docs, FEATURE_SPACE)
        .identify(docs)
        .withColumn("score", F.round("score", 9))
    )
    assert rows(predictions) == Counter([(1, "en", 1), (2, "en", 1), (3, "und", 0)])


def test_breaks_language_ties_alphabetically(spark):
    profiles = LanguageProfiles(
        make_examples_df(spark, [(lang, "same words") for lang in "cab"])
    )
    (row,) = profiles.identify(documents(spark, [(1, "Same words")])).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1))


@pytest.mark.parametrize("labelled", [EXAMPLES, []], ids=["trained", "untrained"])
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, labelled):
    model = LanguageProfiles(
        make_examples_df(spark, labelled),
        HypervectorSpace(dimensions=256, width=2, seed=9),
    )
    model.save(f"{tmp_path}/model")
    docs = documents(spark, list(enumerate(["die Kinder", "the rain", "дети", None])))
    loaded_model = LanguagePrototypes.load(spark, f"{tmp_path}/model")
    assert rows(loaded_model.identify(docs)) == rows(model.identify(docs))


def test_load_rejects_prototypes_from_different_spaces(spark, tmp_path):
    prototypes = spark.createDataFrame(
        [("en", [1.0] * 64)], "lang string, vector array<double>"
    )
    for seed in (1, 2):
        LanguagePrototypes(prototypes, HypervectorSpace(64, seed=seed)).save(
            f"{tmp_path}/model{seed}"
        )
    with pytest.raises(ValueError, match="mixes prototypes"):
        LanguagePrototypes.load(spark, f"{tmp_path}/model*")


def test_empty_tables(spark, odd_docs, no_docs):
    untrained = LanguageProfiles(make_examples_df(spark, []))
    assert rows(untrained.identify(odd_docs), "lang_pred", "score") == {
        ("und", 0): len(make_edge_case_rows())
    }
    assert (
        LanguageProfiles(make_examples_df(spark), FEATURE_SPACE)
        .identify(no_docs)
        .collect()
        == []
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_predictions = predictions.join(
        presets.read_documents(spark, sample_dir), "doc_id"
    )
    outcomes = rows(labelled_predictions.selectExpr("lang = lang_pred"))
    assert outcomes.total() > 300 and outcomes[True,] >= 0.95 * outcomes.total()
