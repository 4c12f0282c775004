"""Detect licence notices using a positional inverted index of their rarest words.

For each template, the index stores the positions of the key phrase words that are rarest in the
corpus by inverse document frequency (IDF). Each occurrence of an indexed word in a document implies
a start position for the template. When all of a template's postings agree on a start, its key
phrases are verified and its remaining words are scored. Indexed words are required for a match, so
the index has no false negatives, and the cost does not grow with templates absent from a document.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import to_struct_lists, counts_to_offsets, concat_ranges
from tabflow.llm.corpus import doc_id, text
from tabflow.llm.licence_templates import TEMPLATES, Template
from tabflow.llm.tasks import Columns, map_texts
from tabflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_N_INDEXED_WORDS = 3
_VERIFY_BATCH_SIZE = 10_000
_MATCHES_TYPE = (
    "array<struct<start: long, template: long, label: string, score: double>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 6,
) -> DataFrame:
    """Find all template matches that contain every key phrase and score at least ``min_score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    A match's score is the IDF-weighted fraction of template words found. To allow for insertions,
    words and key phrases other than the rarest phrase may be offset by up to ``slack`` positions.

    For each row, returns ``doc_id``, ``n_words``, the sorted distinct ``labels``, the highest
    ``score`` (0 if nothing matches) and the ``matches`` in text order: ``start`` (the 0-based word
    position of the rarest key phrase), ``template`` (its index), ``label`` and ``score``.

    Null or empty texts have no words, and long texts are scanned in full. Matches may overlap or
    tie. Duplicate rows and rows with a null id are scanned normally, other columns are ignored,
    and empty input produces an empty result. Only template word counts are shuffled.
    """
    vocabulary = _Vocabulary(templates)
    index = _InvertedIndex(templates, vocabulary, _compute_idf(docs, vocabulary))
    labels = pa.array([template.label for template in templates])

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        starts, template_ids, scores = index.search(
            words, vocabulary.tokens(words), slack
        )
        starts, template_ids, scores = (
            values[scores >= min_score] for values in (starts, template_ids, scores)
        )
        text_indices = words.text_of(starts)
        matches = to_struct_lists(
            text_indices,
            len(chunk),
            start=starts - words.offsets[text_indices],
            template=template_ids,
            label=labels.take(template_ids),
            score=scores,
        )
        return {"doc_id": chunk["doc_id"], "n_words": words.counts, "matches": matches}

    schema = f"doc_id long, n_words long, matches {_MATCHES_TYPE}"
    return map_texts(docs.select(doc_id(), text()), scan_chunk, schema).select(
        "doc_id",
        "n_words",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        "matches",
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)


class _Vocabulary:
    """A mapping from distinct template words to token ids."""

    def __init__(self, templates: Sequence[Template]):
        if not templates:
            raise ValueError("There are no templates to look for")
        template_texts = pa.array([template.text for template in templates])
        self._known = _tokenize(template_texts).encoded().dictionary

    def __len__(self) -> int:
        return len(self._known)

    def tokens(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's token id by exact string match, or -1 if it is out of vocabulary."""
        token_ids = pc.index_in(words.strings(np.arange(len(words))), self._known)
        return token_ids.fill_null(-1).to_numpy()


def _compute_idf(docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each template word over all documents. The minimum is 1."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        tokens = vocabulary.tokens(words)
        known_positions = np.flatnonzero(tokens >= 0)
        distinct_doc_tokens = (
            np.unique(
                words.text_of(known_positions) * vocab_size + tokens[known_positions]
            )
            % vocab_size
        )
        tokens, n_docs = np.unique(distinct_doc_tokens, return_counts=True)
        # A sentinel token id just past the vocabulary carries the total document count.
        return {
            "token": np.append(tokens, vocab_size),
            "n_docs": np.append(n_docs, len(chunk)),
        }

    counts_df = map_texts(
        docs.select(text()), count_doc_frequencies, "token long, n_docs long"
    )
    n_docs = np.zeros(vocab_size + 1)
    for token, total in counts_df.groupBy("token").sum("n_docs").collect():
        n_docs[token] = total
    return 1 + np.log((n_docs[-1] + 1) / (n_docs[:-1] + 1))


class _CompiledTemplate:
    """A tokenized template. ``lead`` is the key phrase containing its rarest required word."""

    def __init__(self, template: Template, vocabulary: _Vocabulary, idf: np.ndarray):
        segments = _tokenize(pa.array(re.split(r"[{}]", template.text)))
        self.tokens = vocabulary.tokens(segments)
        self.weights = idf[self.tokens]
        self.phrases = list(
            map(slice, segments.offsets[1:-1:2], segments.offsets[2::2])
        )
        if not self.phrases or not segments.counts[1::2].all():
            raise ValueError(
                f"A template needs key phrases, each with words: {template.text!r}"
            )
        self.lead = max(self.phrases, key=lambda phrase: self.weights[phrase].max())

    def postings(self) -> list[tuple[int, int]]:
        """Return the lead phrase's rarest tokens, each with its offset within the phrase."""
        rarest_offsets = np.argsort(-self.weights[self.lead], kind="stable")[
            :_N_INDEXED_WORDS
        ]
        return list(zip(self.tokens[self.lead][rarest_offsets], rarest_offsets))

    def verify(
        self, words: TokenizedTexts, tokens: np.ndarray, starts: np.ndarray, slack: int
    ) -> np.ndarray:
        """Score the template with its lead phrase at each start; -1 if a key phrase is missing."""
        positions = (
            starts[:, None]
            - self.lead.start
            + np.arange(-slack, len(self.tokens) + slack)
        )
        text_indices = words.text_of(starts)[:, None]
        in_bounds = (positions >= words.offsets[text_indices]) & (
            positions < words.offsets[text_indices + 1]
        )
        context_tokens = np.where(in_bounds, tokens.take(positions, mode="clip"), -1)
        # Axes: (candidate start, template shift, template word).
        is_match = (
            sliding_window_view(context_tokens, len(self.tokens), axis=1) == self.tokens
        )
        has_phrases = is_match[:, slack, self.lead].all(axis=1)
        for phrase in self.phrases:
            has_phrases &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        missing_weight = (~is_match.any(axis=1) * self.weights).sum(axis=1)
        return np.where(has_phrases, 1 - missing_weight / self.weights.sum(), -1)


class _InvertedIndex:
    """The postings of all templates, sorted by token."""

    def __init__(
        self, templates: Sequence[Template], vocabulary: _Vocabulary, idf: np.ndarray
    ):
        self._patterns = [
            _CompiledTemplate(template, vocabulary, idf) for template in templates
        ]
        postings = sorted(
            (token, template_id, offset)
            for template_id, pattern in enumerate(self._patterns)
            for token, offset in pattern.postings()
        )
        tokens, self._templates, self._distances = np.array(postings).T
        # The out-of-vocabulary token (-1) indexes the extra last entry, which has no postings.
        self._per_token = np.bincount(tokens, minlength=len(vocabulary) + 1)
        self._offsets = counts_to_offsets(self._per_token)
        self._per_template = np.bincount(self._templates)

    def search(
        self, words: TokenizedTexts, tokens: np.ndarray, slack: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, template id and score of every candidate, in text order."""
        hit_positions = np.flatnonzero(self._per_token[tokens])
        posting_counts = self._per_token[tokens[hit_positions]]
        posting_indices = concat_ranges(
            self._offsets[tokens[hit_positions]], posting_counts
        )
        implied_starts = (
            np.repeat(hit_positions, posting_counts) - self._distances[posting_indices]
        )

        candidate_keys = (
            implied_starts * len(self._patterns) + self._templates[posting_indices]
        )
        candidate_keys, n_hits = np.unique(
            candidate_keys[implied_starts >= 0], return_counts=True
        )
        starts, template_ids = np.divmod(candidate_keys, len(self._patterns))
        has_all_postings = n_hits == self._per_template[template_ids]
        starts = starts[has_all_postings]
        template_ids = template_ids[has_all_postings]

        scores = np.zeros(len(starts))
        for template_id in np.unique(template_ids):
            candidate_indices = np.flatnonzero(template_ids == template_id)
            for batch_indices in np.array_split(
                candidate_indices, len(candidate_indices) // _VERIFY_BATCH_SIZE + 1
            ):
                scores[batch_indices] = self._patterns[template_id].verify(
                    words, tokens, starts[batch_indices], slack
                )
        return starts, template_ids, scores
