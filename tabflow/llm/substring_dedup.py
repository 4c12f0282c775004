"""Deduplicate long substrings that also occur in an earlier document.

Recompression assigns each window of words a signature symbol shared by all its copies. Adjacent
windows usually have the same signature and are merged into one *candidate span*, so far fewer rows
are shuffled than there are words. Duplicates are then filtered and verified in three steps:

1. A span whose signature occurs in no other document contains no duplicates.
2. A span whose windows all match those of an earlier span is a duplicate in full.
3. When different spans share a signature, the first occurrence of each is compared window by window.

Signatures only generate candidates. Spans and windows are considered equal when 128 bits of their
SHA-256 digests match, which is as reliable as comparing the text at a twentieth of its size.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import flatten_struct_lists, concat_ranges, run_offsets, sums
from tabflow.llm.corpus import Corpus, text
from tabflow.llm.recompression import MAX_WINDOW, compute_window_signatures
from tabflow.llm.spans import SPANS_TYPE, merge_spans
from tabflow.llm.tasks import Columns, map_texts
from tabflow.llm.words import TokenizedTexts
from tabflow.operators.joins import join_groups
from tabflow.runtime import materialise_as_table, materialise_lookup

_NULL_ID_SENTINEL = (1 << 63) - 1
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PASSAGE_SCHEMA = (
    "doc_key long, holder long, digest_high long, digest_low long, start long"
)


def deduplicate_substrings(
    docs: DataFrame, width: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, before any removal. Returns ``doc_id``, ``n_words``, ``n_removed``,
    the removed word ``spans`` and the remaining ``text`` for each row. Whitespace is preserved if
    ``keep_layout`` is true; otherwise words are joined with single spaces.

    Null or empty text has no words, text shorter than a window loses none, and long text is never
    truncated. Duplicates under the same id are kept, whether within a text or across rows. Null
    ids sort last. Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= width <= MAX_WINDOW:
        raise ValueError(f"width must be from 1 to {MAX_WINDOW}, not {width}")
    corpus = Corpus(docs)
    texts = corpus.distinct(text())
    with_spans = texts.join(
        materialise_lookup(_find_duplicate_spans(texts, width)), "doc_key", "left"
    )
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    schema = f"doc_key long, doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    return corpus.per_row(
        map_texts(with_spans, partial(_remove_spans, keep_layout=keep_layout), schema)
    )


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Find the word spans to remove. Intermediate spans are ranges of window start positions."""
    schema = f"{_PASSAGE_SCHEMA}, end long, symbol long"
    candidates = materialise_as_table(
        map_texts(texts, partial(_build_candidate_spans, width=width), schema)
    )
    digests_differ = F.expr(
        " OR ".join(f"min({column}) < max({column})" for column in _DIGEST_COLUMNS)
    ).alias("varies")
    shared_spans = _flag_first_occurrence(candidates, ["symbol"], digests_differ).drop(
        "is_first", "symbol"
    )

    flagged = _flag_first_occurrence(
        materialise_as_table(shared_spans), _DIGEST_COLUMNS, keep_unshared=True
    )
    flagged = materialise_as_table(
        flagged.select("doc_key", "start", "end", "is_first", "varies")
    )
    spans_to_verify = materialise_lookup(
        merge_spans(flagged.filter("is_first AND varies"))
    )

    windows = map_texts(
        texts.join(spans_to_verify, "doc_key"),
        partial(_windows, width=width),
        _PASSAGE_SCHEMA,
    )
    windows = _flag_first_occurrence(materialise_as_table(windows), _DIGEST_COLUMNS)
    windows = windows.withColumn("end", F.col("start") + 1)
    duplicates = flagged.unionByName(windows, allowMissingColumns=True).filter(
        "NOT is_first"
    )
    return merge_spans(
        duplicates.select("doc_key", "start", (F.col("end") + width - 1).alias("end"))
    )


def _flag_first_occurrence(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, keep_unshared: bool = False
) -> DataFrame:
    """Add ``is_first``, marking the rows with the smallest document id for each key.

    Keys that occur under only one id are dropped unless ``keep_unshared`` is true.
    """
    groups = df.groupBy(*keys).agg(
        F.min("holder").alias("first"),
        F.max("holder").alias("last"),
        F.count("*").alias("n_rows"),
        *extra_aggs,
    )
    groups = groups if keep_unshared else groups.filter("first < last")
    joined = join_groups(df, groups.drop("last"), keys)
    return joined.withColumn("is_first", F.col("holder") == F.col("first")).drop(
        "first", "n_rows"
    )


def _build_candidate_spans(chunk: pa.RecordBatch, width: int) -> Columns:
    words = TokenizedTexts(chunk["text"])
    starts = words.window_starts(width)
    signatures = compute_window_signatures(words.hashes(), width)[starts]
    offsets = run_offsets(signatures, words.text_of(starts))
    run_starts = offsets[:-1]
    n_windows = np.diff(offsets)
    columns = _digest_passages(chunk, words, starts[run_starts], n_windows + width - 1)
    return {
        **columns,
        "end": columns["start"] + n_windows,
        "symbol": signatures[run_starts].view(np.int64),
    }


def _windows(chunk: pa.RecordBatch, width: int) -> Columns:
    words = TokenizedTexts(chunk["text"])
    return _digest_passages(chunk, words, _spans_to_word_indices(chunk, words), width)


def _digest_passages(
    chunk: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, n_words
) -> Columns:
    row_indices = words.text_of(starts)
    return {
        "doc_key": chunk["doc_key"].take(row_indices),
        "holder": chunk["doc_id"].fill_null(_NULL_ID_SENTINEL).take(row_indices),
        **dict(zip(_DIGEST_COLUMNS, words.digests(starts, n_words))),
        "start": starts - words.offsets[row_indices],
    }


def _spans_to_word_indices(chunk: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    row_indices, starts, ends = flatten_struct_lists(chunk["spans"], "start", "end")
    return concat_ranges(words.offsets[row_indices] + starts, ends - starts)


def _remove_spans(chunk: pa.RecordBatch, keep_layout: bool) -> Columns:
    words = TokenizedTexts(chunk["text"])
    keep_mask = np.ones(len(words), bool)
    keep_mask[_spans_to_word_indices(chunk, words)] = False
    return {
        **{name: chunk[name] for name in ("doc_key", "doc_id", "spans")},
        "n_words": words.counts,
        "n_removed": sums(~keep_mask, words.offsets),
        "text": words.in_layout(keep_mask) if keep_layout else words.joined(keep_mask),
    }
