"""Score documents by their likelihood under a language model trained on the corpus."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.context_tree import (
    BRANCH_DEPTH,
    MAX_DEPTH,
    byte_events,
    add_ctw_log_probs,
)
from tabflow.llm.corpus import Corpus, text
from tabflow.llm.event_scores import (
    MAX_FREQUENT_EVENTS,
    EventKind,
    count_events,
    sum_scores,
)
from tabflow.llm.words import TokenizedTexts
from tabflow.runtime import materialise_as_table

# Words are never empty, so this cannot collide with a real token.
_END_TOKEN = ""


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    max_frequent: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. The
    model uses context-tree weighting over the token bytes, with contexts of up to ``depth`` bytes.
    The baseline is a unigram model with add-one smoothing that compares tokens as strings. The
    texts are read twice. ``max_frequent`` limits the broadcast size and does not affect results.

    Returns ``doc_id`` and:

    - ``score`` (the model's log10 probability of the text), ``n_bytes`` (bytes encoded, counting
      the end token as one) and ``bits_per_byte`` (the code length);
    - ``base_score`` (the baseline's log10 probability), ``n_tokens``, ``n_known`` (how many of
      those were seen in training) and ``train_tokens`` (the total number of training tokens).

    A null or empty text contains only the end token. A null in ``training`` is treated as false,
    and with no training rows every byte costs eight bits. Duplicate rows and rows with a null id
    are each trained on and scored. Texts are never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}, not {depth}"
        )
    event_kinds = (
        EventKind("bytes", "long", partial(byte_events, depth=depth)),
        EventKind("tokens", "string", _build_tokens),
    )
    byte_counts_df, token_counts_df = count_events(docs, training, event_kinds)
    n_train_tokens, vocab_size = token_counts_df.selectExpr(
        "sum(n_train)", "count_if(n_train > 0)"
    ).first()
    # Reserve one extra vocabulary entry for all out-of-vocabulary words.
    unigram_prob = (F.col("n_train") + 1) / float(
        (n_train_tokens or 0) + vocab_size + 1
    )
    ctw_df = materialise_as_table(add_ctw_log_probs(byte_counts_df, depth))
    models = dict(
        zip(
            event_kinds,
            (ctw_df, token_counts_df.withColumn("log10_p", F.log10(unigram_prob))),
        )
    )

    corpus = Corpus(docs)
    scores_df = sum_scores(corpus.distinct(text()), models, max_frequent).select(
        *("doc_key", "doc_id", "bytes.score", F.col("bytes.n_events").alias("n_bytes")),
        (-F.col("bytes.score") * math.log2(10) / F.col("bytes.n_events")).alias(
            "bits_per_byte"
        ),
        F.col("tokens.score").alias("base_score"),
        F.col("tokens.n_events").alias("n_tokens"),
        "tokens.n_known",
        F.lit(n_train_tokens or 0).cast("long").alias("train_tokens"),
    )
    return corpus.per_row(scores_df)


def _build_tokens(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    word_indices = np.arange(len(words))
    tokens = pa.concat_arrays([words.strings(word_indices), pa.array([_END_TOKEN])])
    token_indices = np.insert(word_indices, words.offsets[1:], len(words))
    return tokens.take(token_indices), words.offsets + np.arange(len(words.offsets))
