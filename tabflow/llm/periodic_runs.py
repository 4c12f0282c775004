"""Find and collapse periodic repetition in text, such as generation loops, spam and repeated lines."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.llm.arrays import (
    to_struct_lists,
    offsets_to_parent_indices,
    run_offsets,
    sums,
)
from tabflow.llm.corpus import doc_id, text
from tabflow.llm.long_texts import LongText
from tabflow.llm.period_blocks import find_runs_in_blocks
from tabflow.llm.periods import find_runs
from tabflow.llm.tasks import Columns, chunks
from tabflow.llm.words import TokenizedTexts

# Longer texts are searched in blocks. This affects memory usage only, never the results.
LONG_TEXT_BYTES = 1 << 20

_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "n_removed": pa.int64(),
        "text": pa.string(),
    }
)


def collapse_runs(
    docs: DataFrame, min_words: int = 12, keep_layout: bool = True
) -> DataFrame:
    """Find the periodic runs of every text, and keep only the first period of each.

    Words are split on ASCII whitespace and compared as text, without normalisation. A run is a
    maximal span in which words one ``period`` apart are equal. It has the smallest such period,
    of any size, and covers at least two periods and ``min_words`` words. Runs may overlap or nest,
    and a word is removed if any run contains it beyond that run's first period.

    Returns for every row ``doc_id``, ``n_words``, the ``runs`` (zero-based ``start``, ``length``
    and ``period``) sorted by start and then period, ``n_removed`` and the remaining ``text``.
    Whitespace is preserved if ``keep_layout`` is set; otherwise words are joined by single spaces.
    No shuffle is required.

    A null or empty text has no words and no runs. Long texts are searched in full, block by block;
    a 100 MB text needs about 800 MB of memory. Duplicate rows and rows with a null id each get
    their own result, other columns are ignored, and an empty input gives an empty result.
    """
    if min_words < 2:
        raise ValueError(f"min_words must be at least 2, not {min_words}")
    collapse = partial(_collapse_batches, min_words, keep_layout)
    return docs.select(doc_id(), text()).mapInArrow(
        collapse, from_arrow_schema(_RESULT_SCHEMA)
    )


def _collapse_batches(
    min_words: int, keep_layout: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        is_long = pc.binary_length(chunk["text"]).to_numpy() > LONG_TEXT_BYTES
        for start, end in pairwise(run_offsets(is_long, np.cumsum(is_long))):
            docs = chunk[start:end]
            search = (
                _find_runs_in_long_text if is_long[start] else _find_runs_in_short_texts
            )
            columns = _build_result_columns(
                *search(docs["text"], min_words), keep_layout
            )
            yield from pa.table(
                {"doc_id": docs["doc_id"], **columns}, _RESULT_SCHEMA
            ).to_batches()


def _find_runs_in_short_texts(
    texts: pa.Array, min_words: int
) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts(texts)
    # Give each text a disjoint symbol range so that runs cannot cross text boundaries.
    symbols = (
        offsets_to_parent_indices(words.offsets) * len(words)
        + words.encoded().indices.to_numpy()
    )
    return words, find_runs(symbols, min_words)


def _find_runs_in_long_text(
    texts: pa.Array, min_words: int
) -> tuple[LongText, np.ndarray]:
    words = LongText(texts)
    return words, find_runs_in_blocks(words.symbols, min_words)


def _build_result_columns(
    words: TokenizedTexts | LongText, runs: np.ndarray, keep_layout: bool
) -> Columns:
    (starts, ends, periods), offsets = runs, words.offsets
    keep_mask = _mask_outside_spans(starts + periods, ends, offsets[-1])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    fields = {
        "start": starts - offsets[rows],
        "length": ends - starts,
        "period": periods,
    }
    return {
        "n_words": np.diff(offsets),
        "runs": to_struct_lists(rows, len(offsets) - 1, **fields),
        "n_removed": sums(~keep_mask, offsets),
        "text": words.in_layout(keep_mask) if keep_layout else words.joined(keep_mask),
    }


def _mask_outside_spans(
    starts: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return a mask of the words outside all the given spans, which may overlap."""
    spans = np.stack([starts, ends], axis=1)[np.argsort(starts)]
    lengths = np.diff(np.maximum.accumulate(spans.ravel()), prepend=0, append=n_words)
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
