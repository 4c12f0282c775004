"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is the minimum hash of its k-grams, so identical windows always
share one, and adjacent windows usually do. Documents are joined to the benchmark on fingerprint;
each match is then expanded to the windows that selected it, whose words are compared exactly.

The benchmark can be any size. Only a bit filter of its fingerprints, at most 16 MiB, needs to be
broadcast. It prunes nearly all of a clean document's fingerprints before the join.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import (
    to_list_array,
    to_struct_lists,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    rolling_reduce,
)
from tabflow.llm.corpus import Corpus, text
from tabflow.llm.spans import SPANS_TYPE, merge_spans
from tabflow.llm.tasks import Columns, map_texts
from tabflow.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tabflow.operators.joins import join_lookup
from tabflow.runtime import materialise_as_table

_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 1 << 27

# Each fingerprint is stored with the words of the consecutive windows that selected it.
_FINGERPRINTS_SCHEMA = "choices array<struct<fingerprint long, width long, start long, words array<string>>>"


class Contamination:
    """Locate the word windows of ``benchmark`` (``item_id``, ``text``) in ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    A window is ``width`` consecutive words of an item, and a shorter item is one window. ``gram``
    is the k-gram size; it affects performance but not the result.

    Null or empty items and documents have no words, and long ones are searched in full. Items with
    the same id count as one item; an item with a null id still matches words but is not listed.
    Duplicate rows and rows with a null id are checked like any other. Other columns are ignored. An
    empty benchmark matches nothing, and an empty table gives empty results.
    """

    def __init__(
        self, docs: DataFrame, benchmark: DataFrame, width: int = 10, gram: int = 5
    ):
        if not 1 <= gram <= width:
            raise ValueError(f"gram must be from 1 to the width {width}, not {gram}")
        items = materialise_as_table(_winnow_items(benchmark, width, gram))
        counts_by_width = dict(items.groupBy("width").count().collect())
        bit_filter = _build_bit_filter(items, sum(counts_by_width.values()))
        self._corpus = Corpus(docs)
        self._scanned = materialise_as_table(
            _winnow_documents(
                self._corpus.distinct(text()), sorted(counts_by_width), gram, bit_filter
            )
        )

        position_cols = ["doc_key", "start"]
        join_keys = ["fingerprint", "width"]
        candidates = self._scanned.select("doc_key", F.inline("choices"))
        hits = join_lookup(
            candidates,
            items.select(*join_keys).distinct(),
            join_keys,
            position_cols,
            "left_semi",
        )
        self._windows = _expand_to_windows(items).select("window", "item_id")
        windows = self._windows.select("window").distinct()
        matches = join_lookup(
            _expand_to_windows(hits), windows, ["window"], position_cols, "left_semi"
        )
        end = (F.col("start") + F.col("width")).alias("end")
        self._found = materialise_as_table(
            matches.select(*position_cols, end, "window")
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and sorted ``items``."""
        matches = merge_spans(self._found.drop("window")).join(
            self._items(), "doc_key", "left"
        )
        spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
        n_hit = F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        report = self._scanned.join(matches, "doc_key", "left").select(
            "doc_key",
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("items", F.array()).alias("items"),
        )
        return self._corpus.per_row(report)

    def clean(self) -> DataFrame:
        """Return the input rows that have no benchmark matches."""
        return self._corpus.without(self._found.select("doc_key").distinct())

    def _items(self) -> DataFrame:
        """Return the sorted ids of the matched ``items`` for each document that has any.

        When many items share an instruction, all its windows map to the same set of items. Each set
        is therefore identified by a 128-bit checksum and expanded only once per document.
        """
        window_items = self._windows.filter("item_id IS NOT NULL").distinct()
        checksums = (
            F.bit_xor(F.xxhash64(F.lit(seed), "item_id")).alias(seed) for seed in "ab"
        )
        item_sets = window_items.groupBy("window").agg(
            F.struct(*checksums).alias("set")
        )
        item_sets = materialise_as_table(item_sets)
        representatives = item_sets.groupBy("set").agg(F.min("window").alias("window"))
        set_members = join_lookup(
            window_items, representatives, ["window"], ["item_id"]
        ).drop("window")

        doc_sets = join_lookup(self._found, item_sets, ["window"], ["doc_key"]).select(
            "doc_key", "set"
        )
        doc_items = join_lookup(doc_sets.distinct(), set_members, ["set"], ["doc_key"])
        return doc_items.groupBy("doc_key").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )


def winnow(
    words: TokenizedTexts,
    widths: Sequence[int],
    gram: int,
    predicate: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> pa.ListArray:
    """Return each text's selected fingerprints for every window width.

    ``predicate`` takes the fingerprints, the row indices of their texts and the width, and returns
    a mask of those to keep.
    """
    hashes = words.hashes()
    parts = [np.zeros((5, 0), np.int64)]
    for width in widths:
        k = min(gram, width)
        starts = words.window_starts(width)
        min_hashes = rolling_reduce(
            rolling_reduce(hashes, k), width - k + 1, np.minimum
        )[starts].view(np.int64)
        rows = np.repeat(
            np.arange(len(words.counts)), np.maximum(words.counts - width + 1, 0)
        )
        offsets = run_offsets(min_hashes, rows)
        selected = np.flatnonzero(
            predicate(min_hashes[offsets[:-1]], rows[offsets[:-1]], width)
        )
        first = offsets[selected]
        n_words = offsets[selected + 1] - offsets[selected] + width - 1
        run_widths = np.full_like(selected, width)
        parts.append(
            np.stack(
                [rows[first], min_hashes[first], run_widths, starts[first], n_words]
            )
        )
    rows, fingerprints, window_widths, starts, n_words = np.hstack(parts)
    return to_struct_lists(
        rows,
        len(words.counts),
        fingerprint=fingerprints,
        width=window_widths,
        start=starts - words.offsets[rows],
        words=to_list_array(
            words.strings(concat_ranges(starts, n_words)), counts_to_offsets(n_words)
        ),
    )


def _winnow_items(benchmark: DataFrame, width: int, gram: int) -> DataFrame:
    def select_fingerprints(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
        item_widths = np.minimum(words.counts, width)
        widths = np.unique(item_widths[item_widths > 0]).tolist()
        fingerprints = winnow(
            words, widths, gram, lambda _, rows, w: item_widths[rows] == w
        )
        return {"item_id": chunk["item_id"], "choices": fingerprints}

    items = benchmark.select("item_id", text())
    schema = (
        f"item_id {items.schema[0].dataType.simpleString()}, {_FINGERPRINTS_SCHEMA}"
    )
    return map_texts(items, select_fingerprints, schema).select(
        "item_id", F.inline("choices")
    )


def _build_bit_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a power-of-two-sized bitmap of 64-bit blocks, indexed by a fingerprint's low bits."""
    n_bits = min(_BITS_PER_FINGERPRINT << n_fingerprints.bit_length(), _MAX_FILTER_BITS)
    block_index = F.shiftright("fingerprint", 6).bitwiseAND(n_bits // 64 - 1)
    blocks = items.groupBy(block_index).agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))")
    )
    indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[indices] = values
    return bitmap


def _winnow_documents(
    texts: DataFrame, widths: Sequence[int], gram: int, bit_filter: np.ndarray
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bit_filter)

    def might_contain(fingerprints: np.ndarray, *_) -> np.ndarray:
        bitmap = broadcast_filter.value
        return bitmap[fingerprints >> 6 & len(bitmap) - 1] >> (fingerprints & 63) & 1

    def select_fingerprints(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
        return {
            "doc_key": chunk["doc_key"],
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "choices": winnow(words, widths, gram, might_contain),
        }

    return map_texts(
        texts,
        select_fingerprints,
        f"doc_key long, doc_id long, n_words long, {_FINGERPRINTS_SCHEMA}",
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint to one row per window that selected it, with its ``start`` and text."""
    windows = fingerprints.withColumn(
        "shift", F.expr("explode(sequence(0, size(words) - width))")
    )
    window_text = F.expr("array_join(slice(words, int(shift + 1), int(width)), ' ')")
    expanded = windows.withColumns(
        {"start": F.col("start") + F.col("shift"), "window": window_text}
    )
    return expanded.drop("words", "shift", "fingerprint")
