"""Count and score events for count-based language models, in two corpus passes shared by all models.

A model represents a text as a list of events: words, or bytes packed into integers with their context.
The first pass counts all events in the corpus, the model assigns each distinct one a log probability,
and the second pass sums those per document. Events are never pruned, however rare, or hashed.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import to_list_array, sums
from tabflow.llm.corpus import text
from tabflow.llm.frequencies import filter_most_frequent
from tabflow.llm.tasks import chunks
from tabflow.llm.words import TokenizedTexts
from tabflow.operators.stacking import union_all
from tabflow.runtime import materialise_as_table

# Per-model limits on the number and size of the events whose probabilities are broadcast.
MAX_FREQUENT_EVENTS = 1_000_000
_MAX_FREQUENT_EVENT_BYTES = 32

# A task merges its buffered counts above this many rows, and flushes them if still over half the limit.
_MAX_BUFFERED_COUNTS = 600_000
_COUNT_COLUMNS = ("n_all", "n_train")
_TOTAL_COLUMNS = ("n_events", "n_known", "score")


@dataclass(frozen=True)
class EventKind:
    """The kind of event that a model counts, with values of the SQL type ``data_type``."""

    name: str
    data_type: str
    # Extracts the events and their per-text offsets from a batch of lower-cased, tokenized texts.
    find: Callable[[TokenizedTexts], tuple[pa.Array, np.ndarray]]


def count_events(
    docs: DataFrame, is_train: Column, kinds: Sequence[EventKind]
) -> list[DataFrame]:
    """Count each ``event`` per kind: ``n_all`` overall, and ``n_train`` where ``is_train`` is true."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[str, list[pa.Table]] = {kind.name: [] for kind in kinds}
        for chunk in chunks(batches):
            words = TokenizedTexts(chunk["text"], lower=True)
            for kind in kinds:
                buffers[kind.name].append(
                    _count_chunk(*kind.find(words), np.asarray(chunk["trains"]))
                )
            for name, tables in buffers.items():
                if sum(map(len, tables)) > _MAX_BUFFERED_COUNTS:
                    yield from _merge_counts(
                        buffers, name, keep=_MAX_BUFFERED_COUNTS // 2
                    )
        for name in filter(buffers.get, buffers):
            yield from _merge_counts(buffers, name, keep=0)

    rows = docs.select(text(), F.coalesce(is_train, F.lit(False)).alias("trains"))
    event_fields = ", ".join(f"{kind.name} {kind.data_type}" for kind in kinds)
    counts = rows.mapInArrow(
        count_partition, f"{event_fields}, n_all long, n_train long"
    )
    counts = counts.groupBy(*(kind.name for kind in kinds))
    counts = materialise_as_table(
        counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return [
        counts.select(F.col(kind.name).alias("event"), *_COUNT_COLUMNS).dropna()
        for kind in kinds
    ]


def _count_chunk(
    events: pa.Array, offsets: np.ndarray, is_train: np.ndarray
) -> pa.Table:
    encoded = events.dictionary_encode()
    bins = 2 * encoded.indices.to_numpy() + np.repeat(is_train, np.diff(offsets))
    n_other, n_train = (
        np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
    )
    return pa.table(
        [encoded.dictionary, n_other + n_train, n_train], ["event", *_COUNT_COLUMNS]
    )


def _merge_counts(
    buffers: dict[str, list[pa.Table]], name: str, keep: int
) -> list[pa.RecordBatch]:
    """Merge one kind's buffered counts. If over ``keep`` rows remain, flush them under its column."""
    groups = pa.concat_tables(buffers[name]).group_by("event", use_threads=False)
    merged = groups.aggregate([(col, "sum") for col in _COUNT_COLUMNS])
    merged = merged.rename_columns({f"{col}_sum": col for col in _COUNT_COLUMNS})
    if len(merged) <= keep:
        buffers[name][:] = [merged]
        return []
    buffers[name][:] = [merged.schema.empty_table()]
    events = {
        kind: pa.nulls(len(merged), tables[0]["event"].type)
        for kind, tables in buffers.items()
    }
    columns = (
        events | {name: merged["event"]} | {col: merged[col] for col in _COUNT_COLUMNS}
    )
    return pa.table(columns).to_batches(1 << 16)


def sum_scores(
    texts: DataFrame, models: Mapping[EventKind, DataFrame], max_frequent: int
) -> DataFrame:
    """Return each document's ``doc_key``, ``doc_id`` and a struct of totals named after each kind.

    The totals are ``n_events``, ``n_known`` and ``score``. A model is a materialised result of
    :func:`count_events` with a ``log10_p`` column. Up to ``max_frequent`` of its most frequent
    events are broadcast and summed map-side. The others, which are rare or very long, are scored
    with a join.
    """
    frequent = {
        kind.name: _collect_frequent_events(model, max_frequent)
        for kind, model in models.items()
    }
    kinds, frequent = list(models), texts.sparkSession.sparkContext.broadcast(frequent)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = {
            kind: _FrequentEventScorer(frequent.value[kind.name]) for kind in kinds
        }
        for chunk in chunks(batches):
            words = TokenizedTexts(chunk["text"], lower=True)
            totals = {
                kind.name: scorers[kind].score(*kind.find(words)) for kind in kinds
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_key", "doc_id")} | totals
            )

    fields = "n_events: long, n_known: long, score: double"
    structs = (
        f"{kind.name} struct<{fields}, rare: array<{kind.data_type}>>" for kind in kinds
    )
    scored = texts.mapInArrow(
        score_partition, ", ".join(["doc_key long, doc_id long", *structs])
    )
    scored = materialise_as_table(scored)

    parts = [
        scored.withColumns(
            {kind.name: F.col(kind.name).dropFields("rare") for kind in kinds}
        )
    ]
    contribution = F.expr(
        "struct(0L AS n_events, bigint(n_train > 0) AS n_known, log10_p AS score)"
    )
    for kind, model in models.items():
        rare_events = scored.select(
            "doc_key", F.explode(f"{kind.name}.rare").alias("event")
        )
        parts.append(
            rare_events.join(model, "event").select(
                "doc_key", contribution.alias(kind.name)
            )
        )
    totals = (
        F.struct(
            *(F.sum(f"{kind.name}.{name}").alias(name) for name in _TOTAL_COLUMNS)
        ).alias(kind.name)
        for kind in kinds
    )
    by_document = union_all(parts, fill_missing=True).groupBy("doc_key")
    return by_document.agg(F.max("doc_id").alias("doc_id"), *totals)


def _collect_frequent_events(model: DataFrame, max_events: int) -> pa.Table:
    short_events = model.where(
        F.octet_length(F.col("event").cast("string")) <= _MAX_FREQUENT_EVENT_BYTES
    )
    frequent_events = filter_most_frequent(short_events, "n_all", max_events)
    return frequent_events.selectExpr(
        "event", "log10_p", "n_train > 0 AS is_known"
    ).toArrow()


class _FrequentEventScorer:
    def __init__(self, frequent_events: pa.Table):
        self._index = pd.Index(frequent_events["event"].to_numpy())
        # Events missing from the index get position -1, which selects the appended neutral values.
        self._log10_p = np.append(frequent_events["log10_p"], 0)
        self._is_known = np.append(frequent_events["is_known"].to_numpy(), False)

    def score(self, events: pa.Array, offsets: np.ndarray) -> pa.StructArray:
        """Return each text's totals over the frequent events, with its other events in ``rare``."""
        encoded = events.dictionary_encode()
        indices = self._index.get_indexer(np.asarray(encoded.dictionary))[
            encoded.indices
        ]
        rare_positions = np.flatnonzero(indices < 0)
        totals = (
            sums(values[indices], offsets) for values in (self._is_known, self._log10_p)
        )
        rare_events = to_list_array(
            events.take(rare_positions), np.searchsorted(rare_positions, offsets)
        )
        fields = [np.diff(offsets), *totals, rare_events]
        return pa.StructArray.from_arrays(fields, [*_TOTAL_COLUMNS, "rare"])
