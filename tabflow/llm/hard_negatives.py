"""Mine training triples for embedding models: an anchor, a positive, and a hard negative.

The cells of a single multi-index are partitioned into shards. Each anchor searches its home shard
first. Those results narrow its score windows, and it then probes only the shards with a cell that
could still score within a window. Each task searches one shard for one block of anchors, and Spark
merges the per-task top-k results. No label, cell or group of identical vectors therefore has to fit
in one task, and only the codebooks and the cell directory are sent to every task.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.arrays import flatten_struct_lists, concat_ranges
from tabflow.llm.cell_directory import DISTANCE_COLUMNS, CellDirectory
from tabflow.llm.multi_index import NO_SCORE, Codebooks, MultiIndex, Points, TopKBuffers
from tabflow.llm.ordering import uniform
from tabflow.llm.tasks import Columns, in_turn, map_groups
from tabflow.operators.joins import join_lookup
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

logger = logging.getLogger(__name__)

_ROWS_PER_CELL = 128
_FEWEST_WORDS, _MOST_WORDS = 12, 256
_VISITS_PER_BATCH = 1 << 21
_QUERIES_PER_BATCH = 2048
_RESULT_COLUMNS = ("anchor_id", "window", "found_id", "score")


@dataclass(frozen=True)
class IndexConfig:
    """Index build and sharding settings. They affect performance only, never results."""

    # Codewords per codebook, at most 256; the index has n_words ** 2 cells. The default scales
    # with the row count.
    n_words: int | None = None
    # Maximum sample size for fitting the codebooks. All rows are still indexed.
    sample_rows: int = 4096
    # Approximate number of indexed rows, and of anchors, per task.
    shard_rows: int = 16_384

    def __post_init__(self):
        if min(self.words_for(0), self.sample_rows, self.shard_rows) < 1:
            raise ValueError(f"All of {self} must be at least 1")
        if self.words_for(0) > _MOST_WORDS:
            raise ValueError(
                f"A codebook has at most {_MOST_WORDS} words, not {self.n_words}"
            )

    def words_for(self, n_rows: int) -> int:
        """Return the number of codewords per codebook for an index of ``n_rows`` rows."""
        default_n_words = min(
            max(math.isqrt(n_rows // _ROWS_PER_CELL), _FEWEST_WORDS), _MOST_WORDS
        )
        return default_n_words if self.n_words is None else self.n_words


class NegativeMiner:
    """An exact search index over ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Each component ``x`` is quantised to ``floor(scale * x)`` and scores are integer inner products,
    so results are reproducible across machines. Results rank by score descending, then id ascending.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its squared norm would not fit in 63 bits. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the smallest by label and vector. Other columns are ignored, and empty input
    produces empty results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        scale: float = 256,
        layout: IndexConfig = IndexConfig(),
    ):
        vectors_df, (n_rows, width) = materialise_table_with_metrics(
            _quantise_embeddings(embeddings, scale),
            "count(*)",
            "coalesce(max(size(vector)), 0)",
        )
        if not vectors_df.groupBy("vec_id").count().filter("count > 1").isEmpty():
            deduped_df = vectors_df.groupBy("vec_id").agg(
                F.min(F.struct("label", "vector")).alias("first")
            )
            vectors_df = materialise_as_table(deduped_df.select("vec_id", "first.*"))
        self._layout, self._width = layout, width
        self._codebooks = _fit_codebooks(vectors_df, n_rows, width, layout)
        schema = vectors_df.selectExpr(
            "*", "0L AS cell", *(f"0D AS {name}" for name in DISTANCE_COLUMNS)
        ).schema
        encode = partial(_encode_vectors, self._codebooks, width)
        vectors_df = materialise_as_table(vectors_df.mapInArrow(encode, schema))
        self._directory = CellDirectory(vectors_df, self._codebooks, layout.shard_rows)
        self._rows = self._directory.with_shards(vectors_df.drop(*DISTANCE_COLUMNS))

    def positives(self, is_anchor: Column, n_positives: int = 5) -> DataFrame:
        """Find the top-scoring rows with the same label as each anchor.

        ``is_anchor`` is a predicate on ``vec_id`` and ``label`` that selects the anchors.
        Returns ``anchor_id``, ``positive_id``, ``positive_score`` and a 1-based ``positive_rank``.
        """
        unbounded_window = F.struct(
            F.lit(NO_SCORE + 1).alias("low"), F.lit(~NO_SCORE).alias("high")
        )
        anchors_df = self._rows.filter(is_anchor).withColumn(
            "windows", F.array(unbounded_window)
        )
        positives_df = self._search(anchors_df, n_positives, same_label=True).drop(
            "window"
        )
        return positives_df.toDF(
            "anchor_id", "positive_id", "positive_score", "positive_rank"
        )

    def triples(
        self,
        is_anchor: Column,
        n_positives: int = 5,
        n_negatives: int = 3,
        margin: tuple[float, float] = (0.5, 0.95),
    ) -> DataFrame:
        """Find the top-scoring negatives within ``margin`` for each of the :meth:`positives`.

        A negative has a different label, and ``margin`` gives inclusive bounds on its score as
        fractions of the positive's score: high enough to be hard, but not so high that it is likely
        mislabelled. A positive with no such negative, e.g. one that scores below zero, produces no
        triple. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
        """
        if not 0 <= margin[0] < margin[1] <= 1:
            raise ValueError(
                f"margin must be two rising shares from 0 to 1, not {margin}"
            )
        positives_df = materialise_as_table(self.positives(is_anchor, n_positives))
        score = F.col("positive_score")
        low = -_scale_and_floor(-score, margin[0])
        high = _scale_and_floor(score, margin[1])
        score_window = F.struct("positive_rank", low.alias("low"), high.alias("high"))
        windows_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.sort_array(F.collect_list(score_window)).alias("windows")
        )
        anchors_df = self._rows.filter(is_anchor).join(windows_df, "vec_id")
        return (
            self._search(anchors_df, n_negatives, same_label=False)
            .withColumn("positive_rank", F.col("window") + 1)
            .join(positives_df, ["anchor_id", "positive_rank"])
            .selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "found_id AS negative_id",
                "positive_score",
                "score AS negative_score",
            )
        )

    def _search(
        self, anchors_df: DataFrame, n_best: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``n_best`` rows in each of an anchor's score ``windows``, with ``rank``."""
        if n_best < 1:
            raise ValueError(f"At least one row must be asked for, not {n_best}")
        search_fn = partial(
            _search_shard, self._codebooks, self._width, n_best, same_label
        )
        anchors_df = materialise_as_table(anchors_df)
        home_top_k_df = _rank_top_k(self._visit(anchors_df, search_fn), n_best)
        if self._directory.n_shards == 1:
            return home_top_k_df
        home_top_k_df = materialise_as_table(home_top_k_df)
        probes_df = self._further_visits(
            anchors_df, home_top_k_df.filter(F.col("rank") == n_best)
        )
        return _rank_top_k(
            home_top_k_df.drop("rank").union(self._visit(probes_df, search_fn)), n_best
        )

    def _further_visits(
        self, anchors_df: DataFrame, kth_best_df: DataFrame
    ) -> DataFrame:
        """Return a row per anchor and non-home ``shard`` that could reach a window's top k."""
        thresholds_df = kth_best_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias(
                "bars"
            )
        )
        narrowed_windows = "transform(windows, (w, n) -> struct(greatest(w.low, bars[n]) AS low, w.high))"
        anchors_df = anchors_df.join(thresholds_df, "vec_id", "left").withColumn(
            "windows", F.expr(narrowed_windows)
        )
        anchors_df = anchors_df.drop("bars")
        schema = anchors_df.withColumn(
            "further", F.lit(None).cast("array<long>")
        ).schema
        routes_df, probe_counts = materialise_table_with_metrics(
            anchors_df.mapInArrow(
                partial(_route_anchors, self._directory, self._width), schema
            ),
            "coalesce(sum(size(further)), 0)",
            f"count(*) * {self._directory.n_shards - 1}",
        )
        logger.info(
            "Anchors make %d of %d possible visits to other shards", *probe_counts
        )
        return routes_df.withColumn("shard", F.explode("further")).drop("further")

    def _visit(
        self, probes_df: DataFrame, search_fn: Callable[[pa.RecordBatch], Columns]
    ) -> DataFrame:
        """Search each anchor's assigned ``shard``, replicating hot shards per block of anchors."""
        n_blocks = F.expr(f"count(*) DIV {self._layout.shard_rows} + 1 AS n_blocks")
        combined_df = self._rows.unionByName(probes_df, allowMissingColumns=True)
        combined_df = join_lookup(
            combined_df, probes_df.groupBy("shard").agg(n_blocks), ["shard"], ["vec_id"]
        )
        all_blocks = "sequence(0, n_blocks - 1)"
        hashed_block = "array(pmod(hash(vec_id), n_blocks))"
        combined_df = combined_df.selectExpr(
            "*", f"explode(IF(windows IS NULL, {all_blocks}, {hashed_block})) AS block"
        )
        task_id = (F.col("block") * self._directory.n_shards + F.col("shard")).alias(
            "task"
        )
        tasks_df = combined_df.select(
            task_id, "vec_id", "label", "vector", "cell", "windows"
        )
        schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        return map_groups(tasks_df, "task", search_fn, schema, in_turn)


def _rank_top_k(candidates_df: DataFrame, n_best: int) -> DataFrame:
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        F.desc("score"), "found_id"
    )
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {n_best}"
    )


def _quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    scaled_vector = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: x * scale
    )
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"), "label", scaled_vector.alias("vector")
    )
    # A null component makes this null, and NaN compares above any number, so both are filtered out.
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = scaled_df.dropna(subset=["vec_id", "label"]).filter(
        squared_norm_bound < float(1 << 63)
    )
    return valid_df.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def _fit_codebooks(
    vectors_df: DataFrame, n_rows: int, width: int, layout: IndexConfig
) -> Codebooks:
    sample_key = uniform(0, "vec_id")
    candidates_df = vectors_df.filter(sample_key * n_rows < 2 * layout.sample_rows)
    sample = (
        candidates_df.orderBy(sample_key)
        .limit(layout.sample_rows)
        .select("vector")
        .toArrow()
    )
    vectors = _to_matrix(sample["vector"].combine_chunks(), width)
    n_words = layout.words_for(n_rows)
    return Codebooks.fit(vectors if len(vectors) else np.zeros((1, width)), n_words)


def _scale_and_floor(score: Column, factor: float) -> Column:
    ratio = Fraction(factor).limit_denominator()
    product = score.cast("decimal(19,0)") * ratio.numerator
    return F.floor(product / ratio.denominator).cast("long")


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _encode_vectors(
    codebooks: Codebooks, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width)
        cells = codebooks.cells(vectors)
        columns = [*batch.columns, cells, *codebooks.distances(vectors, cells)]
        yield pa.record_batch(columns, [*batch.column_names, "cell", *DISTANCE_COLUMNS])


def _route_anchors(
    directory: CellDirectory, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a ``further`` column listing the non-home shards each anchor must search."""
    batch_size = _VISITS_PER_BATCH // directory.n_shards + 1
    for batch in filter(len, batches):
        min_scores = (
            _build_top_k_buffers(batch["windows"], 1)
            .needed(np.arange(len(batch)))
            .min(axis=1)
        )
        candidate_shards = directory.promising(
            _to_matrix(batch["vector"], width), min_scores
        )
        routes = (
            shards[shards != home]
            for shards, home in zip(candidate_shards, batch["shard"].to_numpy())
        )
        for start in range(0, len(batch), batch_size):
            other_shards = pa.array(
                list(islice(routes, batch_size)), pa.list_(pa.int64())
            )
            yield batch.slice(start, batch_size).append_column("further", other_shards)


def _search_shard(
    codebooks: Codebooks,
    width: int,
    n_best: int,
    same_label: bool,
    task: pa.RecordBatch,
) -> Columns:
    is_anchor = np.asarray(pc.is_valid(task["windows"]))
    if is_anchor.all() or not is_anchor.any():
        return dict.fromkeys(_RESULT_COLUMNS, [])
    labels = task["label"].dictionary_encode().indices.to_numpy()
    points = Points(
        task["vec_id"].to_numpy(), labels, _to_matrix(task["vector"], width)
    )
    index = MultiIndex(
        codebooks, points[~is_anchor], task["cell"].to_numpy()[~is_anchor]
    )

    results = []
    anchor_indices = np.flatnonzero(is_anchor)
    for batch_indices in np.split(
        anchor_indices,
        range(_QUERIES_PER_BATCH, len(anchor_indices), _QUERIES_PER_BATCH),
    ):
        top_k = _build_top_k_buffers(task["windows"].take(batch_indices), n_best)
        index.search(points[batch_indices], top_k, same_label)
        is_filled = top_k.scores != NO_SCORE
        query_indices, window_indices, _ = np.nonzero(is_filled)
        anchor_ids = points.ids[batch_indices[query_indices]]
        results.append(
            [anchor_ids, window_indices, top_k.ids[is_filled], top_k.scores[is_filled]]
        )
    return dict(zip(_RESULT_COLUMNS, np.hstack(results)))


def _build_top_k_buffers(windows: pa.ListArray, n_best: int) -> TopKBuffers:
    """Build a top-k buffer per score window, padding shorter window lists with empty windows."""
    anchor_indices, flat_lows, flat_highs = flatten_struct_lists(windows, "low", "high")
    window_counts = np.bincount(anchor_indices)
    highs = np.zeros((len(windows), window_counts.max()), np.int64)
    lows = highs + 1
    positions = (anchor_indices, concat_ranges(0, window_counts))
    lows[positions], highs[positions] = flat_lows, flat_highs
    return TopKBuffers(lows, highs, n_best)
