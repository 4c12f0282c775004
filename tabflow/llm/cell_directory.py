"""Map multi-index cells to shards so that queries can prune shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import counts_to_offsets, concat_ranges, run_offsets
from tabflow.llm.multi_index import Codebooks

# The distance from each half of a vector to its assigned codeword.
DISTANCE_COLUMNS = ("first_distance", "second_distance")

_BOUNDS_PER_BATCH = 1 << 20


class CellDirectory:
    """The row count and two radii of each ``cell`` in ``df``, which needs :data:`DISTANCE_COLUMNS`.

    Cells are concatenated in order and split into equal shards of at most about ``shard_rows``
    rows. Small cells share a shard, and large cells span several. There is one entry per cell, so
    the directory's size is bounded by the codebooks regardless of the row count.
    """

    def __init__(self, df: DataFrame, codebooks: Codebooks, shard_rows: int):
        cell_stats = (
            df.groupBy("cell")
            .agg(F.count("*"), *map(F.max, DISTANCE_COLUMNS))
            .toArrow()
        )
        self._cells, self._sizes, *self._radii = map(
            np.array, cell_stats.sort_by("cell").columns
        )
        self._codebooks, self._offsets = codebooks, counts_to_offsets(self._sizes)
        n_rows = int(self._offsets[-1])
        self.n_shards = n_rows // shard_rows + 1
        self._shard_rows = n_rows // self.n_shards + 1

    def with_shards(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column by hashing each ``vec_id`` to a position within its ``cell``."""
        cell_lookup = {
            "cell": self._cells,
            "n_before": self._offsets[:-1],
            "n_rows": self._sizes,
        }
        cell_lookup = F.broadcast(
            df.sparkSession.createDataFrame(pa.table(cell_lookup))
        )
        shard = F.expr(
            f"(n_before + pmod(xxhash64(vec_id), n_rows)) DIV {self._shard_rows}"
        )
        return (
            df.join(cell_lookup, "cell")
            .withColumn("shard", shard)
            .drop("n_before", "n_rows")
        )

    def promising(
        self, query_vectors: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, per query, the shards with a cell whose upper bound meets the minimum score."""
        codes = np.divmod(self._cells, self._codebooks.n_words)
        first_shards = self._offsets[:-1] // self._shard_rows
        shard_counts = (self._offsets[1:] - 1) // self._shard_rows - first_shards + 1
        batch_size = _BOUNDS_PER_BATCH // len(self._cells) + 1
        for start in range(0, len(query_vectors), batch_size):
            batch = slice(start, start + batch_size)
            bounds = sum(
                self._codebooks.half_bounds(query_vectors[batch], codes, self._radii)
            )
            for is_candidate in bounds >= min_scores[batch, None]:
                shards = concat_ranges(
                    first_shards[is_candidate], shard_counts[is_candidate]
                )
                yield shards[run_offsets(shards)[:-1]]
