"""Run vectorised array functions in Spark tasks, on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.llm.arrays import run_offsets
from tabflow.settings import SHUFFLE_PARTITIONS

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in CPU cache.
CHUNK_BYTES = 1 << 19


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that each hold about ``chunk_bytes`` of text.

    A single text is never split, regardless of length. A 10 MB text raises worker memory usage to
    between 170 and 530 MB, depending on the operator.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(run_offsets(np.cumsum(sizes, dtype=np.int64) // chunk_bytes))


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def map_texts(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of a DataFrame with a ``text`` column, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            yield from pa.table(func(chunk), arrow_schema).to_batches()

    return frame.mapInArrow(process_partition, schema)


def map_text_column(func: Callable[[pa.Array], np.ndarray], return_type: str) -> Column:
    """Map each value of the ``text`` column to a number of SQL type ``return_type``."""

    def run(texts: pa.Array) -> pa.Array:
        bounds = list(chunk_bounds(texts)) or [(0, 0)]
        return pa.array(
            np.concatenate([func(texts[start:end]) for start, end in bounds])
        )

    return F.arrow_udf(run, return_type)(F.col("text").cast("string"))


def by_hash(frame: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key``. Suitable for many small groups."""
    return frame.repartition(key)


def in_turn(frame: DataFrame, key: str) -> DataFrame:
    """Partition consecutively numbered, equal-sized groups round-robin to balance the tasks."""
    n_partitions = SHUFFLE_PARTITIONS.get(frame.sparkSession)
    return frame.repartitionById(
        n_partitions, F.pmod(key, F.lit(n_partitions)).cast("int")
    )


def map_groups(
    frame: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    partitioner: Callable[[DataFrame, str], DataFrame] = by_hash,
    together: bool = False,
) -> DataFrame:
    """Apply ``func`` to each group of an integer ``key``. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. If ``together``
    is set, ``func`` may also receive several complete groups in one call.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            offsets = (
                (0, len(batch)) if together else run_offsets(batch[key].to_numpy())
            )
            results = [
                pa.table(func(batch[start:end]), arrow_schema)
                for start, end in pairwise(offsets)
            ]
            yield from pa.concat_tables(results).combine_chunks().to_batches(1 << 16)

    return (
        partitioner(frame, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
