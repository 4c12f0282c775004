"""Shuffle large numbers of small records as compressed rows, one per chunk and bucket.

Each Spark row adds tens of bytes of overhead and must pass through the JVM. That is too expensive
when a record is shuffled for every word of a corpus.

With millions of buckets, a chunk would have a single record per bucket and nothing to pack. Records
are then shuffled in multiple hops. Each hop sends them to an intermediate bucket within their
destination range, where they are combined with records from many other chunks. The range narrows
with each hop until it contains only the destination bucket.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabflow.llm.arrays import run_offsets
from tabflow.llm.tasks import Columns, in_turn, map_groups
from tabflow.settings import Setting

PACKED_SCHEMA = "bucket long, n_records long, records binary"

# Maximum number of ranges that one hop splits the buckets into. Two hops cover 16 million buckets.
MAX_FAN_OUT = Setting("spark.tabflow.maxFanOut", 4096)


class BucketRouter:
    """Routes each record (a key plus columns of ``dtypes``) to one of ``n_buckets`` buckets."""

    def __init__(self, spark: SparkSession, n_buckets: int, *dtypes: type):
        fan_out = max(MAX_FAN_OUT.get(spark), 2)
        self._kinds = dtypes
        # Number of consecutive buckets per range at each hop.
        self._spans = [-(-n_buckets // fan_out)]
        while self._spans[-1] > 1:
            self._spans.append(-(-self._spans[-1] // fan_out))

    def send(
        self, sender_id: int, buckets: np.ndarray, *records: np.ndarray
    ) -> Columns:
        """Pack records for the first hop. ``sender_id`` selects each range's intermediate bucket.

        Sender ids should be consecutive. A retried task must send each record with the same id,
        or the record could be lost by going to an intermediate bucket that was already processed.
        """
        return _pack_bucket_ranges(self._spans[0], sender_id, buckets, *records)

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Run the remaining hops, so each row's ``bucket`` is the destination of its records."""
        for span, next_span in pairwise(self._spans):
            relay = partial(self._relay, span=span, next_span=next_span)
            packed_df = map_groups(packed_df, "bucket", relay, PACKED_SCHEMA, in_turn)
        return packed_df

    def receive(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Unpack delivered rows into the record keys followed by the value columns."""
        return _unpack(batch, *self._kinds)

    def _relay(self, batch: pa.RecordBatch, span: int, next_span: int) -> Columns:
        bucket = batch["bucket"][0].as_py()
        *records, range_offsets = _unpack(batch, *self._kinds, np.uint32)
        return _pack_bucket_ranges(
            next_span,
            bucket,
            bucket - bucket % span + range_offsets.astype(np.int64),
            *records
        )


def _pack_bucket_ranges(
    span: int, sender_id: int, buckets: np.ndarray, *records: np.ndarray
) -> Columns:
    """Pack one row per range of ``span`` buckets. Records store their bucket's offset in the range."""
    if span == 1:
        return _pack(buckets, *records)
    range_offsets = buckets % span
    return _pack(
        buckets - range_offsets + sender_id % span,
        *records,
        range_offsets.astype(np.uint32)
    )


def _pack(buckets: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack one row per bucket, preserving record order and delta-encoding ``keys``."""
    order = np.sort(buckets << 31 | np.arange(len(buckets))) & (1 << 31) - 1
    buckets, keys, *columns = (column[order] for column in (buckets, keys, *columns))
    offsets = run_offsets(buckets)
    codec = pa.Codec("zstd")
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    records = [
        codec.compress(
            b"".join(column[start:end] for column in (deltas, *columns)), asbytes=True
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return {
        "bucket": buckets[offsets[:-1]],
        "n_records": np.diff(offsets),
        "records": records,
    }


def _unpack(batch: pa.RecordBatch, *dtypes: type) -> list[np.ndarray]:
    """Unpack all records into their keys followed by value columns of the given ``dtypes``."""
    codec = pa.Codec("zstd")
    sizes = batch["n_records"].to_pylist()
    columns = [np.empty(sum(sizes), dtype) for dtype in (np.int64, *dtypes)]
    record_bytes = sum(column.itemsize for column in columns)
    record_offset = 0
    for size, packed in zip(sizes, batch["records"]):
        data = codec.decompress(packed.as_buffer(), size * record_bytes)
        byte_offset = 0
        for column in columns:
            column[record_offset : record_offset + size] = np.frombuffer(
                data, column.dtype, size, byte_offset
            )
            byte_offset += size * column.itemsize
        keys = columns[0][record_offset : record_offset + size]
        np.cumsum(keys, out=keys)
        record_offset += size
    return columns
