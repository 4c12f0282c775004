"""Test that packed records reach their buckets intact, in few rows regardless of bucket count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm.packing import BucketRouter


@pytest.mark.parametrize("n_buckets", [3, 7, 50])
def test_delivers_each_record_exactly_once(spark, short_hops, n_buckets):
    rng = np.random.default_rng(n_buckets)
    router = BucketRouter(spark, n_buckets, np.uint32)
    sent, expected = [], Counter()
    for sender in range(-2, 5):
        buckets = rng.integers(-n_buckets, n_buckets, 300)
        keys = rng.choice([-(2**63), -1, 0, 5, 2**63 - 1], 300)
        tokens = rng.integers(2**32 - 9, 2**32, 300, np.uint32)
        sent.append(pa.table(router.send(sender, buckets, keys, tokens)))
        expected.update(zip(buckets, keys, tokens))

    delivered = router.deliver(spark.createDataFrame(pa.concat_tables(sent))).toArrow()
    assert expected == Counter(
        (row["bucket"][0].as_py(), *record)
        for row in delivered.to_batches(1)
        for record in zip(*router.receive(row))
    )


def test_packed_row_count_is_bounded_with_millions_of_buckets(spark):
    n_buckets, keys = 16_000_000, np.arange(200_000)
    buckets = np.random.default_rng(0).integers(0, n_buckets, len(keys))
    first, second = (
        BucketRouter(spark, n_buckets).send(sender, buckets, keys) for sender in (0, 1)
    )
    assert len(first["bucket"]) <= 4096
    assert not set(first["bucket"]) & set(second["bucket"])
