"""Allocate blocks from many sources to shards as a uniform shuffle would, without sorting.

The shards are the leaves of a binary tree. Each node splits its blocks between its two children
with a multivariate hypergeometric sample, seeded per node, so every quota is met exactly.

To avoid loading all n sources into one task, they are hashed into about sqrt(n) buckets (the
``lot`` column). One tree allocates the bucket totals to shards, then a tree per bucket allocates
its sources within that bucket's capacity in each shard. The result has the same distribution as a
single tree over all sources.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import combine, counts_to_offsets

_FEISTEL_ROUNDS = 6
_ALLOCATION_COLUMNS = ("shard", "first_place", "first_draw", "n_draws")


def allocate_shard_quotas(
    sources: DataFrame, n_sources: int, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` of ``n_blocks``, with a row per source and receiving shard.

    The ``shard`` takes ``n_draws`` of the source's samples, starting at ``first_draw``.
    ``first_place`` is their starting position within the shard before it is shuffled.
    """
    bucket = F.pmod(F.xxhash64("source"), F.lit(math.isqrt(n_sources) + 1))
    sources = sources.withColumn("lot", bucket)
    bucket_quotas = sources.groupBy("lot").agg(F.sum("quota").alias("quota"))
    shards = sources.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    capacity_columns = {
        "first_place": F.lit(0),
        "n_draws": shard_size(n_blocks, n_shards),
    }
    root_inputs = (
        df.withColumn("top", F.lit(-1))
        for df in (bucket_quotas, shards.withColumns(capacity_columns))
    )
    bucket_capacities = _allocate_to_leaves(*root_inputs, "top", "lot", seed)
    return _allocate_to_leaves(sources, bucket_capacities, "lot", "source", seed).drop(
        "lot"
    )


def shard_size(n_blocks: int, n_shards: int) -> Column:
    """Return the number of blocks in each ``shard``. Sizes differ by at most one."""
    return F.expr(
        f"{n_blocks}L * (shard + 1) DIV {n_shards} - {n_blocks}L * shard DIV {n_shards}"
    )


def _allocate_to_leaves(
    categories: DataFrame, capacities: DataFrame, group_col: str, name: str, seed: int
) -> DataFrame:
    def allocate_group(
        key: tuple[pa.Scalar], categories: pa.Table, capacities: pa.Table
    ) -> pa.Table:
        categories = categories.sort_by(name)
        capacities = capacities.sort_by("shard").to_pydict()
        quotas = categories["quota"].to_numpy()
        allocations = [np.zeros((5, 0), np.int64)]
        n_allocated = np.zeros_like(quotas)
        for leaf, indices, counts in split_quotas(
            quotas, capacities["n_draws"], seed, key[0].as_py() + 1
        ):
            positions = capacities["first_place"][leaf] + counts_to_offsets(counts)[:-1]
            allocations.append(
                np.broadcast_arrays(
                    indices,
                    capacities["shard"][leaf],
                    positions,
                    n_allocated[indices],
                    counts,
                )
            )
            n_allocated[indices] += counts
        indices, *columns = np.hstack(allocations)
        return pa.table(
            [*categories.take(indices).columns, *columns],
            [*categories.column_names, *_ALLOCATION_COLUMNS],
        )

    schema = categories.withColumns(
        dict.fromkeys(_ALLOCATION_COLUMNS, F.lit(0).cast("long"))
    ).schema.toNullable()
    return (
        categories.groupBy(group_col)
        .cogroup(capacities.groupBy(group_col))
        .applyInArrow(allocate_group, schema)
    )


def split_quotas(
    quotas: np.ndarray, sizes: list[int], *seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf's index, its allocated category indices and their counts, in leaf order.

    ``sizes`` gives the capacity of each leaf and must have the same sum as ``quotas``.
    """
    offsets = counts_to_offsets(sizes)
    stack = [(0, len(sizes), np.arange(len(quotas)), quotas)]
    while stack:
        low, high, categories, counts = stack.pop()
        categories = categories[counts > 0]
        counts = counts[counts > 0]
        middle = (low + high) // 2
        if high - low == 1:
            yield low, categories, counts
        elif len(categories):
            rng = np.random.default_rng([*seed, low, high])
            left_counts = hypergeometric(
                counts, int(offsets[middle] - offsets[low]), rng
            )
            stack += [
                (middle, high, categories, counts - left_counts),
                (low, middle, categories, left_counts),
            ]


def hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one takes a Bernoulli sample, then adds or
    removes random items to reach the sample size. All items are treated equally, so it is exact.
    """
    sampled = rng.binomial(counts, sample_size / max(int(counts.sum()), 1))
    surplus = int(sampled.sum()) - sample_size
    eligible_counts = sampled if surplus > 0 else counts - sampled
    adjusted_items = rng.choice(int(eligible_counts.sum()), abs(surplus), replace=False)
    categories = np.searchsorted(
        np.cumsum(eligible_counts), adjusted_items, side="right"
    )
    return sampled - np.sign(surplus) * np.bincount(categories, minlength=len(counts))


def permuted(number: Column, size: Column, key: Column) -> Column:
    """Map ``number`` in ``range(size)`` through a permutation of that range seeded by ``key``."""

    def permute_batch(numbers: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    return F.arrow_udf(permute_batch, "long")(number, size, key)


def permute(numbers: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute :func:`permuted` on NumPy arrays. Out-of-range numbers are returned unchanged.

    Uses a Feistel network over the next power of four, cycle-walking until each result is in range.
    """
    half_widths = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    result = numbers.astype(np.uint64)
    pending = np.flatnonzero(numbers < sizes)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending].astype(np.uint64)
        mask = (1 << half_width) - 1
        left = result[pending] >> half_width
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (combine(key + round_index, right) & mask)
        result[pending] = left << half_width | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)
