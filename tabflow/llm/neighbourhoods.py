"""Choose the initial pivots of a Jaccard join from the data, so every matching pair shares a region.

Unrelated texts share no shingles. They are all at distance 1 from each other and from any random
pivot, so the triangle inequality cannot partition them. The initial regions are therefore keyed
by *founder*: the document with the smallest key that contains a given shingle.

Regions are assigned by prefix filtering. Sort all shingles by document frequency, then by founder.
If two sets match at threshold t, the suffix starting at their first shared shingle covers at least
a fraction t of each set. Assigning a document to the region of every shingle with such a suffix
therefore puts any two matching documents in a common region. Most documents have so many unique
shingles that they are assigned to no region.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import (
    to_struct_lists,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    sums,
)
from tabflow.llm.frequencies import filter_most_frequent
from tabflow.llm.packing import PACKED_SCHEMA, BucketRouter
from tabflow.llm.shingles import Sets
from tabflow.llm.tasks import Columns, in_turn, map_groups, map_texts
from tabflow.llm.thinning import (
    REMAINING_FOUNDERS_TYPE,
    meets_jaccard_threshold,
    refine_regions,
)
from tabflow.llm.words import TokenizedTexts
from tabflow.operators.joins import join_groups
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics
from tabflow.settings import SHUFFLE_PARTITIONS

CHUNK_BYTES = 2 << 20
SHINGLE_COUNTS_TYPE = "array<struct<shingle: long, n_docs: long>>"

# Shingles found in at least this many documents of one chunk are common and bypass hash bucketing.
# Only the most frequent are broadcast; omitting the rest can add work but never loses a match.
_COMMON_SHINGLE_THRESHOLD = 4
MAX_COMMON_SHINGLES = 1_000_000

_SHINGLES_PER_BUCKET = 1_000_000
# Take keys modulo a large prime first, so that round-numbered keys do not skew the buckets.
_PRIME = 999_983
# Widen the size bands slightly so that rounding errors cannot affect the result.
_BAND_MARGIN = 1.001


def count_common_shingles(shingle_sets: Sets) -> pa.ListArray:
    """Count this chunk's common shingles, listing each under the first set that contains it."""
    sorted_shingles = np.sort(shingle_sets.values)
    offsets = run_offsets(sorted_shingles)
    common = np.flatnonzero(np.diff(offsets) >= _COMMON_SHINGLE_THRESHOLD)
    shingles = sorted_shingles[offsets[common]]
    common_ids = pd.Index(shingles).get_indexer(shingle_sets.values)
    positions = np.flatnonzero(common_ids >= 0)
    first_positions = positions[np.unique(common_ids[positions], return_index=True)[1]]
    set_indices = (
        np.searchsorted(shingle_sets.offsets, first_positions, side="right") - 1
    )
    return to_struct_lists(
        set_indices,
        len(shingle_sets.sizes),
        shingle=shingles,
        n_docs=np.diff(offsets)[common],
    )


def assign_initial_regions(
    texts: DataFrame,
    profiles: DataFrame,
    target_docs: DataFrame,
    width: int,
    threshold: Fraction,
    crowd: int,
) -> DataFrame:
    """Return ``region``, ``doc_key``, ``n_shingles`` and ``typicality`` for ``target_docs``.

    ``profiles`` has ``n_shingles`` and ``sightings`` (common shingle counts) for all documents.
    Typicality is the mean log frequency of a document's shingles, and is highest at the centre of
    a near-duplicate cluster.

    Shingles are bucketed by the high 32 bits of their hash, and only the low 32 bits are shuffled.
    Colliding shingles are counted as one, which can only add members to a region. Statistics for
    shared shingles are then shuffled back into buckets by document key. Regions with more than
    ``crowd`` members are refined; see :mod:`.thinning`.
    """
    spark = texts.sparkSession
    n_docs, n_shingles = profiles.agg(F.count("*"), F.sum("n_shingles")).first()
    n_tasks = SHUFFLE_PARTITIONS.get(spark)
    n_buckets = n_tasks * ((n_shingles or 0) // (n_tasks * _SHINGLES_PER_BUCKET) + 1)
    common_shingles = spark.sparkContext.broadcast(
        _collect_common_shingles(profiles, n_docs)
    )
    shingle_router = BucketRouter(spark, n_buckets, np.uint32)
    doc_router = BucketRouter(spark, n_buckets, np.int64, np.int64, np.int64)

    def partition_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = Sets.hashed(TokenizedTexts(chunk["text"], lower=True), width)
        keys = chunk["doc_key"].to_numpy()[
            offsets_to_parent_indices(shingle_sets.offsets)
        ]
        buckets = (shingle_sets.values >> 32) % n_buckets
        tokens = shingle_sets.values.astype(np.uint32)
        # Send a common shingle as its lookup index, to a negative bucket chosen by document key.
        common_ids = common_shingles.value.index.get_indexer(shingle_sets.values)
        matched = np.flatnonzero(common_ids >= 0)
        tokens[matched], buckets[matched] = (
            common_ids[matched],
            -1 - keys[matched] % _PRIME % n_buckets,
        )
        return shingle_router.send(
            TaskContext.get().partitionId(), buckets, keys, tokens
        )

    def count_shared_shingles(bucket: pa.RecordBatch) -> Columns:
        bucket_id, (keys, tokens) = bucket["bucket"][0].as_py(), shingle_router.receive(
            bucket
        )
        if bucket_id >= 0:
            shared = _find_shared_shingles(keys, tokens)
        else:
            shared = (
                keys,
                *common_shingles.value[["n_docs", "founder"]].to_numpy()[tokens].T,
            )
        keys, *stats = _sum_by_key(*shared, np.ones_like(shared[0]))
        return doc_router.send(bucket_id, keys % _PRIME % n_buckets, keys, *stats)

    partitioned = shingle_router.deliver(
        map_texts(texts, partition_shingles, PACKED_SCHEMA, CHUNK_BYTES)
    )
    counts = doc_router.deliver(
        map_groups(partitioned, "bucket", count_shared_shingles, PACKED_SCHEMA, in_turn)
    )
    target_docs = target_docs.withColumn(
        "bucket", F.pmod("doc_key", F.lit(_PRIME)) % n_buckets
    )
    regions_type = "array<struct<region: long, most_shared: long, place: int>>"
    assignments = map_groups(
        counts.unionByName(target_docs, allowMissingColumns=True),
        "bucket",
        partial(_choose_regions, route=doc_router, threshold=threshold),
        f"doc_key long, n_shingles long, typicality double, runs {REMAINING_FOUNDERS_TYPE}, regions {regions_type}",
        in_turn,
    )
    members = materialise_as_table(assignments).selectExpr(
        "* EXCEPT (regions)", "inline(regions)"
    )
    members = members.withColumn("rest", F.expr("slice(runs, place + 1, size(runs))"))
    return _filter_by_size_band(
        refine_regions(members.drop("runs", "place"), threshold, crowd), threshold
    )


def _filter_by_size_band(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members whose region contains another member of a compatible size.

    The sizes of matching sets fall in the same or adjacent bands. Also, a pair whose first common
    region is this one shares at most ``most_shared`` shingles, too few if the other set is large.
    """
    band = F.floor(F.log(_BAND_MARGIN / threshold, "n_shingles"))
    neighbours = members.withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    band_stats = neighbours.groupBy("region", "band").agg(
        F.count("*").alias("n_rows"), F.min("n_shingles").alias("smallest")
    )
    members = members.withColumn("band", band)
    members = join_groups(members, band_stats.where("n_rows > 1"), ["region", "band"])
    can_match = meets_jaccard_threshold(
        *map(F.col, ("most_shared", "n_shingles", "smallest")), threshold
    )
    return members.where(can_match).select(
        "region", "doc_key", "n_shingles", "typicality"
    )


def _find_shared_shingles(
    keys: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document key, frequency and founder for each occurrence of a repeated token."""
    packed = np.sort(tokens.astype(np.int64) << 31 | np.arange(len(tokens)))
    offsets = run_offsets(packed >> 31)
    keys = keys[packed & (1 << 31) - 1]
    n_docs = np.diff(offsets)
    founders = np.minimum.reduceat(keys, offsets[:-1])
    repeats = np.where(n_docs > 1, n_docs, 0)
    return (
        keys[np.repeat(n_docs > 1, n_docs)],
        n_docs.repeat(repeats),
        founders.repeat(repeats),
    )


def _sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column, grouped and sorted by all the other columns."""
    order = np.lexsort(columns[-2::-1])
    *keys, counts = (column[order] for column in columns)
    offsets = run_offsets(*keys)
    return [*(key[offsets[:-1]] for key in keys), sums(counts, offsets)]


def _choose_regions(
    bucket: pa.RecordBatch, route: BucketRouter, threshold: Fraction
) -> Columns:
    target_docs = bucket.filter(bucket["records"].is_null())
    stats = route.receive(bucket.filter(bucket["records"].is_valid()))
    rows = pd.Index(target_docs["doc_key"].to_numpy()).get_indexer(stats[0])
    rows, n_docs, founders, counts = _sum_by_key(
        *(column[rows >= 0] for column in (rows, *stats[1:]))
    )

    sizes = target_docs["n_shingles"].to_numpy()
    cumulative_counts = counts_to_offsets(counts)
    offsets = np.searchsorted(rows, np.arange(len(target_docs) + 1))
    suffix_sizes = cumulative_counts[offsets[rows + 1]] - cumulative_counts[:-1]
    in_prefix = (
        suffix_sizes * threshold.denominator >= sizes[rows] * threshold.numerator
    )
    typicality = sums(counts * np.log2(n_docs), offsets) / np.maximum(sizes, 1)
    prefix = np.flatnonzero(in_prefix)
    prefix = prefix[np.lexsort((founders[prefix], rows[prefix]))]
    first_indices = prefix[run_offsets(rows[prefix], founders[prefix])[:-1]]

    runs = run_offsets(rows, founders)
    doc_indices = np.arange(len(target_docs))
    first_runs = np.searchsorted(runs, offsets[rows[first_indices]])
    positions = np.searchsorted(runs, first_indices, side="right") - 1 - first_runs
    regions = {
        "region": founders[first_indices],
        "most_shared": suffix_sizes[first_indices],
        "place": positions,
    }
    sentinels = np.zeros_like(doc_indices)
    doc_columns = {
        "doc_key": target_docs["doc_key"],
        "n_shingles": sizes,
        "typicality": typicality,
        "runs": to_struct_lists(
            np.append(rows[runs[:-1]], doc_indices),
            len(target_docs),
            founder=np.append(founders[runs[:-1]], sentinels + np.iinfo(np.int64).min),
            count=np.append(sums(counts, runs), sentinels),
        ),
        "regions": to_struct_lists(rows[first_indices], len(target_docs), **regions),
    }
    assigned_rows = np.unique(rows[first_indices])
    return {name: column.take(assigned_rows) for name, column in doc_columns.items()}


def _collect_common_shingles(profiles: DataFrame, total_docs: int) -> pd.DataFrame:
    """Collect ``n_docs`` and ``founder`` for the common shingles, indexed by shingle.

    Per-chunk counts underestimate frequency, so ``total_docs`` is added to rank these shingles
    above all others.
    """
    by_shingle = profiles.select("doc_key", F.inline("sightings")).groupBy("shingle")
    common, (n_common,) = materialise_table_with_metrics(
        by_shingle.agg(
            F.sum("n_docs").alias("n_docs"), F.min("doc_key").alias("founder")
        ),
        "count(*)",
    )
    if n_common > MAX_COMMON_SHINGLES:
        common = filter_most_frequent(common, "n_docs", MAX_COMMON_SHINGLES)
    common = common.withColumn("n_docs", F.col("n_docs") + total_docs)
    return common.toArrow().to_pandas().set_index("shingle")
