"""Split a corpus into shards stratified by source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.corpus import Corpus
from tabflow.llm.ordering import add_running_total, uniform
from tabflow.runtime import materialise_as_table
from tabflow.sources.formats import read_back_parquet


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, stratum: str = "source"
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Each source's rows are shuffled using the seed and spaced evenly over [0, 1) by rank. All rows
    are then sorted by that fraction and split into equal ranges. Shard sizes differ by at most one
    row, and any contiguous range of a shard approximates the overall source distribution. Only ids
    and ranks are sorted; the other columns are moved only once.

    The result depends on the rows and the seed, not on partitioning: ties in random values or
    fractions are broken by ascending key. A null source forms its own stratum. Every row gets a
    slot regardless of its text or id, and duplicate rows are shuffled independently. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    corpus = Corpus(docs)
    key_columns = ["doc_key", "doc_id", "copy"]
    one = F.lit(1)
    rows = corpus.numbered(F.col(stratum).alias("stratum"))
    rows = materialise_as_table(rows).withColumn(
        "draw", uniform(seed, F.lit("rank"), *key_columns)
    )
    ranked = add_running_total(rows, F.col("stratum"), "draw", key_columns, one)

    # Give each source a random offset so that very small sources do not cluster in the middle.
    fraction = (F.col("before") + uniform(seed, F.lit("phase"), "stratum")) / F.col(
        "total"
    )
    relative_ranks = materialise_as_table(
        ranked.select(*key_columns, fraction.alias("fraction"))
    )
    ordered = add_running_total(relative_ranks, one, "fraction", key_columns, one)

    shard = F.expr(f"int(before * {n_shards} DIV total)")
    slot = F.expr(f"before - (shard * total + {n_shards - 1}) DIV {n_shards}")
    assignments = ordered.withColumn("shard", shard).withColumn("slot", slot)
    return corpus.fetch(assignments, "shard", "slot")


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new path and read it back.

    Each partition directory ``shard=<n>/slots_from=<slot>`` holds one Parquet file of consecutive
    slots in order, so multiple tasks can write one shard. If a ``slots_from`` column already
    exists, underscores are appended to the partition column name until it is unique.
    """
    partition_col = "slots_from"
    while partition_col in map(str.lower, sharded.columns):
        partition_col += "_"
    output_df = sharded.withColumn(
        partition_col, F.col("slot") - F.col("slot") % rows_per_file
    )
    sorted_df = output_df.repartition("shard", partition_col).sortWithinPartitions(
        "shard", partition_col, "slot"
    )
    sorted_df.write.partitionBy("shard", partition_col).parquet(path)
    return read_back_parquet(sharded, path)
