"""Group size helpers and row numbering that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.runtime import materialise, materialise_counted, materialise_lookup
from tabflow.settings import MAX_GROUP_ROWS


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    *,
    data_type: str = "int",
    at_most: int | None = None,
) -> DataFrame:
    """Add column ``name`` with consecutive, zero-based row numbers within each group.

    A window sorts each group in a single task, so groups over ``spark.tabflow.maxGroupRows`` are
    range-partitioned first. Pass a known upper bound on the group size as ``at_most`` to skip
    counting if it is within that limit. ``keys`` must not be null; ``order_by`` must have no ties.
    """
    if not keys:
        options = {"data_type": data_type, "at_most": at_most}
        single_group_df = df.withColumn("_all", F.lit(0))
        return number_rows(single_group_df, ["_all"], order_by, name, **options).drop(
            "_all"
        )
    max_group_rows = MAX_GROUP_ROWS.get(df.sparkSession)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    ).cast(data_type)
    if at_most is None or at_most > max_group_rows:
        df, at_most = materialise_counted(df)
    if at_most <= max_group_rows:
        return df.withColumn(name, row_number)

    small_df, large_df = split_by_group_size(df, keys, max_group_rows)
    numbered_small = small_df.withColumn(name, row_number)
    if large_df is None:
        return numbered_small
    numbered_large = _add_row_number_by_range(large_df, keys, order_by, name)
    return numbered_small.unionByName(
        numbered_large.withColumn(name, F.col(name).cast(data_type))
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_group_rows`` rows and the rest (``None`` if empty).

    ``df`` is read several times, so it should be materialised.
    """
    large_groups = materialise_lookup(
        df.groupBy(*keys).count().filter(f"count > {max_group_rows}")
    )
    if large_groups.isEmpty():
        return df, None
    splits = (
        df.join(large_groups, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return tuple(split.select(*df.columns) for split in splits)


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _add_row_number_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows within range partitions, offset by the group's row count in earlier ones."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(n_partitions, *keys, *order_by)
    # Range boundaries are sampled, so materialise to give both reads the same partitioning.
    partitioned = materialise(partitioned.withColumn("_range", F.spark_partition_id()))

    range_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("_before"))
    )
    row_number = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by))
        - 1
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns, row_number.alias(name)
    )
