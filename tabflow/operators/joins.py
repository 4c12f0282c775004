"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.runtime import materialise_with_size_check, materialise_table_with_metrics
from tabflow.settings import LOOKUP_SALTS, SHUFFLE_PARTITIONS

# A key is hot if its row count exceeds both a tenth of an average partition and the row threshold.
_HOT_KEYS_PER_TASK = 10
_HOT_KEY_ROW_THRESHOLD = 100


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table; ``how`` must be inner or any left join type.

    The lookup is broadcast if it is small enough. Otherwise it is replicated once per salt, and
    each row is salted with a hash of the ``spread_by`` columns. ``df`` may be streaming.
    """
    materialised_lookup, can_broadcast = materialise_with_size_check(lookup)
    if can_broadcast:
        return df.join(F.broadcast(materialised_lookup), list(on), how)
    n_salts = LOOKUP_SALTS.get(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(n_salts)))
    salted_lookup = materialised_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def join_groups(df: DataFrame, groups: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join group-level columns to each row, avoiding a window's single task per group.

    ``groups`` has one narrow row per key, with that key's row count in ``n_rows``. Rows without a
    matching group are dropped. ``df`` is read twice.
    """
    return GroupLookup(groups).join(df, on)


class GroupLookup:
    """A materialised group ``table`` for :func:`join_groups`, with SQL aggregates in ``measured``.

    Groups with hot keys are broadcast, so their rows are never shuffled. By definition, there are
    at most ten hot keys per shuffle partition.
    """

    def __init__(self, groups: DataFrame, *metrics: str):
        size_metrics = ("coalesce(sum(n_rows), 0)", "coalesce(max(n_rows), 0)")
        self.table, (total_rows, max_group_size, *self.measured) = (
            materialise_table_with_metrics(groups, *size_metrics, *metrics)
        )
        max_hot_keys = _HOT_KEYS_PER_TASK * SHUFFLE_PARTITIONS.get(groups.sparkSession)
        threshold = max(total_rows // max_hot_keys, _HOT_KEY_ROW_THRESHOLD)
        self._hot = (
            F.broadcast(self.table.filter(f"n_rows > {threshold}"))
            if max_group_size > threshold
            else None
        )

    def join(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        join_keys = list(on)
        if self._hot is None:
            return df.join(self.table, join_keys)
        non_skewed_df = df.join(self._hot, join_keys, "left_anti")
        return df.join(self._hot, join_keys).unionByName(
            non_skewed_df.join(self.table, join_keys)
        )
