"""Seeded random ordering and running totals that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.settings import SHUFFLE_PARTITIONS

_BANDS_PER_TASK = 16


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def add_running_total(
    df: DataFrame,
    group: Column,
    order_col: str,
    tie_breakers: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``before``, the summed weight of preceding rows in the group, and the group's ``total``.

    Rows are ordered by ``order_col``, which must be uniformly distributed over [0, 1), and then by
    ``tie_breakers``. That range is split into bands. Each band is summed independently and offset
    by the preceding bands, so the only window over a whole group processes one row per band.
    ``df`` is read twice.
    """
    n_bands = _BANDS_PER_TASK * SHUFFLE_PARTITIONS.get(df.sparkSession)
    # Wrapping the group in a struct makes the join null-safe.
    band = F.struct(
        group.alias("group"), F.floor(F.col(order_col) * n_bands).alias("number")
    )
    banded = df.withColumns({"band": band, "weight": weight})

    group_window = Window.partitionBy("band.group")
    band_totals = banded.groupBy("band").agg(F.sum("weight").alias("weight"))
    band_totals = band_totals.select(
        "band",
        _sum_preceding_weights(group_window.orderBy("band.number")).alias("before"),
        F.sum("weight").over(group_window).alias("total"),
    )
    offset_in_band = _sum_preceding_weights(
        Window.partitionBy("band").orderBy(order_col, *tie_breakers)
    )
    joined = banded.join(band_totals, "band")
    return joined.withColumn("before", F.col("before") + offset_in_band).drop(
        "band", "weight"
    )


def _sum_preceding_weights(window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(cumulative_window) - F.col("weight")
