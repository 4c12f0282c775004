"""Window lookups that depend on row order within a sheet.

Rows are partitioned by sheet and ``block``, a fixed range of ``row_idx``. Nearly every sheet fits
in one block, which :class:`SheetScan` handles with plain windows that share a single shuffle.
:class:`MultiBlockSheetScan` returns the same results for sheets spanning multiple blocks, without
ever loading more than one block into a task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.runtime import materialise


def _nearest(
    value: Column | str, partition_cols: Sequence[str], order_col: str, below: bool
) -> Column:
    # Look ahead using a running frame in reverse order. A frame that extends to the end of the
    # partition would be rescanned for every row.
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(order_col) if below else F.asc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(preceding_window)


class SheetScan:
    """Order-dependent lookups for sheets that fit in one block."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self.block = [*keys, "block"]

    def nearest(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        *,
        below: bool,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """For each of ``values``, add the nearest non-null value strictly below or above each row.

        Only rows of the same sheet that match on ``within`` (null-safe) are considered.
        """
        partition_cols = [*self.block, *within]
        return df.withColumns(
            {
                name: _nearest(value, partition_cols, "row_idx", below)
                for name, value in values.items()
            }
        )

    def maximum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the per-sheet maximum of ``value`` as ``output_col``."""
        return df.withColumn(
            output_col, F.max(value).over(Window.partitionBy(*self.block))
        )


class MultiBlockSheetScan(SheetScan):
    """Order-dependent lookups that carry values across blocks using per-block aggregates."""

    def nearest(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        *,
        below: bool,
        within: Sequence[str] = (),
    ) -> DataFrame:
        # Wrap the labels in an array to make the join below null-safe.
        df = materialise(
            df.withColumns({**values, "_group": F.array(F.lit(""), *within)})
        )
        boundary_agg = F.min_by if below else F.max_by
        boundary_values = df.groupBy(*self.block, "_group").agg(
            *(
                boundary_agg(name, F.when(F.isnotnull(name), F.col("row_idx"))).alias(
                    name
                )
                for name in values
            )
        )
        carried_values = boundary_values.select(
            *self.block,
            "_group",
            *(
                _nearest(name, [*self.keys, "_group"], "block", below).alias(
                    f"_carried_{name}"
                )
                for name in values
            ),
        )
        nearest_in_block = super().nearest(
            df.join(carried_values, [*self.block, "_group"]),
            {name: F.col(name) for name in values},
            below=below,
            within=["_group"],
        )
        return nearest_in_block.withColumns(
            {name: F.coalesce(name, f"_carried_{name}") for name in values}
        ).drop("_group", *(f"_carried_{name}" for name in values))

    def maximum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        df = materialise(df)
        block_max = df.groupBy(*self.block).agg(F.max(value).alias(output_col))
        sheet_max = block_max.withColumn(
            output_col, F.max(output_col).over(Window.partitionBy(*self.keys))
        )
        return df.join(sheet_max, self.block)
