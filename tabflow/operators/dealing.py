"""Repartition data by row count rather than file size.

Fact tables compress a million rows into two megabytes. In a high-cardinality aggregation, sizing
partitions by bytes or using a fixed partition count would leave each task with millions of groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabflow.settings import TASK_ROWS, BYPASS_MERGE_THRESHOLD

# Factor by which a partition may exceed its target row count to avoid allocating shuffle buffers.
_MAX_PARTITION_FACTOR = 8


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Hash partition by ``keys``, targeting about ``spark.tabflow.taskRows`` rows per partition.

    Downstream aggregations and windows whose keys include ``keys`` need no further shuffle. The keys
    should not be heavily skewed. ``df`` is counted unless ``n_rows`` gives its current or expected
    row count, and is returned unchanged if the rows fit in one partition.
    """
    spark = df.sparkSession
    target_partitions = math.ceil(
        (df.count() if n_rows is None else n_rows) / TASK_ROWS.get(spark)
    )
    if target_partitions <= 1:
        return df
    n_partitions = max(
        min(target_partitions, BYPASS_MERGE_THRESHOLD.get(spark)),
        target_partitions // _MAX_PARTITION_FACTOR,
    )
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
