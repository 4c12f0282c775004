"""Select the most frequent keys from a large table of counts, for broadcasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_most_frequent(
    counts: DataFrame, frequency_col: str, max_rows: int
) -> DataFrame:
    """Filter ``frequency_col`` by the lowest power-of-two threshold that keeps at most ``max_rows``.

    Each excluded row has less than ``2 / max_rows`` of the total. Frequencies must be positive, and
    ``counts`` is read twice. Sorting with a limit would instead pass up to ``max_rows`` rows from
    every partition through a single task.
    """
    magnitude = F.floor(F.log2(frequency_col)).alias("magnitude")
    cumulative_rows = 0
    for row in sorted(counts.groupBy(magnitude).count().collect(), reverse=True):
        cumulative_rows += row["count"]
        if cumulative_rows > max_rows:
            return counts.filter(magnitude > row["magnitude"])
    return counts
