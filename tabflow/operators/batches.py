"""Split pending work into batches."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.joins import join_lookup
from tabflow.runtime import materialise

# Maximum number of release ids to inline in an IN filter.
_MAX_LISTED_IDS = 1_000


def compute_batch_ranges(
    pending_df: DataFrame, range_col: Column, n_batches: int
) -> list[tuple[int, int]]:
    """Return up to ``n_batches`` contiguous, inclusive ranges covering all ``range_col`` values.

    The ranges have roughly equal row counts. Unlike hash partitioning, range partitioning lets a
    scan skip other batches' data.
    """
    quantiles = [batch_idx / n_batches for batch_idx in range(n_batches)]
    min_value, bounds, max_value = pending_df.agg(
        F.min(range_col), F.percentile_approx(range_col, quantiles), F.max(range_col)
    ).first()
    if min_value is None:
        return []
    upper_bounds = sorted(
        {bound for bound in bounds[1:] if min_value <= bound < max_value} | {max_value}
    )
    return list(zip([min_value, *(bound + 1 for bound in upper_bounds)], upper_bounds))


@dataclass
class ReleaseBatch:
    """Rows of the ``releases`` table that are loaded together."""

    releases: DataFrame

    def select(self, facts: DataFrame) -> DataFrame:
        """Filter ``facts`` to this batch's releases with a predicate that allows data skipping.

        Very large batches use an id range filter followed by a semi join.
        """
        release_id = F.col("release_id")
        if len(self._some_ids) <= _MAX_LISTED_IDS:
            return facts.filter(
                f"release_id IN ({', '.join(map(str, self._some_ids))})"
            )
        ids = self.releases.select(release_id)
        min_id, max_id = ids.agg(F.min(release_id), F.max(release_id)).first()
        facts_in_range = facts.filter(release_id.between(min_id, max_id))
        return join_lookup(
            facts_in_range, ids, ["release_id"], facts.columns, "left_semi"
        )

    @cached_property
    def _some_ids(self) -> list[int]:
        ids = self.releases.select("release_id").orderBy("release_id")
        return [row.release_id for row in ids.take(_MAX_LISTED_IDS + 1)]


def batch_pending_releases(
    releases: DataFrame, loaded_df: DataFrame, n_batches: int
) -> list[ReleaseBatch]:
    """Split the releases not in ``loaded_df`` into at most ``n_batches`` by arrival time."""
    pending_df = materialise(releases.join(loaded_df, "release_id", "left_anti"))
    arrival_time = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    ranges = compute_batch_ranges(pending_df, arrival_time, n_batches)
    return [
        ReleaseBatch(pending_df.filter(arrival_time.between(start, end)))
        for start, end in ranges
    ]
