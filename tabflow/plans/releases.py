"""Jobs that incrementally merge releases into stored tables, in arrival order.

Each update commits its rows together with a ledger of processed releases. A run picks up every
release missing from the ledger, regardless of when it was received. Runs are therefore resumable
and idempotent, and a release that is registered late is still loaded.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.counts import total
from tabflow.operators.batches import batch_pending_releases
from tabflow.operators.releases import (
    RELEASE_COLUMNS,
    build_value_history,
    latest_figures,
    newest_releases,
    with_publisher,
)
from tabflow.operators.summary import filter_detail_rows
from tabflow.sources.formats import store_parquet
from tabflow.sources.snapshots import SnapshotTable

LEDGER_SCHEMA = "release_id bigint"


def refresh_current_snapshot(
    unified_facts: DataFrame,
    releases: DataFrame,
    path: str,
    *,
    n_batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Store and return the rows of the latest non-empty release per publisher and stream."""
    return _merge_pending_releases(
        unified_facts, releases, path, newest_releases, n_batches, stop_after
    )


def get_current_releases(snapshot_df: DataFrame) -> DataFrame:
    """Summarise the release stored by :func:`refresh_current_snapshot` per publisher and stream."""
    return snapshot_df.groupBy("publisher_id", "stream", "release_id").agg(
        F.count("*").alias("fact_rows"),
        total(F.expr("IF(total_flag, 0, value)")).alias("detail_value"),
    )


def upsert_revisions(
    facts: DataFrame,
    releases: DataFrame,
    cell: Sequence[str],
    path: str,
    *,
    n_batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Upsert the latest published value of each detail cell in any release, and return the table."""
    detail_values = filter_detail_rows(facts).select("release_id", *cell, "value")
    resolve = partial(latest_figures, cell=cell)
    merged_df = _merge_pending_releases(
        detail_values, releases, path, resolve, n_batches, stop_after
    )
    return merged_df.select("publisher_id", *cell, "release_id", "value")


def write_history(
    facts: DataFrame, releases: DataFrame, cell: Sequence[str], path: str
) -> DataFrame:
    """Write every version of every detail cell as a Parquet table, and return it as stored."""
    return store_parquet(build_value_history(facts, releases, cell), path)


def _merge_pending_releases(
    df: DataFrame,
    releases: DataFrame,
    path: str,
    resolve: Callable[[DataFrame], DataFrame],
    n_batches: int,
    stop_after: int | None,
) -> DataFrame:
    """Merge the unprocessed releases in ``df`` into the table at ``path``, and return the table."""
    schema = df.join(releases.select(*RELEASE_COLUMNS), "release_id").schema
    table = SnapshotTable(df.sparkSession, path, schema, resolve)
    for batch in batch_pending_releases(
        releases, table.ledger(LEDGER_SCHEMA), n_batches
    )[:stop_after]:
        changes = with_publisher(batch.select(df), batch.releases)
        table.merge(table.next_version, changes, batch.releases.select("release_id"))
    return table.read()
