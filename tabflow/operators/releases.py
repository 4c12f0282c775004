"""Compare and merge the successive releases of a publisher.

*Release order* is by publication time (nulls first), then by id. Releases often arrive late, so
neither ids nor arrival times follow this order. Facts whose release is missing from the
``releases`` table are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import CATEGORIES
from tabflow.functions.counts import total
from tabflow.functions.labels import normalise
from tabflow.functions.periods import utc_date
from tabflow.operators.dealing import repartition_by_keys
from tabflow.operators.groups import number_rows
from tabflow.operators.joins import join_lookup
from tabflow.operators.layout import get_accepted_sheets
from tabflow.operators.summary import filter_detail_rows, compute_yearly_load_stats
from tabflow.runtime import materialise, materialise_lookup

RELEASE_ORDER = ("published_at", "release_id")
RELEASE_COLUMNS = ("release_id", "publisher_id", "published_at")


def with_publisher(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Add each release's ``publisher_id`` and ``published_at`` using a skew-tolerant join."""
    return join_lookup(
        rows, releases.select(*RELEASE_COLUMNS), ["release_id"], spread_by=rows.columns
    )


def get_previous_releases(
    rows: DataFrame, releases: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Pair each release in ``rows`` with the same publisher's previous release in ``rows``.

    Returns ``within``, ``release_id`` and ``previous_release_id``. First releases are omitted.
    """
    partition_cols = ["publisher_id", *within]
    distinct_releases = with_publisher(
        rows.select("release_id", *within).distinct(), releases
    )
    numbered = number_rows(
        distinct_releases, partition_cols, RELEASE_ORDER, "issue", data_type="bigint"
    )
    previous = numbered.selectExpr(
        *partition_cols, "issue + 1 AS issue", "release_id AS previous_release_id"
    )
    return numbered.join(previous, [*partition_cols, "issue"]).select(
        *within, "release_id", "previous_release_id"
    )


def assign_release_pairs(
    rows: DataFrame, releases: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign each row to the pairs of consecutive releases it belongs to (at most two).

    ``release_id`` and ``previous_release_id`` identify the pair, and ``is_later`` marks rows from
    the later release. This lets one aggregation compare the releases without an outer self-join.
    """
    pair_members = get_previous_releases(rows, releases, within).selectExpr(
        "*",
        "stack(2, release_id, true, previous_release_id, false) AS (member_id, is_later)",
    )
    member_rows = rows.withColumnRenamed("release_id", "member_id")
    return member_rows.join(
        materialise_lookup(pair_members), ["member_id", *within]
    ).drop("member_id")


def latest_figures(
    figures: DataFrame, cell: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest release's value per publisher and ``cell``, plus any ``aggregates``.

    Duplicates within that release resolve to the largest value, with nulls lowest. The result has
    the same columns as the input, so it can be merged with further figures in any order.
    """
    keys = ["publisher_id", *cell]
    # Spark sorts all of a task's rows to take the maximum of a struct.
    figures = figures if figures.isStreaming else repartition_by_keys(figures, keys)
    return (
        figures.groupBy(*keys)
        .agg(F.max(F.struct(*RELEASE_ORDER, "value")).alias("newest"), *aggregates)
        .selectExpr("* EXCEPT (newest)", "newest.*")
    )


def newest_releases(rows: DataFrame) -> DataFrame:
    """Filter ``rows`` to the latest release present for each publisher and stream."""
    latest = (
        rows.groupBy("publisher_id", "stream", "published_at")
        .agg(F.max("release_id").alias("release_id"))
        .groupBy("publisher_id", "stream")
        .agg(F.max(F.struct(*RELEASE_ORDER))["release_id"].alias("release_id"))
    )
    return rows.join(materialise_lookup(latest), ["release_id", "stream"], "left_semi")


def build_value_history(
    facts: DataFrame, releases: DataFrame, cell: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of each detail cell's value, with validity ranges by release.

    Releases that lack the cell are skipped. ``to_release`` is null for the current version.
    """
    cell_totals = (
        filter_detail_rows(facts)
        .groupBy("release_id", *cell)
        .agg(total().alias("value"))
    )
    history_window = Window.partitionBy("publisher_id", *cell).orderBy(*RELEASE_ORDER)
    return (
        with_publisher(cell_totals, releases)
        .withColumn("value_before", F.lag("value").over(history_window))
        .filter("NOT value <=> value_before")
        .select(
            "publisher_id",
            *cell,
            F.row_number().over(history_window).alias("version"),
            "value",
            F.col("release_id").alias("from_release"),
            F.lead("release_id").over(history_window).alias("to_release"),
        )
    )


def count_revisions_by_year(
    facts: DataFrame, releases: DataFrame, cell: Sequence[str]
) -> DataFrame:
    """Count added, removed, changed and unchanged detail cells per release and year.

    ``net_revision`` is the net change in value across cells present in both releases.
    """
    pair_keys = ("release_id", "previous_release_id")
    value = F.coalesce("value", F.lit(0))
    return (
        assign_release_pairs(filter_detail_rows(facts), releases)
        .groupBy(*pair_keys, *cell)
        .agg(
            F.sum(F.when(F.col("is_later"), value)).alias("later"),
            F.sum(F.when(~F.col("is_later"), value)).alias("earlier"),
        )
        .groupBy(*pair_keys, "year")
        .agg(
            F.expr("count_if(earlier IS NULL) AS cells_added"),
            F.expr("count_if(later IS NULL) AS cells_removed"),
            F.expr("count_if(later != earlier) AS cells_changed"),
            F.expr("count_if(later = earlier) AS cells_same"),
            total(F.expr("later - earlier")).alias("net_revision"),
        )
    )


def diff_category_paths(unified: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the category paths each release ``added`` or ``removed`` since the previous one."""
    paths = materialise(
        unified.select("release_id", "stream", *CATEGORIES)
        .distinct()
        .withColumns({name: normalise(name) for name in CATEGORIES})
    )
    keys = ("release_id", "previous_release_id", "stream", *CATEGORIES)
    change_sql = "CASE WHEN every(is_later) THEN 'added' WHEN NOT any(is_later) THEN 'removed' END"
    return (
        assign_release_pairs(paths, releases, ["stream"])
        .groupBy(*keys)
        .agg(F.expr(change_sql).alias("change"))
        .dropna(subset=["change"])
    )


def diff_layouts(layouts: DataFrame, releases: DataFrame) -> DataFrame:
    """Compare each accepted sheet's header layout and periods with the previous release."""
    current_layouts = materialise(
        get_accepted_sheets(layouts).selectExpr(
            "release_id",
            "dataset",
            "struct(year_row, n_labels, transform(periods, p -> (p.year, p.month)) AS periods)"
            " AS now",
        )
    )
    previous_layouts = current_layouts.withColumnsRenamed(
        {"release_id": "previous_release_id", "now": "before"}
    )
    return (
        get_previous_releases(current_layouts, releases, ["dataset"])
        .join(current_layouts, ["release_id", "dataset"])
        .join(previous_layouts, ["previous_release_id", "dataset"])
        .selectExpr(
            "release_id",
            "dataset",
            "previous_release_id",
            "now.year_row - before.year_row AS header_shift",
            "now.n_labels - before.n_labels AS label_change",
            "size(array_except(now.periods, before.periods)) AS periods_added",
            "size(array_except(before.periods, now.periods)) AS periods_lost",
        )
    )


def compute_totals_as_of(unified: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute yearly totals across publishers as of the end of each year a release was received.

    Each publisher contributes its latest release per stream among those received by that date.
    """
    received = releases.withColumn("received_year", F.year(utc_date("received_at")))
    arrival_years = received.agg(F.collect_set("received_year")).scalar()
    load_stats = materialise(compute_yearly_load_stats(unified))
    latest_as_of = (
        load_stats.select("release_id", "stream")
        .distinct()
        .join(received, "release_id")
        .withColumn("arrival_years", arrival_years)
        .withColumn("as_of_year", F.explode("arrival_years"))
        .filter("received_year <= as_of_year")
        .groupBy("as_of_year", "publisher_id", "stream")
        .agg(F.max(F.struct(*RELEASE_ORDER))["release_id"].alias("release_id"))
    )
    return (
        load_stats.filter("n_rows > 0")
        .join(latest_as_of, ["release_id", "stream"])
        .groupBy("as_of_year", "stream", "year")
        .agg(total().alias("value"), F.count("*").alias("n_publishers"))
    )
