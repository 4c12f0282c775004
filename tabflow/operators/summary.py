"""Conform fact tables to a common schema, then union and aggregate them."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import CATEGORIES, COUNTRY, HIERARCHY, Dataset
from tabflow.functions.counts import parse_amount, total
from tabflow.functions.display import format_thousands
from tabflow.functions.periods import leading_year
from tabflow.operators.amounts import (
    LIMB,
    limb_key,
    split_amounts,
    union_amounts,
    sum_amounts,
)
from tabflow.operators.stacking import union_datasets

logger = logging.getLogger(__name__)

UNIFIED_LABELS = (COUNTRY, *HIERARCHY)
SUMMARY_KEYS = ("release_id", "stream", "year")

# Default year for facts from a table with no date column.
UNDATED_YEAR = 2023


def union_fact_tables(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Union all fact tables after applying :func:`conform_schema`."""
    return union_datasets(
        tables, lambda facts, dataset: conform_schema(facts.drop(LIMB), dataset)
    )


def union_fact_tables_exact(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Like :func:`union_fact_tables`, but split string values into exact-precision limbs.

    Produces the input for :func:`compute_yearly_load_stats`.
    """
    return union_amounts(
        conform_schema(split_amounts(facts.drop(LIMB)), dataset)
        for dataset, facts in tables.items()
    )


def conform_schema(
    facts: DataFrame, dataset: Dataset, default_year: int = UNDATED_YEAR
) -> DataFrame:
    """Conform a fact table to the common schema, with the dataset name in ``stream``.

    Hierarchy levels map to ``category_1`` onwards. A missing or null flag defaults to false, and a
    missing or null value to 0. A missing year column is derived from ``year_month`` if that column
    exists, otherwise set to ``default_year``. String values are parsed as amounts.
    """
    input_columns = set(facts.columns)
    missing_columns = [name for name in dataset.columns if name not in input_columns]
    if missing_columns:
        logger.warning("The %s facts lack %s", dataset.name, ", ".join(missing_columns))

    def column_or_null(name: str, data_type: str) -> str:
        return name if name in input_columns else f"CAST(NULL AS {data_type})"

    if "year" not in input_columns:
        year = (
            leading_year("year_month")
            if "year_month" in input_columns
            else F.lit(default_year)
        )
        facts = facts.withColumn("year", year)
    if ("value", "string") in facts.dtypes:
        facts = facts.withColumn("value", parse_amount(F.col("value")))
    category_to_level = dict(zip(CATEGORIES, dataset.levels))
    return facts.selectExpr(
        "release_id",
        f"'{dataset.name}' AS stream",
        *(
            f"{column_or_null(category_to_level.get(name, name), 'STRING')} AS {name}"
            for name in UNIFIED_LABELS
        ),
        f"coalesce({column_or_null('total_flag', 'BOOLEAN')}, false) AS total_flag",
        "year",
        f"{column_or_null('month', 'INT')} AS month",
        f"coalesce({column_or_null('value', 'BIGINT')}, 0) AS value",
        *limb_key(facts),
    )


def conform_records(
    records: DataFrame, datasets: Iterable[Dataset], default_year: int = UNDATED_YEAR
) -> DataFrame:
    """Apply the :func:`conform_schema` defaults to CSV records whose columns vary by file."""
    year = (
        F.when(F.col("has_year"), F.col("year"))
        .when(F.col("has_year_month"), leading_year("year_month"))
        .otherwise(default_year)
    )
    return records.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    ).select(
        "release_id",
        F.col("dataset").alias("stream"),
        F.coalesce("total_flag", F.lit(False)).alias("total_flag"),
        year.alias("year"),
        F.coalesce("value", F.lit(0)).alias("value"),
    )


def is_detail() -> Column:
    """Return a predicate for detail (non-subtotal) rows. A null flag evaluates to null."""
    return F.expr("total_flag = false")


def filter_detail_rows(facts: DataFrame) -> DataFrame:
    """Keep only detail rows, which can be summed without double counting.

    Rows with a null flag are dropped; apply :func:`conform_schema` first to treat them as details.
    """
    return facts.filter(is_detail())


def union_detail_rows(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Apply :func:`union_fact_tables` to rows whose ``total_flag`` is false, excluding null flags."""
    return union_fact_tables(
        {dataset: filter_detail_rows(facts) for dataset, facts in tables.items()}
    )


def compute_yearly_load_stats(unified_facts: DataFrame) -> DataFrame:
    """Compute the loaded row count, detail row count and detail sum per release, stream and year."""
    masked_facts = unified_facts.withColumn(
        "value", F.when(is_detail(), F.col("value"))
    )
    return sum_amounts(
        masked_facts, SUMMARY_KEYS, n_loaded=F.lit(True), n_rows=is_detail()
    )


def compute_yearly_totals(unified_facts: DataFrame) -> DataFrame:
    """Sum and count detail rows per release, stream and year, excluding null years."""
    return (
        filter_detail_rows(unified_facts)
        .filter("year IS NOT NULL")
        .groupBy(*SUMMARY_KEYS)
        .agg(total().alias("value"), F.count("*").alias("n_rows"))
    )


def build_release_profiles(summary: DataFrame) -> DataFrame:
    """Compute each release's dataset count, first and last year, and grand total."""
    return summary.groupBy("release_id").agg(
        F.count_distinct("stream").cast("int").alias("n_streams"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        total().alias("total_value"),
    )


def rank_streams(summary: DataFrame) -> DataFrame:
    """Rank each release's datasets from 1 by descending all-year total, and format that total."""
    rank_window = Window.partitionBy("release_id").orderBy(
        F.desc("total_value"), "stream"
    )
    return (
        summary.groupBy("release_id", "stream")
        .agg(total().alias("total_value"))
        .withColumns(
            {
                "stream_rank": F.row_number().over(rank_window),
                "total_text": format_thousands("total_value"),
            }
        )
    )
