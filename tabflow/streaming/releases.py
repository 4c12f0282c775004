"""Streaming jobs for releases, which can arrive late and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import HC
from tabflow.functions.periods import (
    MICROS_PER_DAY,
    period_text,
    utc_date,
    micros_to_days,
)
from tabflow.operators.releases import latest_figures, with_publisher
from tabflow.streaming.jobs import StreamJob, create_upsert_job, read_table_stream


def latest_figures_job(
    spark: SparkSession, inbox: str, store: str, releases: DataFrame
) -> StreamJob:
    """Maintain each publisher's latest humanitarian-permit figure per country and month.

    ``n_releases`` is the number of distinct releases that contain the cell.
    """
    figures = with_publisher(read_table_stream(spark, inbox, HC.table), releases)
    # Streaming does not support distinct counts. Instead, union in a flagged copy of the first row
    # per release and cell, and count the flags. The extra rows cannot change a maximum.
    first_rows = figures.dropDuplicates(["release_id", *HC.cell]).withColumn(
        "is_first", F.lit(True)
    )
    flagged = figures.withColumn("is_first", F.lit(False)).unionByName(first_rows)
    latest = latest_figures(
        flagged, HC.cell, F.expr("int(count_if(is_first)) AS n_releases")
    )
    keys = ["publisher_id", *HC.cell]
    return create_upsert_job(
        latest.select(*keys, "release_id", "value", "n_releases"), store, keys
    )


def arrivals_job(
    spark: SparkSession, inbox: str, store: str, late_after_days: int = 30
) -> StreamJob:
    """Maintain release counts and arrival delay metrics per UTC publication month."""
    published_date = utc_date("published_at")
    month = period_text(F.year(published_date), F.month(published_date)).alias(
        "published_month"
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
    arrival_stats = (
        read_table_stream(spark, inbox, "releases")
        .groupBy(month)
        .agg(
            F.count("*").alias("n_releases"),
            F.count_if(delay_micros > late_after_days * MICROS_PER_DAY).alias("n_late"),
            F.max(micros_to_days(delay_micros)).alias("max_delay_days"),
        )
    )
    return create_upsert_job(arrival_stats, store, ["published_month"])
