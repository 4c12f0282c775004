"""Streaming jobs that incrementally update totals and flow edges as fact rows arrive."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabflow.datasets import DATASETS, PR, Dataset
from tabflow.operators.flows import EDGE_KEYS, GRAPH_KEYS, clean_paths, sum_edges
from tabflow.operators.summary import (
    SUMMARY_KEYS,
    filter_detail_rows,
    union_fact_tables,
    compute_yearly_totals,
)
from tabflow.streaming.jobs import StreamJob, create_upsert_job, read_table_stream


def summary_job(
    spark: SparkSession, inbox: str, store: str, datasets: Sequence[Dataset] = DATASETS
) -> StreamJob:
    """Create a job that maintains the sum and count of detail rows per release, stream and year."""
    facts = union_fact_tables(
        {
            dataset: read_table_stream(spark, inbox, dataset.table)
            for dataset in datasets
        }
    )
    return create_upsert_job(compute_yearly_totals(facts), store, SUMMARY_KEYS)


def flow_edges_job(
    spark: SparkSession, inbox: str, store: str, dataset: Dataset = PR
) -> StreamJob:
    """Create a job that maintains a dataset's flow graphs, upserting only edges affected by new facts."""
    facts = filter_detail_rows(read_table_stream(spark, inbox, dataset.table)).filter(
        "value != 0"
    )
    edges = sum_edges(clean_paths(facts, dataset))
    return create_upsert_job(edges, store, [*GRAPH_KEYS, *EDGE_KEYS])
