"""Word spans within a document, as zero-based, half-open intervals ``[start, end)``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``doc_key``."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("opens", new_span_start)
        .select("doc_key", F.max("opens").over(running_window).alias("start"), "end")
        .groupBy("doc_key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )
