"""Cluster spelling variants of labels without an all-pairs comparison.

Two strings have edit distance 1 if deleting a character from one gives the other, or if deleting
the character at the same position from both gives the same string. These deletion variants serve
as blocking keys: normalised labels are linked only within a block, each to its first member.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.labels import strip
from tabflow.operators.dealing import repartition_by_keys
from tabflow.operators.traversal import find_connected_components
from tabflow.runtime import materialise_table_with_metrics


def group_spellings(
    facts: DataFrame, labels: Sequence[str], min_length: int = 8
) -> DataFrame:
    """Map each distinct label in the ``labels`` columns to its group's most frequent spelling.

    A label's normalised ``form`` ignores surrounding whitespace, case and Unicode composition. Labels
    match if their forms are equal, or are one edit apart and both at least ``min_length`` characters
    long; shorter forms give too many false matches. Groups are the connected components of matches.
    """
    normalise_udf = F.pandas_udf(_normalise_labels, "string")
    label_counts, (n_characters,) = materialise_table_with_metrics(
        facts.groupBy(*labels)
        .count()
        .select(F.explode(F.array(*labels)).alias("label"), "count")
        .where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.sum("count").alias("n_uses"))
        .withColumn("form", normalise_udf(strip("label")))
        .withColumn("form_id", F.expr(_hash_sql("form"))),
        "coalesce(sum(length(form)), 0)",
    )
    label_counts = label_counts.where("form NOT IN ('', 'nan')")

    forms = label_counts.where(F.length("form") >= min_length).select("form", "form_id")
    matched_pairs = _find_single_edit_pairs(forms, n_characters)
    components = find_connected_components(matched_pairs).withColumnRenamed(
        "label", "form_id"
    )
    members = label_counts.join(components, "form_id", "left").selectExpr(
        "label", "n_uses", "coalesce(group, form_id) AS group"
    )
    canonical_labels = members.groupBy("group").agg(
        F.expr("min(struct(-n_uses, label)).label AS canonical"),
        F.expr("int(count(*)) AS group_size"),
    )
    return members.join(canonical_labels, "group").drop("group")


def _normalise_labels(labels: pd.Series) -> pd.Series:
    """NFC-normalise and lowercase each distinct label once. Spark has no Unicode normalisation."""
    return labels.str.normalize("NFC").str.lower()


def _hash_sql(expr: str) -> str:
    """Return SQL for a fixed-size hash, limiting shuffle size for long labels' deletion variants."""
    return f"unhex(sha2({expr}, 256))"


def _find_single_edit_pairs(forms: DataFrame, n_characters: int) -> DataFrame:
    """Return enough form ID pairs to connect all forms at edit distance 1.

    Forms explode to one row per character, so partitions are sized by ``n_characters``. Position 0
    deletes nothing, making each form its own blocking key. A block holds at most one form per
    position and alphabet character, regardless of the total number of forms.
    """
    blocking_key = _hash_sql("left(form, position - 1) || substr(form, position + 1)")
    deletion_variants = (
        repartition_by_keys(forms, ["form_id"], n_characters)
        .distinct()
        .selectExpr("*", "explode(sequence(0, length(form))) AS position")
        .selectExpr("form_id AS source", "position", f"{blocking_key} AS rest")
    )
    is_existing_form = F.min("position").over(Window.partitionBy("rest")) == 0
    min_form_id = F.min("source").over(Window.partitionBy("rest", "position"))
    return (
        repartition_by_keys(deletion_variants, ["rest"], n_characters)
        .select(
            "source",
            F.when(is_existing_form, F.col("rest"))
            .otherwise(min_form_id)
            .alias("target"),
        )
        .where("source != target")
    )
