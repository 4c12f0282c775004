"""Rebuild full label paths from a sheet's sparse label columns and detect its subtotal rows.

Publishers write a parent's label once, on the subtotal row *below* its children, and hierarchies
may be ragged. Because of rounding, a subtotal may differ from the sum of its details, so both paths
and subtotals must be inferred from the structure alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.datasets import Dataset, dispatch_by_dataset
from tabflow.functions.evaluation import built_once
from tabflow.operators.body_rules import LABELS, BodyRule, BodyRow
from tabflow.operators.sheet_scan import SheetScan

KEPT, FOOTER, STRAY = "kept", "footer", "stray"


class RowRules(NamedTuple):
    """Column expressions for the members of :class:`BodyRule`, dispatched on each row's dataset."""

    clean_top: Column
    lend: Column
    is_total: Column
    is_stray: Column
    keeps_grand_total: Column
    finish: Column


@built_once
def row_rules(*datasets: Dataset) -> RowRules:
    """Combine the body rules of ``datasets`` into one set of expressions."""
    rules = {dataset.name: dataset.body for dataset in datasets}
    labels = [F.col(label) for label in LABELS]
    body_row = BodyRow(
        labels, F.col("n_labels"), F.col("is_grand_total"), F.col("closes_group")
    )

    def finalise_row(rule: BodyRule) -> Column:
        final_labels, total_flag = rule.finish(body_row)
        return F.struct(
            F.array(*final_labels).alias("labels"), total_flag.alias("flag")
        )

    return RowRules(
        clean_top=dispatch_by_dataset(rules, lambda rule: rule.clean_top(labels[0])),
        lend=dispatch_by_dataset(rules, lambda rule: rule.lend(labels[0])),
        is_total=dispatch_by_dataset(rules, lambda rule: rule.is_total(labels[0])),
        is_stray=dispatch_by_dataset(rules, lambda rule: rule.is_stray(labels[0])),
        keeps_grand_total=dispatch_by_dataset(
            rules, lambda rule: F.lit(rule.keeps_grand_total)
        ),
        finish=dispatch_by_dataset(rules, finalise_row),
    )


def label_rows(
    body: DataFrame, scan: SheetScan, datasets: Sequence[Dataset], *, trim: bool = True
) -> DataFrame:
    """Classify body rows in ``fate``, and resolve the labels and ``total_flag`` of kept rows.

    Footer and stray rows stay in the result so that they can be counted, but they neither supply
    backfill values nor interrupt a run of rows with the same labels.
    """
    rules = row_rules(*datasets)
    depth = max(dataset.body.nested_levels for dataset in datasets)
    df = classify_rows(body, scan, rules, trim=trim)
    for level in range(1, depth - 1):
        df = backfill_level(df, scan, level, _if_kept(LABELS[level]))
    df = flag_subtotal_rows(df, scan, depth)
    return df.withColumn("_line", rules.finish).selectExpr(
        f"* EXCEPT ({', '.join(LABELS)}, closes_group, _line)",
        *(f"_line.labels[{level}] AS {label}" for level, label in enumerate(LABELS)),
        "_line.flag AS total_flag",
    )


def classify_rows(
    body: DataFrame, scan: SheetScan, rules: RowRules, *, trim: bool
) -> DataFrame:
    """Clean and backfill the first label, and set each row's ``fate`` to kept, footer or stray.

    Rows below the grand total are the footer; if ``trim`` is false, they are treated like any
    other row. ``is_grand_total`` marks the sheet's last total row.
    """
    df = backfill_level(
        body.withColumn(LABELS[0], rules.clean_top), scan, 0, rules.lend
    )
    df = scan.maximum(df, "_total_row", F.when(rules.is_total, F.col("row_idx")))

    is_grand_total = F.expr("row_idx <=> _total_row")
    row_status = (
        F.when(is_grand_total & ~rules.keeps_grand_total, FOOTER)
        .when(F.expr(f"{trim} AND row_idx > _total_row"), FOOTER)
        .when(rules.is_stray, STRAY)
        .otherwise(KEPT)
    )
    return df.withColumns({"fate": row_status, "is_grand_total": is_grand_total}).drop(
        "_total_row"
    )


def backfill_level(
    df: DataFrame, scan: SheetScan, level: int, fill_value: Column
) -> DataFrame:
    """Backfill null labels at ``level`` from the next ``fill_value`` with the same ancestors.

    A sheet's deepest category is never filled: a null there marks a subtotal or a short branch.
    """
    label = LABELS[level]
    should_fill_sql = f"n_labels > {level + 1}" if level else "true"
    return (
        scan.nearest(df, {"_donor": fill_value}, below=True, within=LABELS[:level])
        .withColumn(
            label, F.expr(f"coalesce({label}, IF({should_fill_sql}, _donor, NULL))")
        )
        .drop("_donor")
    )


def flag_subtotal_rows(df: DataFrame, scan: SheetScan, depth: int) -> DataFrame:
    """Add ``closes_group``, which flags a row as the subtotal of the children directly above it.

    A row whose deepest label is at level k is a subtotal if any of the consecutive preceding rows
    that share its labels 0..k has a label at level k+1. Otherwise it is the leaf of a short branch.
    """
    if depth < 2:
        return df.withColumn("closes_group", F.lit(False))
    df = df.withColumn("_path", F.array(*LABELS[:depth]))
    df = scan.nearest(df, {"_path_above": _if_kept("_path")}, below=False)

    # Track one state per level in row order: a child row sets it to true, and the start of a new
    # run resets it to false. All other rows carry the previous state forward.
    transitions = {
        f"_state_{k}": f"""CASE WHEN {LABELS[k + 1]} IS NOT NULL THEN true
            WHEN NOT slice(_path, 1, {k + 1}) <=> slice(_path_above, 1, {k + 1}) THEN false END"""
        for k in range(depth - 1)
    }
    states = {
        state_col: _if_kept(transition) for state_col, transition in transitions.items()
    }
    df = scan.nearest(df, states, below=False)

    is_subtotal = F.when(F.isnotnull(LABELS[depth - 1]), False)
    for label, (state_col, transition) in reversed(
        list(zip(LABELS, transitions.items()))
    ):
        is_subtotal = is_subtotal.when(
            F.isnotnull(label), F.coalesce(F.expr(transition), state_col)
        )
    return df.withColumn("closes_group", is_subtotal.otherwise(False)).drop(
        "_path", "_path_above", *transitions
    )


def _if_kept(value_sql: str) -> Column:
    return F.expr(f"IF(fate = '{KEPT}', {value_sql}, NULL)")
