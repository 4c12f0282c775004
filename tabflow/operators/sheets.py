"""Extract long-format facts from a grid of many sheets.

The hierarchy is rebuilt before unpivoting, so order-dependent operations process one row per sheet
row rather than one per period.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset
from tabflow.functions.counts import parse_count
from tabflow.functions.evaluation import built_once
from tabflow.functions.periods import period_text
from tabflow.operators.body_rules import LABELS
from tabflow.operators.hierarchy import FOOTER, KEPT, STRAY, label_rows
from tabflow.operators.layout import (
    SHEET_KEYS,
    get_accepted_sheets,
    detect_layouts,
    get_rejected_sheets,
)
from tabflow.operators.sheet_scan import SheetScan, MultiBlockSheetScan
from tabflow.runtime import (
    materialise,
    materialise_as_table,
    materialise_lookup,
    materialise_with_metrics,
)
from tabflow.settings import SHEET_BLOCK_ROWS

POSITION_COLUMNS = ("row_idx", "col_idx")

_PERIOD_FIELDS = "col_idx, year, month"

# Minimum sheet row counts that justify a separate task and a second shuffle, respectively.
_MIN_TASK_ROWS = 500
_MIN_RESHUFFLED_ROWS = 2_000


def filter_grid_by_datasets(grid: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return the grid rows that belong to ``datasets``."""
    return grid.filter(F.col("dataset").isin([dataset.name for dataset in datasets]))


class Sheets:
    """A grid and its sheet layouts, which are detected once at construction.

    Args:
        grid: Sheet rows, in any order. Duplicate rows are dropped.
        datasets: The datasets to read. Sheets of any other dataset are rejected.
        keys: The columns that identify a sheet, including ``dataset``.
    """

    def __init__(
        self,
        grid: DataFrame,
        datasets: Sequence[Dataset] = DATASETS,
        keys: Sequence[str] = SHEET_KEYS,
    ):
        self.datasets = tuple(datasets)
        self.keys = list(keys)
        self.block_rows = SHEET_BLOCK_ROWS.get(grid.sparkSession)
        metric_exprs = ("sum(n_rows)", "max(last_row)", "max(n_rows - last_row - 1)")
        self.layouts, metrics = materialise_with_metrics(
            detect_layouts(grid, datasets, keys), *metric_exprs
        )
        n_rows, last_row, max_duplicates = (metric or 0 for metric in metrics)

        # Deduplication happens per block. Do it up front if duplicates could overload a block.
        has_excess_duplicates = max_duplicates > self.block_rows
        self.grid = (
            grid.dropDuplicates([*keys, "row_idx"]) if has_excess_duplicates else grid
        )
        self._has_tall_sheet = last_row >= self.block_rows
        # Size partitions by row count, as shuffle bytes are a poor predictor of the fact count.
        parallelism = grid.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(
            min(parallelism, n_rows // _MIN_TASK_ROWS + 1), n_rows // self.block_rows
        )
        skew_threshold = max(n_rows / self._n_tasks, _MIN_RESHUFFLED_ROWS)
        self._is_lopsided = min(last_row, self.block_rows) > skew_threshold

    def accepted_datasets(self) -> list[Dataset]:
        """Return the datasets that have at least one accepted sheet."""
        names = (
            get_accepted_sheets(self.layouts).agg(F.collect_set("dataset")).first()[0]
        )
        return [dataset for dataset in self.datasets if dataset.name in names]

    def rejected(self) -> DataFrame:
        """Return the sheets with an unusable header, with their ``status`` and ``reason``."""
        return get_rejected_sheets(self.layouts, self.keys)

    def with_layouts(self, layouts: DataFrame) -> "Sheets":
        """Return a copy with the same grid and a filtered or enriched :attr:`layouts`."""
        sheets = copy(self)
        sheets.layouts = layouts
        return sheets

    def body(self) -> DataFrame:
        """Return the deduplicated rows below each accepted sheet's header, joined to its layout."""
        return self._body(self.grid, self.layouts)

    def _body(self, grid: DataFrame, layouts: DataFrame) -> DataFrame:
        # Replicate each layout per block so that the join distributes a multi-block sheet across
        # tasks. The downstream windows reuse the join's shuffle.
        block_keys = [*self.keys, "block"]
        block_layouts = get_accepted_sheets(layouts).selectExpr(
            "*", f"explode(sequence(0, last_row DIV {self.block_rows})) AS block"
        )
        next_row = F.lag("row_idx").over(
            Window.partitionBy(*block_keys).orderBy(F.desc("row_idx"))
        )
        return (
            grid.selectExpr("*", f"row_idx DIV {self.block_rows} AS block")
            .repartition(self._n_tasks, *block_keys)
            .join(block_layouts.hint("shuffle_hash"), block_keys)
            .filter("row_idx > coalesce(month_row, year_row)")
            .withColumn("_next_row", next_row)
            .filter("NOT row_idx <=> _next_row")
            .drop("_next_row")
        )

    def labelled(self, *, trim: bool = True) -> DataFrame:
        """Return body rows with ``fate``, full label path and ``total_flag``, before unpivoting.

        If ``trim`` is false, rows below the grand total are also kept.
        """
        label_exprs = [
            f"IF(n_labels > {level}, get(cells, {level}), NULL) AS {label}"
            for level, label in enumerate(LABELS)
        ]
        is_multi_block = F.col("last_row") >= self.block_rows
        single_block_rows = self._body(
            self.grid, self.layouts.filter(~is_multi_block)
        ).selectExpr("*", *label_exprs)
        result = label_rows(
            single_block_rows, SheetScan(self.keys), self.datasets, trim=trim
        )
        if not self._has_tall_sheet:
            return result

        layouts = self.layouts.filter(is_multi_block)
        grid = self.grid.join(materialise_lookup(layouts.select(*self.keys)), self.keys)
        multi_block_rows = materialise(self._body(grid, layouts))
        # The multi-block scan materialises intermediate results, so exclude the cell values.
        join_keys = [*self.keys, "block", "row_idx", "n_labels"]
        labels_only = multi_block_rows.selectExpr(*join_keys, *label_exprs)
        scanned = label_rows(
            labels_only, MultiBlockSheetScan(self.keys), self.datasets, trim=trim
        )
        full_rows = multi_block_rows.repartition(self._n_tasks, *join_keys)
        return result.unionByName(
            full_rows.join(scanned.hint("shuffle_hash"), join_keys)
        )

    def evened_out(self, df: DataFrame) -> DataFrame:
        """Repartition body rows if one sheet is large enough to skew downstream stages."""
        if not self._is_lopsided:
            return df
        return df.repartition(self._n_tasks, *self.keys, "row_idx")

    def audit(self, labelled: DataFrame | None = None) -> DataFrame:
        """Summarise each accepted sheet: body row counts by outcome, periods and fact count."""
        outcomes = {"footer_rows": FOOTER, "stray_rows": STRAY, "kept_rows": KEPT}
        counts = (
            (self.labelled() if labelled is None else labelled)
            .groupBy(*self.keys)
            .agg(
                *(
                    F.expr(f"count_if(fate = '{outcome}') AS {name}")
                    for name, outcome in outcomes.items()
                )
            )
        )
        first = F.expr("try_element_at(periods, 1)")
        last = F.expr("try_element_at(periods, -1)")
        return (
            get_accepted_sheets(self.layouts)
            .join(counts, self.keys, "left")
            .fillna(0, list(outcomes))
            .select(
                *self.keys,
                F.expr("footer_rows + stray_rows + kept_rows AS body_rows"),
                *outcomes,
                F.size("periods").alias("n_periods"),
                period_text(first.year, first.month).alias("first_period"),
                period_text(last.year, last.month).alias("last_period"),
                F.expr("kept_rows * size(periods) AS fact_rows"),
            )
        )


class Extraction:
    """Extracts facts from sheets, rebuilding their hierarchy once at construction.

    Rows are materialised before unpivoting, when they are far smaller than the resulting facts.
    They are partitioned by dataset, so reading one dataset's facts scans only its own rows.
    """

    def __init__(self, sheets: Sheets, *, trim: bool = True):
        self._sheets = sheets
        row_cols = [*sheets.keys, "row_idx", "fate", *LABELS, "total_flag", "cells"]
        period_cols = ("periods.col_idx", "periods.year", "periods.month")
        labelled_rows = sheets.evened_out(
            sheets.labelled(trim=trim).selectExpr(*row_cols, *period_cols)
        )
        is_multi_dataset = len(sheets.datasets) > 1
        self._lines = (
            materialise_as_table(labelled_rows, "dataset")
            if is_multi_dataset
            else materialise(labelled_rows)
        )

    def facts(
        self,
        dataset: Dataset,
        id_cols: Sequence[str] = ("release_id", *POSITION_COLUMNS),
    ) -> DataFrame:
        """Return one fact per kept row and period of ``dataset``, including zeros.

        ``id_cols`` are the leading columns of the result.
        """
        source_cols = dict(zip(dataset.sheet_labels, LABELS))
        label_exprs = [
            f"{source_cols[name]} AS {name}" for name in dataset.extracted_labels
        ]
        return (
            self._lines.filter(f"dataset = '{dataset.name}' AND fate = '{KEPT}'")
            .selectExpr(
                f"* EXCEPT ({_PERIOD_FIELDS})", f"inline(arrays_zip({_PERIOD_FIELDS}))"
            )
            .withColumns(_fact_columns(dataset))
            .selectExpr(*id_cols, *label_exprs, *dataset.measures)
        )

    def audit(self) -> DataFrame:
        """Run :meth:`Sheets.audit` on this extraction's rows."""
        return self._sheets.audit(self._lines)


@built_once
def _fact_columns(dataset: Dataset) -> dict[str, Column]:
    return {
        "year_month": period_text(F.col("year"), F.col("month")),
        "value": parse_count(
            F.get("cells", "col_idx"), padded_marker=dataset.body.padded_marker
        ),
    }
