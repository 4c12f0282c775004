"""Read and validate fact CSV files with varying schemas, one file per release and dataset."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import (
    CHARTED_DATASETS,
    COUNTRY,
    DATASETS,
    HIERARCHY,
    Dataset,
    dispatch_by_dataset,
)
from tabflow.functions.counts import parse_amount
from tabflow.functions.evaluation import evaluate_once
from tabflow.sources.csv_files import (
    CsvFiles,
    field,
    has_field,
    field_count_error,
    count_extra_fields,
)
from tabflow.sources.downloads import FACT_FILES, UNRECOGNISED_NAME_REASON
from tabflow.sources.tables import COLUMN_TYPES

LABEL_COLUMNS = (COUNTRY, *HIERARCHY, "claim_office_type", "study_level")
FACT_COLUMNS = (*LABEL_COLUMNS, "total_flag", "year_month", "year", "month", "value")
REQUIRED_COLUMNS = ("year", "value", "total_flag")
ERROR_COLUMNS = ("record_no", "record", "reason")

_FILE_COLUMNS = ("file", *FACT_FILES.keys)
_IS_UNRECOGNISED = "release_id IS NULL OR dataset IS NULL"

_INTEGER_PATTERN = r"\A-?[0-9]{1,9}(?:\.0)?\z"
_FIELD_RULES = {
    "year": (_INTEGER_PATTERN, "a whole number"),
    "month": (_INTEGER_PATTERN, "a whole number"),
    "total_flag": (r"(?i)\A(?:true|false)\z", "true or false"),
    "value": (_INTEGER_PATTERN, "a whole number"),
}


class FactFiles:
    """Reader for ``<release_id>_<dataset>.csv`` files under ``folder``, optionally compressed.

    Each record includes its file name, release and dataset. A malformed record also has a
    ``reason``, its raw ``record`` text and its ``record_no`` in the file; all three are null otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = CsvFiles(spark, folder)

    def headers(self) -> DataFrame:
        """Return every file with its ``header``, which is null for an empty file."""
        return FACT_FILES.identified(self._files.files()).drop("path")

    def records(self) -> DataFrame:
        """Return the typed :data:`FACT_COLUMNS` of every record, null where missing or empty.

        ``has_year`` and ``has_year_month`` indicate whether the file has those columns.
        """
        period_flags = (
            _has_column(name).alias(f"has_{name}") for name in ("year", "year_month")
        )
        return _validate_and_cast(
            self._texts(FACT_FILES.identified), list(_FIELD_RULES), [], *period_flags
        )

    def recoveries(self) -> DataFrame:
        """Return the malformed :meth:`records`, flagging those that can be ``recovered`` safely.

        Here ``reason`` is a code for the first error: ``long`` (too many fields), ``short`` (too
        few), or the name of the invalid column. A short record is padded with empty fields, and
        ``value`` is parsed as an amount, so ``1,200`` and ``12.5`` are recovered and other text
        becomes 0. Recovery is not attempted for a long record, an invalid period or flag, an
        unrecognised file ``name`` or a ``damaged`` compressed file: all their fact columns are null.
        """
        raw_df = self._texts(FACT_FILES.identified)
        error_conditions = {
            "name": F.expr(_IS_UNRECOGNISED),
            "damaged": F.isnotnull("damage"),
        }
        error_conditions |= {
            "long": count_extra_fields() > 0,
            "short": count_extra_fields() < 0,
        }
        error_conditions |= {
            name: ~F.col(name).rlike(pattern)
            for name, (pattern, _) in _FIELD_RULES.items()
        }
        errors = [
            F.when(condition, code) for code, condition in error_conditions.items()
        ]
        unrecoverable_errors = [
            error
            for code, error in zip(error_conditions, errors)
            if code not in ("short", "value")
        ]
        recovery_status = evaluate_once(
            reason=F.coalesce(*errors),
            recovered=F.isnull(F.coalesce(*unrecoverable_errors)),
        )

        fact_columns = {
            name: _cast_if_valid(name, "recovered") for name in FACT_COLUMNS
        }
        fact_columns["value"] = F.when(
            F.col("recovered"), parse_amount(F.col("value"))
        ).alias("value")
        records = raw_df.select("*", recovery_status).filter("reason IS NOT NULL")
        return records.select(
            *_FILE_COLUMNS,
            "record_no",
            "reason",
            "recovered",
            *fact_columns.values(),
            "record",
        )

    def chart_records(self) -> DataFrame:
        """Return the records of chartable files, leaving ``value`` as a raw string.

        Only ``year``, which is required, and ``total_flag`` must be well-formed. In a file without
        a ``total_flag`` column, every record is treated as a detail row.
        """

        def filter_chartable(files: DataFrame) -> DataFrame:
            files = FACT_FILES.identified(files).filter(_is_charted())
            return files.filter(_get_skip_reason().isNull())

        total_flag = F.when(_has_column("total_flag"), F.col("total_flag")).otherwise(
            "false"
        )
        raw_df = self._texts(filter_chartable).withColumn("total_flag", total_flag)
        return _validate_and_cast(raw_df, ["year", "total_flag"], ["year"])

    def unchartable(self) -> DataFrame:
        """Return the files that :meth:`chart_records` skips as invalid, each with its ``reason``."""
        files = self.headers().filter(_is_charted() | F.expr(_IS_UNRECOGNISED))
        return files.select(*_FILE_COLUMNS, _get_skip_reason().alias("reason")).filter(
            "reason IS NOT NULL"
        )

    def _texts(self, transform_files: Callable[[DataFrame], DataFrame]) -> DataFrame:
        raw_columns = {name: field(index) for index, name in enumerate(FACT_COLUMNS)}
        return self._files.records(FACT_COLUMNS, transform_files).withColumns(
            raw_columns
        )


def well_formed(records: DataFrame) -> DataFrame:
    """Return the valid records without the error columns."""
    return records.filter("reason IS NULL").drop(*ERROR_COLUMNS)


def malformed(records: DataFrame) -> DataFrame:
    """Return the malformed records with their file, record number, raw text and reason."""
    return records.filter("reason IS NOT NULL").select(*_FILE_COLUMNS, *ERROR_COLUMNS)


def build_input_report(
    headers: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Report each expected dataset's file as ``missing``, ``empty`` or ``present``, per release.

    For a present file, ``missing_columns`` lists the :data:`REQUIRED_COLUMNS` not in its header.
    """
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    expected_sql = ", ".join(
        f"named_struct('stream', '{dataset.name}',"
        f" 'file', max(file) FILTER (WHERE dataset = '{dataset.name}'))"
        for dataset in datasets
    )
    return (
        headers.filter("release_id IS NOT NULL")
        .select(
            "release_id",
            "dataset",
            F.struct(missing_columns.alias("lacking")).alias("file"),
        )
        .groupBy("release_id")
        .agg(F.expr(f"array({expected_sql}) AS expected"))
        .selectExpr("release_id", "inline(expected)")
        .selectExpr(
            "release_id",
            "stream",
            """CASE WHEN file IS NULL THEN 'missing'
                    WHEN file.lacking IS NULL THEN 'empty'
                    ELSE 'present' END AS status""",
            "file.lacking AS missing_columns",
        )
    )


def _has_column(name: str) -> Column:
    return has_field(FACT_COLUMNS.index(name))


def _is_charted() -> Column:
    return F.col("dataset").isin([dataset.name for dataset in CHARTED_DATASETS])


def _get_skip_reason() -> Column:
    """Return the reason a file cannot be charted, or null if it can."""
    required_by_dataset = {
        dataset.name: (*dataset.labels, "year", "value") for dataset in CHARTED_DATASETS
    }
    missing_columns = F.array_except(
        dispatch_by_dataset(required_by_dataset, lambda names: F.lit(list(names))),
        "header",
    )
    return (
        F.when(F.expr(_IS_UNRECOGNISED), UNRECOGNISED_NAME_REASON)
        .when(F.isnull("header"), F.coalesce("damage", F.lit("the file is empty")))
        .when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("the file lacks "), F.array_join(missing_columns, ", ")),
        )
    )


def _validate_and_cast(
    raw_df: DataFrame,
    columns_to_validate: Sequence[str],
    required_columns: Sequence[str],
    *extra_columns: Column,
) -> DataFrame:
    """Validate and cast ``columns_to_validate``, and flag empty values in ``required_columns``."""
    reason = F.when(F.expr(_IS_UNRECOGNISED), UNRECOGNISED_NAME_REASON)
    reason = reason.when(F.isnotnull("damage"), F.col("damage"))
    reason = reason.when(field_count_error().isNotNull(), field_count_error())
    for name in required_columns:
        reason = reason.when(F.isnull(name), f"{name} is empty")
    for name in columns_to_validate:
        pattern, expectation = _FIELD_RULES[name]
        reason = reason.when(
            ~F.col(name).rlike(pattern), f"{name} is not {expectation}"
        )
    return raw_df.select("*", evaluate_once(reason=reason)).select(
        *_FILE_COLUMNS,
        *(
            (
                _cast_if_valid(name, "reason IS NULL")
                if name in columns_to_validate
                else name
            )
            for name in FACT_COLUMNS
        ),
        *extra_columns,
        *(
            F.expr(f"IF(reason IS NULL, NULL, {name}) AS {name}")
            for name in ERROR_COLUMNS
        ),
    )


def _cast_if_valid(name: str, is_valid_sql: str) -> Column:
    """Cast a column to its declared type where ``is_valid_sql`` is true, otherwise return null."""
    cast_sql = f"CAST(substring_index({name}, '.', 1) AS {COLUMN_TYPES.get(name)})"
    return F.expr(
        f"IF({is_valid_sql}, {cast_sql if name in COLUMN_TYPES else name}, NULL) AS {name}"
    )
