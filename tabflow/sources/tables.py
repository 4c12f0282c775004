"""Readers and explicit schemas for the input tables. Types are never inferred from the data."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.datasets import DATASETS, Dataset
from tabflow.runtime import materialise_as_table
from tabflow.sources.csv_files import (
    CsvFiles,
    csv_stem,
    field,
    field_count_error,
    count_extra_fields,
)
from tabflow.sources.filesystem import Location
from tabflow.sources.formats import read_json
from tabflow.sources.quarantine import quarantine

logger = logging.getLogger(__name__)

# Used when the input does not specify a release.
DEFAULT_RELEASE_ID = 0

TABLE_NAME_TEMPLATE = "facts_{}"

# A column has the same type in every table. Unlisted columns are strings.
COLUMN_TYPES = {
    "release_id": "bigint",
    "publisher_id": "bigint",
    "workbook_id": "bigint",
    "row_idx": "int",
    "col_idx": "int",
    "total_flag": "boolean",
    "year": "int",
    "month": "int",
    "value": "bigint",
}
_TYPE_CHECKED_COLUMNS = set(COLUMN_TYPES) - {"value"}


def build_schema(columns: Iterable[str]) -> str:
    """Build the DDL schema for the given columns."""
    return ", ".join(f"`{name}` {COLUMN_TYPES.get(name, 'string')}" for name in columns)


SCHEMAS = {
    "releases": (
        "release_id bigint, publisher_id bigint, published_at timestamp, received_at timestamp"
    ),
    "workbooks": "workbook_id bigint, release_id bigint, dataset string, content binary",
    "sheet_rows": "release_id bigint, dataset string, row_idx int, cells array<string>",
    "fact_files": "release_id bigint, dataset string, content string",
    "flow_links": (
        "release_id bigint, root string, link_idx bigint, source string, target string,"
        " value bigint, province_territory string, year string"
    ),
    **{dataset.table: build_schema(dataset.columns) for dataset in DATASETS},
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def get_fact_csv_path(folder: str, dataset: Dataset) -> str:
    """Return the path of a dataset's CSV fact table in ``folder``."""
    return f"{folder}/{dataset.table}.csv"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` using its schema in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of decoded sheet rows."""
    return spark.read.schema(SCHEMAS["sheet_rows"]).parquet(path)


def read_facts(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Read a long or wide fact table from Parquet, or with :func:`read_csv_table` for a CSV path.

    A table without a ``release_id`` is treated as a single release.
    """
    if csv_stem(path):
        return read_csv_table(spark, path, output)
    facts = spark.read.parquet(path)
    if "release_id" in facts.columns:
        return facts
    return facts.selectExpr(f"{DEFAULT_RELEASE_ID}L AS release_id", "*")


def read_csv_table(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Read a CSV file or folder of CSV files, written by any tool and optionally compressed.

    Column names come from the headers and types from :data:`COLUMN_TYPES`. Integers may end in
    ``.0``, and ``value`` is kept as a raw string to avoid losing precision. If there is no
    ``release_id`` column, it is taken from the ``release_id=<id>`` partition folder.

    Records with too few fields are padded with empty ones. Records with too many fields or a value
    of the wrong type are quarantined under ``output``, as are files that cannot be decompressed.
    If ``output`` is not given, they fail the job.
    """
    files = CsvFiles(spark, path)
    names = files.column_names()
    columns = {name: _cast_column(name, field(idx)) for idx, name in enumerate(names)}
    reason = F.when(F.isnotnull("damage"), F.col("damage")).when(
        count_extra_fields() > 0, field_count_error()
    )
    for idx, (name, column) in enumerate(columns.items()):
        if name in _TYPE_CHECKED_COLUMNS:
            reason = reason.when(
                field(idx).isNotNull() & column.isNull(), f"{name} is malformed"
            )
    if "release_id" not in columns:
        path_release_id = F.regexp_extract(
            "path", "/release_id=(-?[0-9]+)/[^/]*$", 1
        ).try_cast("bigint")
        columns = {
            "release_id": F.coalesce(path_release_id, F.lit(DEFAULT_RELEASE_ID)),
            **columns,
        }

    row = F.struct(*(column.alias(name) for name, column in columns.items())).alias(
        "row"
    )
    error_details = F.when(
        F.isnotnull("reason"), F.struct("path", "record_no", "reason", "record")
    )
    records = files.records(names).withColumn("reason", reason)
    records = records.select(row, error_details.alias("problem"))
    if output is None:
        validation_expr = "IF(problem IS NULL, true, raise_error(to_json(problem)))"
        return records.filter(validation_expr).select("row.*")
    records = materialise_as_table(records)
    invalid_records = records.filter("problem IS NOT NULL").select("problem.*")
    quarantine(invalid_records, output, f"{csv_stem(path)}_records")
    return records.filter("problem IS NULL").select("row.*")


def _cast_column(name: str, text: Column) -> Column:
    if name not in _TYPE_CHECKED_COLUMNS:
        return text
    return F.regexp_replace(text, r"\.0\z", "").try_cast(COLUMN_TYPES[name])


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read chart links from a flow export if the path ends in ``.json``, otherwise from Parquet."""
    if path.endswith(".json"):
        return read_json(spark, path, SCHEMAS["flow_links"])
    return spark.read.schema(SCHEMAS["flow_links"]).parquet(path)


def read_fact_tables(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[Dataset] = DATASETS,
    names: str = TABLE_NAME_TEMPLATE,
    output: str | None = None,
) -> dict[Dataset, DataFrame]:
    """Read each dataset's Parquet or CSV fact table from ``folder``.

    ``names`` is the table name template, with ``{}`` for the dataset name and no extension. A
    dataset without a table is skipped with a warning. For ``output``, see :func:`read_csv_table`.
    """
    entries = set(Location(spark, folder).child_names())
    tables = {}
    for dataset in datasets:
        name = names.format(dataset.name)
        csv_name = min(
            (entry for entry in entries if csv_stem(entry) == name), default=None
        )
        if f"{name}.parquet" in entries:
            reader = spark.read.schema(SCHEMAS[dataset.table])
            tables[dataset] = reader.parquet(get_table_path(folder, name))
        elif csv_name:
            tables[dataset] = read_facts(spark, f"{folder}/{csv_name}", output)
        else:
            logger.warning("No %s table in %s; skipping it", name, folder)
    return tables
