"""Read and write CSV, JSON and Parquet with options that are compatible with other tools.

A write either creates its output folder or, on success, replaces the output of an earlier write; see
:mod:`.replacement`. It refuses to overwrite anything else.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.sources.filesystem import Location
from tabflow.sources.replacement import replacing, undo_interrupted_swap

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls and empty strings both become empty fields."""
    with unused_path(frame.sparkSession, path) as target:
        writer = frame.write.partitionBy(*partition_by)
        writer.csv(target, emptyValue="", lineSep="\n", **_CSV_DIALECT)


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialise columns as a CSV record in the :func:`write_csv` dialect, without a line ending."""
    dialect = {
        key: str(value) for key, value in _CSV_DIALECT.items() if key != "header"
    }
    return F.to_csv(F.struct(*columns), {"emptyValue": "", "lineSep": "\n", **dialect})


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or record does not match ``schema``.

    For CSV files from other sources, see :mod:`tabflow.sources.csv_files`.
    """
    # An explicit line separator stops the parser from normalising carriage returns inside quotes.
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )


def write_json(frame: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields and leaving non-ASCII text unescaped."""
    with unused_path(frame.sparkSession, path) as target:
        frame.write.json(target, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read :func:`write_json` output, failing if a document does not match ``schema``."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_parquet(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Write a Parquet table.

    A partitioned table is rebalanced first: a small partition becomes one file instead of one per
    task, and a skewed partition is still written by many tasks.
    """
    rebalanced_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    with unused_path(frame.sparkSession, path) as target:
        rebalanced_df.write.parquet(target, partitionBy=list(partition_by))


def store_parquet(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    write_parquet(frame, path, *partition_by)
    return read_back_parquet(frame, path)


def read_back_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table written from ``frame``, with the same schema and column order."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in frame.columns)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(*quoted_names)
    )


@contextmanager
def unused_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield ``path`` if it does not exist, otherwise a staging path that replaces it on success."""
    location = Location(spark, path)
    folder, name = posixpath.split(location.uri)
    undo_interrupted_swap(spark, folder)
    if not location.exists():
        yield path
        return
    with replacing(spark, folder) as staging_dir:
        yield f"{staging_dir}/{name}"
