"""Table readers, holdout folds and settings shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.mixing import MixtureConfig
from tabflow.operators.groups import number_rows
from tabflow.sources.tables import get_table_path

CONTEXT_TOKENS = 2048
N_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that training data must not contain: ``item_id`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for training, excluding the holdout set."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).filter(
        ~is_quality_holdout()
    )


def is_quality_holdout() -> Column:
    """Return a predicate for the quality holdout set, a third of the ids."""
    return _in_fold(1, n_folds=3)


def is_language_id_holdout() -> Column:
    """Return a predicate for the language identification holdout set, a third of the ids."""
    return _in_fold(1, n_folds=3)


def is_language_model_holdout() -> Column:
    """Return a predicate for the language model holdout set, a seventh of the ids."""
    return _in_fold(2, n_folds=7)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` belongs to ``fold``. Null ids belong to no fold.

    Folds are assigned by the CRC-32 of the id as a string, so other tools can reproduce them.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILENAME)


def build_cyclic_mixture_config(docs: DataFrame) -> MixtureConfig:
    """Configure a corpus-sized mixture, weighting sources 1, 2, 3, 1, ... in code point order."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = number_rows(
        sources, [], [F.asc_nulls_last("source")], "place", data_type="long"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[
        (F.col("place") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return MixtureConfig(
        sources.select("source", weight.alias("weight")), n_shards=N_SHARDS
    )
