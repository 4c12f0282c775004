"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve the input schema. Every stage processes texts of any length without
truncation, passes extra columns through regardless of their names or nulls, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm import presets
from tabflow.llm.decontamination import Contamination
from tabflow.llm.mixing import Mixture
from tabflow.llm.near_duplicates import NearDuplicates
from tabflow.llm.quality import QualityRanking
from tabflow.llm.sharding import assign_shards, write_shards
from tabflow.runtime import new_run_folder
from tabflow.sources.formats import store_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold.

    Scores depend only on the text (null is treated as empty), so duplicate rows get the same
    result. The threshold is inclusive. All documents are kept if either label class is missing.
    """
    return QualityRanking(docs, presets.read_training_labels(spark, sf_dir)).kept()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are kept once. Null or empty texts are never treated as
    duplicates.
    """
    return NearDuplicates(docs).kept()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked independently, including duplicates and rows with a null id. Rows with null
    or empty text are kept.
    """
    return Contamination(docs, presets.read_benchmark(spark, sf_dir)).clean()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, using a document at most three times.

    The null source sorts last. Null or empty texts have no words and are dropped. Duplicate rows
    and rows with a null id count as separate documents, and ties are broken with a fixed seed.
    """
    return Mixture(docs, presets.build_cyclic_mixture_config(docs)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` so that all shards have the same source mixture.

    Rows with null or empty text are kept. Duplicates are spread out by a fixed-seed shuffle, and
    existing ``shard`` or ``slot`` columns are overwritten.
    """
    return assign_shards(docs, presets.N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's saved output.

    Intermediate results are written to Parquet, and the final result to ordered shard files.
    """
    run_dir = new_run_folder(spark, "corpus")
    docs = presets.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        write_output = write_shards if stage is shard else store_parquet
        docs = write_output(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
