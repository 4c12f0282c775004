"""Predefined reports over a directory containing the Parquet tables ``documents``, ``labels`` and
``benchmark``. Each applies one operator to the whole corpus and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import presets
from tabflow.llm.corpus import doc_id, text
from tabflow.llm.decontamination import Contamination
from tabflow.llm.exact_dedup import find_exact_duplicates, sha256
from tabflow.llm.language_id import LanguageProfiles
from tabflow.llm.licence_templates import BASE_TEMPLATES, TEMPLATES
from tabflow.llm.licences import scan_licences
from tabflow.llm.lm_scoring import score_documents
from tabflow.llm.mixing import Mixture
from tabflow.llm.near_duplicates import NearDuplicates
from tabflow.llm.quality import QualityRanking
from tabflow.llm.sharding import assign_shards
from tabflow.llm.substring_dedup import deduplicate_substrings


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-tree weighting and a unigram baseline.

    Both models are trained on the six in seven documents that are not ``held_out``.
    """
    held_out = presets.is_language_model_holdout()
    scores = score_documents(
        presets.read_documents(spark, data_dir), training=~held_out
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", held_out, *count_columns, "base_score", "score", "bits_per_byte"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens, flagging texts longer than the training context as ``over_limit``."""
    # Imported lazily because no other query needs the tokenizers package.
    from tabflow.llm.token_counts import count_tokens

    counts = count_tokens(
        presets.read_documents(spark, data_dir), presets.resolve_tokenizer_path()
    )
    over_limit = (F.col("n_tokens") > presets.CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document is kept from each group of exact duplicates, ignoring ASCII case."""
    duplicates = find_exact_duplicates(presets.read_documents(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards with equal row counts, stratified by source.

    ``size`` is the text's byte length plus one separator, with null text treated as empty. The
    ``law`` column records that shards are balanced by row count. ``grown_shard`` is null because
    changing the shard count recomputes all assignments.
    """
    size = (F.octet_length(text()).cast("long") + 1).alias("size")
    checksum = F.crc32(text().cast("binary")).alias("text_crc32")
    entries = presets.read_documents(spark, data_dir).select(
        doc_id(), "source", size, checksum
    )
    return assign_shards(entries, presets.N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality from 0 to 1, training on the labels that are not ``held_out``."""
    docs = presets.read_documents(spark, data_dir)
    labels = presets.read_training_labels(spark, data_dir)
    scores = QualityRanking(docs, labels).scores()
    predicted = F.col("kept").cast("int")
    held_out = presets.is_quality_holdout()
    return scores.select("doc_id", held_out, "score", predicted.alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed by 50-word substring deduplication and hash the remaining text."""
    deduped = deduplicate_substrings(
        presets.read_documents(spark, data_dir), keep_layout=False
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each text and where the three base templates match."""
    base_indices = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match.template.isin(base_indices))
    scanned = scan_licences(presets.read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words covered by benchmark 10-grams and summarise the matching items."""
    docs = presets.read_documents(spark, data_dir)
    benchmark = presets.read_benchmark(spark, data_dir)
    report = Contamination(docs, benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(_concat_sorted_distinct(F.col("items"))).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.75 on five-word shingles)."""
    return NearDuplicates(presets.read_documents(spark, data_dir)).components()


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a mixture with source weights 1, 2, 3, 1, ..."""
    docs = presets.read_documents(spark, data_dir)
    return Mixture(docs, presets.build_cyclic_mixture_config(docs)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each text's language with profiles trained on documents not ``held_out``."""
    docs = presets.read_documents(spark, data_dir)
    held_out = presets.is_language_id_holdout()
    languages = LanguageProfiles(docs.filter(~held_out)).identify(docs)
    return languages.select("doc_id", held_out, "lang_pred", "score")


def _concat_sorted_distinct(values: Column) -> Column:
    """Return the distinct values, sorted as strings and joined with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )
