"""Find exact duplicate documents, using built-in Spark functions only.

Duplicates are aggregated in three stages, each of which groups by the full text and not by its
digest alone: map-side within each task, within a salted digest group, and across the salts.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.corpus import doc_id, text
from tabflow.llm.frequencies import filter_most_frequent
from tabflow.operators.joins import join_groups
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

# Maximum number of digests to salt. Any other covers under 2 / MAX_SALTED_DIGESTS of the rows.
MAX_SALTED_DIGESTS = 10_000


def lower_ascii(column: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate`, and is equivalent on pure ASCII.
    is_ascii = F.octet_length(column) == F.char_length(column)
    translated = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(column)).otherwise(translated)


def sha256(column: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text, as lower-case hex."""
    return F.sha2(column, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
) -> DataFrame:
    """Group rows whose texts are identical after ``normalise``, keeping the largest ``doc_id``.

    Returns for every row ``doc_id``, ``keep_id`` (the retained id), ``group_size`` in rows,
    ``kept`` and the normalised text's ``digest``. Different texts are never grouped, even if
    their digests collide, and texts of any length are compared in full.

    A null text is treated as empty. Exactly one row per group is kept, even if the largest id is
    duplicated; a row with a null id is kept only if all ids in its group are null. Other columns
    are ignored, and an empty table gives an empty result.
    """
    if salts < 1:
        raise ValueError(f"salts must be at least 1, not {salts}")
    return _resolve_duplicates(
        docs.select(doc_id(), normalise(text()).alias("content")), digest, salts
    )


def _resolve_duplicates(
    texts: DataFrame, digest: Callable[[Column], Column], salts: int
) -> DataFrame:
    texts = texts.withColumn("digest", digest(F.col("content")))
    # Row ids only break ties between duplicate rows, and are stable once materialised.
    rows = materialise_as_table(
        texts.select("doc_id", "digest", F.monotonically_increasing_id().alias("row"))
    )
    digests = materialise_as_table(
        rows.groupBy("digest").agg(
            F.count("*").alias("n_rows"),
            F.max(F.struct("doc_id", "row"))["row"].alias("last_row"),
        )
    )
    groups, (n_collisions,) = materialise_table_with_metrics(
        _aggregate_duplicate_groups(texts, digests, salts).join(digests, "digest"),
        "count_if(group_size < n_rows)",
    )

    # Where a digest has no collision, its rows can be joined to their group on the digest alone.
    collision_free = join_groups(rows, groups.filter("group_size = n_rows"), ["digest"])
    is_kept = (F.col("row") == F.col("last_row")).alias("kept")
    collision_free = collision_free.select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )
    if not n_collisions:
        return collision_free
    # Reprocess the other rows with the text as its own digest, which cannot collide.
    collisions = texts.join(groups.filter("group_size < n_rows"), "digest", "left_semi")
    resolved = _resolve_duplicates(collisions, lambda content: content, salts)
    return collision_free.unionByName(
        resolved.withColumn("digest", digest(F.col("digest")))
    )


def _aggregate_duplicate_groups(
    texts: DataFrame, digests: DataFrame, salts: int
) -> DataFrame:
    """Return one row per distinct text, with ``digest``, ``keep_id`` and ``group_size``."""
    duplicate_digests = digests.filter("n_rows > 1").select("digest", "n_rows")
    hot_digests = filter_most_frequent(duplicate_digests, "n_rows", MAX_SALTED_DIGESTS)
    # Duplicates within a partition share a salt, so partial aggregation shuffles only one of them.
    salt = F.when(F.col("n_rows").isNotNull(), F.spark_partition_id() % salts)
    partial_groups = (
        texts.join(F.broadcast(hot_digests), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # Unsalted groups are complete: drop their text before the shuffle and separate them by unique id.
    is_salted = F.col("salt").isNotNull()
    rekeyed_groups = partial_groups.withColumns(
        {
            "content": F.when(is_salted, F.col("content")),
            "apart": F.when(~is_salted, F.monotonically_increasing_id()),
        }
    )
    return (
        rekeyed_groups.repartition("digest")
        .groupBy("digest", "content", "apart")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content", "apart")
    )
