"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Documents with identical word sequences are deduplicated to one representative before the join.
The remaining documents are partitioned into regions around pivots, first by :mod:`.neighbourhoods`
and then into the Voronoi cells of :mod:`.metric_join`. Hashes only determine the regions:
similarity is computed on the words themselves, with no sampling or capping.
"""

from dataclasses import replace
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.corpus import Corpus, text
from tabflow.llm.metric_join import MetricJoin
from tabflow.llm.neighbourhoods import (
    CHUNK_BYTES,
    SHINGLE_COUNTS_TYPE,
    assign_initial_regions,
    count_common_shingles,
)
from tabflow.llm.shingles import Sets
from tabflow.llm.tasks import Columns, map_texts
from tabflow.llm.words import TokenizedTexts
from tabflow.operators.joins import join_groups
from tabflow.operators.traversal import find_connected_components
from tabflow.runtime import (
    materialise_as_table,
    materialise_lookup,
    materialise_table_with_metrics,
)
from tabflow.settings import SHUFFLE_PARTITIONS

# 128 bits of the SHA-256 digest of a text's words.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SMALLEST_SHARE = 64


class NearDuplicates:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle is ``width``
    consecutive words, or the whole text if it is shorter. ``part_docs`` limits the size of each
    join task and does not affect the results.

    A null or empty text has no shingles and matches nothing. Long texts are not truncated, and the
    threshold is inclusive. Duplicate rows are treated as one document, but each gets a result row.
    A row with a null id is matched normally, but represents its component only if all ids in the
    component are null. Other columns are ignored, and an empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        part_docs: int = MetricJoin.part_docs,
    ):
        if not 0 < threshold <= 1 or min(width, part_docs) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and width and part_docs at least 1"
            )
        threshold_ratio = Fraction(threshold).limit_denominator()
        self._corpus = Corpus(docs)
        texts = self._corpus.distinct(text())

        schema = (
            "doc_key long, doc_id long, n_shingles long, digest_high long, digest_low long,"
            f" sightings {SHINGLE_COUNTS_TYPE}"
        )
        profiles = map_texts(
            texts, partial(_profile_chunk, width=width), schema, CHUNK_BYTES
        )
        profiles = materialise_as_table(profiles)
        digests = profiles.drop("sightings")
        representatives = _select_representatives(digests, _DIGEST_COLUMNS, "class")
        self._rows = materialise_as_table(
            join_groups(digests, representatives, _DIGEST_COLUMNS).drop(
                *_DIGEST_COLUMNS
            )
        )

        unique_docs = self._rows.filter("doc_key = class_key").select(
            "doc_key", "n_shingles"
        )
        members = assign_initial_regions(
            texts, profiles, unique_docs, width, threshold_ratio, crowd=part_docs
        )
        self._members, (n_members,) = materialise_table_with_metrics(
            _with_texts(members, texts), "count(*)"
        )
        # Also split regions that fit in memory but are large enough to cause straggler tasks.
        docs_per_partition = max(
            n_members // SHUFFLE_PARTITIONS.get(docs.sparkSession), _SMALLEST_SHARE
        )
        self._join = MetricJoin(
            threshold_ratio, width, part_docs=min(part_docs, docs_per_partition)
        )

    def components(self) -> DataFrame:
        """Return the connected component and exact-duplicate class of each input row.

        The columns are ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and
        ``class_id``. A component contains transitively linked documents, and a class contains
        documents with identical word sequences. Each is identified by its smallest document id.
        """
        output_columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            "component_size",
            "class_id",
        ]
        return self._corpus.per_row(self._components.select("doc_key", *output_columns))

    def kept(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component."""
        duplicates = self._components.filter("doc_key != component_key")
        return self._corpus.without(duplicates, keep_repeats=False)

    def links(self) -> DataFrame:
        """Return all links between distinct classes, as ``class_id`` and ``other_class_id``.

        Unlike :meth:`components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        pairs = replace(self._join, all_links=True).run(self._members).distinct()
        for key_column, id_column in (
            ("source", "class_id"),
            ("target", "other_class_id"),
        ):
            pairs = pairs.join(
                self._rows.select("doc_key", "class_id").toDF(key_column, id_column),
                key_column,
            )
        return pairs.select("class_id", "other_class_id")

    @cached_property
    def _components(self) -> DataFrame:
        components = find_connected_components(self._join.run(self._members))
        representatives = self._rows.filter("doc_key = class_key")
        roots = representatives.join(
            components, F.col("class_key") == F.col("label"), "left"
        )
        roots = roots.select(
            "class_key", F.coalesce("group", "class_key").alias("root"), "n_rows"
        )
        rows = join_groups(self._rows.drop("n_rows"), roots, ["class_key"]).drop(
            "n_rows"
        )
        rows = materialise_as_table(rows)
        with_component_ids = join_groups(
            rows, _select_representatives(rows, ["root"], "component"), ["root"]
        )
        return with_component_ids.withColumnRenamed("n_rows", "component_size")


def _select_representatives(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Return each group's row count (``n_rows``) and the id and key of its lowest-id document."""
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "doc_key"))
    return df.groupBy(*keys).agg(
        representative["doc_id"].alias(f"{name}_id"),
        representative["doc_key"].alias(f"{name}_key"),
        F.count("*").alias("n_rows"),
    )


def _profile_chunk(chunk: pa.RecordBatch, width: int) -> Columns:
    tokens = TokenizedTexts(chunk["text"], lower=True)
    shingle_sets, (high, low) = Sets.hashed(tokens, width), tokens.digests(
        tokens.offsets[:-1], tokens.counts
    )
    return {
        "doc_key": chunk["doc_key"],
        "doc_id": chunk["doc_id"],
        "n_shingles": shingle_sets.sizes,
        # Empty shingle sets must not match each other, so use the document key as half of the digest.
        "digest_high": np.where(shingle_sets.sizes, high, chunk["doc_key"].to_numpy()),
        "digest_low": low,
        "sightings": count_common_shingles(shingle_sets),
    }


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    doc_regions = members.groupBy("doc_key", "n_shingles", "typicality")
    doc_regions = materialise_lookup(
        doc_regions.agg(F.collect_list("region").alias("regions"))
    )
    columns = (
        "explode(regions) AS region",
        "n_shingles",
        "typicality",
        "doc_key",
        "text",
    )
    return texts.join(doc_regions, "doc_key").selectExpr(*columns)
