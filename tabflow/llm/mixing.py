"""Mix sources to target weights by sampling word blocks and sharding them with a splitting tree."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.corpus import Corpus, text
from tabflow.llm.ordering import add_running_total, uniform
from tabflow.llm.splitting_tree import allocate_shard_quotas, permuted, shard_size
from tabflow.llm.tasks import map_text_column
from tabflow.llm.words import TokenizedTexts
from tabflow.operators.joins import GroupLookup
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics

_DRAWS_PER_TASK = 250_000
_KEY_COLUMNS = ["doc_key", "doc_id", "copy"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. Sources without a weight are not sampled."""

    # A mapping of source to weight or, for many sources, a DataFrame of ``source`` and ``weight``.
    weights: Mapping[str | None, float] | DataFrame
    # Mixture size as a fraction of the corpus's total word count.
    share: float = 1.0
    # Maximum number of times a word can be sampled.
    max_epochs: int = 3
    block_words: int = 2048
    n_shards: int = 8
    seed: int = 0

    def __post_init__(self):
        if min(self.max_epochs, self.block_words, self.n_shards) < 1:
            raise ValueError("max_epochs, block_words and n_shards must be at least 1")
        if not 0 <= self.share < math.inf or self.seed < 0:
            raise ValueError("share and seed must be finite and not negative")


class Mixture:
    """A weighted sample of a corpus and its assignment to shards.

    A document's size is its word count, split on ASCII whitespace. Each source's documents are
    concatenated in a seeded order, repeated for every epoch needed to reach its target, and split
    into blocks. Each epoch's blocks are permuted, except for the block in which the epoch ends. A
    source's quota is the number of draws needed to reach its target, and the splitting tree
    allocates the quotas across shards. Shards draw from disjoint ranges of the permutations, so no
    draw is repeated, and then shuffle their blocks. A source's last draw is truncated at the target,
    rounded to a whole word. Sources stay in DataFrames throughout, so their number is not limited.

    The result is deterministic for the same rows and config: ties in the seeded order are broken by
    ascending key. A null source is treated like any other. Null or empty texts contribute no words,
    and long texts span several blocks. Duplicate rows and rows with a null id count as separate
    documents. Other columns are passed through, and an empty input produces an empty mixture.

    ``pieces`` has one row per document segment in a sampled block: ``doc_id``, ``epoch``,
    ``first_word``, ``n_words``, ``shard``, the block's ``slot`` and the ``offset`` in the block.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig):
        self._corpus = Corpus(docs)
        word_count = map_text_column(
            lambda texts: TokenizedTexts(texts).counts, "long"
        ).alias("size")
        doc_sizes = self._corpus.numbered(
            F.col("source").cast("string").alias("source"), word_count
        )
        doc_sizes = (
            materialise_as_table(doc_sizes)
            .withColumn("origin", _source_join_key())
            .drop("source")
        )

        source_lookup = GroupLookup(
            _plan_sources(doc_sizes, config), "count(*)", "coalesce(sum(quota), 0)"
        )
        self._rows = materialise_as_table(source_lookup.join(doc_sizes, ["origin"]))
        sampled_blocks = _sample_blocks(
            source_lookup.table, *source_lookup.measured, config
        )
        self._offered = _split_into_blocks(self._rows, config).join(
            sampled_blocks, ["origin", "block"]
        )
        n_sampled_words = F.expr(
            f"least(n_words, target_words - draw * {config.block_words} - offset)"
        )
        self.pieces = self._offered.withColumn("n_words", n_sampled_words).filter(
            "n_words > 0"
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
        ``shards``, which lists the shards that sampled any of the row's words.
        """
        row_key = F.struct(*_KEY_COLUMNS).alias("identity")
        sample_stats = self.pieces.groupBy(row_key).agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_set("shard")).alias("shards"),
        )
        rows = self._rows.select("*", row_key).join(sample_stats, "identity", "left")
        return rows.selectExpr(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            ),
            "coalesce(shards, array()) AS shards",
        )

    def documents(self) -> DataFrame:
        """Return the mixture as whole documents, selected in the draw order of their middle words.

        Documents cross block boundaries, so sampling stops slightly before or after the quota,
        leaving each source within half a document of its target.
        """
        midpoint = F.expr("size DIV 2") - F.col("first_word")
        candidates = self._offered.filter(
            (midpoint >= 0) & (midpoint < F.col("n_words"))
        )
        columns = [*_KEY_COLUMNS, "source", "size", "target_words", "offset"]
        candidates = materialise_as_table(
            candidates.selectExpr(*columns, "draw / n_blocks AS place")
        )
        with_totals = add_running_total(
            candidates, F.col("source"), "place", ["offset"], F.col("size")
        )
        return self._corpus.fetch(
            with_totals.filter("before + size DIV 2 < target_words")
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training text: ``shard``, ``slot``, ``source`` and ``text``.

        Words are separated by spaces, and documents within a block by newlines.
        """
        segment = F.struct("shard", "slot", "source", "offset", "first_word", "n_words")
        doc_segments = self.pieces.groupBy("doc_key", "copy").agg(
            F.collect_list(segment).alias("pieces")
        )
        words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0).alias(
            "words"
        )
        segment_text = F.array_join(
            F.slice("words", F.col("first_word") + 1, F.col("n_words")), " "
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", segment_text.alias("text")))
        )
        return (
            self._corpus.distinct(text())
            .join(doc_segments, "doc_key")
            .select(words, "pieces")
            .select("words", F.inline("pieces"))
            .groupBy("shard", "slot", "source")
            .agg(F.array_join(sorted_segments["text"], "\n").alias("text"))
        )


def allocate_capped_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` that splits ``budget`` by ``weight``, redistributing any excess over ``cap``.

    Each iteration runs one aggregation over the materialised ``sources``. It at least halves either
    the excess or the uncapped weight, so few iterations are needed.
    """
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        n_capped, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        allocation = (
            F.col("weight")
            * float(budget - (capped_total or 0))
            / (uncapped_weight or 1)
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.when(is_capped, F.col("cap")).otherwise(allocation)
            )
        is_capped = is_capped | (allocation > F.col("cap"))
        prev_n_capped = n_capped


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct, where nulls compare equal, to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _plan_sources(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target, available blocks (``n_blocks``) and block ``quota``."""
    weights, block_words = config.weights, config.block_words
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    size_aggs = F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    sources, (n_words, n_invalid) = materialise_table_with_metrics(
        doc_sizes.groupBy("origin")
        .agg(*size_aggs)
        .join(weights, "origin", "left")
        .fillna(0, "weight"),
        *(
            "coalesce(sum(source_size), 0)",
            "count_if(weight < 0 OR weight >= double('inf'))",
        ),
    )
    if n_invalid:
        raise ValueError("weights must be finite and not negative")

    sources = sources.withColumn("cap", F.col("source_size") * config.max_epochs)
    sources = allocate_capped_targets(sources, config.share * n_words).selectExpr(
        *("origin", "origin.source", "source_size", "n_rows", "target"),
        "bigint(rint(target)) AS target_words",
        f"{_parts('target_words', 'greatest(source_size, 1)')} AS n_epochs",
    )
    n_blocks = _parts("n_epochs * source_size", block_words)
    quota = _parts("target_words", block_words)
    return sources.selectExpr("*", f"{n_blocks} AS n_blocks", f"{quota} AS quota")


def _parts(total: str, size: str | int) -> str:
    """Return a SQL expression for the ceiling division of ``total`` by ``size``."""
    return f"(({total} + {size} - 1) DIV {size})"


def _split_into_blocks(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split documents at their source's block boundaries, returning one row per segment."""
    sort_key = uniform(config.seed, F.lit("stream"), *_KEY_COLUMNS)
    block_words = config.block_words
    docs = docs.filter("size > 0 AND n_epochs > 0").withColumn("place", sort_key)
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_words)
    return (
        add_running_total(docs, F.col("source"), "place", _KEY_COLUMNS, F.col("size"))
        .withColumn("epoch", F.expr("explode(sequence(0, n_epochs - 1))"))
        .withColumn("start", F.expr("epoch * total + before"))
        .withColumn("end", F.expr("start + size"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
        .select(
            *(
                *_KEY_COLUMNS,
                "source",
                "origin",
                "target_words",
                "n_blocks",
                "size",
                "epoch",
                "block",
            ),
            (start - F.col("start")).alias("first_word"),
            (end - start).alias("n_words"),
            (start - block_start).alias("offset"),
        )
    )


def _sample_blocks(
    sources: DataFrame, n_sources: int, total_draws: int, config: MixtureConfig
) -> DataFrame:
    """Map each ``draw`` to its ``block``, ``shard`` and ``slot``.

    Draws beyond a source's quota are included and assigned to shard -1.
    """
    sources = sources.filter("quota > 0").select(
        "source", "source_size", "n_blocks", "quota"
    )
    shard_ranges = allocate_shard_quotas(
        sources, n_sources, total_draws, config.n_shards, config.seed
    )
    surplus_ranges = sources.filter("quota < n_blocks").selectExpr(
        "*",
        "-1 AS shard",
        "0 AS first_place",
        "quota AS first_draw",
        "n_blocks - quota AS n_draws",
    )
    chunk_starts = F.expr(f"explode(sequence(0, n_draws - 1, {_DRAWS_PER_TASK}))")
    draw_offsets = F.expr(
        f"explode(sequence(part, least(part + {_DRAWS_PER_TASK}, n_draws) - 1))"
    )
    draws = (
        shard_ranges.unionByName(surplus_ranges)
        .withColumn("part", chunk_starts)
        .repartition(total_draws // _DRAWS_PER_TASK + 1)
        .withColumn("number", draw_offsets)
        .withColumn("draw", F.expr("first_draw + number"))
        .withColumn("epoch", F.expr(f"draw * {config.block_words} DIV source_size"))
    )

    seed = F.lit(config.seed)
    first_block = F.expr(_parts("epoch * source_size", config.block_words))
    last_block = F.expr(_parts("(epoch + 1) * source_size", config.block_words)) - 1
    permutation_key = F.xxhash64(seed, "source", "epoch")
    block = first_block + permuted(
        F.col("draw") - first_block, last_block - first_block, permutation_key
    )
    position = F.expr("first_place + number")
    n_slots = shard_size(total_draws, config.n_shards)
    slot = permuted(position, n_slots, F.xxhash64(seed, "shard")).alias("slot")
    sampled = draws.select(
        _source_join_key(),
        "draw",
        block.alias("block"),
        F.col("shard").cast("int"),
        slot,
    )
    # Force a sort-merge join: Spark would estimate this to be as small as ``sources`` and broadcast it.
    return sampled.hint("merge")
