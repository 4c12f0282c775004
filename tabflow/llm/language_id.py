"""Identify each document's language by comparing its hypervector with per-language prototypes.

Spark counts n-grams per language across all labelled documents. Each distinct n-gram is then bound
once, and the per-task bundles are summed into the prototype. Documents are encoded within their
input partitions, so no text is shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.arrays import run_offsets
from tabflow.llm.corpus import Corpus, doc_id, text
from tabflow.llm.hypervectors import HypervectorSpace
from tabflow.llm.tasks import Columns, chunks, map_texts
from tabflow.operators.groups import number_rows
from tabflow.runtime import materialise_as_table, materialise_table_with_metrics
from tabflow.settings import MAX_BROADCAST_BYTES
from tabflow.sources.formats import write_parquet

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_PROFILES_PER_BATCH = 256
_TRAINING_CHUNK_BYTES = 4 << 20
_PREDICTION_COLUMNS = ("lang", "cosine")


class LanguagePrototypes:
    """A language classifier. Each ``prototypes`` row is a ``lang`` and its ``vector`` in ``space``."""

    def __init__(self, prototypes: DataFrame, space: HypervectorSpace):
        self._space = space
        self.prototypes, (self._n_languages,) = materialise_table_with_metrics(
            prototypes, "count(*)"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LanguagePrototypes":
        """Load a model written by :meth:`save`, to label other corpora without retraining."""
        model_df = spark.read.parquet(path)
        spaces = [
            HypervectorSpace(**row.asDict())
            for row in model_df.select("space.*").distinct().take(2)
        ]
        if len(spaces) > 1:
            raise ValueError(f"{path} mixes prototypes of {spaces[0]} and {spaces[1]}")
        return LanguagePrototypes(
            model_df.drop("space"), next(iter(spaces), HypervectorSpace())
        )

    def save(self, path: str) -> None:
        """Write the prototypes as a Parquet table, with the ``space`` parameters on each row."""
        space = F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(self._space).items())
        )
        write_parquet(self.prototypes.withColumn("space", space), path)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine ``score``.

        Predictions use only the text, which is processed in full with bounded memory at any length.
        Negative cosine similarities are clamped to 0, and ties are broken by language name. Null
        texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty. Duplicate rows and rows with a null id each get a result, other columns are ignored,
        and empty input produces an empty result. Invalid UTF-8 bytes are treated as non-letters.

        Prototypes are broadcast up to ``spark.tabflow.maxBroadcastBytes``, about 500 languages by
        default. Each additional batch of that size requires another pass over the texts.
        """
        langs_per_pass = max(
            MAX_BROADCAST_BYTES.get(docs.sparkSession) // 8 // self._space.dimensions, 1
        )
        if self._n_languages <= langs_per_pass:
            nearest_df = self._nearest(
                docs.select(doc_id(), _valid_text()), self.prototypes
            )
        else:
            nearest_df = self._nearest_in_passes(Corpus(docs), langs_per_pass)
        return nearest_df.select(
            "doc_id",
            F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang_pred"),
            F.least(F.greatest("cosine", F.lit(0.0)), F.lit(1.0)).alias("score"),
        )

    def _nearest_in_passes(self, corpus: Corpus, langs_per_pass: int) -> DataFrame:
        numbered_df = materialise_as_table(
            number_rows(self.prototypes, [], ["lang"], "number")
        )
        best_match = F.min_by(
            F.struct("lang", "cosine"), F.struct(-F.col("cosine"), "lang")
        )
        best_df = None
        for start in range(0, self._n_languages, langs_per_pass):
            batch_df = numbered_df.filter(
                F.col("number").between(start, start + langs_per_pass - 1)
            )
            nearest_df = self._nearest(corpus.distinct(_valid_text()), batch_df)
            candidates = (
                nearest_df if best_df is None else nearest_df.union(best_df)
            ).groupBy("doc_key", "doc_id")
            best_df = materialise_as_table(
                candidates.agg(
                    *(best_match[name].alias(name) for name in _PREDICTION_COLUMNS)
                )
            )
        return corpus.per_row(best_df)

    def _nearest(self, texts_df: DataFrame, prototypes: DataFrame) -> DataFrame:
        """Return the id columns with the nearest ``lang`` (null if none) and its ``cosine``."""
        space = self._space
        id_columns = [name for name in texts_df.columns if name != "text"]
        model = prototypes.toArrow().sort_by("lang")
        if not len(model):
            return texts_df.selectExpr(
                *id_columns, "string(NULL) AS lang", "0D AS cosine"
            )
        vectors = np.stack(model["vector"].to_numpy())
        broadcast_model = texts_df.sparkSession.sparkContext.broadcast(
            (model["lang"], vectors)
        )

        def predict_chunk(chunk: pa.RecordBatch) -> Columns:
            languages, vectors = broadcast_model.value
            text_batches = batched(chunk["text"].to_pylist(), _PROFILES_PER_BATCH)
            results = (
                _find_nearest_prototypes(space.profiles(batch), vectors)
                for batch in text_batches
            )
            lang_indices, cosines, is_blank = map(np.concatenate, zip(*results))
            predictions = languages.take(pa.array(lang_indices, mask=is_blank)), cosines
            return {
                **{name: chunk[name] for name in id_columns},
                **dict(zip(_PREDICTION_COLUMNS, predictions)),
            }

        schema = (
            "".join(f"{name} long, " for name in id_columns)
            + "lang string, cosine double"
        )
        return map_texts(texts_df, predict_chunk, schema)


class LanguageProfiles(LanguagePrototypes):
    """A classifier with one prototype per ``lang`` in ``examples``, trained on all their ``text``.

    Examples with a null language or no letters are ignored. Duplicates count once per occurrence.
    """

    def __init__(
        self, examples: DataFrame, space: HypervectorSpace = HypervectorSpace()
    ):
        labelled_df = examples.select(F.col("lang").cast("string"), _valid_text())
        labelled_df = labelled_df.filter("lang IS NOT NULL")
        counts_df = labelled_df.mapInArrow(
            partial(_count, space), "lang string, gram binary, n long"
        )
        counts_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        components_df = (
            counts_df.sortWithinPartitions("lang")
            .mapInArrow(
                partial(_bundle_ngrams, space), "lang string, vector array<double>"
            )
            .select("lang", F.posexplode("vector").alias("dimension", "entry"))
            .groupBy("lang", "dimension")
            .agg(F.sum("entry").alias("entry"))
        )
        vector = F.sort_array(F.collect_list(F.struct("dimension", "entry")))["entry"]
        super().__init__(
            components_df.groupBy("lang").agg(vector.alias("vector")), space
        )


def _valid_text() -> Column:
    return F.make_valid_utf8(text()).alias("text")


def _find_nearest_prototypes(
    profiles: np.ndarray, prototypes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each profile's nearest prototype index, cosine similarity and zero-vector flag."""
    norms = np.linalg.norm(profiles, axis=1)
    norm_products = np.outer(norms, np.linalg.norm(prototypes, axis=1))
    cosines = profiles @ prototypes.T / np.maximum(norm_products, 1)
    return cosines.argmax(axis=1), cosines.max(axis=1), norms == 0


def _count(
    space: HypervectorSpace, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, with each n-gram's code points packed as bytes."""
    for chunk in chunks(batches, _TRAINING_CHUNK_BYTES):
        for lang, examples in _split_by_language(chunk.sort_by("lang")):
            for group in space.count_grams(examples["text"].to_pylist()):
                ngram_type = pa.binary(4 * space.width)
                n_ngrams = len(group.grams)
                ngrams = pa.Array.from_buffers(
                    ngram_type, n_ngrams, [None, pa.py_buffer(group.grams)]
                )
                columns = (
                    pa.repeat(lang, n_ngrams),
                    ngrams.cast(pa.binary()),
                    group.counts.sum(axis=0),
                )
                yield pa.record_batch(list(columns), ["lang", "gram", "n"])


def _bundle_ngrams(
    space: HypervectorSpace, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, counts in _split_by_language(batch):
            ngrams = np.frombuffer(b"".join(counts["gram"].to_pylist()), np.uint32)
            vectors = space.bundle(
                ngrams.reshape(len(counts), -1), counts["n"].to_numpy()[None]
            )
            yield pa.record_batch({"lang": pa.repeat(lang, 1), "vector": list(vectors)})


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Yield each language and its slice of the batch, which must be sorted by ``lang``."""
    for start, end in pairwise(
        run_offsets(batch["lang"].dictionary_encode().indices.to_numpy())
    ):
        yield batch["lang"][start], batch[start:end]
