"""Assign document keys, so that operators can work on narrow rows and join the texts back later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.runtime import materialise_lookup

_COPIES_PER_TASK = 100_000


def doc_id() -> Column:
    """Return the ``doc_id`` column, cast from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


class Corpus:
    """A table of documents, each with a non-null ``doc_key``.

    If ``doc_id`` is unique and non-null, it is used as the key. Otherwise the key is a 64-bit hash
    of the whole row: different rows with the same id get separate keys, while duplicate rows share
    a key and therefore a result.
    """

    def __init__(self, docs: DataFrame):
        self.docs = docs
        id_counts = docs.select(doc_id()).groupBy("doc_id").count()
        max_count = (
            id_counts.filter("count > 1 OR doc_id IS NULL")
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        self._ids_are_keys = not max_count
        self._may_flood = max_count > _COPIES_PER_TASK
        json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
        row_hash = F.xxhash64(F.to_json(F.struct("*"), json_options))
        self._key = (doc_id() if self._ids_are_keys else row_hash).alias("doc_key")

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``doc_key``, ``doc_id`` and ``columns`` for every row."""
        return self.docs.select(self._key, doc_id(), *columns)

    def distinct(self, *columns: Column | str) -> DataFrame:
        """Select ``doc_key``, ``doc_id`` and ``columns``, deduplicated by key."""
        rows = self.select(*columns)
        return rows if self._ids_are_keys else rows.dropDuplicates(["doc_key"])

    def numbered(self, *columns: Column | str) -> DataFrame:
        """Select ``doc_key``, ``doc_id`` and ``columns``, numbering duplicate rows in ``copy``."""
        rows = self.select(*columns)
        if self._ids_are_keys:
            return rows.withColumn("copy", F.lit(0).cast("long"))
        return _explode_copies(
            rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
        )

    def per_row(self, results: DataFrame) -> DataFrame:
        """Expand one result per key to one per input row, and drop the key."""
        if not self._ids_are_keys:
            copy_counts = (
                self.select().groupBy("doc_key").agg(F.count("*").alias("n_copies"))
            )
            results = _explode_copies(results.join(copy_counts, "doc_key")).drop("copy")
        return results.drop("doc_key")

    def without(self, keys: DataFrame, keep_repeats: bool = True) -> DataFrame:
        """Return the documents whose ``doc_key`` is not in ``keys``."""
        row_struct = F.struct("*").alias("row")
        rows = self.select(row_struct) if keep_repeats else self.distinct(row_struct)
        excluded_keys = materialise_lookup(keys.select("doc_key"))
        return rows.join(excluded_keys, "doc_key", "left_anti").select("row.*")

    def fetch(self, plan: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the full document for each row of ``plan``, keyed as in :meth:`numbered`.

        The plan's ``extra_columns`` are appended, replacing document columns of the same name. The
        texts are shuffled once; only heavily duplicated rows are shuffled again to more tasks.
        """
        join_key = F.struct("doc_key", "doc_id").alias("identity")
        rows = self.select(F.struct("*").alias("row")).select(join_key, "row")
        if not self._ids_are_keys:
            rows = rows.dropDuplicates(["identity"])
        requests = plan.select(
            join_key, F.expr(f"copy DIV {_COPIES_PER_TASK} AS part"), *extra_columns
        )
        joined = (
            _salted_join(rows, requests)
            if self._may_flood
            else rows.join(requests, "identity")
        )
        if extra_columns:
            joined = joined.withColumn("row", F.col("row").dropFields(*extra_columns))
        return joined.select("row.*", *extra_columns)


def _salted_join(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Join on ``identity``, using ``part`` as a salt to spread a row's copies across tasks."""
    overflow = requests.filter("part > 0")
    replicated = rows.join(overflow.select("identity", "part").distinct(), "identity")
    first_part = rows.join(requests.filter("part = 0"), "identity")
    return first_part.unionByName(replicated.join(overflow, ["identity", "part"]))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbered in ``copy``. Large counts are split across tasks."""
    last_index = F.col("n_copies") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_TASK))
    chunks = df.withColumn("copy", F.explode(chunk_starts)).repartition(
        "doc_key", "copy"
    )
    copy_indices = F.sequence(
        "copy", F.least(F.col("copy") + _COPIES_PER_TASK - 1, last_index)
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("n_copies")
