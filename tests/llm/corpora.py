"""Small synthetic corpora, and reference tokenisers used to compute expected results."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row copy count score size spans words content digest identity strength kept n_rows"
    " shard slot band before total"
).split()

# Two synthetic words that collide under the fast hash.
HASH_COLLISION_PAIR = ("37061", "!b3xeew[")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, duplicates and a reused ID."""
    shared_text = generate_text(1, 70)
    return [
        (-3, shared_text, "web"),
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "books"),
        (4, "One", "books"),
        (5, "oNE", None),
        (6, "École İx ǅ ß \U0001f600\u00a0x\x00y\x1f z", "Ünï"),
        (7, "école İx ǅ ß \U0001f600\u00a0x\x00y\x1f z", "Ünï"),
        (8, f"{generate_text(2, 30)}\n{shared_text}", "web"),
        (8, f"{generate_text(2, 30)}\n{shared_text}", "web"),
        (9, generate_text(3, 60), "web"),
        (9, shared_text.upper(), "books"),
        (10, f"{generate_text(4, 120_000, 50)} {shared_text}", "books"),
        (11, "x" * 70_000 + "a", "web"),
        (12, "x" * 70_000 + "b", "web"),
        (None, shared_text, "web"),
        (None, None, None),
        (2**62, generate_text(3, 60), ""),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` rows.

    Extra columns are added whose names conflict with the operators' internal columns.
    """
    padded_rows = [(*row, "web")[:3] for row in rows]
    rdd = spark.sparkContext.parallelize(padded_rows, 3)
    docs = spark.createDataFrame(rdd, "doc_id long, text string, source string")
    return docs.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).cache()
