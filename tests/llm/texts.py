"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty, blank, very short, irregularly spaced and non-ASCII texts, plus a single 30,000-byte word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "one \x0b two",
    "\x00 nul\x00 \u00a0 Ünï\u2003code 語 😀",
    "x" * 30_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"wörd{rng.randrange(vocabulary)}" for _ in range(length)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type != 1)] = (
            [] if edit_type == 2 else [f"edit{rng.randrange(10**9)}"]
        )
    return words


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("extra")))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
