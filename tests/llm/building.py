"""Synthetic test documents, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searoom.sources.tables import create_local_df

# Null and empty texts, a null ID, a duplicate row, and two different texts with the same ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\n"),
    (None, "A text that has no id of its own, and says so."),
    (903, "Ünïcödé 😀 ΣΑΣ a\x00b c d"),
    (904, "This row was stored twice by mistake."),
    (904, "This row was stored twice by mistake."),
    (905, "One text under a shared id."),
    (905, "Another text, quite different, under it."),
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "found",
    "words",
    "lines",
    "windows",
    "doc",
    "variant",
    "place",
    "repeats",
    "wanted",
    "salt",
    "host",
    "paths",
    "row",
    "rank",
    "shard",
    "label",
    "draw",
    "count",
    "N_Words",
    "score",
    "kept",
    "pii",
    "fingerprint",
    "odd.`name`",
)
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu ta".split(),
    "bb": "sch ein ung ver keit ach pf über".split(),
    "cc": "é eau ou oi que ment ç ier".split(),
}


def create_docs_df(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(docs), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
