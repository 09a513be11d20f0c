"""Helpers that build synthetic text and DataFrames for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = "an be co da el fi go hu in jo ka le mi no or pa qui ra so tu".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id key row _row _salt added node root bucket place weight budget label grade words statistics "
    "document index chunk states rank pieces start vector code shard block value a.b"
).split()


def random_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *[lit(f"extra {name}").alias(name) for name in extra_columns])


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return frame(spark, "doc_id bigint, text string", enumerate(texts))


def evaluate_on_texts(
    spark: SparkSession, texts: list[str | None], expression: Column
) -> list:
    """Evaluate an expression over the `text` column and return the results in input order."""
    results_by_id = dict(
        make_documents(spark, texts).select("doc_id", expression).collect()
    )
    return [results_by_id[doc_id] for doc_id in range(len(texts))]
