"""Text label suggestion with multinomial naive Bayes.

The model is a table with one row per co-occurring (word, label) pair. It is joined rather than
collected, so neither the vocabulary nor the set of labels has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    size,
    struct,
)

from quaymark.functions.frames import union_all
from quaymark.functions.rows import total
from quaymark.functions.text import words
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

SMOOTHING = 0.5


def suggest_labels(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Train on `examples` (text, label) and classify `texts` (id, text), one row per id.

    Replaces `text` with `label` and `confidence`. Every label is scored for every text, and the
    confidence is the posterior probability of the predicted label. Out-of-vocabulary words are
    ignored, so a text with no known words gets the most frequent label and its prior probability.
    Both columns are null if `examples` is empty.
    """
    examples = materialize(examples.select("label", _distinct_words()))
    label_stats = examples.groupBy("label").agg(
        count("*").alias("examples"), F.sum(size("words")).alias("label_words")
    )
    word_counts = materialize(
        examples.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocabulary = word_counts.select("word").distinct()
    # The empty word is a sentinel that joins every text to every label. Vocabulary rows have a
    # null label and are used to count each text's known words.
    lookups = [
        word_counts,
        label_stats.select("label", lit("").alias("word")),
        vocabulary,
    ]

    # Score every word as unseen for the label, then use `evidence` to correct for the seen ones.
    text_words = texts.select(
        "id", explode(array_append(_distinct_words(), "")).alias("word")
    )
    id_window = Window.partitionBy("id")
    evidence = (
        skew_join(text_words, union_all(lookups), ["word"], "inner")
        .groupBy("id", "label")
        .agg(
            total(log1p(col("count") / SMOOTHING)).alias("evidence"),
            count_if(isnull("label")).alias("known"),
        )
        .withColumn("known", F.sum("known").over(id_window))
    )
    normalizer = col("label_words") + SMOOTHING * max(vocabulary.count(), 1)
    score = (
        log("examples") + col("known") * log(SMOOTHING / normalizer) + col("evidence")
    )
    scored = skew_join(evidence, label_stats, ["label"], "inner").withColumn(
        "score", score
    )

    predictions = (
        scored.withColumn(
            "likelihood", exp(col("score") - F.max("score").over(id_window))
        )
        .groupBy("id")
        .agg(
            max_by("label", struct("score", "label")).alias("label"),
            (1 / F.sum("likelihood")).alias("confidence"),
        )
    )
    return texts.drop("text").join(predictions, "id", "left")


def _distinct_words() -> Column:
    """Deduplicate each text's words so that long, repetitive texts do not dominate the counts."""
    return array_distinct(words(coalesce("text", lit("")))).alias("words")
