"""Toxicity scoring with an ordinal regression on word and word-prefix features.

Spark selects the terms in the labelled texts that are associated with severity and encodes the
texts as sparse feature vectors. Only those vectors are collected for training. Term weights are
non-negative, so padding a toxic text with polite words does not evade detection.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    make_valid_utf8,
    size,
    split,
    xxhash64,
)

from quaymark.functions.rows import total
from quaymark.llm.columns import null_to_empty
from quaymark.llm.frames import bounded_sample
from quaymark.llm.ordinal import CooMatrix, fit_cumulative_link, grade_probabilities
from quaymark.sources.scratch import temporary_copy

# A term is a prefix of a word plus its trailing space, so it is either a stem or the whole word.
TERM_LENGTHS = range(3, 13)
# Chinese and Japanese are written without spaces, so they are split into two-character tokens.
WORD_PATTERN = re.compile(r"[\u2e80-\u9fff]{1,2}|[^\W_\u2e80-\u9fff]+")
MIN_TERM_COUNT = 3
MIN_ODDS_RATIO = 3

FEATURES_SCHEMA = "struct<columns: array<int>, values: array<float>>"
PREDICTION_SCHEMA = "struct<severity: double, grade: int, probabilities: array<double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per term and a final length weight, shared by all grades."""

    terms: tuple[str, ...]
    weights: np.ndarray
    grades: np.ndarray
    cutpoints: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        grade_col: str = "toxic",
        max_labels: int = 50_000,
        max_terms: int = 8_192,
        penalty: float = 20.0,
    ) -> ToxicityModel:
        """Train on the documents with an integer `grade_col` in `labels`; higher is more toxic.

        Training uses a sample of at most `max_labels` labels and the `max_terms` terms most
        associated with severity. It applies an adaptive lasso: `penalty` is divided by each term's
        chi-squared score, so that rare words in a mislabelled text are not learned as toxic.

        Null keys and grades are skipped, null text is treated as empty, texts are deduplicated
        within each grade, and other columns are ignored. With a single grade the model always
        predicts that grade, and with no labels it predicts grade 0.
        """
        grades_df = labels.select(
            col(key_col).alias("id"), col(grade_col).cast("int").alias("grade")
        )
        sample_df = bounded_sample(grades_df.dropna().distinct(), col("id"), max_labels)
        texts_df = documents.select(
            col(key_col).alias("id"), col(text_col).alias("text")
        )
        labelled_df = texts_df.join(broadcast(sample_df), "id")
        with temporary_copy(
            labelled_df.select("grade", _join_distinct_words("text").alias("words"))
        ) as tokenized_df:
            term_scores = _select_terms(tokenized_df, max_terms)
            terms = list(term_scores)
            features_df = tokenized_df.select(
                "grade", xxhash64("words"), _features_column("words", terms)
            )
            table = (
                features_df.toDF("grade", "text", "features")
                .distinct()
                .limit(max_labels)
                .toArrow()
            )

        table = table.sort_by([("text", "ascending"), ("grade", "ascending")])
        grades, grade_indices = np.unique(
            table["grade"].to_numpy(), return_inverse=True
        )
        weights, cutpoints = fit_cumulative_link(
            _to_coo_matrix(table["features"].combine_chunks(), len(terms)),
            grade_indices,
            penalties=np.append(penalty / np.array(list(term_scores.values())), 0),
            floors=np.append(np.zeros(len(terms)), -1),
        )
        nonzero_indices = np.flatnonzero(weights[:-1])
        return cls(
            terms=tuple(terms[index] for index in nonzero_indices),
            weights=weights[[*nonzero_indices, -1]],
            grades=grades if len(grades) else np.zeros(1, np.int32),
            cutpoints=cutpoints,
        )

    def assess(self, text_col: str | Column) -> Column:
        """Predict the full text's expected `severity`, median `grade` and grade `probabilities`.

        Null text is treated as empty. The result depends only on the text, not on any other row
        or column.
        """
        terms, weights, grades, cutpoints = astuple(self)

        @arrow_udf(PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in _featurize(batches, terms):
                scores = _to_coo_matrix(features, len(terms)).times(weights)
                probabilities = grade_probabilities(scores, cutpoints)
                median_grades = grades[
                    np.argmax(probabilities.cumsum(axis=1) >= 0.5, axis=1)
                ]
                probability_lists = pa.array(
                    probabilities.tolist(), pa.list_(pa.float64())
                )
                yield pa.StructArray.from_arrays(
                    [
                        (probabilities * grades).sum(axis=1),
                        median_grades,
                        probability_lists,
                    ],
                    ["severity", "grade", "probabilities"],
                )

        return predict(make_valid_utf8(null_to_empty(text_col)))

    def drop_toxic(
        self, documents: DataFrame, max_severity: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose expected severity is at most `max_severity`, unchanged."""
        return documents.where(self.assess(text_col)["severity"] <= max_severity)


def _distinct_words(text: str) -> Collection[str]:
    return dict.fromkeys(WORD_PATTERN.findall(text.lower()))


def _join_distinct_words(text_col: str) -> Column:
    """Join a text's distinct words with spaces. The result has the same features as the text."""

    @arrow_udf("string")
    def join_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(_distinct_words(text.as_py())) for text in texts], pa.string()
        )

    return join_words(make_valid_utf8(null_to_empty(text_col)))


def _select_terms(tokenized_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top terms overrepresented above the lowest grade, with their chi-squared scores.

    Words are counted first, so that only the vocabulary is exploded into terms.
    """
    words = split("words", " ")
    counts_by_grade = sorted(
        tokenized_df.groupBy("grade").agg(F.sum(size(words))).collect()
    )
    if len(counts_by_grade) < 2:
        return {}
    lowest_grade, mild_total = counts_by_grade[0]
    base_odds = sum(count for _, count in counts_by_grade[1:]) / mild_total

    is_severe = col("grade") > lowest_grade
    vocabulary_df = (
        tokenized_df.select("grade", explode(words).alias("word"))
        .groupBy("word")
        .agg(count_if(is_severe).alias("severe"), count_if(~is_severe).alias("mild"))
    )
    padded_word = concat("word", lit(" "))
    prefixes = array_distinct(
        F.array(*[left(padded_word, lit(n)) for n in TERM_LENGTHS])
    )
    severe, mild = col("severe"), col("mild")
    chi_squared = (severe - mild * base_odds) ** 2 / ((severe + mild) * base_odds)
    top_terms_df = (
        vocabulary_df.withColumn("term", explode(prefixes))
        .groupBy("term")
        .agg(total(severe).alias("severe"), total(mild).alias("mild"))
        .where(
            (severe >= MIN_TERM_COUNT) & (severe >= mild * base_odds * MIN_ODDS_RATIO)
        )
        .select("term", chi_squared.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return dict(top_terms_df.collect())


def _features_column(text_col: str, terms: Sequence[str]) -> Column:
    @arrow_udf(FEATURES_SCHEMA)
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _featurize(batches, terms)

    return extract_features(text_col)


def _featurize(
    batches: Iterable[pa.Array], terms: Sequence[str]
) -> Iterator[pa.StructArray]:
    """Encode each text as the log1p of its distinct word counts, per term and in total."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    row_type = pa.struct(
        {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    term_prefixes = {term[:length] for term in terms for length in TERM_LENGTHS}

    def encode_text(text: str) -> tuple[list[int], list[float]]:
        words = _distinct_words(text)
        counts: Counter[int] = Counter()
        for word in words:
            padded_word = word + " "
            for length in TERM_LENGTHS:
                if (prefix := padded_word[:length]) not in term_prefixes:
                    break
                if prefix in term_to_index:
                    counts[term_to_index[prefix]] += 1
                if prefix == padded_word:
                    break
        counts[len(terms)] = len(words)
        return list(counts), [math.log1p(count) for count in counts.values()]

    for texts in batches:
        yield pa.array([encode_text(text.as_py()) for text in texts], row_type)


def _to_coo_matrix(features: pa.StructArray, n_terms: int) -> CooMatrix:
    columns, values = features.flatten()
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    return CooMatrix(
        *[array.to_numpy() for array in coo_arrays], (len(features), n_terms + 1)
    )
