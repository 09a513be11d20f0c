"""Detect and redact credentials using a broad candidate regex and a random forest classifier.

A regex alone also matches hashes, identifiers, placeholders and long words. The classifier filters
out these false positives using each candidate's length, character transitions, dictionary
coverage, file path and surrounding keywords. It is trained with Spark ML and compiled to one SQL
expression, so scanning takes a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quaymark.llm.columns import let, null_to_empty, array_cumsum
from quaymark.llm.frames import bounded_sample
from quaymark.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    MIN_VALUE_CHARS,
    finding_features,
)
from quaymark.sources.scratch import materialize

REDACTED = "[SECRET]"
TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretScanner:
    """A random forest as a SQL lambda (features -> vote fraction), with a decision threshold."""

    votes: str
    least_score: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        trees: int = 25,
        max_depth: int = 10,
        max_findings: int = 200_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on a sample of at most `max_findings` labeled findings.

        Expects columns `value`, `before`, `after`, `path` and `is_secret`, and ignores any others.
        Null strings are treated as empty, unlabeled rows are dropped, and the rest are
        deduplicated. With no training data, every candidate is classified as a secret.
        """
        text_cols = [
            null_to_empty(name) for name in ("value", "before", "after", "path")
        ]
        features_df = findings.select(
            xxhash64(*text_cols).alias("id"),
            finding_features(*text_cols).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        labeled_df = materialize(features_df).dropna().distinct()
        sample_df = bounded_sample(labeled_df, col("id"), max_findings)
        # Bagging samples by partition and row position, so fix both to make training deterministic.
        train_df = materialize(
            sample_df.repartition(1).sortWithinPartitions("id", "label")
        )
        if train_df.isEmpty():
            return cls("features -> 1D")
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
        ).fit(train_df.withColumn("features", array_to_vector("features")))
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in forest.trees
        ]
        return cls(f"features -> ({' + '.join(tree_exprs)}) / {trees}")

    def findings(
        self,
        documents: DataFrame,
        key_col: str = "doc_id",
        text_col: str = "text",
        path: str | None = None,
    ) -> DataFrame:
        """Scan the full texts and return one row per candidate, in a schema that `fit` accepts.

        Output columns are `key_col`, `start` (0-based code point offset), `value`, `before`,
        `after`, `path`, `score` and `is_secret`. Null or empty text has no candidates, and a null
        path is treated as empty. Duplicate rows produce duplicate findings. Other input columns
        are ignored.
        """

        def add_offsets(candidates: Column) -> Column:
            def with_start(candidate: Column, end: Column) -> Column:
                start = end - length(candidate["value"])
                return candidate.dropFields("gap").withField(
                    "start", start.cast("bigint")
                )

            lengths = transform(
                candidates, lambda x: length(concat(x["gap"], x["value"]))
            )
            with_offsets = zip_with(candidates, array_cumsum(lengths), with_start)
            return F.filter(
                with_offsets, lambda candidate: candidate["value"].isNotNull()
            )

        candidates_df = documents.select(
            col(key_col).alias("id"),
            null_to_empty(path or lit(None)).alias("path"),
            explode(
                let(_extract_candidates(null_to_empty(text_col)), add_offsets)
            ).alias("found"),
        )
        scored_df = candidates_df.select(
            col("id").alias(key_col),
            *[f"found.{field}" for field in ("start", "value", "before", "after")],
            "path",
            self._score(col("found"), col("path")).alias("score"),
        )
        return scored_df.withColumn("is_secret", col("score") >= self.least_score)

    def redact(self, text: str | Column, path: str | Column | None = None) -> Column:
        """Replace each detected secret with REDACTED, leaving the rest of the text unchanged.

        Null text stays null, and a null path is treated as empty. The result does not depend on
        other rows or columns.
        """
        file_path = null_to_empty(lit(None) if path is None else path)

        def redact_candidate(candidate: Column) -> Column:
            is_secret = candidate["value"].isNotNull() & (
                self._score(candidate, file_path) >= self.least_score
            )
            value = when(is_secret, REDACTED).otherwise(
                null_to_empty(candidate["value"])
            )
            return concat(candidate["gap"], value)

        return array_join(transform(_extract_candidates(text), redact_candidate), "")

    def _score(self, candidate: Column, path: Column) -> Column:
        value, before, after = (
            candidate[field] for field in ("value", "before", "after")
        )
        features = finding_features(value, before, after, path)
        return call_function("transform", array(features), expr(self.votes))[0]


def _extract_candidates(text: str | Column) -> Column:
    """Split text into an array of (`gap`, `value`, `before`, `after`) structs.

    The last struct holds the trailing gap and a null value. Context extends across adjacent
    candidates, because a long variable name can itself match as a candidate.
    """
    offsets = range(1, CONTEXT_CHARS // MIN_VALUE_CHARS + 1)

    def head(segment: Column) -> Column:
        return substring(segment, 1, CONTEXT_CHARS)

    def tail(segment: Column) -> Column:
        return substring(segment, -CONTEXT_CHARS, CONTEXT_CHARS)

    def build_records(gaps: Column, values: Column) -> Column:
        def build_record(gap: Column, index: Column) -> Column:
            preceding = [
                get(arr, index - n) for n in offsets[::-1] for arr in (gaps, values)
            ]
            following = [get(arr, index + n) for n in offsets for arr in (gaps, values)]
            return struct(
                gap.alias("gap"),
                get(values, index).alias("value"),
                tail(concat_ws("", *map(tail, [*preceding, gap]))).alias("before"),
                head(concat_ws("", *map(head, following))).alias("after"),
            )

        return transform(gaps, build_record)

    def split_on_matches(values: Column) -> Column:
        # Skip the second regex pass in the common case of a text with no candidates.
        gaps = when(size(values) == 0, array(text)).otherwise(
            F.split(text, CANDIDATE_PATTERN)
        )
        return let(gaps, lambda gaps: build_records(gaps, values))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_on_matches)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the depth-first lines of a Spark ML tree's debug string to a SQL expression."""
    node = next(lines).strip()
    if not (split := TREE_SPLIT_PATTERN.fullmatch(node)):
        return f"{float(node.removeprefix('Predict:'))}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
