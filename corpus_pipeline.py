"""From raw documents to token ids: drop toxic texts and near duplicates, redact, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages except the last preserve the input columns. Null text is treated as empty but remains null,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from quaymark.llm import jobs
from quaymark.llm.near_duplicates import drop_near_duplicates
from quaymark.llm.pieces import Vocabulary
from quaymark.llm.tokenizing import TOKEN_IDS_COL, encode_documents
from quaymark.operators.skew import ensure_min_partitions
from quaymark.session import build_session
from quaymark.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return jobs.fit_toxicity_model(spark, sf_dir).drop_toxic(
        ensure_min_partitions(docs), jobs.MAX_SEVERITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest `doc_id`.

    Exact duplicate rows are kept once. Documents with a null `doc_id` or no words are always kept.
    """
    jobs.apply_batch_defaults(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and recompute `n_chars`."""
    redacted = docs.withColumn(
        "text", jobs.fit_default_scanner(spark).redact("text", path="source")
    )
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source, including null, matches its target weight.

    Rows with the same `doc_id` within a source are sampled the same number of times.
    """
    mix, _ = jobs.plan_source_mix(docs)
    return mix.take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting those columns if they exist."""
    jobs.apply_batch_defaults(spark)
    encoded = encode_documents(docs, Vocabulary.load())
    return encoded.withColumn("n_tokens", size(TOKEN_IDS_COL).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
