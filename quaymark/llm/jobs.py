"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, length, lit, sha2, size

from quaymark.llm.columns import null_to_empty, word_count
from quaymark.llm.extraction import extract_main_text
from quaymark.llm.mixing import MixPlan
from quaymark.llm.near_duplicates import group_near_duplicates
from quaymark.llm.neighbours import VectorIndex
from quaymark.llm.pieces import Vocabulary
from quaymark.llm.quality import score_quality
from quaymark.llm.secret_examples import generate_synthetic_findings
from quaymark.llm.secrets import SecretScanner
from quaymark.llm.tokenizing import TOKEN_IDS_COL, decode, encode_documents
from quaymark.llm.toxicity import ToxicityModel
from quaymark.operators.sequences import Sequences, sum_before
from quaymark.operators.skew import ensure_min_partitions
from quaymark.sources.parquet import ParquetFolder
from quaymark.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7
MAX_SEVERITY = 0.5
DUPLICATE_SIMILARITY_THRESHOLD = 0.85
QUERY_EVERY, NEIGHBOURS = 20, 20
WEIGHT_CYCLE, MAX_EPOCHS = 3, 3

# Spark's default batch sizes suit short rows; with full documents, a batch takes hundreds of MB.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_batch_defaults(spark: SparkSession) -> None:
    """Apply BATCH_SETTINGS without overriding values already set on the session."""
    for name, value in BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, using batch sizes suited to long texts."""
    apply_batch_defaults(spark)
    return ParquetFolder(spark, data_dir).read(name)


def is_held_out(key: str = "doc_id") -> Column:
    """Return true for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col(key).cast("string")) % 4 == 2


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels that are not held out."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scores = score_quality(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def plan_source_mix(documents: DataFrame) -> tuple[MixPlan, DataFrame]:
    """Return a plan for a mix the same size as the corpus, and each document's word count.

    Source weights cycle through 1, 2, 3 in order of source name, nulls last.
    """
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = sizes.select(isnull("source").alias("unnamed"), "source").distinct()
    ranked = (
        Sequences.of(sources, [], sources.columns).scan(rank=sum_before(lit(1))).rows
    )
    weights = ranked.withColumn("weight", col("rank") % WEIGHT_CYCLE + 1)
    return MixPlan.plan(sizes, weights, max_epochs=MAX_EPOCHS), sizes


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies and words of each document are needed to match the source weights."""
    plan, sizes = plan_source_mix(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.with_copies(sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def check_token_round_trips(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Tokenize every document and check whether decoding its token IDs reproduces the text."""
    vocabulary = Vocabulary.load(model)
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    hashed = documents.select(
        "doc_id", "text", sha2(null_to_empty("text"), 256).alias("sha256")
    )
    return encode_documents(hashed, vocabulary).select(
        "doc_id",
        TOKEN_IDS_COL,
        size(TOKEN_IDS_COL).cast("bigint").alias("n_tokens"),
        (sha2(decode(TOKEN_IDS_COL, vocabulary), 256) == col("sha256")).alias(
            "round_trip"
        ),
    )


def fit_default_scanner(spark: SparkSession) -> SecretScanner:
    """Fit a secret scanner on the bundled synthetic findings."""
    return SecretScanner.fit(generate_synthetic_findings(spark))


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, score and classification of each candidate secret, but not its value."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    findings = fit_default_scanner(spark).findings(documents, path="source")
    return findings.select(
        "doc_id", "start", length("value").alias("length"), "score", "is_secret"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, keeping each group's minimum."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return group_near_duplicates(documents, DUPLICATE_SIMILARITY_THRESHOLD)


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return VectorIndex.build(embeddings).search(queries, NEIGHBOURS)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in `data_dir`."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return ToxicityModel.fit(documents, read_table(spark, data_dir, "labels"))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's expected severity and flag those above MAX_SEVERITY as toxic."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    assessed = documents.withColumn(
        "assessment", fit_toxicity_model(spark, data_dir).assess("text")
    )
    scores = assessed.select("doc_id", "assessment.severity", "assessment.grade")
    return scores.withColumn("toxic", col("severity") > MAX_SEVERITY)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"))
    extracted = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
