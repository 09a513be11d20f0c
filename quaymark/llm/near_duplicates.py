"""Near-duplicate detection using MinHash LSH candidates verified by exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a small
LSH bucket are compared pairwise. Members of larger buckets go through an exact prefix index
instead, which avoids both truncating those buckets and generating all their pairs. Texts are read
twice, and only the shingle sets of candidates are shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    least,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from quaymark.llm.frames import filter_by_keys
from quaymark.llm.minhash import CirculantMinHash
from quaymark.llm.set_links import PrefixIndex, verify_candidate_pairs
from quaymark.operators.graphs import connected_components
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

MAX_SMALL_BUCKET_SIZE = 4


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's `key`, `n_shingles`, `component_id` and `kept`.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`, verified on the 64-bit hashes of all their shingles. LSH misses a pair exactly at
    the threshold with probability `false_negative_rate`, and more similar pairs far less often.
    A connected component's ID is its minimum key, and rows with that key are marked as kept.

    Text that is null or has no words matches nothing. Duplicate rows each produce an identical
    output row. Rows with a null key are excluded from matching: they get a null component and are
    kept. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    minhash = CirculantMinHash.for_threshold(threshold, width, false_negative_rate)
    texts = documents.select(
        col(key).alias("id"),
        col(text).alias("text"),
        xxhash64(key, text).alias("row_hash"),
    )
    sketched = texts.select("id", "row_hash", minhash.sketch("text").alias("sketch"))
    sketches = materialize(sketched.select("id", "row_hash", "sketch.*"))

    is_eligible = isnotnull("id") & (col("size") > 0)
    nodes = materialize(
        sketches.where(is_eligible)
        .groupBy("digest", "size", "buckets")
        .agg(F.min("id").alias("least_id"), min_by("row_hash", "id").alias("row_hash"))
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_duplicate_components(
        nodes, texts, minhash, Fraction(threshold).limit_denominator(10**6)
    )

    labelled = skew_join(sketches, _component_ids(nodes, roots), ["digest"])
    component_id = when(is_eligible, col("component_id")).otherwise(col("id"))
    return labelled.select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the original rows for the keys that `group_near_duplicates` marks as kept.

    A key is retained if any of its rows is kept. Its rows are then deduplicated by text.
    """
    groups = group_near_duplicates(documents, threshold, width, key, text).dropna(
        subset=key
    )
    key_stats = groups.groupBy(key).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.where("NOT kept OR rows > 1"))
    unaffected_docs = filter_by_keys(
        documents, col(key), affected_keys.select(key), "left_anti"
    )
    duplicate_keys = affected_keys.where("kept").select(key)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_key_docs = filter_by_keys(
        documents, col(key), duplicate_keys, "left_semi"
    )
    return unaffected_docs.union(duplicate_key_docs.dropDuplicates([key, text]))


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, minhash: CirculantMinHash, threshold: Fraction
) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component, omitting root nodes."""
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    members = materialize(skew_join(banded, shared_buckets, ["bucket"], "inner"))
    shingle_sets = materialize(_candidate_shingle_sets(members, nodes, texts, minhash))

    prefix_index = PrefixIndex.of(shingle_sets.where("crowded"), threshold)
    candidate_pairs = _bucket_pairs(
        members.where(col("members") <= MAX_SMALL_BUCKET_SIZE)
    ).union(prefix_index.hub_pairs())
    roots = connected_components(
        verify_candidate_pairs(candidate_pairs, shingle_sets, threshold)
    )
    extra_edges = materialize(
        verify_candidate_pairs(
            prefix_index.pairs_across(roots), shingle_sets, threshold
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _candidate_shingle_sets(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Compute `shingles` for nodes that share a bucket; `crowded` flags those in a large bucket."""
    in_large_bucket = (F.max("members") > MAX_SMALL_BUCKET_SIZE).alias("crowded")
    candidates = members.groupBy("node").agg(in_large_bucket).join(nodes, "node")
    candidates = materialize(
        candidates.drop("digest", "buckets").withColumnRenamed("least_id", "id")
    )
    candidate_texts = filter_by_keys(
        texts, col("row_hash"), candidates.select("row_hash"), "left_semi"
    )
    return (
        candidate_texts.dropDuplicates(["id", "row_hash"])
        .join(candidates, ["id", "row_hash"])
        .select("node", "crowded", "size", minhash.shingles("text").alias("shingles"))
    )


def _bucket_pairs(members: DataFrame) -> DataFrame:
    nodes_by_bucket = members.groupBy("bucket").agg(collect_list("node").alias("nodes"))
    exploded = nodes_by_bucket.select("nodes", explode("nodes").alias("node"))
    smaller_node_ids = F.filter("nodes", lambda other: other < col("node"))
    return exploded.select("node", explode(smaller_node_ids).alias("other"))


def _component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each shingle set's `digest` to the minimum document key in its component."""
    node_ids = nodes.select("node", "digest", "least_id")
    min_child_ids = (
        roots.join(node_ids, "node")
        .groupBy("root")
        .agg(F.min("least_id").alias("below"))
    )
    component_labels = min_child_ids.join(node_ids, col("root") == col("node")).select(
        "root", least("below", "least_id").alias("name")
    )
    with_roots = node_ids.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = skew_join(with_roots, component_labels, ["root"], keys_from=roots)
    return labelled.select("digest", coalesce("name", "least_id").alias("component_id"))
