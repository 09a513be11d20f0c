"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into chunks, and a transfer matrix is computed for each. A max-plus scan
over the matrices determines the piece at every chunk boundary, and each chunk is then backtraced
independently. The token IDs are identical to those from encoding the whole text at once.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    first,
    flatten,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from quaymark.llm.columns import null_to_empty
from quaymark.llm.lattice import (
    Chunk,
    backtrace,
    find_best_states,
    split_into_chunks,
    transfer_matrix,
)
from quaymark.llm.pieces import Vocabulary
from quaymark.session import get_shuffle_partitions
from quaymark.sources.scratch import materialize

TOKEN_IDS_COL = "token_ids"


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    chunk_chars: int = 32_768,
) -> DataFrame:
    """Replace `text_col` with `token_ids`, encoding texts longer than `chunk_chars` in chunks.

    Null or empty text produces an empty array, and literal control tokens are encoded as ordinary
    text. All rows are kept, including duplicates, and no key is required. Other columns are
    unchanged, except that an existing `token_ids` is overwritten. Empty input returns no rows.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be at least 1")
    passthrough_cols = documents.drop(text_col, TOKEN_IDS_COL).columns
    input_row = struct("*")
    packed_df = documents.select(
        struct(
            lit(True).alias(TOKEN_IDS_COL),
            *[input_row[name].alias(name) for name in passthrough_cols],
        ).alias("row"),
        make_valid_utf8(null_to_empty(text_col)).alias("text"),
    )

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.encode([vocabulary.normalize(text.as_py()) for text in texts])

    is_large = length("text") > chunk_chars
    single_chunk_df = packed_df.where(~is_large).select(
        "row", encode_batch("text").alias(TOKEN_IDS_COL)
    )
    encoded_df = single_chunk_df.union(
        _encode_in_chunks(packed_df.where(is_large), vocabulary, chunk_chars)
    )
    return encoded_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], TOKEN_IDS_COL
    )


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text, or to an empty string if the array is null.

    Null and unknown IDs decode as the unknown piece. The result is the normalized form of the
    original text. Every model decodes its space symbol, U+2581, as a space.
    """

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        flat_ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = np.append(0, batch.value_lengths().fill_null(0).to_numpy().cumsum())
        return pa.array(
            [vocabulary.decode(flat_ids[a:b]) for a, b in pairwise(offsets)],
            pa.string(),
        )

    return decode_batch(ids)


def _encode_in_chunks(
    documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    @arrow_udf("array<struct<text: string, start: int, end: int>>")
    def split_texts(texts: pa.Array) -> pa.Array:
        normalized = (vocabulary.normalize(text.as_py()) for text in texts)
        chunks = [
            split_into_chunks(vocabulary, text, chunk_chars) for text in normalized
        ]
        fields = {"text": pa.string(), "start": pa.int32(), "end": pa.int32()}
        return pa.array(chunks, pa.list_(pa.struct(fields)))

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrices(batch: pa.Array) -> pa.Array:
        chunks = [Chunk(**fields) for fields in batch.to_pylist()]
        matrices = {
            chunk: transfer_matrix(vocabulary, chunk).tolist() for chunk in set(chunks)
        }
        return pa.array(
            [matrices[chunk] for chunk in chunks], pa.list_(pa.list_(pa.float64()))
        )

    @arrow_udf("array<array<int>>")
    def find_boundary_states(batch: pa.Array) -> pa.Array:
        matrices = (
            [np.array(matrix.as_py()) for matrix in document] for document in batch
        )
        states = [
            list(pairwise(find_best_states(doc_matrices))) for doc_matrices in matrices
        ]
        return pa.array(states, pa.list_(pa.list_(pa.int32())))

    @arrow_udf("array<int>")
    def backtrace_chunks(batch: pa.Array, states: pa.Array) -> pa.Array:
        chunks = [Chunk(**fields) for fields in batch.to_pylist()]
        return backtrace(vocabulary, chunks, states.to_pylist())

    # Materialize the chunks so the generated document IDs stay stable if tasks are rerun.
    indexed_df = (
        documents.select("row", split_texts("text").alias("chunks"))
        .withColumn("document", monotonically_increasing_id())
        .select("document", "row", posexplode("chunks").alias("index", "chunk"))
        .withColumn("row", when(col("index") == 0, col("row")))
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    chunks_df = materialize(indexed_df).repartition(num_partitions, "document", "index")

    states_df = (
        chunks_df.withColumn("matrix", compute_transfer_matrices("chunk"))
        .groupBy("document")
        .agg(_collect_in_chunk_order("matrix").alias("matrices"))
        .select(
            "document",
            posexplode(find_boundary_states("matrices")).alias("index", "states"),
        )
    )
    return (
        chunks_df.join(states_df, ["document", "index"])
        .withColumn(TOKEN_IDS_COL, backtrace_chunks("chunk", "states"))
        .groupBy("document")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            flatten(_collect_in_chunk_order(TOKEN_IDS_COL)).alias(TOKEN_IDS_COL),
        )
        .drop("document")
    )


def _collect_in_chunk_order(column: str) -> Column:
    """Collect a document's values of `column` into an array ordered by chunk index."""
    return sort_array(collect_list(struct("index", column)))[column]
