import re

import pytest
from pyspark.sql.functions import sha2, struct, to_json

import corpus_pipeline
from quaymark.llm import jobs
from quaymark.llm.pieces import Vocabulary
from quaymark.llm.secrets import REDACTED
from quaymark.llm.tokenizing import decode
from quaymark.sources.scratch import materialize
from tests.llm.support import random_prose, with_clashing_columns
from tests.support import as_multiset, frame, losing_shuffles, sample_data_dir

TOKEN = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
ORIGINAL = random_prose(0, 300)
# Synthetic documents: edge cases, a near-duplicate, toxic text and a fake secret token.
INJECTED_DOCS = {
    None: "no key",
    -1: None,
    -2: "",
    -3: random_prose(1, 30_000),
    -5: ORIGINAL,
    -4: ORIGINAL + " the end",
    -6: random_prose(2, 50) + " you stupid, pathetic, worthless idiot",
    -7: f'{random_prose(3, 50)} token = "{"0a1b2c3d4e5f6978" * 2}f00dcafe"',
}


def stage_inputs_and_outputs(spark, documents_df):
    stage_dfs = [materialize(documents_df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], sample_data_dir("sf0.01")))
        )
    return stage_dfs


@pytest.fixture(scope="module")
def documents(spark):
    return jobs.read_table(spark, sample_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def tables(spark, documents):
    rows = [(doc_id, text, None, None, None) for doc_id, text in INJECTED_DOCS.items()]
    injected_df = frame(spark, documents.schema, [*rows, rows[3]])
    return stage_inputs_and_outputs(
        spark, with_clashing_columns(documents.union(injected_df))
    )


def injected_doc_ids(documents_df):
    return as_multiset(
        documents_df.where("doc_id IS NULL OR doc_id < 0").select("doc_id")
    )


def test_all_stages_except_last_preserve_schema(tables):
    assert [df.dtypes for df in tables[1:-1]] == [tables[0].dtypes] * 4


def test_removes_toxic_documents_then_near_duplicates(tables):
    assert injected_doc_ids(tables[0]) - injected_doc_ids(tables[1]) == as_multiset(
        [-6]
    )
    assert injected_doc_ids(tables[1]) - injected_doc_ids(tables[2]) == as_multiset(
        [-3, -4]
    )
    assert max(as_multiset(tables[2].where("doc_id >= 0").select("text")).values()) == 1


def test_secrets_are_redacted_and_nothing_else_changes(tables):
    def redact_row(row):
        text = row.text and TOKEN.sub(REDACTED, row.text)
        return row.doc_id, text, None if text is None else len(text)

    expected = as_multiset(map(redact_row, tables[2].collect()))
    assert as_multiset(tables[3].select("doc_id", "text", "n_chars")) == expected
    assert sum(REDACTED in (text or "") for _, text, _ in expected) > 1


def test_mixing_downsamples_and_upsamples_rows_unchanged(tables):
    before, after = (as_multiset(df.where("doc_id >= 0")) for df in tables[3:5])
    assert set(after) < set(before) and 1 < max(after.values()) <= jobs.MAX_EPOCHS


def test_token_ids_decode_to_mixed_corpus_text(tables):
    decoded_df = tables[5].select("doc_id", decode("token_ids", Vocabulary.load()))
    assert as_multiset(decoded_df) == as_multiset(
        tables[4].fillna("").select("doc_id", "text")
    )


def test_stage_outputs_are_unchanged_after_shuffle_data_loss(spark, tables):
    def hash_rows(df):
        return as_multiset(df.select(sha2(to_json(struct("*")), 256)))

    with losing_shuffles(spark):
        recomputed_dfs = stage_inputs_and_outputs(spark, tables[0])
    assert list(map(hash_rows, recomputed_dfs)) == list(map(hash_rows, tables))


def test_empty_corpus_returns_empty_output(spark, documents, tmp_path):
    for table_name in ("documents", "labels"):
        df = jobs.read_table(spark, sample_data_dir("sf0.001"), table_name)
        df.limit(0).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
