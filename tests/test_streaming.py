"""Streaming jobs match batch results regardless of input batching, restarts or replays."""

import os
import uuid

import pytest

from quaymark.rental.project import SCHEMAS, load_equivalent_sql, open_tables
from quaymark.rental.registry import discover_jobs
from quaymark.rental.streams import jobs
from quaymark.sources.warehouse import Warehouse
from quaymark.streaming.runs import run_available_now
from tests import awkward_tables
from tests.support import assert_matches_sql, as_multiset, frame

STREAMED_TABLES = ("inventory_feed", "inventory", "actor", "raw_actor")

each_job = pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if job.__module__ == jobs.__name__],
    ids=lambda job: job.__name__,
)


@pytest.fixture
def inbox(awkward, tmp_path):
    """Write the static tables and create an empty directory for each streamed table."""
    input_dir = tmp_path / "inbox"
    awkward_tables.write(
        input_dir, {name: awkward[name] for name in awkward.keys() - STREAMED_TABLES}
    )
    for name in STREAMED_TABLES:
        (input_dir / f"{name}.parquet").mkdir()
    return input_dir


@pytest.fixture
def restart(spark, inbox, tmp_path):
    """Return a function that runs a job using only the state persisted by earlier runs."""
    namespace = f"streams_{uuid.uuid4().hex}"
    return lambda job: job(
        spark, str(inbox), Warehouse(spark, str(tmp_path), namespace)
    )


def remove_checkpoint_commit(warehouse_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between its writes and its commit."""
    commit_files = [
        *warehouse_dir.glob(f"*/*/_progress/commits/{batch_id}"),
        *warehouse_dir.glob(f"**/commits/.{batch_id}.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@each_job
def test_incremental_runs_match_sql_after_restarts_and_replay(
    awkward, inbox, restart, tmp_path, job
):
    for batch_id in range(3):
        for name in STREAMED_TABLES:
            path = inbox / f"{name}.parquet" / f"drop-{batch_id}.parquet"
            awkward_tables.write_table(path, name, awkward[name][batch_id::3])
        result_df = restart(job)
        if batch_id == 1:
            remove_checkpoint_commit(tmp_path, batch_id)
    assert_matches_sql(result_df, load_equivalent_sql(job), str(inbox))
    assert_matches_sql(restart(job), load_equivalent_sql(job), str(inbox))


@each_job
def test_run_without_input_files_returns_initial_rows(awkward, restart, job):
    initial_count = len(awkward["raw_inventory"]) if job is jobs.stream_upsert else 0
    assert restart(job).count() == initial_count


def test_backlog_is_batched_and_new_checkpoint_gets_new_load_ids(
    spark, awkward_dir, tmp_path
):
    feed = open_tables(spark, awkward_dir).table("inventory_feed")
    load_ids = set()
    for checkpoint in ("first", "second"):
        stream_df = feed.stream(max_batch_bytes=1)
        run_available_now(
            stream_df,
            lambda _, load_id: load_ids.add(load_id),
            str(tmp_path / checkpoint),
        )
    assert len(load_ids) == 6


def test_upsert_rewrites_only_files_with_matching_keys(
    spark, awkward, inbox, warehouse
):
    change = next(
        row for row in awkward["inventory_feed"] if row[2] == "update" and row[3]
    )
    table = warehouse.table("raw_inventory")
    for offset in (-1, 0, 1):
        table.append(
            frame(spark, SCHEMAS["inventory"], [(change[3] + offset, *[None] * 7)])
        )
    files_before = set(table.read().inputFiles())
    awkward_tables.write(inbox, {"inventory_feed": [change]})
    merged_df = jobs.stream_upsert(spark, str(inbox), warehouse)
    assert len(files_before & set(merged_df.inputFiles())) == 2
    assert merged_df.count() == 3 and tuple(change[3:]) in as_multiset(merged_df)


def test_ingests_file_with_old_modification_time(awkward, inbox, restart):
    for name, file_times in (("recent", None), ("old", (1e9, 1e9))):
        path = inbox / "inventory_feed.parquet" / f"{name}.parquet"
        awkward_tables.write_table(
            path, "inventory_feed", awkward["inventory_feed"][:5]
        )
        os.utime(path, file_times)
        ingested_df = restart(jobs.stream_ingest)
    assert ingested_df.count() == 10


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_ingest(spark, str(tmp_path / "mistyped"))


def test_replay_preserves_routing_after_late_arriving_films(
    awkward, inbox, restart, tmp_path
):
    loaded_film_ids = {row[0] for row in awkward["raw_film"]} | {None}
    orphan_rows = [
        row for row in awkward["inventory_feed"] if row[4] not in loaded_film_ids
    ]
    awkward_tables.write(inbox, {"inventory_feed": orphan_rows})
    first_result = as_multiset(restart(jobs.stream_foreign_key_check))
    remove_checkpoint_commit(tmp_path, 0)
    awkward_tables.write(inbox, {"raw_film": awkward["film"]})
    assert as_multiset(restart(jobs.stream_foreign_key_check)) == first_result
