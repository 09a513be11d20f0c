"""Test recovery from lost shuffle output in jobs that salt, iterate, number or publish rows."""

from quaymark.rental.project import load_equivalent_sql
from quaymark.rental.registry import discover_jobs
from tests.support import assert_matches_sql, losing_shuffles

JOB_NAMES = (
    "keyed_upsert",
    "validated_load",
    "change_history",
    "duplicate_actor_clusters",
)


def test_lost_shuffle_output_does_not_change_results(spark, awkward_dir, as_if_large):
    with losing_shuffles(spark):
        for job in map(discover_jobs().get, JOB_NAMES):
            assert_matches_sql(
                job(spark, awkward_dir), load_equivalent_sql(job), awkward_dir
            )
