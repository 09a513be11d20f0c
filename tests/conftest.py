from contextlib import ExitStack

import pytest

from quaymark.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import (
    large_table_paths,
    sample_data_dir,
    setting,
    start_session,
    watching_writes,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def written_plans():
    """Capture the query plan of every DataFrame the test writes."""
    plans = []
    with watching_writes(plans.append):
        yield plans


@pytest.fixture(scope="session")
def awkward(spark):
    return awkward_tables.generate_tables(seed=0)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(awkward, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward, []), 1
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Return the sample, dirty or empty data directory. Dirty data uses large-table code paths."""
    if request.param == "sample":
        return sample_data_dir("sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
