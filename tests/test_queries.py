"""Compare queries with reference SQL where an equivalent exists, and run every query on empty tables."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lakeward.jobs.consolidation import NoDataError
from lakeward.plans import (
    analytics,
    consolidation,
    ingest,
    modelling,
    sql,
    streams,
    upkeep,
    zones,
)
from tests.builders import write_snapshot

QUERIES = {
    name: query
    for module in (analytics, consolidation, ingest, modelling, streams, upkeep, zones)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}
QUERIES_REJECTING_EMPTY_INPUT = ("consolidate_day", "lake_append_silver")


def submit_selected_queries(
    request, spark, snapshot_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the queries for all selected tests that use the requesting fixture.

    Queries run concurrently because a single query leaves most cores idle.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, snapshot_dir).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample):
    yield from submit_selected_queries(request, spark, sample)


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield from submit_selected_queries(request, spark, awkward)
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


@pytest.fixture(scope="class")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def empty_results(request, spark, empty):
    yield from submit_selected_queries(request, spark, empty)


class TestEmptyTables:

    @pytest.mark.parametrize("name", QUERIES_REJECTING_EMPTY_INPUT)
    def test_raises_no_data_error(self, empty_results, name):
        assert isinstance(empty_results[name].exception(), NoDataError)
