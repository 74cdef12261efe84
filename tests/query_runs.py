"""Helpers for running queries concurrently.

On small tables a query mostly waits for its own short Spark jobs, so running several
concurrently takes little longer than running one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from kithnet.queries.catalog import QUERIES
from kithnet.queries.sql_terms import FRIENDS_CTE, with_ctes
from tests import brute_force
from tests.helpers import collect_sorted_rows, run_sql


@contextmanager
def submit_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the named queries to a thread pool and yield their futures, keyed by name."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


class NetworkFixture:
    """A test data directory with its in-memory adjacency map and query result futures."""

    def __init__(self, data_dir, futures):
        self._data_dir, self._results = data_dir, futures
        self.friends = brute_force.build_adjacency(
            self.select("user_a, user_b FROM friendships")
        )

    def select(self, select_body):
        return collect_sorted_rows(
            run_sql(self._data_dir, with_ctes(f"SELECT {select_body}", FRIENDS_CTE))
        )

    def table(self, name):
        return self._results[name].result()

    def result(self, name):
        return collect_sorted_rows(self.table(name))


def selected_query_names(request) -> list[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["name"] for item in test_items]
