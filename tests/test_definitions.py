"""Test that every query with a SQL definition matches that definition's rows and schema."""

import pytest

from kithnet.queries.catalog import SQL_DEFINITIONS, QUERIES
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql
from tests.query_runs import submit_queries, selected_query_names

# Expected rows on empty input for queries with no SQL definition; those not listed return no rows.
EMPTY_INPUT_RESULTS = {
    "approx_separation_curve": [(hops, 0, 0) for hops in range(1, 7)],
    "approx_triangle_count": [(0, 0, None)],
}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    with submit_queries(spark, small_dir, selected_query_names(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def odd_results(request, skewed, odd_dir):
    with submit_queries(skewed, odd_dir, selected_query_names(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def crowded_results(request, crowded, odd_dir):
    with submit_queries(crowded, odd_dir, selected_query_names(request)) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    with submit_queries(spark, empty_dir, selected_query_names(request)) as futures:
        yield futures


def assert_matches_sql_definition(actual, name, data_dir):
    expected = run_sql(data_dir, SQL_DEFINITIONS[name])

    def get_normalized_schema(table):
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_normalized_schema(actual) == get_normalized_schema(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_sample_tables(name, sample_results, small_dir):
    assert_matches_sql_definition(sample_results[name].result(), name, small_dir)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_skew_and_no_broadcast(
    name, odd_results, odd_dir
):
    result = odd_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql_definition(result, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_accounts",
        "friend_suggestions",
        "friend_triangles",
        "friends_of_friends_count",
        "mutual_friend_cohesion",
        "mutual_friends",
        "requested_connection_degree",
    ],
)
def test_matches_sql_with_too_many_hubs_to_inline(name, crowded_results, odd_dir):
    assert_matches_sql_definition(crowded_results[name].result(), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(name, empty_results, empty_dir):
    result = empty_results[name].result()
    if name in SQL_DEFINITIONS:
        assert_matches_sql_definition(result, name, empty_dir)
    else:
        assert collect_sorted_rows(result) == EMPTY_INPUT_RESULTS.get(name, [])
