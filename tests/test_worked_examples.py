"""Tests of queries against hand-computed results on a synthetic network of seven users.

Users 1, 2, 3 and 4 are all friends, 5 is friends with 1 and 2, 6 with 5, and 7 with nobody.
"""

from datetime import date, datetime, timedelta
from math import log

import pytest

from kithnet.operators.ages import user_ages, youngest_friends
from tests.helpers import make_df, collect_sorted_rows, write_tables
from tests.query_runs import submit_queries, selected_query_names

TICK = timedelta(microseconds=1)
DAY = timedelta(hours=24)
WEEK = timedelta(hours=168)
JAN, FEB, MAR, NOW = (
    datetime(*month, 1) for month in ((2019, 1), (2019, 2), (2019, 3), (2020, 1))
)


def friendship_entries(a, b, listed_at, reciprocated_at=None):
    return [(a, b, listed_at), (b, a, reciprocated_at or listed_at)]


def number_lines(file_name, *lines):
    return [(file_name, number, line) for number, line in enumerate(lines, start=1)]


ANN = ("Ann", "1 Elm St", "OH", "1/1/1990")
BO = ("Bo", "1 Elm St", "OH", "")
TABLES = {
    "adjacency_lines": number_lines(
        "lists", "1\t2,2,3", "2 1", "2", "3\t3", "x\t1", "04\t+3,1,03,9"
    ),
    "profile_lines": number_lines(
        "users",
        "1,Ann,x,1 Elm St,x,TX,x,x,x,1/1/1990",
        "2,Bo,x,1 Elm St,x,OH",
        "4",
        "9,Gone",
    ),
    "friend_links": [
        *friendship_entries(1, 2, JAN),
        *friendship_entries(1, 3, JAN, JAN + WEEK),
        *friendship_entries(2, 3, JAN, JAN + WEEK + TICK),
        *friendship_entries(1, 4, FEB - TICK),
        *friendship_entries(2, 4, FEB),
        *friendship_entries(3, 4, FEB),
        *friendship_entries(1, 5, MAR),
        *friendship_entries(2, 5, MAR),
        *(
            (5, 6, MAR),
            (6, 5, None),
            (7, 1, JAN),
            (6, 7, JAN),
            (1, 2, MAR),
            (3, 3, JAN),
        ),
    ],
    "user_profiles": [
        (1, *ANN),
        (2, *BO),
        (3, "Cy", "1 Elm St", "TX", "2/2/1980"),
        (5, " CY", "", "TX", "2/2/1980"),
    ],
    "pair_requests": [
        *((1, 5, 3, NOW), (2, 5, 4, NOW), (3, 6, 1, NOW), (3, 6, 1, NOW)),
        *((4, 6, 2, NOW), (5, 7, 1, NOW), (6, 1, 2, NOW), (7, None, 2, NOW)),
    ],
    "friend_changes": [
        (1, 5, 3, "add", NOW + DAY, NOW),
        (2, 5, 4, "add", NOW + DAY + TICK, NOW),
        (3, 6, 1, "add", NOW, NOW),
        (4, 6, 2, "add", NOW - TICK, NOW),
        (5, 1, 7, "add", NOW, NOW),
        (6, 4, 5, "add", NOW + WEEK, NOW),
    ],
    "profile_changes": [
        (1, 1, "upsert", *ANN, NOW),
        (2, 1, "delete", None, None, None, None, NOW + DAY),
        (3, 1, "upsert", *ANN, NOW + WEEK),
        (4, 3, "upsert", *BO, NOW),
        (5, 3, "delete", None, None, None, None, NOW),
    ],
}

BY_3, BY_4 = 1 / log(3), 1 / log(4)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with submit_queries(
        spark, data_dir, selected_query_names(request)
    ) as pending_results:
        yield pending_results


def test_user_ages_default_to_current_year(spark):
    ages = user_ages(make_df(spark, "user_profiles", [(1, *ANN)]))
    assert collect_sorted_rows(ages) == [
        (1, 1990, date.today().year - 1990, "1 Elm St")
    ]


def test_youngest_friends_handles_extreme_ids_and_ages(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    birth_years = {min_id: 999_999_999, max_id: 999_999_999, -1: 0, 5: 2021}
    profiles = [
        (user, None, None, None, f"1/1/{year}") for user, year in birth_years.items()
    ]
    links = [
        (1, max_id),
        (1, min_id),
        (2, max_id),
        (2, 5),
        (3, -1),
        (4, -1),
        (4, 5),
        (6, 99),
    ]
    result = youngest_friends(
        make_df(spark, "friend_links", links),
        make_df(spark, "user_profiles", profiles),
        2020,
    )
    assert [(row[0], *row[2:]) for row in collect_sorted_rows(result)] == [
        *((1, min_id, -999_997_979), (2, max_id, -999_997_979)),
        *((3, -1, 2020), (4, 5, -1), (6, None, None)),
    ]
