"""A small synthetic network covering every kind of edge-case row the jobs must handle.

All people, addresses and malformed lines here are made up for the tests.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import combinations
from random import Random

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
HUBS = {7: 0.8, -3: 0.6, 2**40: 0.5, 41: 0.3}
USERS = [SMALLEST_ID, -3, *range(56), 2**40, LARGEST_ID]
UNKNOWN_USERS = [900, 901]
START = datetime(2020, 1, 1, tzinfo=UTC)

NAMES = [
    "Ann",
    " ann ",
    "ANN",
    "Émile",
    "émile",
    "Émile",
    "Bo:b",
    '"Cy',
    "\tann",
    " ",
    "",
    None,
]
ADDRESSES = ["n/a", "n/a", "N/A", "1 Elm St", "Apt:4 Elm", "tab\there", "", None]
STATES = ["OH", "OH", "oh", "TX", "TX ", "Ａ", "\U0001f600", "", None]
BIRTH_DATES = [
    *(f"1/2/{year}" for year in (1950, 1979, 1990, 1990, 1990, 2005, 2031, 999999999)),
    *(
        "13/45/1961",
        "//0007",
        "1/2/1985/x",
        "1/2/ 1990",
        "1/2/1990\r",
        "1/2/-5",
        "1/2/١٩٩٠",
    ),
    *("1/2/1234567890", "1990-03-09", "4/7", "unknown", "", None),
]

EDGE_CASE_ADJACENCY_LINES = [
    *(
        "",
        " \t\x0b\x0c",
        "user\tfriends",
        "70",
        "70\t",
        "71\t,,",
        "+072 007,+1,,-3, 5 x",
        "73\t73",
    ),
    *(
        "1\t2,3x",
        "1\t2.0",
        "1\t1e3",
        "1\t+",
        "1\t4-5",
        "1\t\x014",
        "1\t٣",
        "x1\tnull",
        " 1\t2",
    ),
    *(
        f"1\t{LARGEST_ID + 1}",
        f"{SMALLEST_ID - 1}\t1",
        "74\x0b900\r",
        f"75 {'0' * 30}7",
    ),
]
EDGE_CASE_PROFILE_LINES = [
    "",
    " ",
    "id,name",
    " 5,Pad",
    "5 ,Pad",
    ",Nobody",
    "6.0,Dot",
    "8",
    "+009,Cut",
]


def friendships(seed: int = 0) -> list[tuple[int, int]]:
    """Generate dense clusters, overlapping hubs, random edges, a path, and an isolated pair and triangle."""
    rng = Random(seed)
    pairs = set(combinations(HUBS, 2)) - {(7, 41)}
    for start in range(0, len(USERS), 6):
        cluster = USERS[start : start + 7]
        pairs |= {pair for pair in combinations(cluster, 2) if rng.random() < 0.7}
    for hub, edge_probability in HUBS.items():
        pairs |= {
            (hub, user)
            for user in USERS
            if user not in HUBS and rng.random() < edge_probability
        }
    pairs |= {tuple(rng.sample(USERS[10:40], 2)) for _ in range(15)}
    pairs |= {(hub, user) for hub in list(HUBS)[:3] for user in range(300, 304)}
    pairs |= {
        (55, 100),
        (100, 101),
        (101, 102),
        (200, 201),
        (210, 211),
        (211, 212),
        (210, 212),
    }
    return sorted({(min(pair), max(pair)) for pair in pairs})


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    edges = [edge for a, b in friendships(seed) for edge in ((a, b), (b, a))]
    edges += [(rng.choice(USERS), rng.choice(USERS + UNKNOWN_USERS)) for _ in range(40)]
    edges += [(user, 901) for user in USERS[::2]] + [(7, 7), (12, 12), (400, 900)]
    edges += rng.sample(edges, 30)
    return {
        "friend_links": _generate_links(rng, edges),
        "adjacency_lines": _assign_to_files(
            rng, _generate_adjacency_lines(rng, edges[20:])
        ),
        "profile_lines": _assign_to_files(rng, _generate_profile_lines(rng)),
        "user_profiles": [
            (user, *_random_profile(rng)) for user in [*USERS[:-9], *USERS[-5:], 500]
        ],
        "friend_changes": _generate_friend_changes(rng, edges),
        "profile_changes": _generate_profile_changes(rng),
        "pair_requests": _generate_requests(rng),
    }


def _random_timestamp(rng: Random, step: timedelta, max_steps: int) -> datetime:
    """Return a timestamp on a step boundary or one microsecond off, to test boundary conditions."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return START + step * rng.randint(-max_steps, max_steps) + jitter


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.03 else value


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_profile(rng: Random) -> tuple:
    return tuple(map(rng.choice, (NAMES, ADDRESSES, STATES, BIRTH_DATES)))


def _generate_links(rng: Random, edges: list[tuple]) -> list[tuple]:
    edges = edges + [(None, 7), (7, None), (None, None)]
    week = timedelta(days=7)
    return _with_duplicates(
        rng, [(*e, _maybe_null(rng, _random_timestamp(rng, week, 5))) for e in edges]
    )


def _generate_adjacency_lines(rng: Random, edges: list[tuple]) -> list[str]:
    adjacency: dict[tuple[int, bool], list[str]] = {}
    for user, friend in edges:
        adjacency.setdefault((user, rng.random() < 0.1), []).append(str(friend))
    lines = [f"{user}\t{','.join(friends)}" for (user, _), friends in adjacency.items()]
    return lines + EDGE_CASE_ADJACENCY_LINES


def _generate_profile_lines(rng: Random) -> list[str]:
    def make_line(user: int) -> str:
        name, address, state, birth_date = (
            value or "" for value in _random_profile(rng)
        )
        return f"{user},{name},x,{address},x,{state},x,x,x,{birth_date}{rng.choice(['', ',more'])}"

    return [make_line(rng.choice(USERS)) for _ in range(130)] + EDGE_CASE_PROFILE_LINES


def _assign_to_files(rng: Random, lines: list[str]) -> list[tuple]:
    file_names = ["a.txt", "a.txt.1", "B b.txt", "_c.txt"]
    numbered_lines = enumerate(_with_duplicates(rng, lines), start=1)
    return [
        (rng.choice(file_names), line_number, line)
        for line_number, line in numbered_lines
    ]


def _generate_friend_changes(rng: Random, edges: list[tuple]) -> list[tuple]:
    new_edges = [tuple(rng.choices(USERS[:20], k=2)) for _ in range(40)]
    target_edges = rng.sample(edges, 60) + new_edges + [(b, a) for a, b in new_edges]
    change_kinds = ["add", "add", "add", "remove", "remove", "mute", "ADD"]
    changes = [
        (
            *rng.choice(target_edges),
            rng.choice(change_kinds),
            _random_timestamp(rng, timedelta(hours=12), 4),
        )
        for _ in range(350)
    ]
    changes += [
        (5, user, "add", _random_timestamp(rng, timedelta(minutes=5), 1))
        for user in USERS
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(-1),
    ]
    rows = [
        (
            change_id,
            *(_maybe_null(rng, value) for value in change),
            change[-1] + rng.choice(delays),
        )
        for change_id, change in enumerate(changes)
    ]
    return _with_duplicates(rng, rows)


def _generate_profile_changes(rng: Random) -> list[tuple]:
    change_kinds = ["upsert", "upsert", "upsert", "delete", "touch"]
    users = USERS[::2] + UNKNOWN_USERS
    rows = [
        (n, rng.choice(users), rng.choice(change_kinds), *_random_profile(rng))
        + (_random_timestamp(rng, timedelta(days=1), 1),)
        for n in range(90)
    ]
    return _with_duplicates(rng, rows)


def _generate_requests(rng: Random) -> list[tuple]:
    user_pools = [
        USERS[:20],
        USERS[:20],
        [*HUBS, 55, 100, 101, 102, 200, 210, 300, 900, None],
        USERS,
    ]
    rows = [
        (
            n,
            *rng.choices(rng.choice(user_pools), k=2),
            _random_timestamp(rng, timedelta(hours=12), 4),
        )
        for n in range(700)
    ]
    return _with_duplicates(rng, rows)
