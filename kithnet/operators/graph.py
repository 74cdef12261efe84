"""Build the graph from friend lists: two distinct users are friends if each lists the other."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.ids import ordered_pair
from kithnet.plans.sizes import fits_broadcast
from kithnet.plans.skew import SALT, Hubs
from kithnet.plans.staging import materialize

ENTRY_KEY = ["user_id", "friend_id"]
PAIR_KEY = ["user_a", "user_b"]


def edges(df: DataFrame) -> DataFrame:
    """Explode adjacency lists into edges, keeping duplicates; return an edge list unchanged."""
    if "friend_id" in df.columns:
        return df
    return df.selectExpr("user_id", "explode(friends) AS friend_id")


def entries(links: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id)`` rows where both ids are non-null, keeping duplicates."""
    return (
        edges(links)
        .select(*ENTRY_KEY)
        .filter("user_id IS NOT NULL AND friend_id IS NOT NULL")
    )


def join_entries(
    links: DataFrame, user_attrs: DataFrame, join_key: str, how: str, *, distinct: bool
) -> DataFrame:
    """Join the entries of ``links`` on ``join_key`` to a table with one row per user.

    Unless ``distinct`` is set, deduplication is skipped when ``user_attrs`` can be broadcast,
    which avoids a shuffle. Entries are always deduplicated before a shuffle join, because
    salting cannot spread identical rows across partitions.
    """
    all_entries = entries(links)
    join_input = (
        all_entries.distinct()
        if distinct or not fits_broadcast(user_attrs)
        else all_entries
    )
    return Hubs(all_entries, join_key).join(join_input, user_attrs, join_key, how)


def friend_pairs(links: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, listed_by, friends_since)`` for each pair of users with an entry.

    ``listed_by`` is 'a', 'b' or 'both'. Each direction uses its earliest ``listed_at``, and
    ``friends_since`` is the later of the two timestamps, or null if either is missing.
    """
    timestamp_sql = "listed_at" if "listed_at" in links.columns else "timestamp(NULL)"
    directions = (
        edges(links)
        .filter("user_id <> friend_id")
        .groupBy(*ordered_pair(*ENTRY_KEY))
        .agg(
            F.expr("bool_or(user_id < friend_id) AS a_lists"),
            F.expr("bool_or(user_id > friend_id) AS b_lists"),
            F.expr(f"min(if(user_id < friend_id, {timestamp_sql}, NULL)) AS a_since"),
            F.expr(f"min(if(user_id > friend_id, {timestamp_sql}, NULL)) AS b_since"),
        )
    )
    return directions.selectExpr(
        *PAIR_KEY,
        "CASE WHEN NOT b_lists THEN 'a' WHEN NOT a_lists THEN 'b' ELSE 'both' END AS listed_by",
        "if(a_since IS NULL OR b_since IS NULL, NULL, greatest(a_since, b_since))"
        " AS friends_since",
    )


def both_directions(pairs: DataFrame, *attr_names: str) -> DataFrame:
    """Expand each pair into two directed edges, keyed by ``user_id`` and ``friend_id``.

    For each name in ``attr_names``, the columns ``<name>_a`` and ``<name>_b`` become ``<name>``
    and ``friend_<name>``. Other columns pass through unchanged.
    """
    forward_cols = [f"{name}_{side}" for name in ("user", *attr_names) for side in "ab"]
    reverse_cols = [f"{name}_{side}" for name in ("user", *attr_names) for side in "ba"]
    output_cols = ENTRY_KEY + [
        f"{prefix}{name}" for name in attr_names for prefix in ("", "friend_")
    ]
    other_cols = [column for column in pairs.columns if column not in forward_cols]
    return pairs.selectExpr(
        f"stack(2, {', '.join(forward_cols + reverse_cols)}) AS ({', '.join(output_cols)})",
        *other_cols,
    )


@dataclass(frozen=True)
class FriendGraph:
    """An undirected graph with one row per friendship (``user_a < user_b``), plus its hubs."""

    friendships: DataFrame
    hubs: Hubs
    is_saved: bool = False
    lists: DataFrame | None = None

    @classmethod
    def from_links(cls, links: DataFrame, include_dates: bool = False) -> FriendGraph:
        """Build a graph from reciprocal ``links``; ``include_dates`` keeps ``friends_since``."""
        friendships = friend_pairs(links).filter("listed_by = 'both'")
        columns = [*PAIR_KEY, "friends_since"] if include_dates else PAIR_KEY
        return cls(friendships.select(*columns), Hubs(edges(links), "user_id"))

    def saved(self) -> FriendGraph:
        """Return the materialized graph, for operators that read it several times."""
        if self.is_saved:
            return self
        return FriendGraph(
            materialize(self.friendships, "friendships"), self.hubs, True
        )

    def with_lists(self) -> FriendGraph:
        """Return the graph with materialized adjacency lists, for operators that query many pairs.

        ``lists`` has the schema ``(owner, salt, ids)``. A non-hub user's friends are in one row,
        and a hub's are split into one row per salt.
        """
        salted = self.hubs.deal(self.edges.toDF("owner", "id"), ["owner"], spread="id")
        # Repartition first: map-side aggregation would make each task sort its entire input.
        by_owner = salted.repartition("owner", SALT).groupBy("owner", SALT)
        adjacency = by_owner.agg(F.expr("sort_array(collect_list(id)) AS ids"))
        return replace(self, lists=materialize(adjacency, "lists"))

    def with_friendships(self, friendships: DataFrame) -> FriendGraph:
        """Return a graph of some or all of the same friendships, possibly with other columns."""
        return replace(self, friendships=friendships, is_saved=False, lists=None)

    @cached_property
    def edges(self) -> DataFrame:
        """Directed edges ``(user_id, friend_id)``, two per friendship."""
        return both_directions(self.friendships.select(*PAIR_KEY))

    @cached_property
    def friend_counts(self) -> DataFrame:
        """Degrees ``(user_id, friend_count)`` of users with at least one friend."""
        return self.edges.groupBy("user_id").agg(F.expr("count(*) AS friend_count"))

    @cached_property
    def self_edges(self) -> DataFrame:
        """One self-loop per user, used to retain the user's value between iterations."""
        return self.friend_counts.selectExpr("user_id", "user_id AS friend_id")

    def attach_to_ends(
        self, pairs: DataFrame, user_attrs: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``user_attrs`` to both endpoints of ``pairs``, as ``<name>_a`` and ``<name>_b``."""
        attr_names = [column for column in user_attrs.columns if column != "user_id"]
        for side in "ab":
            renamed = user_attrs.selectExpr(
                f"user_id AS user_{side}",
                *(f"{name} AS {name}_{side}" for name in attr_names),
            )
            pairs = self.hubs.join(
                pairs, renamed, f"user_{side}", how, spread="user_a, user_b"
            )
        return pairs
