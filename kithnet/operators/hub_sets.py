"""Find users who share hubs without self-joining each hub's friends.

``users`` holds the non-hub users as ``(user_id, friends, hubs)``, with ``hubs`` consistently
ordered. Users with the same hubs are interchangeable and form a *cohort*, identified by its
smallest user id (``leader``).

Cohorts are indexed by *keys*, which are subsets of their hubs, starting with single hubs. The
cohorts under a key are either compared pairwise, or the key is *split*: each cohort is reindexed
under the key extended by each of its ``later`` hubs. The cheaper strategy is chosen, so a cohort
with h hubs costs O(2 ** h) rows regardless of the number of other cohorts. Keys with few cohorts
use a self-join. Larger ones use :mod:`~kithnet.operators.hub_bitmaps`, where a cohort needs one
row per bucket of thousands of other cohorts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.operators import hub_bitmaps
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured

_JOINED_COHORTS = 32
_HUB_ENTRIES_PER_RANGE = 2**17

# Approximate number of bitmap comparisons that cost as much as processing one extra row.
_COMPARISONS_PER_ROW = 4096


class _CohortIndex(NamedTuple):
    """Cohorts indexed by ``key``, separated by comparison strategy.

    ``split`` holds the cohorts of split keys, ``joined`` pairs each cohort with every ``other``
    under its key, and ``ranged`` holds any remaining cohorts, for bitmap comparison.
    """

    split: DataFrame
    joined: DataFrame
    ranged: DataFrame | None


def reach_through_hubs(users: DataFrame) -> DataFrame:
    """Count the ``users`` who share a hub with each user, including the user themselves.

    Returns ``(user_id, reached)``. By inclusion-exclusion, users under a split key are added if
    the key size is odd and subtracted if it is even. Under a key that is compared pairwise, the
    terms of all longer keys cancel out for users who also share a later hub.
    """
    members = users.filter("size(hubs) > 0").select("user_id", "hubs")
    cohorts = materialize(_build_cohorts(members, "count(*)"), "cohorts")
    split, joined, ranged = _index_cohorts(cohorts)
    totals = materialize(
        split.groupBy("key").agg(F.expr("sum(amount) AS met")), "totals"
    )
    disjoint = joined.filter("NOT arrays_overlap(later, other.later)")
    terms = (
        skew_join(split, totals, "key", "inner")
        .selectExpr("leader", "size(key) AS key_size", "met")
        .union(disjoint.selectExpr("leader", "size(key)", "other.amount"))
    )
    if ranged is not None:
        terms = terms.union(
            hub_bitmaps.disjoint_cohort_totals(
                ranged.withColumn("hubs", F.col("later"))
            )
        )
    reach = terms.groupBy("leader").agg(
        F.expr("sum(if(key_size % 2 = 1, met, -met)) AS reached")
    )
    reach = materialize(
        reach.join(cohorts, "leader").select("hubs", "reached"), "reach"
    )
    return skew_join(members, reach, "hubs").select("user_id", "reached")


def top_candidates_through_hubs(users: DataFrame, k: int, min_mutual: int) -> DataFrame:
    """Return candidates ``(user_id, other_id, mutual_count)``, counting only hubs as mutual friends.

    Candidates are ranked once per cohort. A member excludes at most themselves and their existing
    friends, so the first ``amount`` entries of the ranking contain every member's top ``k``.
    All cohorts under a split key share at least that key's hubs, so only those with the smallest
    leader ids need to be considered for that key.
    """
    limit_sql = f"{k} + 1 + size(friends)"
    members = users.filter(f"size(hubs) >= {min_mutual}")
    cohorts, metrics = materialize_measured(
        _build_cohorts(members, f"max({limit_sql})"), "cohorts", depth="max(amount)"
    )
    if not (max_rank := metrics["depth"]):
        return users.limit(0).selectExpr(
            "user_id", "user_id AS other_id", "0 AS mutual_count"
        )

    def collect_top_rows(df: DataFrame, group_col: str, *order_by: str) -> DataFrame:
        top_rows = top_rows_per_group(df, [group_col], order_by, max_rank).groupBy(
            group_col
        )
        collect_expr = F.expr(
            f"sort_array(collect_list(struct({', '.join(order_by)}))) AS head"
        )
        return materialize(top_rows.agg(collect_expr), "heads")

    split, joined, ranged = _index_cohorts(cohorts)
    split = split.filter(f"size(key) >= {min_mutual}")
    cohort_cols = ["leader", "amount", "hubs"]
    matches = (
        skew_join(
            split, collect_top_rows(split, "key", "leader", "hubs"), "key", "inner"
        )
        .selectExpr(
            *cohort_cols, "inline(slice(head, 1, int(amount))) AS (rival, theirs)"
        )
        .union(joined.select(*cohort_cols, "other.leader", "other.hubs"))
        .selectExpr(
            "leader", "amount", "rival", "size(array_intersect(hubs, theirs)) AS shared"
        )
    )
    if ranged is not None:
        matches = matches.union(hub_bitmaps.closest_cohorts(ranged))
    matches = (
        matches.filter(f"shared >= {min_mutual}")
        .withColumn("lack", -F.col("shared"))
        .distinct()
    )
    matches = top_rows_per_group(matches, ["leader"], ["lack", "rival"], max_rank)
    matches = materialize(matches.filter("place <= amount"), "rivals")

    first_members = collect_top_rows(members, "hubs", "user_id").selectExpr(
        "head[0].user_id AS rival", "head"
    )
    candidates = skew_join(matches, first_members, "rival", "inner").selectExpr(
        "leader", "lack", "explode(slice(head.user_id, 1, int(amount))) AS other_id"
    )
    rankings = collect_top_rows(candidates, "leader", "lack", "other_id").join(
        cohorts, "leader"
    )
    return (
        skew_join(
            members,
            materialize(rankings.select("hubs", "head"), "rankings"),
            "hubs",
            "inner",
        )
        .selectExpr("user_id", "friends", f"inline(slice(head, 1, {limit_sql}))")
        .filter("other_id <> user_id AND NOT array_contains(friends, other_id)")
        .selectExpr("user_id", "other_id", "-lack AS mutual_count")
    )


def _build_cohorts(members: DataFrame, amount: str) -> DataFrame:
    agg_exprs = F.expr("min(user_id) AS leader"), F.expr(f"bigint({amount}) AS amount")
    return members.groupBy("hubs").agg(*agg_exprs)


def _index_cohorts(cohorts: DataFrame) -> _CohortIndex:
    over_join_limit = f"count(*) > {_JOINED_COHORTS}"
    strategy_exprs = (
        F.expr(
            f"{over_join_limit} AND count(*) > {_COMPARISONS_PER_ROW} * avg(pow(2, size(later))) is_split"
        ),
        F.expr(
            f"if({over_join_limit}, ceil(sum(size(hubs)) / {_HUB_ENTRIES_PER_RANGE}), 0) AS ranges"
        ),
    )
    uses_bitmaps = "ranges > 0 AND NOT is_split"
    to_split = cohorts.selectExpr("*", "slice(hubs, 1, 0) AS key", "hubs AS later")
    levels, bitmap_key_count = [], 0
    while True:
        expanded = to_split.selectExpr(
            "*", "posexplode(later) AS (at, hub_id)"
        ).selectExpr(
            *cohorts.columns,
            "array_append(key, hub_id) AS key",
            "slice(later, at + 2, size(later)) AS later",
        )
        expanded = materialize(expanded, "filed")
        key_strategies, metrics = materialize_measured(
            expanded.groupBy("key").agg(*strategy_exprs),
            "keys",
            split="count_if(is_split)",
            ranged=f"count_if({uses_bitmaps})",
        )
        levels.append(skew_join(expanded, key_strategies, "key", "inner"))
        bitmap_key_count += metrics["ranged"]
        if not metrics["split"]:
            break
        to_split = levels[-1].filter("is_split")

    indexed = reduce(DataFrame.union, levels)
    join_input = materialize(indexed.filter("ranges = 0"), "compared")
    return _CohortIndex(
        indexed.filter("is_split"),
        join_input.join(join_input.selectExpr("key", "struct(*) AS other"), "key"),
        (
            materialize(indexed.filter(uses_bitmaps), "ranged")
            if bitmap_key_count
            else None
        ),
    )
