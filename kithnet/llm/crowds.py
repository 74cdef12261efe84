"""Candidate pair generation for sets that overlap heavily without matching, e.g. templated pages.

Even the rarest shingles of such sets are frequent, so their posting lists generate nearly all
pairs. Three steps prune the candidates without introducing false negatives:

1. Shingles that occur in exactly the same sets, such as those around one template field, are
   merged into one weighted *bundle*.
2. Each posting list is keyed by a subset of bundles and generates the pairs whose rarest shared
   bundles are that subset. A long list is *split* by extending its key with each possible next
   bundle, as long as the reduction in pairs outweighs the cost of the new entries.
3. Pairs are filtered by comparing *sketches*: the parity of a set's shingle count in each of 1,024
   disjoint buckets. Each differing bit implies a shingle in the pair's symmetric difference.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks
from kithnet.llm.shingles import jaccard_threshold_sql
from kithnet.plans.sizes import estimate_shuffle_partitions
from kithnet.plans.skew import Hubs, skew_join
from kithnet.plans.staging import materialize, materialize_measured

# Indexing one entry costs about as much as this many sketch comparisons.
_PAIRS_PER_ENTRY = 8
_SKETCH_WORDS = 16


def generate_candidate_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return all cross-group pairs ``(one, other)`` that may reach Jaccard similarity ``least``.

    ``sets`` has columns ``(doc_id, size, shared, group, smallest)``. Matches with a size below
    ``smallest`` are not searched for. The result may contain duplicates.
    """
    bit_diffs = (
        f"bit_count(sketch[{i}] ^ probe.sketch[{i}])" for i in range(_SKETCH_WORDS)
    )
    max_overlap = (
        f"least(reach, probe.reach, (n + probe.n - {' - '.join(bit_diffs)}) div 2)"
    )
    candidates = meetings(sets, least).filter(
        jaccard_threshold_sql(least, max_overlap, "size + probe.size")
    )
    return candidates.selectExpr("doc_id AS one", "probe.doc_id AS other")


def meetings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Self-join each unsplit posting list, pairing entries with every ``probe`` of another group."""
    sets = tasks.add_computed_columns(
        sets, _compute_sketches, "sketch array<bigint>, n int", ["shared"]
    )
    sets = materialize(
        sets.withColumn("member", F.monotonically_increasing_id()), "crowd"
    )
    entries = _PostingLists(sets, least).unsplit_entries()
    entries = materialize(
        entries.join(sets["member", "doc_id", "sketch", "n"], "member"), "met"
    )

    # Exclude each list's largest group from the probe side to avoid joining it with itself.
    probes = entries.filter("outsider").selectExpr("key", "struct(*) AS probe")
    repartitioned = entries.repartition(estimate_shuffle_partitions(entries), "member")
    return (
        Hubs(entries, "key")
        .join(repartitioned, probes, "key", spread="member")
        .filter("group <> probe.group AND (NOT outsider OR probe.member < member)")
    )


class _PostingLists:
    """An inverted index over bundles that adaptively splits long posting lists.

    An entry's ``key`` identifies a subset of bundles with total weight ``common``, the last of
    which is at index ``at - 1``. Its ``reach`` is an upper bound on the intersection size of the
    pairs that the set forms in that list.
    """

    def __init__(self, sets: DataFrame, least: Fraction):
        self._sets = sets
        self._least = least
        self._bundles = _bundles(sets)

    def unsplit_entries(self) -> DataFrame:
        # Don't split if the key alone can meet the threshold: a match may share no other bundle.
        splittable = (
            f"pairs > {_PAIRS_PER_ENTRY} * most_children"
            f" AND NOT {jaccard_threshold_sql(self._least, 'common', '2 * smallest')}"
        )
        root = self._sets.selectExpr("*", "0L AS key", "0 AS at", "0L AS common")
        (entries, lists), levels = self._split(root), []
        while True:
            lists, stats = materialize_measured(
                lists, "lists", promising=f"count_if({splittable})"
            )
            if not stats["promising"]:
                return reduce(
                    DataFrame.union, [*levels, _select_list_entries(entries, lists)]
                )
            candidates = lists.filter(splittable)
            parents = skew_join(entries, candidates["key", "smallest"], "key", "inner")
            children, sublists = self._split(parents)
            sublists = materialize(sublists, "lists")
            costs = sublists.selectExpr(
                "parent", f"pairs + {_PAIRS_PER_ENTRY} * entries AS cost"
            )
            net_costs = (
                costs.union(candidates.selectExpr("key", "-pairs"))
                .groupBy("parent")
                .sum("cost")
            )
            split_keys = materialize(
                net_costs.filter("`sum(cost)` < 0").select("parent"), "split"
            )
            levels.append(
                _select_list_entries(
                    entries, lists.join(split_keys.toDF("key"), "key", "left_anti")
                )
            )
            entries = children
            lists = skew_join(sublists, split_keys, "parent", "left_semi")

    def _split(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Extend keys by one bundle; return the child entries and the lists with multiple groups."""
        numer, denom = self._least.as_integer_ratio()
        min_size_sum = f"size + greatest(smallest, size * {numer} div {denom})"
        min_overlap = (
            f"({numer} * ({min_size_sum}) + {numer + denom - 1}) div {numer + denom}"
        )
        # Every bundle has a weight of at least 1, so at most `slack` bundles can be skipped.
        slack = "common + get(bundles, at).rest - needed"
        next_bundles = f"slice(bundles, at + 1, int(greatest({slack} + 1, 0)))"
        children = (
            entries.join(self._bundles, "member")
            .selectExpr("*", f"{min_overlap} AS needed", "size(bundles) - at AS left")
            .selectExpr("*", f"posexplode({next_bundles}) AS (passed, next)")
            .filter("common + next.rest >= needed")
            .selectExpr(
                "member",
                "size",
                "group",
                "key AS parent",
                "common + next.rest AS reach",
                "least(common + next.rest - needed + 1, left - passed - 1) AS most_children",
                "xxhash64(key, next.token) AS key",
                "at + passed + 1 AS at",
                "common + next.weight AS common",
            )
        )
        children = materialize(children, "entries")
        agg_exprs = (
            F.expr("min(smallest) AS smallest"),
            F.expr("max(common) AS common"),
            F.expr("sum(most_children) AS most_children"),
        )
        lists = (
            children.withColumnRenamed("size", "smallest")
            .groupBy("parent", "key", "group")
            .agg(F.expr("count(*) AS n"), *agg_exprs)
            .groupBy("parent", "key")
            .agg(
                F.expr("sum(n) AS entries"),
                F.expr("(sum(n) - max(n)) / 2 * (sum(n) + max(n) - 1) AS pairs"),
                F.expr("max_by(group, n) AS largest"),
                *agg_exprs,
            )
        )
        return children, lists.filter("pairs > 0")


def _select_list_entries(entries: DataFrame, lists: DataFrame) -> DataFrame:
    joined = skew_join(entries, lists["key", "largest"], "key", "inner")
    return joined.selectExpr(
        "key", "member", "size", "group", "reach", "group <> largest outsider"
    )


def _bundles(sets: DataFrame) -> DataFrame:
    """Return each member's ``bundles``, rarest first; ``rest`` is the suffix sum of the weights."""
    tokens = sets.selectExpr("member", "explode(shared) AS token")
    bundle_weights = (
        tokens.groupBy("token")
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr("bit_xor(xxhash64(member)) AS holders"),
        )
        .filter("frequency > 1")
        .groupBy("frequency", "holders")
        .agg(F.expr("min(token) AS token"), F.expr("count(*) AS weight"))
    )
    suffix_sum = (
        "sum(weight) OVER (PARTITION BY member ORDER BY frequency DESC, token) AS rest"
    )
    bundles = (
        skew_join(
            tokens,
            materialize(bundle_weights.drop("holders"), "bundles"),
            "token",
            "inner",
        )
        .selectExpr("*", suffix_sum)
        .groupBy("member")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rest, weight, token)), false) AS bundles"
            )
        )
    )
    return materialize(bundles, "bundled")


def _compute_sketches(column: pa.ListArray) -> tasks.Columns:
    tokens, bounds = arrays.from_lists(column)
    num_bits = 64 * _SKETCH_WORDS
    parities = np.zeros((len(column), num_bits), np.uint8)
    np.bitwise_xor.at(
        parities, (arrays.parent_indices(bounds), tokens.to_numpy() % num_bits), 1
    )
    return list(np.packbits(parities, axis=1).view(np.int64)), np.diff(bounds)
