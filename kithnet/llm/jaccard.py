"""Exact Jaccard similarity self-join of shingle sets, using a size-aware heavy-light join.

Similar sets share two shingles within their *prefixes*, the few rarest shingles of each set.
Following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
small prefixes generate candidates by enumerating 2-subsets and large ones by scanning posting
lists, with a cost-based size boundary. Every candidate pair is then verified on the full sets.

Large clusters of duplicates are never compared pairwise. Identical sets are deduplicated before
the join. Members of a long posting list are first verified against a single pivot, and pairs that
are then known to be connected are skipped. Lists that still hold many unconnected sets are handled
by :mod:`~kithnet.llm.crowds`, which enumerates larger subsets.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithnet.llm import crowds, places
from kithnet.llm.shingles import (
    group_identical_sets,
    build_candidate_sets,
    jaccard_threshold_sql,
)
from kithnet.operators.components import component_labels
from kithnet.plans.skew import Hubs, skew_join, unique_column_name
from kithnet.plans.staging import materialize, materialize_measured

LONG_POSTING_LIST_THRESHOLD = 16

# Largest prefix length considered by the cost model. Beyond it, enumeration outweighs any savings.
_MAX_BOUNDARY = 64
_SIGNATURE_COLUMNS = ["token", "second"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``threshold``, compared in integers so that exact ties match. ``boundary`` overrides the maximum
    prefix length for subset enumeration; it affects the plan but never the result.

    Texts that are null or contain no words have no shingles and match nothing. Rows sharing a
    ``doc_id`` form one document, which can match on any of its texts. Rows with a null ``doc_id``
    are excluded from matching and get nulls. Empty input produces empty output.
    """
    joined, result_col = places.join_document_results(
        docs, _assign_components(docs, shingle_words, threshold, boundary)
    )
    new_columns = {
        "n_shingles": F.expr(f"if(doc_id IS NULL, NULL, ifnull({result_col}.size, 0))"),
        "component_id": F.expr(f"ifnull({result_col}.component_id, doc_id)"),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ID per cluster from :func:`cluster_near_duplicates`, plus null-ID rows.

    Rows are also deduplicated on ``doc_id`` and ``text``.
    """
    duplicates = _assign_components(docs, shingle_words, threshold, None).filter(
        "component_id < doc_id"
    )
    hash_col = unique_column_name(docs, "text_hash")
    row_num_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id", hash_col).orderBy(hash_col)
    deduped = docs.withColumn(hash_col, F.xxhash64("text"))
    deduped = deduped.withColumn(row_num_col, F.row_number().over(window)).filter(
        F.col(row_num_col) == 1
    )
    join_condition = (deduped["doc_id"] == duplicates["doc_id"]) & (
        deduped[hash_col] == duplicates["text_hash"]
    )
    return deduped.join(duplicates, join_condition, "left_anti").drop(
        hash_col, row_num_col
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-set mapping.

    The pairs are ``(doc_a, doc_b, jaccard)`` and the mapping is ``(doc_id, representative)``.
    Unlike the clustering output, this result is quadratic in the size of a near-duplicate cluster.
    """
    min_jaccard = _validate_threshold(shingle_words, threshold)
    set_groups = group_identical_sets(docs, shingle_words)
    join = _SetSimilarityJoin(
        build_candidate_sets(docs, set_groups, shingle_words, min_jaccard), min_jaccard
    )
    pairs = join.links_between(
        join.postings.withColumn("group", F.col("doc_id")), boundary
    )
    return pairs, set_groups.select("doc_id", "representative").distinct()


def choose_boundary(costs: dict[int, tuple[float, float]]) -> int:
    """Return the lowest-cost boundary, given the enumeration and scan costs per prefix length."""
    lengths = sorted(costs)
    cost_deltas = accumulate(
        (costs[length][0] - costs[length][1] for length in lengths), initial=0
    )
    return min(zip(cost_deltas, [0, *lengths]))[1]


def _assign_components(
    docs: DataFrame, width: int, threshold: float, boundary: int | None
) -> DataFrame:
    """Return connected component assignments as ``(doc_id, text_hash, size, component_id)``."""
    min_jaccard = _validate_threshold(width, threshold)
    set_groups = group_identical_sets(docs, width)
    join = _SetSimilarityJoin(
        build_candidate_sets(docs, set_groups, width, min_jaccard), min_jaccard
    )
    pivot_components = _find_components(join.links_to_pivots())
    postings = skew_join(join.postings, pivot_components, "doc_id")
    postings = materialize(
        postings.withColumn("group", F.expr("ifnull(group, doc_id)")), "postings"
    )
    edges = (
        join.links_between(postings, boundary)
        .drop("jaccard")
        .union(pivot_components)
        .union(
            set_groups.filter("representative < doc_id").select(
                "doc_id", "representative"
            )
        )
    )
    components = _find_components(edges)
    component_ids = components.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = skew_join(components, materialize(component_ids, "components"), "group")
    memberships = set_groups.join(labeled, "doc_id", "left").selectExpr(
        *places.DOC_KEY_COLUMNS, "size", "ifnull(component_id, doc_id) AS component_id"
    )
    return materialize(memberships, "memberships")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, group)`` component labels for the IDs in the first two ``edges`` columns."""
    src_col, dst_col = edges.columns[:2]
    materialized = materialize(
        edges.selectExpr("0L scope", f"{src_col} one", f"{dst_col} other"), "links"
    )
    return materialize(
        component_labels(materialized).selectExpr("node doc_id", "label group"),
        "groups",
    )


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    return Fraction(threshold).limit_denominator(10**6)


class _SetSimilarityJoin:
    """Generates and verifies candidate pairs for ``sets`` from :func:`build_candidate_sets`.

    ``postings`` has one row per ``token`` in each prefix. ``reach`` is an upper bound on the set's
    overlap with another set, assuming they share no rarer token.
    """

    def __init__(self, sets: DataFrame, min_jaccard: Fraction):
        self._sets, self._least = sets, min_jaccard
        min_overlap = f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
        prefix = f"slice(shared, 1, int(size(shared) - {min_overlap} + 2))"
        postings = sets.selectExpr(
            *places.DOC_KEY_COLUMNS,
            "size",
            "size(shared) AS n",
            f"posexplode({prefix}) AS (at, token)",
        ).selectExpr(*places.DOC_KEY_COLUMNS, "size", "token", "n - at AS reach")
        postings = materialize(postings, "postings")
        self._hubs = Hubs(postings, "token")

        # The pivot has the highest relative overlap bound. Its hash breaks ties consistently.
        list_stats = postings.groupBy("token").agg(
            F.expr("count(*) AS length"),
            F.expr("min(size) AS smallest"),
            F.expr("max_by(doc_id, reach / size + hash(doc_id) * 1e-16) AS pivot"),
        )
        list_stats = materialize(list_stats.filter("length > 1"), "lists")
        with_stats = self._hubs.join(postings, list_stats, "token")
        filtered = with_stats.filter(
            jaccard_threshold_sql(self._least, "reach + 1", "size + smallest")
        )
        self.postings = materialize(filtered, "postings")

    def links_to_pivots(self) -> DataFrame:
        hot_postings = self.postings.filter(
            f"length > {LONG_POSTING_LIST_THRESHOLD} AND doc_id <> pivot"
        )
        return self._verified(
            hot_postings.selectExpr("doc_id AS one", "pivot AS other")
        )

    def links_between(self, postings: DataFrame, boundary: int | None) -> DataFrame:
        """Return all similar pairs of sets with different ``group`` values in ``postings``."""
        num_comparisons = "double(entries - in_largest) * (entries + in_largest - 1)"
        entry = "struct(reach, token, outsider, crowded)"
        prefixes = (
            self._contested(postings, ["token"])
            .withColumn(
                "crowded",
                F.expr(f"{num_comparisons} > {LONG_POSTING_LIST_THRESHOLD} * entries"),
            )
            .groupBy(*places.DOC_KEY_COLUMNS, "size", "group")
            .agg(
                F.expr(f"sort_array(collect_list({entry}), false) AS prefix"),
                F.expr("sum(if(crowded, 0, rivals)) AS scan_cost"),
                F.expr("min(if(crowded, smallest, NULL)) AS smallest"),
            )
        )
        prefixes, metrics = materialize_measured(
            prefixes, "prefixes", in_crowds="count(smallest)"
        )
        if boundary is None:
            boundary = choose_boundary(self._costs(prefixes))
        signatures = self._signatures(prefixes, boundary)

        # Exclude each list's largest group from the probe side to avoid pairing its own members.
        probes = signatures.filter("outsider").selectExpr(
            *_SIGNATURE_COLUMNS, "struct(*) AS probe"
        )
        candidates = (
            self._hubs.join(
                signatures, probes, _SIGNATURE_COLUMNS, hot=["token"], spread="doc_id"
            )
            .filter("group <> probe.group AND (NOT outsider OR probe.doc_id < doc_id)")
            .filter("active OR probe.active")
            .filter(
                jaccard_threshold_sql(
                    self._least, "least(reach, probe.reach)", "size + probe.size"
                )
            )
            .selectExpr("doc_id AS one", "probe.doc_id AS other")
        )
        if metrics["in_crowds"]:
            hot_token_docs = prefixes.select(
                *places.DOC_KEY_COLUMNS, "group", "smallest"
            ).dropna()
            sets = self._sets.join(hot_token_docs, places.DOC_KEY_COLUMNS)
            candidates = candidates.union(
                crowds.generate_candidate_pairs(sets, self._least)
            )
        return self._verified(candidates)

    def _contested(self, entries: DataFrame, key_cols: list[str]) -> DataFrame:
        """Keep entries of lists spanning multiple groups and add ``rivals``, a comparison count."""
        list_stats = (
            entries.groupBy(*key_cols, "group")
            .count()
            .groupBy(*key_cols)
            .agg(
                F.expr("sum(count) AS entries"),
                F.expr("max(count) AS in_largest"),
                F.expr("max_by(group, count) AS largest"),
            )
        )
        list_stats = materialize(list_stats.filter("in_largest < entries"), "lists")
        return (
            self._hubs.join(
                entries, list_stats, key_cols, hot=["token"], spread="doc_id"
            )
            .withColumn("outsider", F.expr("group <> largest"))
            .withColumn("rivals", F.expr("entries - if(outsider, 1, in_largest)"))
        )

    def _costs(self, prefixes: DataFrame) -> dict[int, tuple[float, float]]:
        """Estimate the rows processed by subset enumeration and by scanning, per prefix length.

        The scan cost is exact. Comparisons per subset are estimated from pairs of adjacent tokens,
        a sample of 2 in every ``length`` subsets.
        """
        short_prefixes = prefixes.withColumn("length", F.size("prefix"))
        short_prefixes = short_prefixes.filter(f"length <= {_MAX_BOUNDARY}")
        sample = short_prefixes.selectExpr(
            "*", "posexplode(slice(prefix.token, 2, length)) AS (at, second)"
        )
        sample = sample.filter("NOT prefix[at].crowded")
        sample = sample.selectExpr(
            "doc_id", "group", "length", "prefix[at].token token", "second"
        )
        comparison_costs = self._contested(sample, _SIGNATURE_COLUMNS).selectExpr(
            "length", "rivals * length / 2", "0"
        )
        base_costs = short_prefixes.selectExpr(
            "length", "length * (length - 1) / 2 AS subset_cost", "scan_cost"
        )
        totals = (
            base_costs.union(comparison_costs)
            .groupBy("length")
            .sum("subset_cost", "scan_cost")
        )
        return {
            length: (subset_cost, scan_cost)
            for length, subset_cost, scan_cost in totals.collect()
        }

    def _signatures(self, prefixes: DataFrame, boundary: int) -> DataFrame:
        """Build join keys: a token pair per 2-subset of a small set, a repeated token per posting.

        Small sets also appear in the posting lists but are not ``active``, so only large sets match
        them there. A set small enough to match on a single shared shingle must use the scan.
        """
        needs_two_shingles = (
            f"size * {self._least.numerator} > {self._least.denominator}"
        )
        classified = prefixes.withColumn(
            "small", F.expr(f"size(prefix) <= {boundary} AND {needs_two_shingles}")
        )
        entries = classified.selectExpr("*", "posexplode(prefix) AS (at, first)")
        entries = entries.filter("NOT first.crowded")
        common_cols = ["doc_id", "size", "group", "first.outsider", "first.token"]
        token_signatures = entries.selectExpr(
            *common_cols, "first.token second", "first.reach", "NOT small active"
        )
        subset_signatures = (
            entries.filter("small")
            .selectExpr("*", "explode(slice(prefix, at + 2, size(prefix))) AS later")
            .selectExpr(*common_cols, "later.token", "later.reach + 1", "true")
        )
        return token_signatures.union(subset_signatures)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``(doc_a, doc_b, jaccard)`` for ``(one, other)`` pairs that meet the threshold."""
        pairs = candidates.selectExpr(
            "least(one, other) doc_a", "greatest(one, other) doc_b"
        )
        with_sets = pairs = materialize(pairs.distinct(), "candidates")
        for side in "ab":
            join_key = f"doc_{side}"
            sets = self._sets.selectExpr(
                f"doc_id {join_key}", f"size size_{side}", f"shared {side}"
            )
            with_sets = Hubs(
                pairs, join_key, threshold=LONG_POSTING_LIST_THRESHOLD
            ).join(with_sets, sets, join_key, spread="doc_a, doc_b")
        return (
            with_sets.withColumn("common", F.size(F.array_intersect("a", "b")))
            .filter(jaccard_threshold_sql(self._least, "common", "size_a + size_b"))
            .selectExpr(
                "doc_a", "doc_b", "common / (size_a + size_b - common) AS jaccard"
            )
        )
