"""Per-language audit of vocabulary divergence between the sources of a corpus.

A language's vocabulary is the V frequent terms found by :mod:`kithnet.llm.iceberg`. Each term has
a smoothed relative frequency (*share*) in parts per billion, per source and for the language::

    1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))

where N is that source's or language's total count. All arithmetic uses exact integers. Terms absent
from a source default to its ``base`` share, so only nonzero counts are stored or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithnet.llm import iceberg, tasks
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize

SCALE = 1_000_000_000

# Approximate block sizes. Each task compares two tiles of sources over one slice of terms.
_SOURCES_PER_TILE, _TERMS_PER_SLICE = 64, 256
_GROUP = ["lang", "source"]


@dataclass(frozen=True)
class SourceProfiles:
    """Materialized term distributions for each source.

    ``groups`` is ``(lang, source, base, terms, sources)``; the last two are per-language counts.
    ``shares`` is ``(lang, source, term, share, lang_share)`` for the terms present in a source.
    """

    groups: DataFrame
    shares: DataFrame


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, k: int = 50
) -> DataFrame:
    """Report per-language source divergence as ``(lang, source, part, item, value, rank)``.

    Part ``pair`` comes from :func:`compute_source_distances` and part ``term`` from
    :func:`top_overrepresented_terms`. Both rank by ``value`` descending, breaking ties by the
    item's UTF-8 bytes. Texts are never truncated. A null ``text``, ``lang`` or ``source`` is
    treated as empty, rows are not deduplicated, other columns are ignored, and empty input
    produces empty output.
    """
    counts = iceberg.count_frequent_terms(docs, min_documents)
    profiles = profile_sources(iceberg.fill_null_group_keys(docs), counts, smoothing)
    pairs, terms = (
        part_df.select(*_GROUP, F.lit(part).alias("part"), "item", "value", "rank")
        for part, part_df in (
            ("pair", compute_source_distances(profiles)),
            ("term", top_overrepresented_terms(profiles, k)),
        )
    )
    return pairs.union(terms)


def profile_sources(
    groups: DataFrame, counts: DataFrame, smoothing: int = 5
) -> SourceProfiles:
    """Compute smoothed term shares from ``counts`` for every ``(lang, source)`` in ``groups``."""
    if smoothing < 1:
        raise ValueError("smoothing must be positive")

    def share_sql(count: str, total: str) -> str:
        scaled = f"{SCALE} * CAST({count} + {smoothing} AS decimal(20, 0))"
        return f"1 + ({scaled}) div greatest({total} + {smoothing} * terms, 1)"

    counts = materialize(counts, "counts")
    terms = counts.groupBy("lang", "term").agg(F.expr("sum(count) AS in_lang"))
    terms = materialize(terms, "terms")
    totals = counts.select(*_GROUP, "count").union(groups.selectExpr(*_GROUP, "0L"))
    totals = materialize(
        totals.groupBy(*_GROUP).agg(F.expr("sum(count) AS total")), "totals"
    )
    lang_stats = (
        totals.unionByName(terms, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.expr("count(term) AS terms"),
            F.expr("count(source) AS sources"),
            F.expr("sum(total) AS lang_total"),
        )
    )
    source_stats = materialize(
        skew_join(totals, materialize(lang_stats, "languages"), "lang"), "groups"
    )
    shares = skew_join(
        skew_join(counts, terms, ["lang", "term"]), source_stats, _GROUP
    ).selectExpr(
        *_GROUP,
        "term",
        f"{share_sql('count', 'total')} AS share",
        f"{share_sql('in_lang', 'lang_total')} AS lang_share",
    )
    return SourceProfiles(
        source_stats.selectExpr(
            *_GROUP, f"{share_sql('0', 'total')} AS base", "terms", "sources"
        ),
        materialize(shares, "shares"),
    )


def top_overrepresented_terms(profiles: SourceProfiles, k: int = 50) -> DataFrame:
    """Return each source's top ``k`` terms by how far their share exceeds the language's.

    The output columns are ``(lang, source, item, value, rank)``.
    """
    excess = profiles.shares.filter("share > lang_share").selectExpr(
        *_GROUP, "string(term) AS item", "share - lang_share AS value"
    )
    top_terms = top_rows_per_group(excess, _GROUP, [F.desc("value"), "item"], k)
    return top_terms.withColumnRenamed("place", "rank")


def compute_source_distances(profiles: SourceProfiles) -> DataFrame:
    """Return pairwise source distances as ``(lang, source, item, value, rank)``.

    ``item`` is another source in the same language. ``value`` is the L1 distance between their
    shares over the language's vocabulary, or 0 if the vocabulary is empty.
    """
    layout = profiles.groups.selectExpr(
        "*",
        f"1 + terms div {_TERMS_PER_SLICE} AS slices",
        f"1 + sources div {_SOURCES_PER_TILE} AS tiles",
    )
    # Replicate each source's base share to every slice as a row with a null term.
    base_shares = layout.selectExpr(
        *_GROUP,
        "tiles",
        "explode(sequence(0, slices - 1)) AS slice",
        "base AS share",
        "terms",
    )
    term_shares = skew_join(profiles.shares, layout, _GROUP).selectExpr(
        *_GROUP, "tiles", "pmod(xxhash64(term), slices) AS slice", "share", "term"
    )
    tiled = (
        base_shares.unionByName(term_shares, allowMissingColumns=True)
        .selectExpr(
            "*",
            "pmod(xxhash64(source), tiles) tile",
            "explode(sequence(0, tiles - 1)) to",
        )
        .selectExpr(
            "* EXCEPT (tiles, to)",
            "least(tile, to) AS low",
            "greatest(tile, to) AS high",
        )
    )
    schema = "lang string, source string, item string, value bigint"
    partial_distances = tasks.map_groups(
        tiled, ["lang", "slice", "low", "high"], _compare_tiles, schema
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return (
        partial_distances.groupBy(*_GROUP, "item")
        .agg(F.expr("sum(value) value"))
        .withColumn("rank", rank)
    )


def _compare_tiles(rows: pa.RecordBatch) -> tasks.Columns:
    """Compute one term slice's partial distances between two tiles, or within a single tile.

    Slice 0 adds a baseline that treats every term as absent; each slice corrects for its own terms.
    """
    source_ids = rows["source"].dictionary_encode().indices.to_numpy()
    is_base = rows["term"].is_null().to_numpy(zero_copy_only=False)
    base_rows = rows.filter(is_base).take(np.argsort(source_ids[is_base]))
    base_shares = base_rows["share"].to_numpy()
    tile_ids = base_rows["tile"].to_numpy()
    terms = rows["term"].drop_null().dictionary_encode()
    shares = np.repeat(base_shares[:, None], len(terms.dictionary), axis=1)
    shares[source_ids[~is_base], terms.indices.to_numpy()] = rows["share"].to_numpy()[
        ~is_base
    ]

    (task,) = base_rows.select(["terms", "slice", "low", "high"])[:1].to_pylist()
    base_weight = task["terms"] * (task["slice"] == 0) - len(terms.dictionary)
    distances = np.array(
        [np.abs(shares - source_shares).sum(1) for source_shares in shares]
    )
    distances += base_weight * np.abs(base_shares[:, None] - base_shares)
    side = np.arange(len(base_shares)) if task["low"] == task["high"] else tile_ids
    left, right = np.nonzero(side[:, None] != side)
    sources = base_rows["source"]
    return (
        base_rows["lang"].take(left),
        sources.take(left),
        sources.take(right),
        distances[left, right],
    )
