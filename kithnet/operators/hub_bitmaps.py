"""All-pairs comparison of hub sets using bitmaps, 64 cohorts per word.

A *tile* holds query (``asking``) and candidate (``answering``) cohorts, each with a ``leader``,
``hubs`` and an ``amount``. Each hub has a bitmap of the candidates that contain it. The bitmaps of
a query's hubs are ORed to find candidates that share any hub, or summed to find which share most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kithnet.plans.shipping import ship_package
from kithnet.plans.sizes import estimate_shuffle_partitions

_TILE_KEY = ["key", "asking_range", "answering_range"]


def build_tiles(cohorts: DataFrame) -> DataFrame:
    """Hash each key's cohorts into ``ranges`` buckets and build a tile per ordered bucket pair."""
    bucketed = cohorts.selectExpr(
        "*",
        "pmod(xxhash64(leader), ranges) AS own",
        "explode(sequence(0, ranges - 1)) AS faced",
    )
    sides_sql = "stack(2, true, own, faced, false, faced, own) AS (asks, asking_range, answering_range)"
    return bucketed.selectExpr("key", "leader", "hubs", "amount", sides_sql)


def disjoint_cohort_totals(cohorts: DataFrame) -> DataFrame:
    """Sum ``amount`` over the candidates that share no hub with each query cohort, per tile.

    Returns ``(leader, key_size, amount)``.
    """
    return _apply_per_tile(
        cohorts, _tile_disjoint_totals, "leader bigint, key_size int, amount bigint"
    )


def closest_cohorts(cohorts: DataFrame) -> DataFrame:
    """Find each query cohort's top ``amount`` candidates by shared hub count, per tile.

    Returns ``(leader, amount, rival, shared)``. Ties go to the smaller leader id.
    """
    return _apply_per_tile(
        cohorts,
        _tile_closest_cohorts,
        "leader bigint, amount bigint, rival bigint, shared bigint",
    )


def _apply_per_tile(
    cohorts: DataFrame, func: Callable[[_Tile], dict], schema: str
) -> DataFrame:
    ship_package(cohorts.sparkSession)
    # The input is small but compute-heavy, so repartition explicitly to preserve parallelism.
    tiles = build_tiles(cohorts).repartition(
        estimate_shuffle_partitions(cohorts), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda table: pa.table(func(_Tile(table))), schema
    )


class _Tile:
    def __init__(self, table: pa.Table):
        self.asking = table.filter(pc.field("asks"))
        self.answering = table.filter(~pc.field("asks")).sort_by("leader")
        self.everyone = np.tile(
            _pack_bitmap(np.ones(len(self.answering), bool)), (len(self.asking), 1)
        )

    def hub_bitmaps(self) -> Iterator[np.ndarray]:
        """Yield one array per hub position, holding each query cohort's bitmap for that hub."""
        candidate_hubs, query_hubs = (
            side["hubs"].combine_chunks() for side in (self.answering, self.asking)
        )
        hubs = candidate_hubs.flatten().dictionary_encode()
        candidate_idx = candidate_hubs.value_parent_indices().to_numpy()
        empty_idx = len(hubs.dictionary)
        bitmaps = np.zeros((empty_idx + 1, self.everyone.shape[1]), np.uint64)
        bit_masks = np.uint64(1) << (candidate_idx % 64).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps, (hubs.indices.to_numpy(), candidate_idx // 64), bit_masks
        )

        lengths = query_hubs.value_lengths().to_numpy()
        bitmap_idx = np.full((len(lengths), lengths.max(initial=0)), empty_idx)
        is_hub = np.arange(bitmap_idx.shape[1]) < lengths[:, None]
        bitmap_idx[is_hub] = (
            pc.index_in(query_hubs.flatten(), hubs.dictionary)
            .fill_null(empty_idx)
            .to_numpy()
        )
        return (bitmaps[column] for column in bitmap_idx.T)


def _tile_disjoint_totals(tile: _Tile) -> dict:
    disjoint = tile.everyone.copy()
    for bitmap in tile.hub_bitmaps():
        disjoint &= ~bitmap
    amounts = tile.answering["amount"].to_numpy()
    totals = np.zeros(len(disjoint), np.int64)
    for bit in range(int(amounts.max(initial=0)).bit_length()):
        totals += _popcount(disjoint & _pack_bitmap(amounts >> bit & 1)) << bit
    key_size = pc.list_value_length(tile.asking["key"])
    return {"leader": tile.asking["leader"], "key_size": key_size, "amount": totals}


def _tile_closest_cohorts(tile: _Tile) -> dict:
    # Shared hub counts are bit-sliced: one bitmap (bit plane) per binary digit.
    bit_planes: list[np.ndarray] = []
    for hub_count, carry in enumerate(tile.hub_bitmaps(), 1):
        for i, plane in enumerate(bit_planes):
            bit_planes[i], carry = plane ^ carry, plane & carry
        if hub_count.bit_length() > len(bit_planes):
            bit_planes.append(carry)

    # Top-k scan from the most significant bit: candidates are selected, still tied or eliminated.
    limits = tile.asking["amount"].to_numpy()
    selected = np.zeros_like(tile.everyone)
    tied = tile.everyone
    for plane in reversed(bit_planes):
        fits = (_popcount(selected | tied & plane) <= limits)[:, None]
        selected = np.where(fits, selected | tied & plane, selected)
        tied = tied & np.where(fits, ~plane, plane)
    query_idx, candidate_idx = np.hstack(
        [
            _first_set_bits(selected, limits),
            _first_set_bits(tied, limits - _popcount(selected)),
        ]
    )

    shared_counts = np.zeros(len(query_idx), np.int64)
    for plane in reversed(bit_planes):
        shared_counts = 2 * shared_counts + (
            plane[query_idx, candidate_idx // 64].view(np.int64) >> candidate_idx % 64
            & 1
        )
    return {
        "leader": tile.asking["leader"].take(query_idx),
        "amount": limits[query_idx],
        "rival": tile.answering["leader"].take(candidate_idx),
        "shared": shared_counts,
    }


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<u8"
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(1, dtype=np.int64)


def _first_set_bits(bitmaps: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the row indices and positions of each bitmap's lowest set bits, up to its limit."""
    counts = np.bitwise_count(bitmaps)
    prefix_counts = counts.cumsum(1, dtype=np.int64) - counts
    row, word = np.nonzero((counts > 0) & (prefix_counts < limits[:, None]))
    bits = np.unpackbits(bitmaps[row, word].view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    remaining = limits[row] - prefix_counts[row, word]
    idx, bit = np.nonzero(
        (bits > 0) & (bits.cumsum(1, dtype=np.uint8) <= remaining[:, None])
    )
    return np.array([row[idx], 64 * word[idx] + bit])
