"""Sparse HyperLogLog sketches of each user's h-hop neighbourhood (ball).

The highest-degree user is the BFS root. In h hops, a user at ``depth`` reaches everyone within
h - ``depth`` hops of the root. The few sketches of the root's neighbourhoods are shared with all
tasks and serve as per-register lower bounds (floors). Each user's sparse sketch stores only the
registers that exceed their floor, usually few or none. Merging it with the floor reconstructs the
full sketch exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.functions.hashes import xxhash64
from kithnet.plans.blocks import (
    FROM_FRIENDS,
    KEPT,
    Block,
    Blocks,
    Mail,
    Pack,
    members,
    members_at,
    records,
)
from kithnet.plans.staging import IterationCheckpointer

_STEPS_PER_CHECKPOINT = 4

# Number of registers merged per pass over a block's messages, and number scanned per batch.
_UNION_BATCH_SIZE = 2**27
_SEARCH_BATCH_SIZE = 2**21

_HUB_ENTRY_DTYPE = [("id", "i8"), ("register", "i4"), ("rank", "u1")]


def ball_sizes(blocks: Blocks, max_hops: int, bits: int) -> DataFrame:
    """Return ``(user_id, friend_count, size_1, size_2, ...)`` from blocks of bidirectional edges.

    ``size_<h>`` estimates the number of users within h hops, including the user, using
    ``2 ** bits`` registers.
    """
    checkpointer = IterationCheckpointer("balls")
    packs = _compute_bfs_depths(blocks, max_hops, checkpointer)
    entries = blocks.rows(
        packs, partial(_ring_entries, bits), "depth int, register int, rank int"
    )
    max_ranks = entries.groupBy("depth", "register").agg(F.max("rank")).toArrow()
    depth, register, rank = (column.to_numpy() for column in max_ranks.columns)
    depth_sketches = np.zeros((max_hops + 2, 2**bits), np.uint8)
    depth_sketches[depth, register] = rank

    sketches = _Sketches(bits, depth_sketches)
    for hops in range(max_hops):
        packs = blocks.step(packs, partial(sketches.pass_on, hops))
        if hops and hops % _STEPS_PER_CHECKPOINT == 0:
            packs, _ = checkpointer.advance(packs)
    size_fields = ", ".join(f"size_{hops} bigint" for hops in range(1, max_hops + 1))
    schema = f"user_id bigint, friend_count bigint, {size_fields}"
    return blocks.rows(packs, partial(sketches.finish, max_hops), schema)


class _Balls(NamedTuple):
    """A block's sparse sketches in CSR layout; ``sizes`` holds the full sketches' cardinalities."""

    starts: np.ndarray
    registers: np.ndarray
    ranks: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class _Sketches:
    """Propagates sketches of ``2 ** bits`` registers; ``rings`` holds one sketch per BFS depth."""

    bits: int
    rings: np.ndarray

    def pass_on(self, hops: int, block: Block, mail: Mail) -> Iterator[Pack]:
        """Merge the sketches for ``hops`` and send friends the entries above their next floors."""
        balls = self._balls(hops, block, mail)
        floors = self._floors(hops + 1)
        depth = mail.read(KEPT, np.int32)
        max_depths = mail.read("deepest", np.int32)
        yield block.keep(depth)
        yield block.keep(max_depths, kind="deepest")
        if hops:
            yield block.keep(
                np.append(mail.read("sizes", np.int64), balls.sizes), kind="sizes"
            )
        for target, indices in block.routes:
            target_depths, max_depths = np.split(max_depths, [len(indices)])
            yield from self._to_block(target, balls, indices, floors, target_depths)
        yield from self._to_hubs(
            block, balls, floors, np.minimum(depth + 1, len(floors) - 1)
        )

    def finish(self, hops: int, block: Block, mail: Mail) -> dict:
        """Return the block's output columns, with size estimates for hops 1 through ``hops``."""
        sizes = np.append(
            mail.read("sizes", np.int64), self._balls(hops, block, mail).sizes
        )
        columns = {
            f"size_{hop}": size
            for hop, size in enumerate(np.split(sizes, hops), start=1)
        }
        return {"user_id": block.users, "friend_count": block.list_sizes, **columns}

    @property
    def _register_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def _floors(self, hops: int) -> np.ndarray:
        """Return, for each depth, the sketch of users reachable within ``hops`` via the root."""
        reachable = (
            self.rings[: max(hops - depth + 1, 0)] for depth in range(len(self.rings))
        )
        return np.stack([sketches.max(axis=0, initial=0) for sketches in reachable])

    def _to_block(
        self,
        target: int,
        balls: _Balls,
        indices: np.ndarray,
        floors: np.ndarray,
        depths: np.ndarray,
    ) -> Iterator[Pack]:
        """Send sparse sketches to a block as lengths, delta-encoded register indices and ranks."""
        # Pad with a leading zero so that no message is empty and all three are delivered.
        registers = [np.zeros(1, self._register_type)]
        ranks = [np.zeros(1, np.uint8)]
        lengths = np.zeros(len(indices), np.int32)
        for slot, register, rank in _entries_above_floors(
            balls, indices, floors, depths
        ):
            lengths += np.bincount(slot, minlength=len(indices))
            registers.append(register)
            ranks.append(rank)
        deltas = (
            np.diff(np.concatenate(registers), prepend=registers[0]) & 2**self.bits - 1
        )
        yield Pack(target, FROM_FRIENDS, lengths)
        yield Pack(target, "gaps", deltas)
        yield Pack(target, "ranks", np.concatenate(ranks))

    def _to_hubs(
        self, block: Block, balls: _Balls, floors: np.ndarray, depths: np.ndarray
    ) -> Iterator[Pack]:
        """Send each hub the union of the sparse sketches of its friends in this block."""
        hubs, hub_indices = np.unique(block.hubs, return_inverse=True)
        for batch in self._shares(len(hubs), _SEARCH_BATCH_SIZE):
            edges = slice(*np.searchsorted(hub_indices, [batch.start, batch.stop]))
            senders = block.hub_senders[edges]
            row_offsets = (hub_indices[edges] - batch.start) << self.bits
            ranks = np.zeros((len(hubs[batch]), 2**self.bits), np.uint8)
            for edge, register, rank in _entries_above_floors(
                balls, senders, floors, depths[senders]
            ):
                np.maximum.at(ranks.ravel(), row_offsets[edge] | register, rank)
            row, register = (column.astype(np.int32) for column in np.nonzero(ranks))
            hub_entries = records(
                id=hubs[batch][row], register=register, rank=ranks[row, register]
            )
            yield from block.to_owners("to hubs", hub_entries, hub_entries["id"])

    def _shares(self, num_users: int, registers_per_batch: int) -> Iterator[slice]:
        """Split users into slices whose sketches total about ``registers_per_batch`` registers."""
        size = max(registers_per_batch >> self.bits, 1)
        return (
            slice(start, min(start + size, num_users))
            for start in range(0, num_users, size)
        )

    def _balls(self, hops: int, block: Block, mail: Mail) -> _Balls:
        floors = self._floors(hops)
        depth = mail.read(KEPT, np.int32)
        parts = []
        for batch in self._shares(
            len(depth), _UNION_BATCH_SIZE if hops else _SEARCH_BATCH_SIZE
        ):
            merged = self._united(block, mail, batch)
            for rows in self._shares(len(merged), _SEARCH_BATCH_SIZE):
                parts.append(self._measured(floors, merged[rows], depth[batch][rows]))
        lengths, *columns = map(np.concatenate, zip(*parts))
        return _Balls(np.append(0, np.cumsum(lengths)), *columns)

    def _united(self, block: Block, mail: Mail, batch: slice) -> np.ndarray:
        """Build dense registers for a ``batch`` of users from their ids and incoming sketches."""
        users = block.users[batch]
        merged = np.zeros((len(users), 2**self.bits), np.uint8)
        register, rank = _hash_to_registers(users, self.bits)
        merged[np.arange(len(users)), register] = rank
        for _, received in mail.each("to hubs", _HUB_ENTRY_DTYPE):
            entries = received[
                (users[0] <= received["id"]) & (received["id"] <= users[-1])
            ]
            np.maximum.at(
                merged,
                (np.searchsorted(users, entries["id"]), entries["register"]),
                entries["rank"],
            )
        for (_, lengths, edges, slots), (_, deltas), (_, ranks) in zip(
            block.by_origin(mail, np.int32),
            mail.each("gaps", self._register_type),
            mail.each("ranks", np.uint8),
            strict=True,
        ):
            registers = np.cumsum(deltas[1:], dtype=deltas.dtype) & 2**self.bits - 1
            rows = block.receivers[edges].astype(np.int64) - batch.start
            in_batch = (0 <= rows) & (rows < len(users))
            rows = rows[in_batch] << self.bits
            for edge, entry_idx in members(lengths, slots[in_batch]):
                np.maximum.at(
                    merged.ravel(),
                    rows[edge] | registers[entry_idx],
                    ranks[1:][entry_idx],
                )
        return merged

    def _measured(
        self, floors: np.ndarray, merged: np.ndarray, depth: np.ndarray
    ) -> tuple:
        """Convert dense sketches to sparse lengths, registers and ranks, plus size estimates."""
        flat_idx = np.flatnonzero(merged > floors[depth])
        num_users = len(merged)
        row = flat_idx >> self.bits
        register = flat_idx & 2**self.bits - 1
        rank = merged.ravel()[flat_idx]
        floor_rank = floors[depth[row], register]
        weights = np.append(0, 0.5 ** np.arange(1, 64))
        weight_delta = np.bincount(row, weights[rank] - weights[floor_rank], num_users)
        num_empty = (floors == 0).sum(axis=1)[depth] - np.bincount(
            row, floor_rank == 0, num_users
        )
        sizes = _sizes(
            weights[floors].sum(axis=1)[depth] + weight_delta, num_empty, 2**self.bits
        )
        return (
            np.bincount(row, minlength=num_users),
            register.astype(self._register_type),
            rank,
            sizes,
        )


def _compute_bfs_depths(
    blocks: Blocks, max_hops: int, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Return checkpointed messages with each user's BFS depth, capped at ``max_hops + 1``."""
    candidates = blocks.rows(
        None, _highest_degree_user, "user_id bigint, friend_count bigint"
    )
    root_id = candidates.selectExpr(
        "max(struct(friend_count, user_id)).user_id"
    ).first()[0]
    packs = blocks.step(
        None,
        lambda block, _: _send_frontier(
            block, np.where(block.users == root_id, 0, max_hops + 1), 0
        ),
    )
    for hops in range(1, max_hops + 1):
        packs = blocks.step(packs, partial(_bfs_step, hops, max_hops))
        if hops == max_hops or hops % _STEPS_PER_CHECKPOINT == 0:
            packs, _ = checkpointer.advance(packs)
    return packs


def _highest_degree_user(block: Block, _: None) -> dict:
    max_idx = [block.list_sizes.argmax()]
    return {"user_id": block.users[max_idx], "friend_count": block.list_sizes[max_idx]}


def _send_frontier(block: Block, depth: np.ndarray, hops: int) -> Iterator[Pack]:
    """Notify the friends of users in the BFS frontier at depth ``hops``."""
    yield block.keep(depth.astype(np.int32))
    yield from block.to_friends(depth == hops)
    yield from block.sums_to_hubs(depth == hops)


def _bfs_step(hops: int, max_hops: int, block: Block, mail: Mail) -> Iterator[Pack]:
    """Run one BFS step. The last step sends each sender their friends' max depth in this block."""
    depth = mail.read(KEPT, np.int32)
    frontier_counts = block.sums(mail, mail.read(FROM_FRIENDS, bool))
    depth = np.where(frontier_counts > 0, np.minimum(depth, hops), depth)
    if hops < max_hops:
        yield from _send_frontier(block, depth, hops)
        return
    yield block.keep(depth)
    for origin, frontier_flags, edges, slots in block.by_origin(mail, bool):
        max_depths = np.zeros(len(frontier_flags), np.int32)
        np.maximum.at(max_depths, slots, depth[block.receivers[edges]])
        yield Pack(origin, "deepest", max_depths)


def _ring_entries(bits: int, block: Block, mail: Mail) -> dict:
    register, rank = (
        column.astype(np.int32) for column in _hash_to_registers(block.users, bits)
    )
    return {"depth": mail.read(KEPT, np.int32), "register": register, "rank": rank}


def _hash_to_registers(users: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each user to a register (the low bits) and a rank (the position of the next set bit)."""
    hashes = xxhash64(users).view(np.uint64)
    high_bits = hashes >> bits | 2**62
    return (hashes & 2**bits - 1).astype(np.int64), np.bitwise_count(
        high_bits ^ (high_bits - 1)
    )


def _entries_above_floors(
    balls: _Balls, indices: np.ndarray, floors: np.ndarray, depths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slot, register, rank) where sketches at ``indices`` exceed the floors at ``depths``."""
    for slot, entry_idx in members_at(balls.starts, indices):
        register = balls.registers[entry_idx]
        rank = balls.ranks[entry_idx]
        above_floor = rank > floors[depths[slot], register]
        yield slot[above_floor], register[above_floor], rank[above_floor]


def _sizes(
    weight_sum: np.ndarray, num_empty: np.ndarray, num_registers: int
) -> np.ndarray:
    """Estimate cardinalities following Ertl (2017), which is unbiased for small and large sets."""
    empty_ratio = num_empty / num_registers
    sigma = empty_ratio + sum(
        empty_ratio ** (2**k) * 2 ** (k - 1) for k in range(1, 32)
    )
    return np.rint(
        num_registers**2 / (2 * log(2)) / (num_registers * sigma + weight_sum)
    ).astype(np.int64)
