"""Vectorized suffix array construction using the difference cover {1, 2} modulo 3.

Implements the DC3 algorithm of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006).
"""

from __future__ import annotations

import numpy as np

from kithnet.llm import arrays


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. ``symbols`` are positive 31-bit integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, size + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sample triples. If the last mod-1 triple has no padding, an empty sentinel follows
    # it so that suffix comparisons in the reduced string never continue into the mod-2 ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(arrays.changes(triples[order]))

    # Recurse on the triple ranks unless they are already unique.
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = suffix_array(ranks)
    sample = sample[order]
    return _merge_nonsample_suffixes(text, pairs, sample[sample < size], size)


def _merge_nonsample_suffixes(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted ``sample``.

    Skipping one or two symbols puts both compared suffixes in the sample, whose ranks break ties.
    """
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * (size + 1) + rank[positions + 1]

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * (size + 1) + rank[positions + 2]

    nonsample = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(nonsample)
    )
    insert_positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(nonsample)
    )
    return np.insert(sample, insert_positions, nonsample)


def starts_new_prefix(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag the sorted ``suffixes`` whose first ``length`` bytes differ from the previous one's."""
    uint64_view = arrays.sliding_uint64_view(data)
    differs = np.zeros(len(suffixes), bool)
    for offset in range(0, length, 8):
        block = (
            uint64_view[suffixes + offset]
            & arrays.BYTE_PREFIX_MASKS[min(length - offset, 8)]
        )
        differs |= arrays.changes(block)
    return differs
