"""Interpolated Kneser-Ney character language models, stored as sorted arrays of n-gram hashes.

An n-gram is a row of code points. Estimation follows Chen and Goodman, "An Empirical Study
of Smoothing Techniques for Language Modeling" (1998), with one discount per order. Spark derives
the lower orders from the full counts, and executors store them as :mod:`~kithnet.llm.shards`.
Only the discount statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm import arrays, tasks
from kithnet.llm.shards import ShardedTable, write_sharded
from kithnet.plans.staging import materialize

ALPHABET_SIZE = 0x110000

UnpackFn = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class KneserNey:
    """A model stored in the shared ``entries`` table, with its keys namespaced by ``seed``.

    An n-gram entry stores its count. A context entry stores the total count and the number of
    distinct characters that follow the context.
    """

    entries: ShardedTable
    seed: int
    discounts: tuple[float, ...]

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        seed = np.full(1, self.seed)
        order = len(self.discounts)
        keys = np.array(
            [
                _ngram_and_context_keys(grams[:, -width:], seed)
                for width in range(1, order + 1)
            ]
        )
        # Look up all orders in one batch, deduplicating keys since many rows share short n-grams.
        codes, unique_indices = arrays.factorize(keys.ravel())
        counts, successor_counts = self.entries.get(keys.ravel()[unique_indices]).T
        probs = np.full(len(grams), 1 / ALPHABET_SIZE)
        for (gram, context), discount in zip(codes.reshape(keys.shape), self.discounts):
            mass = (
                np.maximum(counts[gram] - discount, 0)
                + discount * successor_counts[context] * probs
            )
            np.divide(mass, counts[context], out=probs, where=counts[context] > 0)
        return probs


def estimate_models(counts: DataFrame, unpack: UnpackFn) -> dict[str, KneserNey]:
    """Estimate models, sorted by name, from distinct ``(model, gram)`` rows with counts ``n``.

    ``unpack`` converts ``gram`` values into rows of characters, all of the highest order.
    """
    seeded = counts.filter("n > 0").withColumn("seed", F.xxhash64("model"))
    suffixes = tasks.map_partitions(
        seeded,
        partial(_expand_ngram_suffixes, unpack=unpack),
        "model string, width int, context bigint, key bigint, longer bigint, n bigint",
    )
    grams = (
        suffixes.repartition("key")
        .distinct()
        .groupBy("model", "width", "context", "key")
        .agg(F.sum("n").alias("n"))
    )
    grams = materialize(grams, "orders")
    order_stats = grams.groupBy("model", F.xxhash64("model"), "width").agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(n = 1) once"),
        F.expr("count_if(n = 2) twice"),
    )
    order_stats = sorted(order_stats.collect())

    contexts = grams.groupBy("context").agg(F.sum("n"), F.count("*"))
    entries = grams.selectExpr("key", "n", "0L AS followers").union(contexts)
    table = write_sharded(entries, at_most=2 * sum(row["size"] for row in order_stats))
    return {
        name: KneserNey(
            table,
            seed,
            tuple(estimate_discount(row.once, row.twice) for row in model_stats),
        )
        for (name, seed), model_stats in groupby(order_stats, lambda row: row[:2])
    }


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate an order's discount from its ``n1`` n-grams with count 1 and ``n2`` with count 2."""
    return float(np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9))


def _expand_ngram_suffixes(
    batches: Iterator[pa.RecordBatch], unpack: UnpackFn
) -> Iterator[tasks.Columns]:
    """Yield n-grams with their counts, then their suffixes for computing continuation counts.

    Each suffix counts once per distinct ``longer`` n-gram that extends it.
    """
    for batch in batches:
        grams, seeds = unpack(batch["gram"]), batch["seed"].to_numpy()
        indices, counts, parent_keys = (
            np.arange(len(grams)),
            batch["n"],
            np.zeros(len(grams), np.int64),
        )
        for width in range(grams.shape[1], 0, -1):
            keys, contexts = (
                hashes.view(np.int64)
                for hashes in _ngram_and_context_keys(
                    grams[indices, -width:], seeds[indices]
                )
            )
            yield batch["model"].take(indices), np.full(
                len(indices), width
            ), contexts, keys, parent_keys, counts
            unique_indices = arrays.factorize(keys)[1]
            indices, counts, parent_keys = (
                indices[unique_indices],
                np.ones_like(unique_indices),
                keys[unique_indices],
            )


def _ngram_and_context_keys(
    grams: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams and their contexts. Context keys use a sentinel as the last character."""
    hashes = seeds.view(np.uint64) * arrays.GOLDEN_GAMMA + np.zeros(
        len(grams), np.uint64
    )
    for column in grams.T[:-1]:
        hashes = (hashes + column) * arrays.GOLDEN_GAMMA
    return arrays.mix64(hashes + grams[:, -1]), arrays.mix64(hashes + ALPHABET_SIZE)
