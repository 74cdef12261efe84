"""Mix data sources according to target weights, using only DataFrame operations.

Capped water-filling converts the weights into a target word count per source. Each document is
repeated once per full epoch of its source, and the remaining partial epoch is sampled in seeded
hash order. The sampling cutoff is found from histograms, so no source is ever sorted or collected,
and neither the sources nor the texts are moved to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithnet.llm.texts import WORD_PATTERN
from kithnet.plans.skew import skew_join, unique_column_name
from kithnet.plans.staging import materialize, materialize_measured

_DRAW_BITS = 60
_BITS_PER_PASS = 12

# Null-safe join key, so that a null source is treated like any other source.
_SOURCE_KEY = "ifnull(concat('+', string(source)), '')"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, null last."""
    sort_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(
        partitioned.withColumn("part", F.spark_partition_id()), "sources"
    )
    offsets = (
        sources.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (index % len(cycle)).cast("int")
    ]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    The targets sum to ``share`` of the total word count, unless every weighted source first hits
    its cap of ``max_epochs`` times its size. Each source's sampled word count is within half a
    document of its target. The mix is deterministic for a given ``seed``, regardless of partitioning.

    ``weights`` has columns ``(source, weight)``; sources without a positive weight are excluded
    from the mix. Null is treated as a separate source. Null and empty texts have size 0. Rows with
    the same source, ``doc_id`` (including null) and text are all counted but sampled as a single
    document, so they get the same number of copies. Long texts are counted in full and never
    truncated. Empty input produces empty output.
    """
    size, draw = _size_and_sample_key(seed)
    sizes = docs.select("source", size.alias("size"), draw.alias("draw"))
    _, sources = _plan_sources(sizes, weights, share, max_epochs)
    return _with_copies(docs, sources, size, draw)


def build_mix_manifest(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`plan_mix`, but keep only ``doc_id`` and ``source`` from the input columns.

    This scans each text only once, and is sufficient for a loader that fetches texts by id.
    """
    size, draw = _size_and_sample_key(seed)
    sizes = docs.select("doc_id", "source", size.alias("size"), draw.alias("draw"))
    sizes, sources = _plan_sources(sizes, weights, share, max_epochs)
    return _with_copies(sizes, sources, F.col("size"), F.col("draw")).drop("draw")


def repeat_documents(mix_plan: DataFrame) -> DataFrame:
    """Explode each row from :func:`plan_mix` into ``copies`` rows with a 1-based ``epoch``."""
    return mix_plan.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def _size_and_sample_key(seed: int) -> tuple[Column, Column]:
    """Return expressions for a document's word count and seeded sampling hash (``draw``)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return size, F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _plan_sources(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``sizes`` and compute each source's target, full epochs and sampling cutoff."""
    if share < 0 or max_epochs <= 0:
        raise ValueError("share can't be negative and max_epochs must be positive")
    sizes = materialize(sizes, "sizes")
    keyed = sizes.selectExpr(f"{_SOURCE_KEY} AS key", "size", "draw")
    return sizes, _with_sampling_cutoffs(
        _water_fill(keyed, weights, share, max_epochs), keyed
    )


def _with_copies(
    docs: DataFrame, sources: DataFrame, size: Column, draw: Column
) -> DataFrame:
    join_key = unique_column_name(docs, "key")
    plan_column = unique_column_name(docs, "plan")
    plans = sources.select(
        F.col("key").alias(join_key), F.struct(*sources.columns[1:]).alias(plan_column)
    )
    joined = skew_join(
        docs.withColumn(join_key, F.expr(_SOURCE_KEY)),
        materialize(plans, "mix"),
        join_key,
    )
    source_plan = F.col(plan_column)
    new_columns = {
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"] + (draw < source_plan["cut"]).cast("bigint"),
    }
    return (
        joined.withColumns(new_columns)
        .withColumn("taken", F.expr("size * copies"))
        .drop(join_key, plan_column)
    )


def _water_fill(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources by capped water-filling.

    Returns ``(key, source_size, target, epochs, rest)``, where ``rest`` is the number of words
    still needed after the full epochs.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(f"{_SOURCE_KEY} AS key"))
        .agg(F.expr("double(max(weight)) AS weight"))
    )
    sources = sizes.groupBy("key").agg(F.expr("sum(size) AS source_size"))
    sources = materialize(
        sources.join(weights, "key", "left").fillna({"weight": 0.0}), "sources"
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")

    # The water level is the number of words per unit of weight. Capping a source can only raise
    # it, so every iteration except the last caps at least one more source.
    level, previous_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            break
        level = max(level, remaining_words / uncapped_weight)
        previous_n_capped = n_capped

    return (
        sources.select(
            "key", "source_size", F.least(cap, weight * level).alias("target")
        )
        .withColumn(
            "epochs", F.expr("ifnull(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _with_sampling_cutoffs(sources: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``cut``, chosen so that documents with ``draw < cut`` total closest to ``rest`` words.

    Each pass splits the hash range containing the cutoff into 4,096 bins and keeps the bin where
    the cumulative word count reaches ``rest``, until that bin contains a single hash value.
    """
    active_bins = sources.filter("rest > 0").selectExpr("key", "0L AS bin", "rest")
    for shift in range(_DRAW_BITS, 0, -_BITS_PER_PASS):
        binned = sizes.withColumn("bin", _leading_bits(shift))
        bin_window = Window.partitionBy("key").orderBy("bin")
        cutoff_bins = (
            skew_join(
                binned,
                active_bins.select("key", "bin", "rest"),
                ["key", "bin"],
                "inner",
            )
            .groupBy("key", "rest", _leading_bits(shift - _BITS_PER_PASS).alias("bin"))
            .agg(
                *map(
                    F.expr,
                    ["sum(size) AS words", "min(draw) AS low", "max(draw) AS high"],
                )
            )
            .withColumn(
                "rest",
                F.col("rest") - (F.sum("words").over(bin_window) - F.col("words")),
            )
            .filter("rest > 0 AND rest <= words")
        )
        active_bins, metrics = materialize_measured(
            cutoff_bins, "cuts", wide="count_if(low < high)"
        )
        if not metrics["wide"]:
            break
    cutoffs = active_bins.selectExpr("key", "low + int(2 * rest >= words) AS cut")
    return sources.join(cutoffs, "key", "left").fillna({"cut": 0})


def _leading_bits(shift: int) -> Column:
    return F.shiftright("draw", shift)
