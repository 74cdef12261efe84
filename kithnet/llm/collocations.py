"""Collocation mining: find frequent phrases whose parts rarely occur separately.

Splitting a phrase with count ``a`` gives left and right parts with counts ``l`` and ``r``. A split
scores ``a * a / (l * r)`` in millionths, rounded down, and a phrase's score is the minimum over its
splits. Counts come from :mod:`kithnet.llm.phrases`; every subphrase of a frequent phrase is also
frequent.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithnet.llm.phrases import PhraseCounts, count_phrases
from kithnet.plans.ranking import top_rows_per_group
from kithnet.plans.skew import skew_join
from kithnet.plans.staging import materialize, materialize_measured

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    k: int = 2000,
) -> DataFrame:
    """Return the top ``k`` collocations per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    Phrases are ranked by score, then count, then UTF-8 byte order. Texts are never truncated. A
    null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows are each counted,
    other columns are ignored, and empty input gives empty output.
    """
    counts = count_phrases(docs, max_words, min_count)
    scored, stats = materialize_measured(
        score_phrases(counts, nested_percent), "scored", phrases="count(*)"
    )
    # Rank within salted buckets first so that a dominant language doesn't overload one task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(1 + isqrt(stats["phrases"] // max(k, 1))))
    partial_top_k = top_rows_per_group(
        scored.withColumn("share", salt), ["lang", "share"], order, k
    )
    top_k = top_rows_per_group(partial_top_k, ["lang"], order, k).join(
        counts.totals, "lang"
    )
    return top_k.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: PhraseCounts, nested_percent: int = 50) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, score)`` for multi-word phrases, using exact integer math.

    Ties for the lowest-scoring split go to the leftmost one. A phrase is dropped if any single
    longer phrase containing it has at least ``nested_percent`` percent of its count.
    """
    candidates = counts.phrases.filter("width > 1").withColumn(
        "words", F.split("phrase", " ")
    )
    max_superphrase_counts = (
        candidates.filter("width > 2")
        .selectExpr("*", "explode(sequence(2, width - 1)) AS taken")
        .selectExpr("*", "explode(sequence(1, width - taken + 1)) AS at")
        .groupBy("lang", F.expr(f"{_subphrase_sql('at', 'taken')} AS phrase"))
        .agg(F.max("count").alias("host"))
    )
    non_nested = candidates.join(
        max_superphrase_counts, ["lang", "phrase"], "left"
    ).filter(
        f"host IS NULL OR 100 * {_cast_decimal_sql('host')} < {nested_percent} * {_cast_decimal_sql('count')}"
    )
    parts = non_nested.selectExpr(
        "*", "explode(sequence(1, width - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "cut",
        f"stack(2, true, {_subphrase_sql('1', 'cut')}, false, {_subphrase_sql('cut + 1', 'width')}) AS (first, part)",
    )
    frequencies = counts.phrases.selectExpr("lang", "phrase AS part", "count")
    return (
        skew_join(materialize(parts, "parts"), frequencies, ["lang", "part"], "inner")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.expr("max(if(first, count, 0)) AS l"),
            F.expr("max(if(first, 0, count)) AS r"),
        )
        .withColumn(
            "score",
            F.expr(
                f"({SCORE_SCALE} * {_cast_decimal_sql('a')} * a) div ({_cast_decimal_sql('l')} * r)"
            ),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.expr("min(struct(score, cut, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _subphrase_sql(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _cast_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS decimal(38, 0))"
