"""Queries that run each corpus operator on a data directory with production parameters."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.llm import (
    bpe,
    collocations,
    divergence,
    jaccard,
    language,
    mixing,
    neighbours,
    pii,
    preferences,
    quality,
    substrings,
    suffixes,
    toxicity,
)
from kithnet.llm.pii_patterns import BASE_KINDS
from kithnet.plans.staging import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Each public SQL constant is the DuckDB reference implementation of the query above it.
_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_holdout = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    scored_docs = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels), threshold=0.7
    )
    return scored_docs.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, multilingual_tokenizer()).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted text and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    manifest = mixing.build_mix_manifest(
        docs, mixing.assign_cyclic_weights(docs), share=1.0, max_epochs=3
    )
    return manifest.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return per-document counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_words(docs, window=13).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = f"""
    WITH split AS (
        SELECT doc_id, {_WORDS_SQL} AS words FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), passages AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
        FROM places
    ), repeats AS (
        SELECT *, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen
        FROM passages
    ), judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    clusters = jaccard.cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents
    ), split AS (
        SELECT doc_id, {_WORDS_SQL} AS words FROM lowered WHERE len(words) > 0
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([words[n : n + 3] FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM split
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other, a.size
        FROM sized a JOIN sized b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached AS (
        FROM links
        UNION SELECT r.doc_id, l.other, r.size FROM reached r JOIN links l ON l.doc_id = r.other
    )
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles,
           coalesce(min(other), doc_id) AS component_id
    FROM documents LEFT JOIN reached USING (doc_id) GROUP BY doc_id
"""


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte strings seen in earlier documents; return per-document counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_bytes(docs, min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    models = language.fit_language_models(docs.filter("NOT held_out"))
    predictions = language.identify_languages(
        docs.select("doc_id", "held_out", "text"), models
    )
    return predictions.drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a digest of the base spans, plus all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    votes = materialize(pii.vote_on_spans(docs).drop("text"), "votes")
    return pii.classify_candidates(votes, pii.fit_on_votes(votes)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary distances between sources and each one's top 50 overrepresented terms."""
    docs = read_table(spark, data_dir, "documents")
    return divergence.audit_sources(docs, min_documents=30, smoothing=5, k=50)


SOURCE_DIVERGENCE_SQL = rf"""
    WITH named AS (
        SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               {_LOWERCASE_TEXT_SQL} AS text
        FROM documents
    ), uses AS (
        SELECT doc_id, lang, source,
               unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM named
    ), kept AS (
        SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
    ), sources AS (
        SELECT DISTINCT lang, source FROM named
    ), counts AS (
        SELECT lang, source, term, count(doc_id)::HUGEINT AS n
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
    ), shares AS (
        SELECT *, 5 * count(*) OVER own AS prior,
               1 + 1000000000 * (n + 5) // (sum(n) OVER own + prior) AS p,
               1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
                   // (sum(n) OVER (PARTITION BY lang) + prior) AS q
        FROM counts WINDOW own AS (PARTITION BY lang, source)
    ), distances AS (
        SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
    ), pairs AS (
        SELECT lang, a.source, b.source AS item
        FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    ), parts AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
        FROM pairs LEFT JOIN distances USING (lang, source, item)
        UNION ALL
        SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
    )
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT
                  AS rank
    FROM parts QUALIFY part = 'pair' OR rank <= 50
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from ranker training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_holdout = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    ranker = preferences.fit_ranker(docs, preferences.preferences_from_labels(labels))
    scored_docs = materialize(
        preferences.add_strength_scores(docs, ranker).drop("text"), "strengths"
    )
    cutoff = preferences.cutoff_at_quantile(
        scored_docs, preferences.fit_drop_fraction(scored_docs, labels)
    )
    predictions = preferences.classify(scored_docs, cutoff, threshold=0.3)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted", "strength"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations by association score."""
    docs = read_table(spark, data_dir, "documents")
    return collocations.mine_collocations(
        docs, max_words=3, min_count=10, nested_percent=50, k=2000
    )


TOP_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    ), split AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3]) AS width
        FROM pieces
    ), grams AS (
        SELECT lang, width,
               unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS words
        FROM split
    ), counts AS MATERIALIZED (
        SELECT lang, width, words, count(*) AS f FROM grams GROUP BY ALL
    ), candidates AS (
        FROM counts WHERE width > 1 AND f >= 10
    ), nested AS (
        SELECT lang, f, unnest([words[1:2], words[2:3]]) AS words FROM candidates WHERE width = 3
    ), cuts AS (
        SELECT c.*, unnest(range(1, width)) AS k
        FROM candidates c
        ANTI JOIN nested n ON n.lang = c.lang AND n.words = c.words AND 100 * n.f >= 50 * c.f
    ), scored AS (
        SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r,
               (1000000::HUGEINT * c.f * c.f // (x.f::HUGEINT * y.f))::BIGINT AS score
        FROM cuts c
        JOIN counts x ON x.lang = c.lang AND x.words = c.words[1:k]
        JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
    ), totals AS (
        SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE width = 1 GROUP BY lang
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
