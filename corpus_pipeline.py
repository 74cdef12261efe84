"""Training data pipeline: toxicity filtering, deduplication, PII redaction, mixing, tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithnet.llm import bpe, jaccard, mixing, pii, toxicity
from kithnet.llm.queries import multilingual_tokenizer, read_table
from kithnet.plans.skew import unique_column_name
from kithnet.plans.staging import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7, using a model fit on the labelled data in ``sf_dir``.

    Long texts are not truncated, and a single toxic passage is enough to drop one. Null and empty
    texts are kept, and duplicate rows are either all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity_model(
        training_docs, read_table(spark, sf_dir, "labels")
    )
    scored = toxicity.score_toxicity(
        _pack_passthrough_columns(docs), model, threshold=0.7
    )
    return _unpack_passthrough_columns(scored.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the smallest id.

    Long texts are compared on all their shingles. Null texts and texts with no words never match,
    but rows with the same ``doc_id`` and ``text`` are still reduced to one.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if present.

    Spans with probability >= 0.5 are redacted. Long texts are scanned in full, null and empty
    texts are unchanged, and duplicate rows are redacted identically.
    """
    span_votes = materialize(
        pii.vote_on_spans(_pack_passthrough_columns(docs)), "votes"
    )
    redacted = _unpack_passthrough_columns(
        pii.redact_voted(span_votes, pii.fit_on_votes(span_votes))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to weight the sources 1, 2, 3, 1, ... by word count.

    Long texts are never split, and null and empty texts count as 0 words. A null source is
    treated as a separate source, and duplicate rows get the same number of copies.
    """
    packed = _pack_passthrough_columns(docs, "doc_id", "source")
    mix_plan = mixing.plan_mix(
        packed, mixing.assign_cyclic_weights(docs), share=1.0, max_epochs=3
    )
    return _unpack_passthrough_columns(mixing.repeat_documents(mix_plan))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Input columns that collide with these names are kept and renamed by adding underscores. Long
    texts are not truncated, null and empty texts have no tokens, and duplicates encode identically.
    """
    token_columns = ["token_ids", "n_tokens", "lossless"]
    packed = _pack_passthrough_columns(
        docs.withColumnsRenamed(
            {name: unique_column_name(docs, name) for name in token_columns}
        )
    )
    encoded = bpe.round_trip(packed, multilingual_tokenizer())
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return (
        encoded.withColumn("lossless", lossless)
        .select("row.*", *token_columns)
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and ``required_columns``; nest the rest in a struct to avoid name clashes."""
    return docs.select(
        "text",
        *required_columns,
        F.struct("*").withField("text", F.lit(0)).alias("row"),
    )


def _unpack_passthrough_columns(packed: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    return packed.select(row.alias("row")).select("row.*")
