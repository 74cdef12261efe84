"""Command-line entry point: ``python -m kithnet.llm <query> DATA_DIR OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from kithnet.llm import queries
from kithnet.session import build_session
from kithnet.sources.folders import publish_folder

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "tokens": queries.bpe_round_trip,
    "quality": queries.quality_verdicts,
    "mix": queries.source_mix,
    "repeated-words": queries.repeated_passages,
    "near-duplicates": queries.near_duplicate_groups,
    "repeated-bytes": queries.repeated_byte_strings,
    "languages": queries.language_predictions,
    "neighbours": queries.nearest_vectors,
    "personal-data": queries.personal_data,
    "source-divergence": queries.source_divergence,
    "quality-scores": queries.quality_scores,
    "collocations": queries.top_collocations,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a data directory and publish its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="kithnet.llm", description="Reports on a text corpus."
    )
    parser.add_argument("query", choices=COMMANDS)
    parser.add_argument("data_dir", help="folder of the corpus's Parquet tables")
    parser.add_argument("output_path", help="folder to write")
    args = parser.parse_args(argv)
    spark = build_session()
    with publish_folder(spark, args.output_path) as staging_path:
        COMMANDS[args.query](spark, args.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
