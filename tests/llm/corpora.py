"""Small test corpora. All text, including insults and personal details, is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "found",
    "key",
    "plan",
    "text_hash",
    "place",
    "row",
    "label",
    "salt",
    "0",
    "a.b",
]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, extreme ids and very long text."""
    passage = generate_text(1, 60)
    return [
        (-(2**63), "ünï cödé 字 🙂 " + generate_text(2, 30)),
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, passage),
        (7, passage),
        (7, passage),
        (8, generate_text(3, 40)),
        (8, generate_text(4, 40) + "\n" + generate_text(3, 40)),
        (9, f"{generate_text(5, 9)}\t{passage}\r\n{generate_text(6, 9)}"),
        (10, "ab " * 3000),
        (11, "ab " * 2000 + "\x00\x1c\x85\xa0"),
        (12, generate_text(7, 200_000)),
        (None, passage),
        (None, None),
        (2**63 - 1, "ünï cödé 字 🙂 " + generate_text(2, 30)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, adding ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    conflicting_exprs = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .selectExpr("*", *conflicting_exprs)
    )


def collect_and_check_columns(result: DataFrame) -> list[dict]:
    """Collect an operator's result and assert that ``CONFLICTING_COLUMNS`` were preserved."""
    rows = result.toArrow().to_pylist()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def count_by_columns(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.sql(sql).fetchall())


def collect_by_doc_id(result: DataFrame) -> dict[int, dict]:
    rows = result.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
