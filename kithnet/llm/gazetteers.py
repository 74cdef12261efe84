"""Built-in and custom gazetteers (word lists) for the PII labelers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithnet.llm import tasks, texts
from kithnet.llm.shards import ShardedTable, write_sharded
from kithnet.llm.word_lists import DEFAULT_WORD_LISTS


@dataclass(frozen=True)
class Gazetteers:
    """The built-in word lists, extended with optional custom entries in ``added``."""

    added: ShardedTable | None = None

    def lists(self, name: str, *words: str) -> bool:
        """Return whether the gazetteer ``name`` contains any of the lowercase ``words``."""
        if not DEFAULT_WORD_LISTS[name].isdisjoint(words):
            return True
        return self.added is not None and any(
            _is_custom_entry(self.added, name, word) for word in words
        )


def load_gazetteers(entries: DataFrame) -> Gazetteers:
    """Combine ``word_lists.DEFAULT_WORD_LISTS`` with any number of custom ``(list, word)`` rows.

    Words are case-insensitive. Rows with a null are dropped; an unknown list raises ``ValueError``.
    """
    entries = entries.select("list", "word").dropna()
    if unknown := entries.filter(~entries["list"].isin(*DEFAULT_WORD_LISTS)).first():
        raise ValueError(
            f"no gazetteer is named {unknown['list']!r}; there are {sorted(DEFAULT_WORD_LISTS)}"
        )

    def hash_entries(chunk: pa.RecordBatch) -> tasks.Columns:
        pairs = zip(texts.to_strings(chunk["list"]), texts.to_strings(chunk["word"]))
        keys = b"".join(_key(name, word.lower()) for name, word in pairs)
        return np.frombuffer(keys, "<i8"), np.ones(len(chunk))

    keys = tasks.map_chunks(
        entries, hash_entries, "key bigint, listed double", sized_by="word"
    )
    return Gazetteers(write_sharded(keys.distinct(), at_most=entries.count()))


def _key(name: str, word: str) -> bytes:
    return blake2b(f"{name} {word}".encode(), digest_size=8).digest()


@lru_cache(maxsize=2**17)
def _is_custom_entry(table: ShardedTable, name: str, word: str) -> bool:
    return bool(table.get(np.frombuffer(_key(name, word), "<u8")).any())
