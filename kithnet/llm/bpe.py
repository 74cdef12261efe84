"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each document's token ids are stored as one binary value of little-endian unsigned 32-bit integers,
the layout that training data loaders memory-map. Rows are processed independently, so duplicate
rows get identical results and empty input gives empty output. Null and empty texts both encode to
zero tokens.
"""

from __future__ import annotations

import base64
import sys
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kithnet.llm import arrays, tasks, texts, unicode_classes
from kithnet.llm.transducer import ID_TYPE, StreamDecoder, Transducer

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_BATCH_SIZE = 4096
_ENCODED_SCHEMA = "token_ids binary, n_tokens bigint"


@dataclass
class Tokenizer:
    """A BPE tokenizer defined by token ranks (also used as ids) and a pre-tokenization pattern.

    Each match of the pattern is a piece that is encoded independently. ``stand_ins`` substitutes
    some characters during matching, which pins the pattern's letter and number classes to one
    Unicode version. Each Python worker builds its own transducer and caches it across tasks.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    stand_ins: dict[int, str] = field(
        default_factory=unicode_classes.stand_ins, repr=False
    )

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    def __reduce__(self):
        return Tokenizer, (self.ranks, self.pattern, self.stand_ins)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a vocabulary of ``<base64 token> <rank>`` lines. Executors don't need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0].as_py()

    def encode_all(self, strings: list[str]) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct piece only once."""
        pretokenized = list(map(self._pieces, strings))
        pieces, bounds = arrays.from_lists(
            pa.array(pretokenized, pa.large_list(pa.large_binary()))
        )
        pieces = pieces.dictionary_encode()

        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens).view(
            pa.binary(ID_TYPE.itemsize)
        )
        ids = pc.coalesce(
            vocab_ids.cast(pa.large_binary()),
            self._transducer.encode(pieces.dictionary),
        )
        data, piece_bounds = arrays.from_binary(ids.take(pieces.indices))
        return arrays.to_binary(data, piece_bounds[bounds])

    def decode(self, packed_ids: bytes) -> str:
        return self.decode_all(pa.array([packed_ids]))[0]

    def decode_all(self, column: pa.Array) -> list[str]:
        """Decode a column of packed token ids to text, reusing one streaming decoder."""
        decoder, decoded = self.stream_decoder(), []
        for packed_ids in column.to_pylist():
            ids = np.frombuffer(packed_ids or b"", ID_TYPE)
            batches = (
                ids[i : i + _DECODE_BATCH_SIZE]
                for i in range(0, len(ids), _DECODE_BATCH_SIZE)
            )
            decoded.append("".join(map(decoder.feed, batches)) + decoder.finish())
        return decoded

    def stream_decoder(self) -> StreamDecoder:
        """Create a streaming decoder that emits U+FFFD for unknown token ids."""
        tokens = pa.concat_arrays([self._tokens, pa.nulls(1, self._tokens.type)])
        return StreamDecoder(*arrays.from_binary(tokens.fill_null("\ufffd".encode())))

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not self._has_stand_in.take(texts.code_points(text)).any():
            return self._splitter.findall(text, concurrent=False)
        matches = self._splitter.finditer(text.translate(self.stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    @cached_property
    def _has_stand_in(self) -> np.ndarray:
        return np.isin(np.arange(sys.maxunicode + 1), list(self.stand_ins))

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each ``text``, with no truncation or special tokens."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return tasks.add_computed_columns(
        docs, lambda text: _encode(tokenizer_bc.value, text), _ENCODED_SCHEMA
    )


def decode_tokens(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null ids decode to an empty string."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(token_ids: pa.Array) -> tasks.Columns:
        return [tokenizer_bc.value.decode_all(token_ids)]

    return tasks.add_computed_columns(encoded, decode, "decoded string", ["token_ids"])


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_tokens`, using one Python worker per task."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(text: pa.Array) -> tasks.Columns:
        # Duplicates from source mixing are adjacent, so deduplicate the batch to process them once.
        distinct = text.fill_null("").dictionary_encode()
        token_ids, counts = _encode(tokenizer_bc.value, distinct.dictionary)
        decoded = pa.array(tokenizer_bc.value.decode_all(token_ids), pa.large_string())
        return [
            column.take(distinct.indices) for column in (token_ids, counts, decoded)
        ]

    return tasks.add_computed_columns(
        docs, encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
    )


def _encode(tokenizer: Tokenizer, column: pa.Array) -> tuple[pa.Array, pa.Array]:
    token_ids = tokenizer.encode_all(texts.to_strings(column))
    return token_ids, pc.divide(pc.binary_length(token_ids), ID_TYPE.itemsize)
