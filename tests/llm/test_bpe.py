"""Test that the BPE transducer matches tiktoken and that decoding round-trips any text."""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithnet.llm import bpe, queries
from kithnet.llm.transducer import ID_TYPE, Transducer
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    collect_and_check_columns,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    reference = tiktoken.Encoding(
        "own",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        reference.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text("aabn e'st\n-=0é字", max_size=80))
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    assert tokenizer.encode(text) == expected_ids(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_encoding_matches_tiktoken_for_all_code_points(tokenizer, expected_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 2**16):
        text = "".join(f" {c}'s {c} " for c in characters[start : start + 2**16])
        assert tokenizer.encode(text) == expected_ids(text)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    ranks = {bytes([byte]): byte for byte in range(256)}
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    actual = "".join(bpe.Tokenizer(ranks, pattern)._pieces(text))
    assert actual == reference.decode(reference.encode_ordinary(text))


def test_lookahead_and_memory_stay_bounded_on_long_pieces(tokenizer, expected_ids):
    transducer = Transducer(tokenizer.ranks, max_arcs=500)
    for piece in (
        "a" * 5000,
        "." * 5000,
        "ab" * 2500,
        generate_text(1, 1000).replace(" ", ""),
    ):
        assert transducer.encode(pa.array([piece])).to_pylist() == [expected_ids(piece)]
        assert transducer.lookahead <= 3 * max(map(len, tokenizer.ranks))


@settings(deadline=None)
@given(data=st.binary(max_size=12) | st.text(max_size=6).map(str.encode))
def test_bytewise_streaming_decode_matches_utf8_codec(tokenizer, data):
    decoder = tokenizer.stream_decoder()
    parts = [decoder.feed(np.array([tokenizer.ranks[bytes([byte])]])) for byte in data]
    assert "".join(parts) + decoder.finish() == codecs.decode(data, errors="replace")


def test_stream_decoder_emits_multibyte_character_on_last_byte(tokenizer):
    decoder = tokenizer.stream_decoder()
    ids = [tokenizer.ranks[bytes([byte])] for byte in "🙂".encode()] + [10**6]
    assert [decoder.feed(np.array([token])) for token in ids] == [
        "",
        "",
        "",
        "🙂",
        "\ufffd",
    ]


def test_in_vocabulary_piece_is_encoded_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    ids = np.frombuffer(bpe.Tokenizer(ranks).encode("abc abc"), ID_TYPE)
    assert ids.tolist() == [256, *b" abc"]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, tokenizer, expected_ids, rows):
    encoded_df = bpe.encode_texts(
        make_documents_df(spark, rows).selectExpr("*", "'old' N_TOKENS"), tokenizer
    )
    result = collect_and_check_columns(bpe.decode_tokens(encoded_df, tokenizer))
    assert len(result) == len(rows)
    for row in result:
        assert row["token_ids"] == expected_ids(row["text"])
        assert (4 * row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            row["text"] or "",
        )


def test_query_digests_match_tiktoken(spark, small_dir, expected_ids):
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, small_dir).collect())
    ) == sorted(
        (row["doc_id"], len(ids) // 4, sha256(ids), sha256(row["text"]))
        for row in table(small_dir, "documents")
        for ids in [expected_ids(row["text"])]
    )
