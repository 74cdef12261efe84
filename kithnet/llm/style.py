"""Extract language-independent writing style features from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kithnet.llm import arrays, texts

WORD_BUCKETS = 96

_CHAR_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASSES = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if byte in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_SHORT_WORD, _LONG_WORD = 3, 20

NUM_STYLE_FEATURES = 1 + len(_CHAR_CLASSES) + len(_REPEAT_NGRAM_SIZES) + 7


def extract_features(column: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Each has ``NUM_STYLE_FEATURES`` style features, then ``WORD_BUCKETS`` hashed word features.
    """
    words = texts.words(column)
    text_idx = arrays.parent_indices(words.bounds)
    word_lengths = words.ends - words.starts
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return arrays.sums(values, words.bounds) * inv_word_counts

    def duplicate_ngram_rate(width: int) -> np.ndarray:
        word_idx, bounds = words.windows(width)
        keys = arrays.rolling_hashes(words.hashes, width)[word_idx] + text_idx[
            word_idx
        ].view(np.uint64)
        distinct_counts = np.bincount(
            text_idx[word_idx[arrays.factorize(keys)[1]]], minlength=len(column)
        )
        return (np.diff(bounds) - distinct_counts) * inv_word_counts

    bucket_ids = (words.hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    bucket_freqs = (
        _row_histograms(text_idx, bucket_ids, len(column), WORD_BUCKETS)
        * inv_word_counts[:, None]
    )
    first_bytes = words.data[words.starts]
    return np.column_stack(
        [
            np.sqrt(_char_class_fractions(column)),
            *map(duplicate_ngram_rate, _REPEAT_NGRAM_SIZES),
            np.log1p(words.counts),
            np.log1p(mean_per_text(word_lengths)),
            mean_per_text(word_lengths <= _SHORT_WORD),
            mean_per_text(word_lengths >= _LONG_WORD),
            mean_per_text((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
            mean_per_text(words.data[words.ends - 1] == ord(".")),
            bucket_freqs.max(1),
            np.sqrt(bucket_freqs),
        ]
    ).astype(np.float32)


def _char_class_fractions(column: pa.Array) -> np.ndarray:
    data, bounds = arrays.from_binary(column)
    counts = _row_histograms(
        arrays.parent_indices(bounds),
        _BYTE_CLASSES[data],
        len(column),
        1 + len(_CHAR_CLASSES),
    )
    return counts / np.maximum(np.diff(bounds), 1)[:, None]


def _row_histograms(
    row_idx: np.ndarray, bin_idx: np.ndarray, num_rows: int, values: int
) -> np.ndarray:
    return np.bincount(row_idx * values + bin_idx, minlength=num_rows * values).reshape(
        num_rows, values
    )
