"""Word usage statistics for labelled texts, as counts and bitmasks that merge across batches."""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

from stockloom.llm.kernels.abuse import split_quotations

# `toxic` and `clean` count the texts that contain the word. `texts`, `before` and `after` are
# 64-bucket hash bitmasks of those toxic texts and of the preceding and following words in them.
# A bitmask's popcount is a lower bound on the number of distinct values.
USAGE_SCHEMA = (
    "word string, toxic long, clean long, texts long, before long, after long"
)


def word_usage(batch: pa.RecordBatch) -> Iterator[list]:
    """Compute usage statistics for each unquoted word from the ``text`` and ``toxic`` columns."""
    texts = batch["text"].to_pylist()
    unquoted_words = pa.array(
        map(_extract_unquoted_words, texts), pa.list_(pa.string())
    )
    encoded = unquoted_words.flatten().dictionary_encode()
    text_indices = unquoted_words.value_parent_indices().to_numpy()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]

    def count_texts_per_word(mask: np.ndarray) -> np.ndarray:
        distinct_pairs = np.unique(text_indices[mask] * len(vocab) + word_ids[mask])
        return np.bincount(distinct_pairs % len(vocab), minlength=len(vocab))

    def merge_toxic_bitmasks(bitmasks: np.ndarray) -> np.ndarray:
        merged = np.zeros(len(vocab), np.int64)
        np.bitwise_or.at(merged, word_ids[is_toxic], bitmasks[is_toxic])
        return merged

    word_bitmasks = _hash_to_bitmasks(vocab.to_pylist())[word_ids]
    is_text_boundary = np.diff(text_indices, prepend=-1, append=-1) != 0
    yield [
        vocab,
        count_texts_per_word(is_toxic),
        count_texts_per_word(~is_toxic),
        merge_toxic_bitmasks(_hash_to_bitmasks(texts)[text_indices]),
        merge_toxic_bitmasks(
            np.where(is_text_boundary[:-1], 1, np.roll(word_bitmasks, 1))
        ),
        merge_toxic_bitmasks(
            np.where(is_text_boundary[1:], 1, np.roll(word_bitmasks, -1))
        ),
    ]


def _extract_unquoted_words(text: str) -> list[str]:
    return [
        word
        for words, is_quoted in split_quotations(text)
        if not is_quoted
        for word in words
    ]


def _hash_to_bitmasks(values: list[str]) -> np.ndarray:
    return 1 << np.array([crc32(value.encode()) % 64 for value in values], np.int64)
