"""Test language detection with rank-order n-gram profiles: distances and held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest

from stockloom.llm.kernels.ngrams import NgramCounter
from stockloom.llm.queries import document_languages


def reference_ngram_counts(text, max_n=3):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n]
        for w in words
        for n in range(1, max_n + 1)
        for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.mark.parametrize(
    "text", ["", "a", "1 !", "Él dijo: ¡a b!  banana-BANANA 𝒳y 日本語"]
)
@pytest.mark.parametrize("longest", [1, 3, 5])
def test_ngrams_do_not_cross_word_boundaries(text, longest):
    _, counts = NgramCounter(longest).count(text)
    assert sorted(counts) == sorted(reference_ngram_counts(text, longest).values())
